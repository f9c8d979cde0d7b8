"""User-defined transformation pipelines. A step is any function from DataFrame to DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from granary.functions.columns import is_true

Step = Callable[[DataFrame], DataFrame]


def run_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order. They form a single query plan, so intermediate results are not materialized."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def column_step(name: str, build_column: Callable[[DataFrame], Column]) -> Step:
    """Create a step that adds a derived column."""
    return lambda df: df.withColumn(name, build_column(df))


def rule_step(name: str, predicate: Callable[[DataFrame], Column]) -> Step:
    """Create a step that adds the result of a row-level rule. A null result counts as a failure."""
    return lambda df: df.withColumn(name, is_true(predicate(df)))


def pandas_column_step(
    name: str,
    func: Callable[..., pd.Series],
    input_columns: Sequence[str],
    return_type: str,
) -> Step:
    """Create a step that adds a column with a pandas UDF, for logic that Spark's built-ins cannot express.

    ``func`` receives one Series per input column, one batch at a time, so it must process rows independently.
    """
    return lambda df: df.withColumn(name, pandas_udf(func, return_type)(*input_columns))


def pandas_table_step(
    transform: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> Step:
    """Create a ``mapInPandas`` step that processes one batch at a time and may return any number of rows."""

    def transform_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(transform, batches)

    return lambda df: df.mapInPandas(transform_batches, schema)
