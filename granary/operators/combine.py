"""Merge sources with different schemas into one table."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.types import NumericType

from granary.functions.columns import ColumnOrName, quoted
from granary.functions.dates import timestamp_ntz_literal


def add_source_metadata(
    df: DataFrame, source: str, extracted_at: datetime
) -> DataFrame:
    """Add the ``source`` and ``extracted_at`` lineage columns to every row."""
    return df.withColumns(
        {"source": lit(source), "extracted_at": timestamp_ntz_literal(extracted_at)}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    When column types conflict, numeric types are widened and anything else is cast to string, so that
    no value is lost or rejected.
    """
    dfs = list(dfs)
    column_types = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        column_types[field.name].add(
            "number" if is_numeric else field.dataType.simpleString()
        )
    aligned_dfs = [
        df.withColumns(
            {
                name: quoted(name).cast("string")
                for name in df.columns
                if len(column_types[name]) > 1
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def first_non_null(column: str, precedence: Sequence[ColumnOrName]) -> Column:
    """Aggregate to the column's first non-null value by ``precedence``, so nulls fall back to later records."""
    return min_by(column, when(col(column).isNotNull(), struct(*precedence)))
