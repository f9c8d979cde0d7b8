"""Column splitting, merging, aggregation, pivoting and encoding."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    stddev_samp,
    var_samp,
)

from granary.functions.columns import ColumnOrName, as_column, quoted
from granary.functions.numbers import null_to_zero
from granary.functions.rules import all_not_null
from granary.functions.text import join_parts, split_parts
from granary.operators.joins import broadcast_if_small, lookup
from granary.operators.ordering import with_row_number
from granary.operators.quantiles import exact_quantiles
from granary.session import run_concurrently

AGGREGATES: Mapping[str, Callable[[Column], Column]] = {
    "count": count,
    "nunique": count_distinct,
    "sum": lambda value: null_to_zero(F.sum(value)),
    "mean": lambda value: avg(value.cast("double")),
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
}


def split_column(
    df: DataFrame, column: str, separator: str, names: Sequence[str]
) -> DataFrame:
    """Split a string into the named columns. Parts are trimmed, missing parts are null and extras are dropped."""
    return df.withColumns(
        dict(zip(names, split_parts(column, separator, len(names)), strict=True))
    )


def merge_columns(
    df: DataFrame, columns: Sequence[str], name: str, separator: str = " "
) -> DataFrame:
    """Concatenate the non-null values of several columns into one string column."""
    return df.withColumn(name, join_parts(columns, separator))


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Group the rows with non-null keys and compute one ``<column>_<function>`` column per aggregation.

    Supports the functions in :data:`AGGREGATES` and an exact ``median``.
    """
    agg_specs = [
        (column, function, f"{column}_{function}")
        for column, names in aggregations.items()
        for function in ([names] if isinstance(names, str) else names)
    ]
    if unknown := {function for _, function, _ in agg_specs} - {*AGGREGATES, "median"}:
        raise ValueError(f"Unknown aggregate functions: {', '.join(sorted(unknown))}")
    filtered_df = df.filter(all_not_null(*keys))
    agg_exprs = [
        AGGREGATES[f](col(column)).alias(name)
        for column, f, name in agg_specs
        if f != "median"
    ]
    result = filtered_df.groupBy(*keys).agg(count("*").alias("_rows"), *agg_exprs)
    for column, function, name in agg_specs:
        if function == "median":
            result = lookup(
                result, exact_quantiles(filtered_df, column, {name: 0.5}, keys), keys
            )
    return result.select(*keys, *(name for _, _, name in agg_specs))


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    function: str = "sum",
    pivot_values: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per pivot value. Empty cells are 0 and null keys are dropped.

    Without ``pivot_values``, Spark collects the column's distinct values and fails if there are too many.
    """
    filtered_df = (
        df if pivot_values is None else df.filter(col(column).isin(list(pivot_values)))
    )
    agg_df = aggregate(filtered_df, [*index, column], {value: function})
    wide = (
        agg_df.groupBy(*index)
        .pivot(column, pivot_values and list(pivot_values))
        .agg(F.max(f"{value}_{function}"))
    )
    return wide.withColumns(
        {name: null_to_zero(quoted(name)) for name in wide.columns if name not in index}
    )


def with_label_codes(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Label-encode columns, with ``names`` mapping each input column to its output column.

    A code is the value's 0-based index among the column's sorted distinct values. Nulls stay null.
    """

    def build_code_table(column: str) -> DataFrame:
        values = df.select(column).filter(all_not_null(column)).distinct()
        name = names[column]
        return broadcast_if_small(
            with_row_number(values, [column], name).withColumn(name, col(name) - 1)
        )

    result = df
    code_tables = run_concurrently(
        df.sparkSession, *(partial(build_code_table, column) for column in names)
    )
    for column, code_table in zip(names, code_tables, strict=True):
        result = lookup(result, code_table, [column])
    return result


def one_hot(code: ColumnOrName, num_categories: ColumnOrName) -> Column:
    """One-hot encode ``code`` as an array of length ``num_categories``. A null code yields all zeros."""
    position = as_column(code).cast("int")
    length = as_column(num_categories).cast("int")
    encoded = array_insert(array_repeat(lit(0), length - 1), position + 1, 1)
    return coalesce(encoded, array_repeat(lit(0), length))
