"""Deduplication operators. Null keys compare as equal.

Rows are selected by aggregation, so each task deduplicates its own partition before the shuffle.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from granary.functions.columns import ColumnOrName
from granary.operators.groups import with_group_aggregates


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    key_names = [key for key in keys if isinstance(key, str)]
    payload = struct(*(column for column in df.columns if column not in key_names))
    groups = df.groupBy(*keys).agg(
        agg_fn(payload, struct(*order)).alias("_row"), count("*").alias("_copies")
    )
    return groups.select(*key_names, "_row.*", "_copies")


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key by ``order``; nulls sort first."""
    return _select_row_per_key(df, keys, order, min_by).select(df.columns)


def last_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key by ``order``; nulls sort first."""
    return _select_row_per_key(df, keys, order, max_by).select(df.columns)


def remove_duplicates(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    keep: Literal["first", "last", "none"] = "first",
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Keep the first or last row of each key, or only the rows without a duplicate.

    Without ``keys``, whole rows are compared and no ``order`` is needed.
    """
    if keep == "none":
        groups = _select_row_per_key(df, keys or df.columns, [lit(0)], min_by)
        return groups.filter(col("_copies") == 1).select(df.columns)
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be first, last or none, not {keep!r}")
    if not keys:
        return df.distinct()
    if not order:
        raise ValueError(f"Keeping the {keep} row of a key needs an order")
    return (
        first_per_key(df, keys, order)
        if keep == "first"
        else last_per_key(df, keys, order)
    )


def add_dedup_flags(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Flag the rows that each deduplication strategy would keep; ``row_id`` must be unique and defines the order.

    Adds ``keep_first``, ``keep_last`` and ``keep_unique`` for the key, and ``keep_distinct`` for whole rows.
    """
    id_bounds = {"_first": F.min(row_id), "_last": F.max(row_id)}
    data_columns = [column for column in df.columns if column != row_id]
    first_occurrences = (
        df.groupBy(*data_columns)
        .agg(F.min(row_id).alias("_original"))
        .select("_original")
    )
    is_unique = col("_first").isNull()
    flags = {
        "keep_first": is_unique | (col(row_id) == col("_first")),
        "keep_last": is_unique | (col(row_id) == col("_last")),
        "keep_unique": is_unique,
        "keep_distinct": col("_original").isNotNull(),
    }
    return (
        with_group_aggregates(df, keys, id_bounds, spread_by=[row_id], min_rows=2)
        .join(first_occurrences, col(row_id) == col("_original"), "left")
        .withColumns(flags)
        .select(*df.columns, *flags)
    )
