"""Skew-safe joins that never fan out rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, last, octet_length, struct, to_json

from granary.functions.columns import all_of
from granary.functions.rules import all_not_null
from granary.operators.reduction import KeyedBatch
from granary.session import checkpoint_with_metric

MAX_BROADCAST_BYTES = 64 * 2**20

# Hash table overhead per row, excluding the row's own data.
_BYTES_PER_ENTRY = 48


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its measured size is within ``max_bytes``.

    Spark cannot estimate how much an aggregation shrinks its input, and would shuffle the large side of the
    join before finding out. Larger tables fall back to the shuffle join in :func:`lookup`.
    """
    checkpointed_df, size_bytes = checkpoint_with_metric(
        table, F.sum(octet_length(to_json(struct(*table.columns))) + _BYTES_PER_ENTRY)
    )
    return (
        broadcast(checkpointed_df)
        if (size_bytes or 0) <= max_bytes
        else checkpointed_df
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key.

    Spark broadcasts the table if it is small, and otherwise splits skewed partitions. Skew handling applies
    only when both sides are shuffled for the join itself, which Spark skips for a table already partitioned by a
    ``groupBy`` on the same keys. The null-safe condition hashes differently, which forces that shuffle.
    """
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    lookup_df = table if match_nulls else table.filter(all_not_null(*keys))
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def distinct_lookup_keys(table: DataFrame, *keys: str) -> DataFrame:
    """Return a table's distinct keys, broadcast if small, for joining to a much larger table."""
    return broadcast_if_small(table.select(*keys).distinct())


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other``. Null keys never match."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def semi_join_by_id_range(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Like :func:`semi_join`, for ids that increase over time when ``other`` covers only a few time ranges.

    The id ranges are computed first and pushed down to the scan, which then skips most of the table. A late
    correction to an old id adds its own range rather than widening the others.
    """
    key_batch = KeyedBatch(other.select(key).distinct(), [key])
    return lookup(
        rows.filter(key_batch.in_ranges()), key_batch.rows, [key], "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``: the complement of :func:`semi_join`."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def find_changed_rows(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the rows whose key exists in ``table`` with different values. The comparison is null-safe."""
    values = struct(*compare_columns)
    matched_df = lookup(
        rows, table.select(*keys, values.alias("_known")), keys, "inner"
    )
    return matched_df.filter(~values.eqNullSafe(col("_known"))).drop("_known")


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, as_of: str, valid_from: str
) -> DataFrame:
    """Join each row to the version in effect on its ``as_of`` date, or to nulls if there is none yet.

    ``history`` has one row per key and ``valid_from`` date; a version is valid until the key's next one.

    A range join would compare every row of a key with every version of it. Instead, the distinct lookup dates
    are unioned with the versions in one window per key, whose size is bounded by the number of dates. The results
    are joined back on key and date, so even a skewed key is distributed across its dates.
    """
    lookup_dates = rows.select(key, as_of).filter(all_not_null(key, as_of)).distinct()
    payload = struct(*(column for column in history.columns if column != key))
    versions = history.filter(all_not_null(key, valid_from)).select(
        key, col(valid_from).alias(as_of), payload.alias("_entry")
    )
    is_lookup_row = col("_entry").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(as_of, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_versions = (
        versions.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_in_force", last("_entry", ignorenulls=True).over(window))
        .filter(is_lookup_row)
        .select(key, as_of, "_in_force.*")
    )
    return rows.join(effective_versions, [key, as_of], "left")
