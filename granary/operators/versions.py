"""Slowly changing dimensions (SCD Type 2): build versions with validity periods from snapshots.

A *snapshot* holds a key's attributes at a point in time. A *version* starts at a key's first snapshot and
whenever a tracked column changes, using null-safe comparison. Untracked columns keep their values from
the snapshot that started the version. Any number of days can be merged in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from granary.functions.columns import all_of, first_matching_label
from granary.operators.dedup import last_per_key
from granary.operators.ordering import BLOCK_ID_COLUMN, with_next_value, with_row_number

OPEN_END = "9999-12-31"
ACTIONS = ("inserted", "updated", "unchanged")


@dataclass(frozen=True)
class DailyHistory:
    """Daily SCD2, valid from ``effective_date`` through ``expiration_date`` (9999-12-31 for the current version).

    Snapshots have one row per key and ``effective_date``. Rows per key are therefore bounded by the number
    of days, so it is safe to partition a window by key.
    """

    key: str
    tracked: Sequence[str]
    surrogate_key: str

    start: ClassVar[str] = "effective_date"
    end: ClassVar[str] = "expiration_date"

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Build SCD2 versions from snapshots."""
        return self._close(self._mark_starts(snapshots))

    def merge(self, existing: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Merge snapshots into existing versions. New versions have a null surrogate key.

        A snapshot with the same effective date as an existing version overwrites it. Existing versions keep
        their surrogate key, even when a late-arriving snapshot moves their effective date.
        """
        key_window = Window.partitionBy(self.key).orderBy(self.start)
        same_day_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
        same_day_columns = {
            self.surrogate_key: F.max(self.surrogate_key).over(same_day_window),
            "_counts": col("_incoming") == F.max("_incoming").over(same_day_window),
        }
        daily_snapshots = (
            self._timeline(existing, snapshots)
            .withColumns(same_day_columns)
            .filter("_counts")
        )
        inherited_key = F.min(self.surrogate_key).over(
            Window.partitionBy(self.key, "_version")
        )
        return self._close(
            self._mark_starts(daily_snapshots)
            .withColumn("_version", count_if("_starts").over(key_window))
            .withColumn(self.surrogate_key, inherited_key)
            .drop("_incoming", "_counts", "_version")
        )

    def revisions(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return the keys of changed, shortened or dropped versions, with the earliest affected date as ``first_day``."""
        content = struct(self.start, *self.tracked)
        updated = after.select(
            self.surrogate_key, content.alias("_content"), col(self.end).alias("_end")
        )
        is_same = content.eqNullSafe(col("_content"))
        revised = before.join(updated, self.surrogate_key, "left").filter(
            ~is_same | (col("_end") < col(self.end))
        )
        first_day = (
            when(is_same, date_add("_end", 1))
            .otherwise(col(self.start))
            .alias("first_day")
        )
        return revised.select(
            self.surrogate_key, self.key, first_day, isnull("_end").alias("is_dropped")
        )

    def change_counts(
        self, snapshots: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Count inserted, updated and unchanged keys per ``batch_date``."""
        timeline = self._timeline(
            snapshots.limit(0) if existing is None else existing, snapshots
        )
        state = struct(*self.tracked)
        previous = lag(state).over(
            Window.partitionBy(self.key).orderBy(self.start, "_incoming")
        )
        action = first_matching_label(
            {"inserted": previous.isNull(), "unchanged": state.eqNullSafe(previous)},
            "updated",
        )
        return (
            timeline.withColumn("_action", action)
            .filter("_incoming")
            .groupBy(col(self.start).alias("batch_date"))
            .agg(*(count_if(col("_action") == name).alias(name) for name in ACTIONS))
        )

    def _timeline(self, existing: DataFrame, snapshots: DataFrame) -> DataFrame:
        history = existing.drop(self.end, "is_current").withColumn(
            "_incoming", lit(False)
        )
        return history.unionByName(
            snapshots.withColumn("_incoming", lit(True)), allowMissingColumns=True
        )

    def _mark_starts(self, snapshots: DataFrame) -> DataFrame:
        state = struct(*self.tracked)
        previous = lag(state).over(Window.partitionBy(self.key).orderBy(self.start))
        return snapshots.withColumn("_starts", ~state.eqNullSafe(previous))

    def _close(self, flagged: DataFrame) -> DataFrame:
        next_start = lead(self.start).over(
            Window.partitionBy(self.key).orderBy(self.start)
        )
        validity_columns = {
            self.end: coalesce(date_sub(next_start, 1), lit(OPEN_END).cast("date")),
            "is_current": next_start.isNull(),
        }
        return flagged.filter("_starts").drop("_starts").withColumns(validity_columns)


@dataclass(frozen=True)
class TimedHistory:
    """Timestamp SCD2, valid from ``valid_from`` to ``valid_to`` (exclusive; null for the current version).

    Snapshots per key are unbounded, even within one second, so they are never all shuffled to a single task.
    """

    key: str
    tracked: Sequence[str]
    surrogate_key: str | None = None

    start: ClassVar[str] = "valid_from"
    end: ClassVar[str] = "valid_to"

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Build SCD2 versions from snapshots, which may contain duplicates.

        Snapshots are range-partitioned by key and time, and changes are first detected within each partition.
        Only a key's first and last change per partition are then shuffled together to compare and close versions
        across partitions. The result does not depend on the partition boundaries.
        """
        state = struct(*self.tracked)
        start = col(self.start)
        end = col(self.end)
        partition_window = Window.partitionBy(self.key, BLOCK_ID_COLUMN).orderBy(start)
        existing_priority = (
            [self.surrogate_key] if self.surrogate_key in snapshots.columns else []
        )
        changes = (
            last_per_key(
                snapshots, [self.key, self.start], [*existing_priority, xxhash64(state)]
            )
            .repartitionByRange(self.key, self.start)
            .withColumn(BLOCK_ID_COLUMN, spark_partition_id())
            .withColumn("_before", lag(state).over(partition_window))
            .filter(~state.eqNullSafe(col("_before")))
            .withColumn(self.end, lead(start).over(partition_window))
            .withColumn(
                "_inner_of",
                when(
                    col("_before").isNotNull() & end.isNotNull(), col(BLOCK_ID_COLUMN)
                ),
            )
        )
        boundary_window = Window.partitionBy(self.key, "_inner_of").orderBy(start)
        is_version_start = ~state.eqNullSafe(
            coalesce("_before", lag(state).over(boundary_window))
        )
        # If a partition starts with the previous partition's last state, its first change is at its second row.
        first_change = when(col("_starts"), start).otherwise(end)
        return (
            changes.withColumn("_starts", is_version_start)
            .filter(first_change.isNotNull())
            .withColumn(
                self.end, coalesce(end, lead(first_change).over(boundary_window))
            )
            .filter("_starts")
            .select(*snapshots.columns, end, end.isNull().alias("is_current"))
        )

    def merge(self, existing: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Merge snapshots into existing versions.

        Existing versions do not retain unchanged snapshots, so when passing a late-arriving snapshot,
        also replay the later snapshots for its key.
        """
        return self.versions(
            existing.drop(self.end, "is_current").unionByName(
                snapshots, allowMissingColumns=True
            )
        )


Scd2Spec = DailyHistory | TimedHistory


def assign_surrogate_keys(
    df: DataFrame, key_column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Fill missing surrogate keys sequentially from ``after + 1``, sorted by ``order_by``.

    Assignment is deterministic, so task retries and reruns on the same rows produce the same keys.
    """
    key = col(key_column) if key_column in df.columns else lit(None).cast("bigint")
    numbered = with_row_number(df, [key.isNotNull(), *order_by], "_position")
    return numbered.withColumn(
        key_column, coalesce(key, col("_position") + after)
    ).drop("_position")


def get_changed_key_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the daily history of keys with multiple versions, adding ``version_status`` and ``version_count``."""
    version_columns = {
        "version_status": when(col("is_current"), "Current").otherwise("Historical"),
        "version_count": count("*").over(Window.partitionBy(key)),
    }
    return versions.withColumns(version_columns).filter(col("version_count") > 1)


def audit_versions(versions: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Count versions, current versions and validity period violations per key of a daily dimension.

    ``is_sound`` is true for keys with exactly one current version and no inverted periods, gaps or overlaps.
    The audit does not assume one version per day, so it treats the number of versions per key as unbounded.
    """
    start = col(DailyHistory.start)
    end = col(DailyHistory.end)
    periods = versions.select(key, tiebreaker, start, end, "is_current")
    with_next_start = with_next_value(
        periods,
        [key],
        [DailyHistory.start, tiebreaker],
        DailyHistory.start,
        "_following",
    )
    days_to_next = datediff("_following", end)
    violations: dict[str, Column] = {
        "inverted_count": end < start,
        "gap_count": days_to_next > 1,
        "overlap_count": days_to_next <= 0,
    }
    counts = with_next_start.groupBy(key).agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_versions"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    is_valid = all_of(
        [col("current_versions") == 1, *(col(name) == 0 for name in violations)]
    )
    return counts.withColumn("is_sound", is_valid)
