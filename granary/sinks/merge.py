"""Merge batches into stored tables at a cost that scales with batch size rather than table size.

Existing rows are pruned using the batch's key ranges and Bloom filter, and only partitions with deleted or replaced
rows are rewritten. Merges are atomic and idempotent: each commits in a single write, so a failure leaves the table
unchanged, and replaying a batch has no effect.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lead, lit, when

from granary.functions.columns import ColumnOrName, as_column
from granary.functions.dates import in_window, month_key, month_key_of
from granary.functions.rules import null_or
from granary.operators.dedup import first_per_key, last_per_key
from granary.operators.joins import lookup, semi_join
from granary.operators.reduction import KeyedBatch, apply_bloom_filter
from granary.operators.versions import DailyHistory, Scd2Spec, assign_surrogate_keys
from granary.session import checkpoint_table, checkpoint_with_metric, run_concurrently
from granary.sinks.table import NULL_PARTITION, Load, StoredTable

Resolver = Callable[[DataFrame, DataFrame], DataFrame]

# Maximum number of folders a partition can accumulate from appends before it is compacted.
MAX_FOLDERS = 8


def get_matching_rows(table: StoredTable, batch: KeyedBatch) -> DataFrame:
    """Return the table rows whose key appears in the batch. Null keys never match."""
    return semi_join(batch.likely_related(table.read()), batch.rows, batch.keys)


class _Changes(NamedTuple):
    """A change set: rows to delete (``gone``), their partitions (``touched``) and rows to insert (``added``)."""

    gone: DataFrame
    touched: Sequence[str]
    added: DataFrame

    @classmethod
    def between(
        cls, table: StoredTable, before: DataFrame, after: DataFrame
    ) -> "_Changes":
        """Diff the existing rows in ``before`` against ``after``. Unchanged rows are left in place."""
        diff = after.withColumn("_sign", lit(1)).unionByName(
            before.withColumn("_sign", lit(-1))
        )
        if not any(
            type_name in after.schema.simpleString()
            for type_name in ("map<", "variant")
        ):
            diff = (
                diff.groupBy(after.columns)
                .agg(F.sum("_sign").alias("_sign"))
                .filter("_sign != 0")
            )
        is_deleted = col("_sign") < 0
        changes, partitions = checkpoint_with_metric(
            diff, collect_set(when(is_deleted, table.partition_name()))
        )
        return cls(
            changes.filter(is_deleted).drop("_sign"),
            partitions,
            changes.filter(~is_deleted).drop("_sign"),
        )

    def store(
        self, table: StoredTable, keys: Sequence[str], load_id: str | None = None
    ) -> Load:
        """Rewrite partitions that have deletes and append to the others. ``keys`` uniquely identify a stored row."""
        rows = self.added
        if self.touched:
            retained = lookup(
                table.read(self.touched),
                self.gone.select(*keys),
                keys,
                "left_anti",
                match_nulls=True,
            )
            rows = rows.unionByName(retained)
        return table.replace_partitions(rows, self.touched, load_id)


def delete_and_insert(
    table: StoredTable,
    deletes: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    load_id: str | None = None,
) -> Load:
    """Delete the existing rows in ``deletes``, matched on ``keys``, and insert the rows in ``inserts``."""
    return _Changes(
        *checkpoint_with_metric(deletes, collect_set(table.partition_name())), inserts
    ).store(table, keys, load_id)


def upsert(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    resolve: Resolver | None = None,
) -> Load:
    """Insert rows with new keys and replace rows with existing keys. The batch must have one row per non-null key.

    ``resolve(existing, batch)`` receives the existing rows for the batch's keys and returns the rows to keep for those
    keys. By default, batch rows overwrite existing rows. Set the table's ``sort_by`` to the keys to minimize reads.
    """
    if not table.exists():
        return table.replace(batch)
    keyed_batch = KeyedBatch(batch, keys)
    existing = checkpoint_table(get_matching_rows(table, keyed_batch))
    load = _Changes.between(
        table,
        existing,
        resolve(existing, keyed_batch.rows) if resolve else keyed_batch.rows,
    ).store(table, keys)
    compact(table, load)
    return load


def insert_if_absent(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    keys_stay_in_partition: bool = False,
) -> Load:
    """Insert rows whose key is not yet in the table. Existing rows are never modified.

    If the batch may contain duplicate keys, pass ``order`` to keep the first row per key. If all rows for a key belong
    to the same partition, set ``keys_stay_in_partition`` to scan only the batch's partitions.
    """
    candidates = first_per_key(batch, keys, order) if order else batch
    if table.exists():
        keyed_batch = KeyedBatch(candidates, keys)
        existing = table.read(
            table.partitions_of(keyed_batch.rows) if keys_stay_in_partition else None
        )
        candidates = lookup(
            keyed_batch.rows,
            keyed_batch.likely_related(existing).select(*keys),
            keys,
            "left_anti",
        )
    return table.append(candidates)


def replace_groups(
    table: StoredTable, rows: DataFrame, group: ColumnOrName, loaded: DataFrame
) -> Load:
    """Overwrite the data for selected values of ``group``, such as days or source files, with ``rows``.

    ``loaded`` is a single-column DataFrame of the values to overwrite. A listed group with no replacement rows is
    deleted, and all other groups are left unchanged.
    """
    if not table.exists():
        return table.replace(rows)
    group_keys = KeyedBatch(loaded.toDF("_group").distinct(), ["_group"])

    def read_with_group(partitions: Sequence[str] | None) -> DataFrame:
        return table.read(partitions).withColumn("_group", as_column(group))

    def join_group_keys(
        existing: DataFrame, how: Literal["left_semi", "left_anti"]
    ) -> DataFrame:
        return lookup(
            existing, group_keys.rows, ["_group"], how, match_nulls=True
        ).drop("_group")

    candidates = read_with_group(None).filter(null_or("_group", group_keys.in_ranges()))
    affected = table.partitions_of(join_group_keys(candidates, "left_semi"))
    return table.replace_partitions(
        rows.unionByName(join_group_keys(read_with_group(affected), "left_anti")),
        affected,
    )


def replace_whole_partitions(
    table: StoredTable, rows: DataFrame, loaded: DataFrame
) -> Load:
    """Overwrite whole partitions. Equivalent to :func:`replace_groups` on the partition column, without a table scan."""
    return table.replace_partitions(
        rows, table.partitions_of(loaded) if table.exists() else ()
    )


def compact(
    table: StoredTable,
    load: Load,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact the partitions written by ``load`` that exceed ``MAX_FOLDERS``, applying ``reduce`` if given."""
    folder_counts = table.folder_counts()
    if fragmented := [
        name for name in load.partitions if folder_counts.get(name, 0) > MAX_FOLDERS
    ]:
        rows = table.read(fragmented)
        table.replace_partitions(reduce(rows) if reduce else rows, fragmented)


def merge_history(
    table: StoredTable,
    history: Scd2Spec,
    states: DataFrame,
    since: date | None = None,
    revisions: StoredTable | None = None,
) -> Load:
    """Merge states into an SCD Type 2 table. All states older than ``since`` must already have been merged.

    Current versions are partitioned by key bucket and closed versions by end month. Only the batch's key buckets and
    the months from ``since`` onward are scanned, and a partition is rewritten only if one of its versions changes:
    closing one key's version rewrites one bucket. For a daily history, existing versions that are about to be
    shortened, corrected or deleted are first logged to ``revisions``.
    """
    if not table.exists():
        return table.replace(
            _with_surrogate_keys(table, history, history.versions(states))
        )
    previous_day = date.min if since in (None, date.min) else since - timedelta(days=1)
    buckets = table.partitions_of(
        states.withColumns({"is_current": lit(True), history.end: col(history.start)})
    )
    candidates = apply_bloom_filter(
        table.read([*buckets, *get_month_partitions_since(table, previous_day)]),
        states,
        [history.key],
    )
    existing = checkpoint_table(semi_join(candidates, states, [history.key]))
    in_scan_range = null_or(
        history.end, in_window(history.end, previous_day.replace(day=1), None)
    )
    changes = _Changes.between(
        table, existing, history.merge(existing, states).filter(in_scan_range)
    )

    def log_revisions() -> None:
        if revisions and changes.touched:
            compact(
                revisions,
                revisions.append(history.revisions(changes.gone, changes.added)),
            )

    new_versions, _ = run_concurrently(
        table.spark,
        partial(_with_surrogate_keys, table, history, changes.added),
        log_revisions,
    )
    load = changes._replace(added=new_versions).store(
        table, [history.key, history.start]
    )
    compact(table, load)
    return load


def revision_log(dimension: StoredTable) -> StoredTable:
    """Return the table of revised dimension versions whose facts have not yet been rechecked."""
    return StoredTable(
        dimension.spark, f"{dimension.path}_revisions", "is_dropped", rebalance=False
    )


def _states_from_earliest_update(
    history: DailyHistory, existing: DataFrame, states: DataFrame, recency: str
) -> DataFrame:
    """Return each key's daily states from its earliest new or updated day onward, flagging updates with ``_is_new``.

    Bloom filter false positives have no updated day, so they are filtered out.
    """
    start = col(history.start)
    is_new = col("_is_new")
    key_window = Window.partitionBy(history.key)
    return (
        apply_bloom_filter(existing, states, [history.key])
        .withColumn("_is_new", lit(False))
        .unionByName(states.withColumn("_is_new", lit(True)))
        .withColumn(
            "_next_day",
            lead(start).over(key_window.orderBy(start, recency, is_new.desc())),
        )
        .filter(~start.eqNullSafe(col("_next_day")))
        .withColumn("_first_news", F.min(when(is_new, start)).over(key_window))
        .filter(start >= col("_first_news"))
        .drop("_next_day", "_first_news")
    )


def merge_daily_states(
    dimension: StoredTable, history: DailyHistory, states: DataFrame, recency: str
) -> None:
    """Merge states that may be late, duplicated or out of order, keeping the highest ``recency`` per key and day.

    SCD2 versions omit unchanged states, but a late-arriving state can make those relevant. All daily states are
    therefore kept in a separate state table, and a key that receives a new state is rebuilt from that day onward.
    States older than the batch's first month are not read. The initial load is complete only once both tables exist.
    Incremental loads write the dimension first, so a retry after a failure between writes detects the same new states.
    """
    state_table = StoredTable(
        dimension.spark, f"{dimension.path}_states", "month", month_key(history.start)
    )
    dedup_keys = [history.key, history.start]
    if not (state_table.exists() and dimension.exists()):
        load_initial_versions = partial(
            merge_history, dimension, history, states.drop(recency)
        )
        run_concurrently(
            dimension.spark, load_initial_versions, partial(state_table.replace, states)
        )
        return
    states, earliest_day = checkpoint_with_metric(states, F.min(history.start))
    recent_states = state_table.read(
        get_month_partitions_since(state_table, earliest_day or date.max)
    )
    timeline, since = checkpoint_with_metric(
        _states_from_earliest_update(history, recent_states, states, recency),
        F.min(history.start),
    )
    if since:
        merge_history(
            dimension,
            history,
            timeline.drop(recency, "_is_new"),
            since,
            revision_log(dimension),
        )
        new_states = timeline.filter("_is_new").drop("_is_new")
        compact(
            state_table,
            state_table.append(new_states),
            lambda rows: last_per_key(rows, dedup_keys, [recency]),
        )


def get_month_partitions_since(table: StoredTable, day: date) -> list[str]:
    """Return the monthly partitions from the month of ``day`` onward, plus the null partition."""
    return [
        name
        for name in table.partitions()
        if name == NULL_PARTITION or int(name) >= month_key_of(day)
    ]


def read_versions_since(table: StoredTable, day: date) -> DataFrame:
    """Read a superset of the versions effective on or after ``day``, pruning those that ended in earlier months."""
    buckets = [name for name in table.partitions() if name.startswith("-")]
    return table.read([*buckets, *get_month_partitions_since(table, day)])


def _with_surrogate_keys(
    table: StoredTable, history: Scd2Spec, versions: DataFrame
) -> DataFrame:
    key_column = history.surrogate_key
    if key_column is None:
        return versions
    keyed_versions = assign_surrogate_keys(
        versions, key_column, [history.start, history.key], after=table.highest_serial()
    )
    return keyed_versions.select(
        key_column,
        *(column for column in keyed_versions.columns if column != key_column),
    )
