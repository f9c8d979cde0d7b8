"""Select the date ranges or source files to include in a load."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    timestamp_micros,
    to_date,
    unix_micros,
)
from pyspark.sql.types import IntegralType

from granary.functions.columns import any_of
from granary.functions.dates import DayRange
from granary.functions.rules import all_not_null, null_or
from granary.operators.joins import distinct_lookup_keys, lookup
from granary.operators.reduction import KeyedBatch
from granary.session import checkpoint_with_metric
from granary.sinks.merge import compact
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.sources.tables import read_table, table_folders

_FILE_IDENTITY_COLUMNS = ["file_path", "file_size", "file_modification_time"]

# The day index groups integer keys into buckets ("runs") of 2**8 consecutive ids. Other keys are indexed individually.
_RUN_BITS = 8


def split_load_periods(
    extracts: DataFrame, time_column: str, max_loads: int
) -> list[DayRange]:
    """Split the extracts' date span into at most ``max_loads`` consecutive ranges of roughly equal length.

    This lets a backfill commit one range at a time, so a failure only loses the range in progress.
    """
    if max_loads < 1:
        raise ValueError("There must be at least one load")
    min_date, max_date = extracts.agg(
        F.min(time_column).cast("date"), F.max(time_column).cast("date")
    ).first()
    if min_date is None:
        return [DayRange()]
    num_days = (max_date - min_date).days + 1
    offsets = sorted({num_days * i // max_loads for i in range(max_loads + 1)})
    return [
        DayRange(min_date + timedelta(start), min_date + timedelta(end - 1))
        for start, end in pairwise(offsets)
    ]


@dataclass(frozen=True)
class FileLoad:
    """A batch of ``rows``, each tagged with its ``file_path``, to be written exactly once under ``load_id``.

    ``rewritten`` lists the paths that were previously loaded with different content, or is None if there are none.
    """

    rows: DataFrame
    rewritten: DataFrame | None
    load_id: str


class SourceFiles:
    """A source table tracked by file path, size and modification time, so change detection only needs a listing."""

    def __init__(self, spark: SparkSession, input_dir: str, name: str) -> None:
        metadata_columns = [f"_metadata.{field}" for field in _FILE_IDENTITY_COLUMNS]
        file_reader = spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        # List files before reading rows, so a file that arrives in between is never marked loaded without being read.
        self._files = file_reader.load(table_folders(spark, input_dir, name)).select(
            *metadata_columns
        )
        self._rows = read_table(spark, input_dir, name).select("*", *metadata_columns)

    def _rows_of(self, files: DataFrame) -> DataFrame:
        """Return the rows of the given files with file metadata. Files older than all of them are pruned."""
        min_mtime = files.agg(F.min(unix_micros("file_modification_time"))).first()[0]
        is_recent = col("file_modification_time") >= timestamp_micros(
            lit(min_mtime).cast("bigint")
        )
        return lookup(
            self._rows.filter(is_recent),
            distinct_lookup_keys(files, "file_path"),
            ["file_path"],
            "left_semi",
        )

    def _unseen(self, manifest: StoredTable) -> DataFrame | None:
        processed_files = (
            manifest.read()
            .filter(all_not_null("file_path"))
            .select(_FILE_IDENTITY_COLUMNS)
        )
        files, count = checkpoint_with_metric(
            self._files.subtract(processed_files), F.count("*")
        )
        return files if count else None

    def load_changed(
        self, manifest: StoredTable, load_fn: Callable[[DataFrame], None]
    ) -> None:
        """Call ``load_fn`` with the rows of new or changed files, if any. ``load_fn`` must be idempotent.

        ``manifest`` tracks every loaded file, so unlike a bookmark this picks up late-arriving rows.
        """
        is_initial_load = not manifest.exists()
        if (
            files := self._files if is_initial_load else self._unseen(manifest)
        ) is not None:
            load_fn(
                (self._rows if is_initial_load else self._rows_of(files)).drop(
                    *_FILE_IDENTITY_COLUMNS
                )
            )
            compact(manifest, manifest.append(files))

    def load_each_once(
        self, manifest: StoredTable, load_fn: Callable[[FileLoad], None]
    ) -> None:
        """Call ``load_fn`` with a :class:`FileLoad` of new or changed files, if any.

        ``manifest``, partitioned by ``load_no``, is a write-ahead log of each load's files. Every run first replays
        the last load, so an interrupted load completes with its original files even if more have arrived since.
        """

        def run_load(load_no: int) -> None:
            files = manifest.read([load_no])
            rewritten = (
                files.filter("is_rewritten")
                .join(self._files, "file_path", "left_semi")
                .select("file_path")
            )
            rewritten, count = checkpoint_with_metric(rewritten, F.count("*"))
            load_fn(
                FileLoad(
                    self._rows_of(files).drop(*_FILE_IDENTITY_COLUMNS[1:]),
                    rewritten if count else None,
                    f"load {load_no}",
                )
            )

        if not (last_load_no := manifest.writes()):
            manifest.write_partition(
                self._files.withColumn("is_rewritten", lit(False)), 1
            )
            initial_df = lookup(
                self._rows,
                manifest.read().select("file_path"),
                ["file_path"],
                "left_semi",
            )
            load_fn(
                FileLoad(initial_df.drop(*_FILE_IDENTITY_COLUMNS[1:]), None, "load 1")
            )
            return
        run_load(last_load_no)
        if (pending_files := self._unseen(manifest)) is not None:
            known_paths = (
                manifest.read()
                .select("file_path", lit(True).alias("is_rewritten"))
                .distinct()
            )
            manifest.write_partition(
                lookup(pending_files, known_paths, ["file_path"]).fillna(
                    {"is_rewritten": False}
                ),
                last_load_no + 1,
            )
            run_load(last_load_no + 1)


class DayIndex(SourceFiles):
    """A source table with a persisted index of the keys that occur on each day.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so reading one day would scan the whole table. The index
    maps days to a few key ranges, which can be pushed down. Index updates only read new and changed files.
    """

    def __init__(
        self, input_dir: str, name: str, time_column: str, key: str, output: Output
    ) -> None:
        super().__init__(output.spark, input_dir, name)
        self.rows = self._rows.drop(*_FILE_IDENTITY_COLUMNS)
        self._time_column, self._key = time_column, key
        self._has_runs = isinstance(self.rows.schema[key].dataType, IntegralType)
        self._index = output.table(f"{name}_day_index", sort_by=["day"])
        self._is_current = False

    def update(self) -> None:
        """Add new and changed files to the index."""
        if self._is_current:
            return
        is_initial_build = not self._index.exists()
        if (
            files := self._files if is_initial_build else self._unseen(self._index)
        ) is not None:
            bucket = (
                shiftright(self._key, _RUN_BITS) if self._has_runs else col(self._key)
            )
            df = self._rows if is_initial_build else self._rows_of(files)
            entries = df.select(
                to_date(self._time_column).alias("day"), bucket.alias("run")
            ).distinct()
            compact(
                self._index,
                self._index.append(
                    entries.unionByName(files, allowMissingColumns=True)
                ),
            )
        self._is_current = True

    def is_around(self, date_range: DayRange) -> Column:
        """Build a pushdown predicate covering the keys that occur in ``date_range`` or with a null timestamp."""
        self.update()
        buckets = KeyedBatch(
            self._index.read()
            .filter(null_or("day", date_range.holds("day")))
            .select("run"),
            ["run"],
        )
        if not self._has_runs:
            return null_or(self._key, buckets.in_ranges(self._key))
        predicates = (
            col(self._key).between(low << _RUN_BITS, (high + 1 << _RUN_BITS) - 1)
            for low, high in buckets.ranges
        )
        return null_or(self._key, any_of(predicates))

    def around(self, date_range: DayRange) -> DataFrame:
        """Return all rows for keys that occur in ``date_range`` or with a null timestamp. May include other keys."""
        return (
            self.rows.filter(self.is_around(date_range))
            if date_range.is_bounded
            else self.rows
        )
