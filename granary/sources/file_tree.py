"""Recursively list and read files under a folder or URI, including the empty and hidden files that Spark skips.

Mounted folders are listed and read in Spark tasks. Python tasks cannot access other storage, so remote files are listed
page by page through the session's Hadoop file system, then loaded by Spark's own reader in batches with a bounded
number of files.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    substr,
    substring_index,
    timestamp_add,
    unix_millis,
    when,
)

from granary.filesystem import Folder
from granary.session import (
    default_settings,
    checkpoint_with_metric,
    create_scratch_path,
    small_table,
)

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"

# Maximum number of file names held in memory at once.
PIECE_FILES = 10_000

# A single Spark or Parquet value must be smaller than this.
MAX_FILE_BYTES = 2**31 - 2**10

_ENTRY_SCHEMA = "file_path string, millis bigint, size_bytes bigint"

# Names that Spark's readers skip.
_HIDDEN_NAME_PATTERN = r"\.[^/]*|_[^=/]*|[^/]*\._COPYING_"

# Bytes a task buffers before yielding a batch to Spark, and the average total bytes read per task.
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_TASK = 128 * 2**20


class FileBatch(NamedTuple):
    """A batch of listing rows, and the same rows with ``content``. ``files`` omits files deleted since the listing."""

    listing: DataFrame
    files: DataFrame


def _modified_at(millis: Column) -> Column:
    return timestamp_add(
        "MILLISECOND", millis, expr("TIMESTAMP_NTZ '1970-01-01'")
    ).alias("modified_at")


def _chunk_entries(entries: Iterable, size: int) -> Iterator[list]:
    """Yield lists of at most ``size`` entries. Empty input yields one empty list."""
    entries = iter(entries)
    yield list(islice(entries, size))
    yield from iter(lambda: list(islice(entries, size)), [])


class FileTree:
    """All files at any depth under a folder or Hadoop URI, or a single file. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        source = Folder(spark, uri)
        root, _, self._only_file = (
            source.full_path().rpartition("/")
            if source.is_file()
            else (source.full_path(), "", "")
        )
        self.root = root.rstrip("/") + "/"
        self.is_mounted = self.root.startswith("file:")
        self._folder = Folder(spark, self.root)

    def listing(self, pattern: str = "*", skip_hidden: bool = False) -> DataFrame:
        """Return the path, UTC modification time and size of files whose name matches the glob ``pattern``.

        ``skip_hidden`` excludes files and folders whose name starts with a dot or an underscore, or marks an upload
        in progress.
        """
        entries_df = (
            self._mounted_entries()
            if self.is_mounted and not self._only_file
            else self._remote_entries()
        )
        regex = (
            getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobPattern")
            .compile(pattern)
            .pattern()
        )
        files_df = entries_df.filter(
            substring_index("file_path", "/", -1).rlike(rf"(?s)\A(?:{regex})\z")
        )
        if skip_hidden:
            files_df = files_df.filter(
                ~col("file_path").rlike(rf"(?:\A|/)(?:{_HIDDEN_NAME_PATTERN})(?:/|\z)")
            )
        return files_df.select("file_path", _modified_at(col("millis")), "size_bytes")

    def pieces(self, listing_df: DataFrame) -> Iterator[FileBatch]:
        """Yield the listed files in one or more batches, ordered by modification time. No other file is opened.

        A file too large for a single value raises an error, but only after all other files have been yielded.
        """
        within_limit = col("size_bytes") < MAX_FILE_BYTES
        metrics = F.sum(when(within_limit, col("size_bytes"))).cast("string"), F.min(
            when(~within_limit, col("file_path"))
        )
        checkpointed_df, (total_bytes, oversized_path) = checkpoint_with_metric(
            listing_df, array(*metrics)
        )
        listing_df = checkpointed_df.filter(within_limit)
        if self.is_mounted:
            n_partitions = max(
                int(total_bytes or 0) // _BYTES_PER_TASK,
                self._spark.sparkContext.defaultParallelism,
            )
            yield FileBatch(
                listing_df,
                self._read_mounted(
                    listing_df.repartitionByRange(
                        n_partitions, "modified_at", "file_path"
                    )
                ),
            )
        else:
            for page in _chunk_entries(
                listing_df.orderBy("modified_at", "file_path").toLocalIterator(),
                PIECE_FILES,
            ):
                yield self._remote_piece(page)
        if oversized_path:
            raise ValueError(
                f"{self.root}{oversized_path} is too large for one value. Leave it out, and use load_csv_files"
            )

    def _mounted_entries(self) -> DataFrame:
        """List names breadth-first, spreading each level's folders across tasks, then stat all files in parallel."""
        root = self.root.removeprefix("file:")
        parallelism = self._spark.sparkContext.defaultParallelism

        def list_folder(folder: str) -> Iterator[dict]:
            with suppress(FileNotFoundError), os.scandir(root + folder) as entries:
                for entry in entries:
                    if entry.is_dir() or entry.is_file():
                        yield {
                            "file_path": os.path.join(folder, entry.name),
                            "is_folder": entry.is_dir(),
                        }

        def stat_file(path: str) -> Iterator[dict]:
            with suppress(FileNotFoundError):
                stat = os.stat(root + path)
                yield {
                    "file_path": path,
                    "millis": stat.st_mtime_ns // 10**6,
                    "size_bytes": stat.st_size,
                }

        def flat_map_paths(paths_df: DataFrame, func, schema: str) -> DataFrame:
            def map_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                rows = (
                    row
                    for batch in batches
                    for path in batch["file_path"].to_pylist()
                    for row in func(path)
                )
                return map(
                    pa.RecordBatch.from_pylist,
                    iter(lambda: list(islice(rows, PIECE_FILES)), []),
                )

            return (
                paths_df.select("file_path")
                .repartition(parallelism)
                .mapInArrow(map_batches, schema)
            )

        folders_df = small_table(self._spark, [("",)], "file_path string")
        n_folders = 1
        files_by_level = []
        while n_folders:
            entries_df = flat_map_paths(
                folders_df, list_folder, "file_path string, is_folder boolean"
            )
            level_df, n_folders = checkpoint_with_metric(
                entries_df, count_if("is_folder")
            )
            folders_df = level_df.filter("is_folder")
            files_by_level.append(level_df.filter("NOT is_folder"))
        return flat_map_paths(
            reduce(DataFrame.union, files_by_level), stat_file, _ENTRY_SCHEMA
        )

    def _remote_entries(self) -> DataFrame:
        scratch_path = create_scratch_path(self._spark)
        for page in _chunk_entries(
            Folder(self._spark, self.root + self._only_file).walk(), PIECE_FILES
        ):
            small_table(self._spark, page, _ENTRY_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(scratch_path)
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(scratch_path)

    def _read_mounted(self, listing_df: DataFrame) -> DataFrame:
        root = self.root.removeprefix("file:")

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = {}, 0
                for index, path in enumerate(batch["file_path"].to_pylist()):
                    with suppress(FileNotFoundError), open(root + path, "rb") as file:
                        contents[index] = file.read()
                        buffered_bytes += len(contents[index])
                    if contents and (
                        buffered_bytes >= _BATCH_BYTES or index == len(batch) - 1
                    ):
                        columns = [
                            *batch.take(list(contents)).columns,
                            pa.array(contents.values(), pa.binary()),
                        ]
                        yield pa.record_batch(
                            columns, names=[*batch.schema.names, "content"]
                        )
                        contents, buffered_bytes = {}, 0

        return listing_df.mapInArrow(read_files, f"{LISTING_SCHEMA}, content binary")

    def _remote_piece(self, page: Sequence[Row]) -> FileBatch:
        """Read a page of remote files. Spark skips empty and hidden files, so add the former and copy the latter."""
        listing_df = small_table(self._spark, page, LISTING_SCHEMA)
        file_dfs = [listing_df.filter("size_bytes = 0").withColumn("content", lit(b""))]
        paths = {file.file_path for file in page if file.size_bytes}
        hidden_paths = {
            path
            for path in paths
            if re.fullmatch(_HIDDEN_NAME_PATTERN, path.rpartition("/")[2])
        }
        if paths - hidden_paths:
            file_dfs.append(self._read_remote(self._folder, paths - hidden_paths))
        if hidden_paths:
            staging_folder = Folder(self._spark, create_scratch_path(self._spark))
            staged_names = [
                (path, str(index))
                for index, path in enumerate(filter(self._folder.has, hidden_paths))
            ]
            for path, name in staged_names:
                self._folder.copy_file(path, staging_folder, name)
            staged_df = self._read_remote(
                staging_folder, [name for _, name in staged_names]
            ).selectExpr("file_path AS copy", "content")
            hidden_df = listing_df.join(
                small_table(self._spark, staged_names, "file_path string, copy string"),
                "file_path",
            )
            file_dfs.append(hidden_df.join(staged_df, "copy").drop("copy"))
        return FileBatch(listing_df, reduce(DataFrame.unionByName, file_dfs))

    def _read_remote(self, folder: Folder, paths: Iterable[str]) -> DataFrame:
        root = folder.full_path().rstrip("/") + "/"
        spark = self._spark
        parallelism = spark.sparkContext.defaultParallelism
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
        }

        def load(relative_paths: Iterable[str]) -> DataFrame:
            reader = spark.read.format("binaryFile").options(
                recursiveFileLookup=True, ignoreMissingFiles=True
            )
            with default_settings(spark, discovery_conf):
                return reader.load(
                    [
                        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root + path)
                        for path in relative_paths
                    ]
                )

        try:
            files_df = load(paths)
        except AnalysisException:
            # An upload may have been renamed since it was listed.
            files_df = load(filter(folder.has, paths))
        return files_df.select(
            substr("path", lit(len(root) + 1)).alias("file_path"),
            _modified_at(unix_millis("modificationTime")),
            col("length").alias("size_bytes"),
            "content",
        )
