"""File-based tables with atomic commits.

Overwriting a folder in place deletes the old data before the new data is committed, and fails outright when
the new data is derived from the old. Instead, every write goes to a new folder and is then committed by
publishing a small manifest that lists the table's folders::

    fact_orders/data/write_id=000002-5f3a9c1e/date_key=20250301/part-....parquet
    fact_orders/manifests/000002.json

Files are never deleted. Concurrent writes to the same table are not supported.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from granary.filesystem import Folder
from granary.session import small_table
from granary.sinks.formats import FORMATS, PARQUET, FileFormat

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITE_ID = "write_id"

# Number of recent load IDs retained in the manifest for idempotent retries.
MAX_TRACKED_LOADS = 1000

# Sorted tables use small Parquet pages, because a page is the smallest unit a key lookup can read.
_SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": 2000}

PartitionValue = date | int | str | None


@dataclass(frozen=True)
class Load:
    """The metrics and written partitions of a single write."""

    table_name: str
    rows: int
    seconds: float
    partitions: tuple[str, ...] = ()

    @property
    def rows_per_second(self) -> float:
        """The write's throughput."""
        return self.rows / self.seconds if self.seconds else 0.0


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    file_format: str | None = None
    partition_by: str | None = None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, tuple[int, float]] = field(default_factory=dict)
    highest_serial: int = 0


def _partition_names(values: Iterable[PartitionValue]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}


class StoredTable:
    """A file-based table, optionally partitioned by one date, integer or Boolean column.

    If ``partition_value`` is given, the partition column is derived on write and omitted on read.
    ``rebalance`` coalesces small partitions into few files and splits large ones across tasks; tables with very few
    partitions can skip that shuffle. Each file is sorted by ``sort_by`` to enable data skipping. The high-water mark
    of the ``serial`` column is recorded on write. Only the path is needed for reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        file_format: FileFormat = PARQUET,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
        serial: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._partition_by = partition_by
        self._partition_value = partition_value
        self._format = file_format
        self._rebalance = rebalance
        self._sort_by = sort_by
        self._serial = serial
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self._known = _Manifest()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().number > 0

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._manifest().number

    def highest_serial(self) -> int:
        """Return the highest serial value ever written, including deleted rows, or 0 if there is none."""
        if not self._serial:
            raise ValueError(f"{self.path} was opened without a serial column")
        return self._manifest().highest_serial

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._manifest().folders)

    def folder_counts(self) -> dict[str, int]:
        """Return the number of folders in each partition."""
        return {
            name: len(folders) for name, folders in self._manifest().folders.items()
        }

    def partition_name(self) -> Column:
        """Return an expression for each row's partition value as a string."""
        if not self._partition_by:
            return lit("")
        value = (
            col(self._partition_by)
            if self._partition_value is None
            else self._partition_value
        )
        return coalesce(value.cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        if not self._partition_by:
            return [""]
        return sorted(
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        )

    def folders(self, partitions: Iterable[PartitionValue] | None = None) -> list[str]:
        """Return the data folders of the current snapshot, optionally limited to ``partitions``."""
        folders_by_partition = self._manifest().folders
        names = sorted(
            folders_by_partition if partitions is None else _partition_names(partitions)
        )
        return [
            f"{self.path}/data/{folder}"
            for name in names
            for folder in folders_by_partition.get(name, [])
        ]

    def obsolete_folders(self) -> list[str]:
        """Return folders of overwritten or uncommitted data. They are safe to delete while no job uses the table."""
        active_folders, obsolete = set(self.folders()), []
        for write_folder in Folder(self.spark, f"{self.path}/data").names():
            path = f"{self.path}/data/{write_folder}"
            data_folders = [
                f"{path}/{name}"
                for name in Folder(self.spark, path).names()
                if "=" in name
            ] or [path]
            unreferenced = [
                folder for folder in data_folders if folder not in active_folders
            ]
            obsolete += [path] if unreferenced == data_folders else unreferenced
        return obsolete

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if folders := self.folders(partitions):
            df = FORMATS[manifest.file_format].read(
                self.spark, folders, schema, basePath=f"{self.path}/data"
            )
            return df.to(schema)
        return small_table(self.spark, [], schema)

    def replace(self, df: DataFrame) -> Load:
        """Overwrite the entire table with ``df``."""
        return self._write(df, lambda existing, written: existing)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue] | None = None,
        load_id: str | None = None,
    ) -> Load:
        """Truncate ``partitions`` (by default, those present in ``df``) and :meth:`append` ``df`` in one commit."""
        target_partitions = None if partitions is None else _partition_names(partitions)
        return self._write(
            df,
            lambda existing, written: (
                written if target_partitions is None else target_partitions
            ),
            load_id,
        )

    def write_partition(self, df: DataFrame, value: date | int) -> Load:
        """Overwrite one partition with ``df``, without a shuffle. ``df`` must not contain the partition column."""
        return self._write(df, lambda existing, written: written, value=value)

    def append(self, df: DataFrame, load_id: str | None = None) -> Load:
        """Append ``df``. Repeating a recent ``load_id`` is a no-op that returns the original load's metrics."""
        return self._write(df, lambda existing, written: set(), load_id)

    def _manifest(self) -> _Manifest:
        version = self._known.number
        if not version:
            names = self._manifests.names()
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._manifests.has(f"{version + 1:06}.json"):
            version += 1
        if version != self._known.number:
            self._known = _Manifest(
                **json.loads(self._manifests.read_text(f"{version:06}.json"))
            )
        return self._known

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self._partition_value is None:
            return df
        return df.withColumn(self._partition_by, self._partition_value)

    def _write_files(
        self,
        df: DataFrame,
        folder: str,
        value: PartitionValue,
        observation: Observation,
    ) -> dict[str, str]:
        """Write to a new folder, observing the row count and maximum serial, and return each partition's folder."""
        metrics = count("*").alias("rows"), F.max(self._serial or lit(0)).alias(
            "serial"
        )

        def build_writer(output_df: DataFrame, *partition_cols: str) -> DataFrameWriter:
            observed_df = output_df.observe(observation, *metrics)
            if not self._sort_by:
                return self._format.writer(observed_df)
            sorted_df = observed_df.sortWithinPartitions(
                *partition_cols, *self._sort_by
            )
            return self._format.writer(sorted_df).options(**_SORTED_FILE_OPTIONS)

        if self._partition_by and value is None:
            path = f"{self.path}/data/{folder}"
            partitioned_df = self._with_partition(df)
            partitioned_df = (
                partitioned_df.hint("rebalance", self._partition_by)
                if self._rebalance
                else partitioned_df
            )
            build_writer(partitioned_df, self._partition_by).partitionBy(
                self._partition_by
            ).save(path)
            names = [name for name in Folder(self.spark, path).names() if "=" in name]
            return {name.partition("=")[2]: f"{folder}/{name}" for name in names}
        name, folder = (
            ("", folder)
            if value is None
            else (str(value), f"{folder}/{self._partition_by}={value}")
        )
        build_writer(df).save(f"{self.path}/data/{folder}")
        return {name: folder}

    def _write(
        self,
        df: DataFrame,
        get_replaced_partitions: Callable[[set[str], set[str]], set[str]],
        load_id: str | None = None,
        value: PartitionValue = None,
    ) -> Load:
        """Write and commit ``df``. ``get_replaced_partitions(existing, written)`` selects the partitions to truncate."""
        start_time = time.monotonic()
        manifest = self._manifest()
        observation = Observation()
        if previous_load := manifest.loads.get(load_id):
            return Load(self.name, *previous_load)
        version = manifest.number + 1
        layout = (self._format.name, self._partition_by)
        if manifest.number and layout != (manifest.file_format, manifest.partition_by):
            raise ValueError(
                f"{self.path} is stored as {manifest.file_format}, divided by {manifest.partition_by}"
            )
        new_folders = self._write_files(
            df, f"{WRITE_ID}={version:06}-{uuid.uuid4().hex[:8]}", value, observation
        )
        replaced_partitions = get_replaced_partitions(
            set(manifest.folders), set(new_folders)
        )
        folders = {
            name: list(paths)
            for name, paths in manifest.folders.items()
            if name not in replaced_partitions
        }
        for name, folder in new_folders.items():
            folders.setdefault(name, []).append(folder)
        schema = (
            df if value is None else df.withColumn(self._partition_by, lit(value))
        ).schema
        load = Load(
            self.name,
            observation.get["rows"],
            time.monotonic() - start_time,
            tuple(new_folders),
        )
        loads = (
            manifest.loads
            if load_id is None
            else {**manifest.loads, load_id: (load.rows, load.seconds)}
        )
        loads = dict(list(loads.items())[-MAX_TRACKED_LOADS:])
        highest_serial = max(manifest.highest_serial, observation.get["serial"] or 0)
        new_manifest = _Manifest(
            version,
            *layout,
            schema.toNullable().jsonValue(),
            folders,
            loads,
            highest_serial,
        )
        self._manifests.publish_text(
            f"{version:06}.json", json.dumps(asdict(new_manifest))
        )
        self._known = new_manifest
        return load
