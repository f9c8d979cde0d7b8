"""Spark session configuration and execution helpers shared by all jobs."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.filesystem import Folder

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Loads, iterations and incremental runs repeat their plans; the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default job settings, applied only where the session has no value set.
JOB_SETTINGS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show the smaller side's partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Keep all cores busy on small inputs too: a few megabytes may still be hundreds of files to write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Listing a year of daily partitions on the driver is faster than launching a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # JSON objects may contain duplicate keys; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Allow the CSV reader to use encodings such as windows-1251.
    "spark.sql.legacy.javaCharsets": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("granary")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, JOB_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="granary-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_path(spark: SparkSession) -> str:
    """Return a path for intermediate files in a new temporary directory that is deleted on application exit."""
    return Folder(spark, get_shared_dir(spark)).make_temporary_folder() + "/data"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_table(
    df: DataFrame, file_options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Checkpoint ``df`` as Parquet so that Spark has accurate size statistics and can prune columns.

    Use this in loops: :func:`checkpoint` inherits its plan's size estimate, which compounds with each iteration.
    """
    path = create_scratch_path(df.sparkSession)
    df.write.options(**(file_options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate result like :func:`checkpoint_table`, in a new directory deleted on exit."""
    with Folder(
        df.sparkSession, get_shared_dir(df.sparkSession)
    ).temporary_folder() as temp_dir:
        df.write.parquet(f"{temp_dir}/data")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{temp_dir}/data")


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the result of :func:`checkpoint_table` and one small aggregate metric observed during the write."""
    observation = Observation()
    return (
        checkpoint_table(df.observe(observation, metric.alias("figure"))),
        observation.get["figure"],
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for scans with few splits but expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization, returning their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run an independent Spark action in a background thread and wait for it to finish on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


def small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as log entries, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
