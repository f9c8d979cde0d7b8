"""The output directory for a job's tables, exports and reports."""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    to_date,
    when,
    xxhash64,
)

from granary.functions.dates import month_key
from granary.operators.versions import Scd2Spec
from granary.session import get_shared_dir, small_table
from granary.sinks.formats import JSON, PARQUET, FileFormat
from granary.sinks.table import Load, StoredTable

RUN_DATE = "run_date"

LOAD_LOG_SCHEMA = (
    "table_name string, records_loaded bigint, load_duration_seconds double, records_per_second double, "
    "load_timestamp timestamp_ntz"
)

# IDs are bucketed in contiguous ranges of 2**9, so IDs generated around the same time share a bucket.
KEY_BUCKETS = 1024
_BUCKET_RUN_BITS = 9


def key_bucket(key: str) -> Column:
    """Return the zero-based bucket for a key of any type. Non-integer keys are hashed."""
    range_index = shiftright(
        col(key).cast("string").try_cast("bigint"), _BUCKET_RUN_BITS
    )
    return pmod(coalesce(range_index, xxhash64(key)), lit(KEY_BUCKETS))


class Output:
    """A job's output folder. Without a path it is a fresh folder inside ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(
            path or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
        ).rstrip("/")

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        **layout: Any,
    ) -> StoredTable:
        """Return the named table, which need not exist yet. ``layout`` options are passed to :class:`StoredTable`."""
        return StoredTable(
            self.spark, f"{self.path}/{name}", partition_by, partition_value, **layout
        )

    def monthly_table(self, name: str, date_col: str, **layout: Any) -> StoredTable:
        """Return a table partitioned by the month (yyyyMM) of a date or timestamp column."""
        return self.table(name, f"{date_col}_month", month_key(date_col), **layout)

    def daily_table(self, name: str, timestamp_col: str, **layout: Any) -> StoredTable:
        """Return a table partitioned by the date of a timestamp column."""
        return self.table(
            name, f"{timestamp_col}_day", to_date(timestamp_col), **layout
        )

    def history_table(self, name: str, history: Scd2Spec) -> StoredTable:
        """Return an SCD Type 2 table, partitioned as :func:`granary.sinks.merge.merge_history` expects.

        Closed versions are partitioned by end month and current versions by key bucket, numbered -1, -2, ...
        """
        partition_value = when(
            col("is_current"), -1 - key_bucket(history.key)
        ).otherwise(month_key(history.end))
        return self.table(
            name, "month_or_bucket", partition_value, serial=history.surrogate_key
        )

    def save(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and return the data read back from it."""
        table = self.table(name, file_format=file_format)
        table.replace(df)
        return table.read()

    def dated_table(self, name: str, file_format: FileFormat = JSON) -> StoredTable:
        """Return a table partitioned by run date."""
        return self.table(name, RUN_DATE, file_format=file_format)

    def save_for_run(
        self, name: str, df: DataFrame, run_date: date, file_format: FileFormat = JSON
    ) -> DataFrame:
        """Like :meth:`save`, but overwrite only the ``run_date`` partition, so reruns leave other dates unchanged."""
        table = self.dated_table(name, file_format)
        table.write_partition(df, run_date)
        return table.read([run_date]).drop(RUN_DATE)

    def log_loads(self, loads: Sequence[Load], load_id: str | None = None) -> None:
        """Append each load's row count, duration and throughput to ``load_log``, once per ``load_id``."""
        now = datetime.now(UTC).replace(tzinfo=None)
        entries = [
            (load.table_name, load.rows, load.seconds, load.rows_per_second, now)
            for load in loads
        ]
        self.table("load_log").append(
            small_table(self.spark, entries, LOAD_LOG_SCHEMA), load_id
        )
