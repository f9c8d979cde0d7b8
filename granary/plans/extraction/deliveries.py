"""Ingestion and auditing of date-stamped courier delivery logs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from granary.functions.dates import DayRange
from granary.jobs import job
from granary.operators.schema import to_struct_type
from granary.session import cached, run_concurrently
from granary.sinks.merge import replace_groups
from granary.sinks.output import Output
from granary.sources.codecs import AUTO_DETECT, CsvLayout
from granary.sources.delimited import DelimitedFiles, read_delimited
from granary.sources.landing import filter_files, file_date, list_files
from granary.sources.tables import read_table

DELIVERY_SCHEMA = """
    delivery_id bigint, order_id bigint, courier_id bigint, pickup_time timestamp_ntz,
    delivery_time timestamp_ntz, status string, delivery_duration_minutes int"""

# The key columns are required to load a log; the audit also requires the status column.
KEY_COLUMNS = ("delivery_id", "order_id")
AUDITED_COLUMNS = (*KEY_COLUMNS, "status")


def read_delivery_logs(files: DataFrame) -> DelimitedFiles:
    """Read CSV, TSV or gzipped delivery logs and split their records into fields."""
    return read_delimited(files, required=KEY_COLUMNS)


def parse_deliveries(logs: DelimitedFiles) -> DataFrame:
    """Return the valid log records as typed rows with their ``source_file`` and ``file_date``."""
    return logs.typed_records(DELIVERY_SCHEMA).select(
        col("file_path").alias("source_file"),
        file_date().alias("file_date"),
        *to_struct_type(DELIVERY_SCHEMA).names
    )


@job
def delivery_files_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    uri: str | None = None,
    pattern: str = "*",
    first_day: date | None = None,
    last_day: date | None = None,
    skip_hidden: bool = False,
) -> DataFrame:
    """Ingest delivery logs from the landing area, or from a directory or ``uri``, into the typed ``deliveries`` table.

    Files are filtered by a ``pattern`` such as ``delivery_logs_{date}.csv`` and by the date in their name.
    Invalid files and records are written to ``delivery_quarantine`` with a reason and do not fail the job.
    Reprocessing a file replaces its rows. See ``ingest_folder`` for ``skip_hidden``.
    """
    date_range = DayRange(first_day, last_day)
    output = Output(spark, output_dir)
    if uri:
        files = list_files(spark, uri, pattern, date_range, skip_hidden)
    else:
        files = filter_files(
            read_table(spark, input_dir, "landing_files"),
            "deliveries",
            pattern=pattern,
            days=date_range,
        )
    deliveries_table = output.monthly_table("deliveries", "file_date")
    quarantine_table = output.table("delivery_quarantine")
    logs = read_delivery_logs(files)
    paths = files.select("file_path")
    with cached(logs.chunks):
        run_concurrently(
            spark,
            partial(
                replace_groups,
                deliveries_table,
                parse_deliveries(logs),
                "source_file",
                paths,
            ),
            partial(
                replace_groups, quarantine_table, logs.quarantine(), "file_path", paths
            ),
        )
    return deliveries_table.read().filter(date_range.holds("file_date"))


@job
def csv_landing_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each uncompressed delivery log's detected delimiter, header errors and malformed records before loading."""
    files = filter_files(read_table(spark, input_dir, "landing_files"), "deliveries")
    is_uncompressed = col("file_path").endswith(".csv") | col("file_path").endswith(
        ".tsv"
    )
    layout = CsvLayout(delimiter=AUTO_DETECT, replace_bad_bytes=True)
    return read_delimited(
        files.filter(is_uncompressed), layout, AUDITED_COLUMNS
    ).audit()
