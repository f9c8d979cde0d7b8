"""Extraction of five heterogeneous sources into one table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit

from granary.functions.columns import first_matching_label
from granary.jobs import REPORTING_TIME, job
from granary.operators.combine import add_source_metadata, union_by_name
from granary.plans.extraction.api import parse_post_records
from granary.plans.extraction.files import TIME_COLUMNS, USER_AND_SALES_COLUMNS
from granary.plans.warehouse.model import get_latest_states
from granary.session import small_table
from granary.sinks.output import Output
from granary.sources.delimited import read_delimited
from granary.sources.documents import with_document
from granary.sources.fallible import merge_available_sources
from granary.sources.landing import filter_files
from granary.sources.tables import read_payloads, read_table

TOTAL = "total"

# The columns that the merged table has even if every source fails.
BASE_SCHEMA = "source string, extracted_at timestamp_ntz, user_id string, email string"


def _read_csv_records(spark: SparkSession, input_dir: str, folder: str) -> DataFrame:
    """Read a folder's CSV records, collecting undeclared columns in the ``other_fields`` map."""
    files = read_delimited(
        filter_files(read_table(spark, input_dir, "landing_files"), folder)
    )
    return files.records(
        [*USER_AND_SALES_COLUMNS, *TIME_COLUMNS], others="other_fields"
    )


def source_report(merged_df: DataFrame, failed_by_source: dict[str, bool]) -> DataFrame:
    """Return the status and row counts of each source, plus a ``total`` row across all sources."""
    with_total_df = merged_df.withColumn("source", explode(array("source", lit(TOTAL))))
    counts = with_total_df.groupBy("source").agg(
        count("*").alias("records"),
        count("user_id").alias("with_user_id"),
        count("email").alias("with_email"),
    )
    failure_flags = [*failed_by_source.items(), (TOTAL, False)]
    expected_sources = small_table(
        merged_df.sparkSession, failure_flags, "source string, failed boolean"
    )
    status = first_matching_label(
        {"error": col("failed"), "success": col("records") > 0}, "no_data"
    )
    report = expected_sources.join(counts, "source", "left").fillna(0)
    return report.select(
        "source", status.alias("status"), "records", "with_user_id", "with_email"
    )


@job
def multi_source_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime = REPORTING_TIME,
) -> DataFrame:
    """Union customers, web events, posts, sales files and user files into ``merged_sources``, and report on each.

    Every row is tagged with its source and the extraction time, and has the columns of all sources. A failed source
    contributes no rows and gets the status ``error`` in ``source_report``; the other sources are still processed.
    """

    def read_customers() -> DataFrame:
        latest_customers = get_latest_states(
            read_table(spark, input_dir, "shop_customers"), "customer_id"
        )
        return latest_customers.withColumnRenamed("customer_id", "user_id")

    source_readers = {
        "postgres": read_customers,
        "mongodb": lambda: read_table(spark, input_dir, "web_events"),
        "http_api": lambda: parse_post_records(
            with_document(read_payloads(spark, input_dir, "posts"), "body")
        ),
        "ftp": lambda: _read_csv_records(spark, input_dir, "sales"),
        "csv_files": lambda: _read_csv_records(spark, input_dir, "users"),
    }
    output = Output(spark, output_dir)

    def merge_and_report(available_sources: dict[str, DataFrame]) -> DataFrame:
        tagged_dfs = [
            add_source_metadata(df, name, extracted_at)
            for name, df in available_sources.items()
        ]
        merged_df = output.save(
            "merged_sources",
            union_by_name([small_table(spark, [], BASE_SCHEMA), *tagged_dfs]),
        )
        return source_report(
            merged_df, {name: name not in available_sources for name in source_readers}
        )

    report = merge_available_sources(spark, source_readers, merge_and_report)
    return output.save_for_run("source_report", report, extracted_at.date())
