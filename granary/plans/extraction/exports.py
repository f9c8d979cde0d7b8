"""Export jobs for downstream systems, each validated by reading the output back."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from granary.functions.text import empty_to_null
from granary.jobs import REPORTING_DATE, job
from granary.operators.combine import union_by_name
from granary.session import run_concurrently
from granary.sinks.formats import CSV, JSON, FileFormat
from granary.sinks.output import RUN_DATE, Output
from granary.sinks.reconcile import reconcile
from granary.sources.database import Database, as_database, extract
from granary.sources.tables import read_table

CHECKED_REVIEW_COLUMNS = (
    "feedback_id",
    "customer_id",
    "rating",
    "comment_text",
    "feedback_date",
    "verified_purchase",
)


def to_csv_compatible(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON and convert empty strings to null, for compatibility with any CSV reader."""
    json_cols = {
        name: to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "struct", "map"))
    }
    string_cols = {
        name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns({**json_cols, **string_cols})


@job
def database_customers_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    columns: Sequence[str] = (
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "extracted_at",
    ),
    condition: str = "customer_segment IN ('Regular', 'VIP')",
    database: Database | str | None = None,
    table: str = "shop_customers",
    split_by: str | None = "customer_id",
) -> DataFrame:
    """Export selected columns and rows of a table to the run date's CSV partition, and return the written data.

    The table is read from the input directory or, if given, from ``database`` (which may be a JDBC URL) over
    parallel connections partitioned by ``split_by``. The job fails if the export is empty or is missing rows.
    """
    source = (
        as_database(database).table(spark, table, split_by)
        if database
        else read_table(spark, input_dir, table)
    )
    export_table = Output(spark, output_dir).dated_table("customers_export", CSV)
    write_result = export_table.write_partition(
        to_csv_compatible(extract(source, columns, condition)), run_date
    )
    written_df = export_table.read([run_date]).drop(RUN_DATE)
    reconcile(written_df, write_result.rows, required=columns)
    return written_df


@job
def feedback_export_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all reviews to ``reviews_csv`` and ``reviews_json``, reconcile both, and return the written data.

    Comments are preserved exactly, including quotes, line breaks and surrounding whitespace. Only JSON
    distinguishes an empty comment from a null one.
    """
    output = Output(spark, output_dir)
    reviews = read_table(spark, input_dir, "feedback_docs")

    def export_and_reconcile(df: DataFrame, file_format: FileFormat) -> DataFrame:
        table = output.table(f"reviews_{file_format.name}", file_format=file_format)
        write_result = table.replace(df)
        written_df = table.read()
        reconcile(
            written_df, write_result.rows, CHECKED_REVIEW_COLUMNS, key=["feedback_id"]
        )
        return written_df.select(
            lit(file_format.name).alias("export_format"), *CHECKED_REVIEW_COLUMNS
        )

    return union_by_name(
        run_concurrently(
            spark,
            partial(export_and_reconcile, to_csv_compatible(reviews), CSV),
            partial(export_and_reconcile, reviews, JSON),
        )
    )
