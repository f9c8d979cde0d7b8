"""Unified user catalog built from the shop database, the users API and user CSV files.

Users are matched on exact email. A failed source is skipped; the job fails only if every source does.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, desc, lit

from granary.functions.columns import as_rows, sum_columns
from granary.functions.numbers import null_to_zero
from granary.functions.rules import all_not_null
from granary.functions.text import email_domain, empty_to_null
from granary.jobs import job
from granary.operators.combine import first_non_null, union_by_name
from granary.operators.dedup import first_per_key
from granary.operators.schema import conform_to_schema
from granary.plans.extraction.files import (
    USER_CSV_SCHEMA,
    USER_JSON_SCHEMA,
    json_user_columns,
)
from granary.plans.warehouse.model import get_latest_states
from granary.session import checkpoint, checkpoint_table, run_concurrently
from granary.sinks.formats import CSV, JSON, FileFormat
from granary.sinks.output import Output
from granary.sinks.reconcile import reconcile
from granary.sources.api import DATA_KEY
from granary.sources.delimited import read_delimited
from granary.sources.documents import explode_records, get_page_records, with_document
from granary.sources.fallible import merge_available_sources
from granary.sources.landing import filter_files
from granary.sources.tables import read_payloads, read_table

DETAIL_COLUMNS = ("full_name", "phone", "city")

# Schema of a user record, including its position in the source, and the sort columns that define precedence.
RECORD_SCHEMA = (
    f"{USER_CSV_SCHEMA}, payload_id bigint, file_path string, record_no bigint"
)
PRECEDENCE = ("source_rank", "payload_id", "file_path", "record_no")


def _read_database_users(spark: SparkSession, input_dir: str) -> DataFrame:
    extracts = read_table(spark, input_dir, "shop_customers")
    customers = get_latest_states(
        extracts, "customer_id", "email", "first_name", "last_name", "phone", "city"
    )
    customer_id = col("customer_id")
    return customers.withColumns(
        {
            "user_id": customer_id,
            "record_no": customer_id,
            "full_name": concat_ws(" ", "first_name", "last_name"),
        }
    )


def _read_api_users(spark: SparkSession, input_dir: str) -> DataFrame:
    pages = with_document(read_payloads(spark, input_dir, "users"), "body")
    users = explode_records(pages, get_page_records(DATA_KEY), USER_JSON_SCHEMA)
    return users.select(
        *json_user_columns(), "payload_id", col("item_no").alias("record_no")
    )


def _read_csv_users(spark: SparkSession, input_dir: str) -> DataFrame:
    files = filter_files(read_table(spark, input_dir, "landing_files"), "users")
    return read_delimited(files).typed_records(USER_CSV_SCHEMA)


# Source readers, highest priority first.
SOURCES = {
    "postgres": _read_database_users,
    "api": _read_api_users,
    "csv": _read_csv_users,
}


def merge_user_records(
    spark: SparkSession, input_dir: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge_fn``, which must materialize its result, to records with an email, tagged by source and precedence."""

    def read_source(source: str) -> DataFrame:
        text_columns = {
            name: empty_to_null(name) for name in ("email", *DETAIL_COLUMNS)
        }
        lineage = {
            "source": lit(source),
            "source_rank": lit(list(SOURCES).index(source)),
        }
        return conform_to_schema(
            SOURCES[source](spark, input_dir), RECORD_SCHEMA
        ).withColumns({**text_columns, **lineage})

    def merge_sources(available_sources: dict[str, DataFrame]) -> DataFrame:
        if not available_sources:
            raise RuntimeError("Every source of users has failed")
        return merge_fn(
            union_by_name(available_sources.values()).filter(all_not_null("email"))
        )

    return merge_available_sources(
        spark,
        {source: partial(read_source, source) for source in SOURCES},
        merge_sources,
    )


def _deduplicate_by_precedence(records: DataFrame) -> DataFrame:
    candidates = records.select("email", "user_id", "full_name", "source", *PRECEDENCE)
    return first_per_key(candidates, ["email"], PRECEDENCE).drop(*PRECEDENCE)


def _coalesce_records(records: DataFrame) -> DataFrame:
    return records.groupBy("email").agg(
        *(first_non_null(name, PRECEDENCE).alias(name) for name in DETAIL_COLUMNS),
        sum_columns(
            bool_or(col("source") == source).cast("int") for source in SOURCES
        ).alias("source_count"),
    )


def _user_counts(records: DataFrame) -> DataFrame:
    users = records.groupBy("email").agg(F.min("source_rank").alias("best"))
    labels = {
        "source": lit(list(SOURCES))[col("best")],
        "domain": email_domain("email"),
    }
    return (
        users.select(
            as_rows(
                {"statistic": name, "label": label} for name, label in labels.items()
            )
        )
        .filter(all_not_null("label"))
        .groupBy("statistic", "label")
        .agg(count("*").alias("users"))
    )


@job
def user_catalog_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the three sources and deduplicate by email, keeping the first record from the highest-priority source.

    Writes ``user_catalog_json`` and ``user_catalog_csv``, then reads each back to reconcile it.
    """
    catalog = merge_user_records(
        spark,
        input_dir,
        lambda records: checkpoint_table(_deduplicate_by_precedence(records)),
    )
    output = Output(spark, output_dir)

    def export_catalog(file_format: FileFormat) -> None:
        table = output.table(
            f"user_catalog_{file_format.name}", file_format=file_format
        )
        load_result = table.replace(catalog)
        reconcile(
            table.read(), load_result.rows, required=catalog.columns, key=["email"]
        )

    run_concurrently(spark, partial(export_catalog, JSON), partial(export_catalog, CSV))
    return catalog


@job
def user_catalog_fill_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the three sources by email into ``merged_users``, filling nulls from lower-priority records."""
    output = Output(spark, output_dir)
    return merge_user_records(
        spark,
        input_dir,
        lambda records: output.save("merged_users", _coalesce_records(records)),
    )


@job
def user_catalog_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, domains: int = 5
) -> DataFrame:
    """Count catalog users in total, by their highest-priority source, and for the top email domains."""
    counts = merge_user_records(
        spark, input_dir, lambda records: checkpoint(_user_counts(records))
    )
    by_source = counts.filter(col("statistic") == "source")
    total = by_source.agg(
        as_rows(
            [
                {
                    "statistic": "total",
                    "label": "all",
                    "users": null_to_zero(F.sum("users")),
                }
            ]
        )
    )
    top_domains = (
        counts.filter(col("statistic") == "domain")
        .orderBy(desc("users"), "label")
        .limit(domains)
    )
    return Output(spark, output_dir).save(
        "user_catalog_statistics", union_by_name([total, by_source, top_domains]), JSON
    )
