"""Incremental extraction using a stored bookmark (high-water mark)."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from granary.functions.dates import in_window
from granary.functions.json_values import is_object
from granary.functions.numbers import to_money
from granary.jobs import job
from granary.plans.warehouse.model import filter_latest_orders, get_latest_states
from granary.session import checkpoint_table
from granary.sinks.output import Output
from granary.sources.bookmarks import BookmarkedSource
from granary.sources.documents import DOCUMENT, document_fields, with_document
from granary.sources.tables import read_payloads, read_table

# Cutoff timestamps for the backfill runs that precede the final run, which has no cutoff.
BACKFILL_TIMES = (datetime(2025, 1, 1), datetime(2025, 4, 1))

PAYMENT_SCHEMA = """
    _id struct<`$oid`:string>, payment_id string, order_id bigint, amount decimal(18,2),
    payment_date timestamp_ntz, status string, updated_at timestamp_ntz"""


def _get_pending_runs(
    source: BookmarkedSource, earlier_runs: Sequence[datetime]
) -> list[tuple[int | None, datetime | None]]:
    """Return the run number and cutoff of each pending backfill run, or a single run with no cutoff if none remain."""
    backfill_runs = list(enumerate([*earlier_runs, None], 1)) if earlier_runs else []
    return backfill_runs[source.last_success.run_no :] or [(None, None)]


def _move_run_no_first(df: DataFrame) -> DataFrame:
    return df.select("run_no", *df.drop("run_no").columns)


@job
def bookmark_orders_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    earlier_runs: Sequence[datetime] = BACKFILL_TIMES,
) -> DataFrame:
    """Land orders created after the stored bookmark, first backfilling as of each cutoff in ``earlier_runs``.

    Skips cancelled orders and late-arriving orders with a timestamp at or before the bookmark.
    Returns ``landed_orders``; ``bookmarks/orders`` logs each run's row count and old and new bookmarks, or its error.
    """
    source = BookmarkedSource(Output(spark, output_dir), "orders", "created_at")
    for pending_run_no, cutoff in _get_pending_runs(source, earlier_runs):
        with source.attempt(pending_run_no) as run_no:
            order_states = read_table(spark, input_dir, "shop_orders").drop(
                "payment_method", "shipping_address"
            )
            snapshot, is_new = (
                order_states.filter(in_window("extracted_at", None, cutoff)),
                source.is_new(),
            )
            orders = (
                filter_latest_orders(snapshot, is_new)
                if source.bookmark
                else get_latest_states(snapshot, "order_id")
            )
            eligible_orders = orders.filter(col("status") != "cancelled").drop(
                "status", "extracted_at"
            )
            source.extract(
                run_no,
                eligible_orders.withColumn("total_amount", to_money("total_amount")),
            )
    return _move_run_no_first(source.landing.read())


@job
def extract_new_orders(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run one incremental order extraction from the bookmark in ``output_dir``, as in a scheduled run."""
    return bookmark_orders_extract(spark, input_dir, output_dir, earlier_runs=())


def parse_payments(payloads: DataFrame) -> DataFrame:
    """Parse payment payloads that are JSON objects into typed rows. Fields that do not match the schema are null."""
    documents = with_document(payloads, "body").filter(is_object(DOCUMENT))
    payments = documents.select(
        "payload_id", "extraction_date", document_fields(PAYMENT_SCHEMA)
    )
    return payments.withColumn("_id", col("_id")["$oid"]).withColumnRenamed(
        "_id", "doc_id"
    )


@job
def bookmark_payments_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    earlier_runs: Sequence[datetime] = BACKFILL_TIMES,
) -> DataFrame:
    """Land payments updated after the stored bookmark, first backfilling as of each cutoff in ``earlier_runs``.

    A payment is extracted again whenever it changes. Returns ``landed_payments``. If ``earlier_runs`` is empty,
    this performs a single incremental extraction, as in a scheduled run.
    """
    source = BookmarkedSource(Output(spark, output_dir), "payments", "updated_at")

    @cache
    def load_payments() -> DataFrame:
        payments = parse_payments(read_payloads(spark, input_dir, "payments"))
        return checkpoint_table(payments) if earlier_runs else payments

    for pending_run_no, cutoff in _get_pending_runs(source, earlier_runs):
        with source.attempt(pending_run_no) as run_no:
            snapshot = load_payments().filter(
                in_window("extraction_date", None, cutoff)
            )
            source.extract(run_no, snapshot.drop("extraction_date"))
    return _move_run_no_first(source.landing.read())
