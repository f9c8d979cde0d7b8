"""Reconciliation of orders against their line items and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from granary.functions.columns import first_matching_label, is_true
from granary.functions.numbers import to_money
from granary.functions.rules import all_not_null, matches
from granary.jobs import job
from granary.operators.combine import union_by_name
from granary.operators.dedup import last_per_key
from granary.plans.warehouse.model import get_latest_states
from granary.sources.documents import document_fields, with_document
from granary.sources.tables import read_payloads, read_table

PAYMENT_FIELDS = """
    _id struct<`$oid`:string>, order_id bigint, amount struct<`$numberDecimal`:string>, status string,
    updated_at timestamp_ntz"""
PLAIN_AMOUNT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"


def get_completed_payments(payloads: DataFrame) -> DataFrame:
    """Return ``order_id`` and ``paid_amount`` for payments whose latest version is completed and well formed."""
    documents = with_document(payloads, "body").select(
        "payload_id", document_fields(PAYMENT_FIELDS)
    )
    flattened = documents.withColumns(
        {"_id": col("_id")["$oid"], "amount": col("amount")["$numberDecimal"]}
    )
    latest = last_per_key(
        flattened.filter(all_not_null("_id")), ["_id"], ["updated_at", "payload_id"]
    )
    is_eligible = (
        (col("status") == "completed")
        & all_not_null("order_id")
        & matches("amount", PLAIN_AMOUNT_PATTERN)
    )
    return latest.filter(is_eligible).select(
        "order_id", to_money("amount").alias("paid_amount")
    )


@job
def order_payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile line item and payment totals against the order amount for every order ID in any source.

    The three sources are unioned and aggregated rather than joined, to avoid skew from orders with many line items.
    """
    orders = get_latest_states(
        read_table(spark, input_dir, "shop_orders"), "order_id", "total_amount"
    )
    sources = [
        orders.select("order_id", col("total_amount").alias("order_amount")),
        read_table(spark, input_dir, "order_items").select(
            "order_id", col("total_price").alias("items_amount")
        ),
        get_completed_payments(read_payloads(spark, input_dir, "payments")),
    ]
    sums = (
        to_money(F.sum(name)).alias(name)
        for name in ("order_amount", "items_amount", "paid_amount")
    )
    totals = (
        union_by_name(sources)
        .groupBy("order_id")
        .agg(*sums, count("paid_amount").alias("payment_count"))
    )
    due = col("order_amount")
    paid = col("paid_amount")
    states = {
        "no_order": due.isNull(),
        "unpaid": paid.isNull(),
        "underpaid": paid < due,
        "paid": paid == due,
    }
    return totals.withColumns(
        {
            "items_match": is_true(due == col("items_amount")),
            "payment_state": first_matching_label(states, "overpaid"),
        }
    )
