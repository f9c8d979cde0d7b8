"""Reshaping the raw files: pivots, categorical encoding and custom transformation chains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from granary.functions.columns import as_rows
from granary.functions.numbers import to_money, safe_divide
from granary.functions.parsing import parse_date
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.reshape import one_hot, pivot_table, with_label_codes
from granary.operators.steps import Step, column_step, rule_step, run_steps
from granary.plans.conventions import RAW_ORDER_STATUSES
from granary.sources.tables import read_table

ORDER_MEASURES = ("quantity", "price", "amount")
MILESTONES = {"ordered": "order_date", "delivered": "delivery_date"}


@job
def pivot_product_status(
    spark: SparkSession, input_dir: str, statuses: Sequence[str] = RAW_ORDER_STATUSES
) -> DataFrame:
    """Pivot raw orders to one row per product and one column per status, summing the amounts."""
    pivoted = pivot_table(
        read_table(spark, input_dir, "orders_raw"),
        ["product_id"],
        "status",
        "amount",
        "sum",
        statuses,
    )
    return pivoted.withColumns({status: to_money(status) for status in statuses})


@job
def unpivot_order_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot each raw order to one row per measure (quantity, price and amount), keeping null values."""
    measures = [to_money(name).alias(name) for name in ORDER_MEASURES]
    orders = read_table(spark, input_dir, "orders_raw")
    unpivoted = orders.unpivot(
        ["row_id", "order_id"], measures, "measure", "measure_value"
    )
    return unpivoted.select("row_id", "measure", "order_id", "measure_value")


@job
def encode_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode product names and categories, and one-hot encode the categories."""
    feed = read_table(spark, input_dir, "product_feed")
    category_one_hot = one_hot(
        "category_code", feed.agg(count_distinct("category")).scalar()
    )
    encoded = with_label_codes(
        feed, {"product_name": "name_code", "category": "category_code"}
    )
    return encoded.select(
        "row_id",
        "name_code",
        "category_code",
        category_one_hot.alias("category_onehot"),
    )


def _discount_percent(orders: DataFrame) -> Column:
    list_price = orders["price"] * orders["quantity"]
    # A negative list price can produce -0.0; adding zero normalizes it to 0.0.
    return safe_divide(list_price - orders["amount"], list_price) * 100 + 0.0


def _unpivot_milestones(orders: DataFrame) -> DataFrame:
    milestones = as_rows(
        {"milestone": name, "milestone_date": parse_date(column)}
        for name, column in MILESTONES.items()
    )
    return orders.select(
        "row_id", milestones, "discount_percent", "is_discounted"
    ).filter(all_not_null("milestone_date"))


DISCOUNT_MILESTONE_STEPS = (
    column_step("discount_percent", _discount_percent),
    rule_step("is_discounted", lambda orders: orders["discount_percent"] > 0),
    _unpivot_milestones,
)


@job
def custom_transform_chain(
    spark: SparkSession,
    input_dir: str,
    steps: Sequence[Step] = DISCOUNT_MILESTONE_STEPS,
) -> DataFrame:
    """Apply custom column, rule and table steps to the raw orders.

    The default chain computes discounts, flags discounted orders, and unpivots the order and delivery dates.
    """
    return run_steps(read_table(spark, input_dir, "orders_raw"), steps)
