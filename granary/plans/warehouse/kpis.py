"""Daily business KPIs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date

from granary.functions.dates import DayRange
from granary.functions.numbers import money_sum, rounded_mean
from granary.functions.rules import all_not_null, null_or
from granary.jobs import job
from granary.plans.warehouse.model import ORDER_STATUSES, read_orders, validate_orders
from granary.session import run_concurrently
from granary.sinks.merge import replace_groups
from granary.sinks.output import Output
from granary.sources.tables import read_table

KPI_ORDER_COLUMNS = ("customer_id", "total_amount", "status")


def daily_order_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate order, revenue, status and customer metrics per ``analytics_date``, including cancelled orders."""
    return orders.groupBy(to_date("order_date").alias("analytics_date")).agg(
        count("*").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        rounded_mean("total_amount").alias("avg_order_value"),
        *(
            count_if(col("status") == status).alias(f"orders_{status}")
            for status in ORDER_STATUSES
        ),
        count_distinct("customer_id").alias("unique_customers"),
    )


def daily_kpis(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return order metrics and average rating for each date with an order or review, filling nulls with 0."""
    ratings = (
        reviews.filter(all_not_null("feedback_date"))
        .groupBy(to_date("feedback_date").alias("analytics_date"))
        .agg(rounded_mean("rating").cast("decimal(3,2)").alias("avg_customer_rating"))
    )
    return daily_order_metrics(orders).join(ratings, "analytics_date", "full").fillna(0)


def store_kpis(
    output: Output, orders: DataFrame, order_states: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Upsert KPIs for the dates in ``order_states`` and ``reviews``, and return the full KPI table.

    A date's row is deleted if all its orders have moved to other dates and it has no reviews.
    """
    table = output.table("daily_business_analytics")
    affected_days = order_states.select(to_date("order_date")).union(
        reviews.select(to_date("feedback_date"))
    )
    replace_groups(table, daily_kpis(orders, reviews), "analytics_date", affected_days)
    return table.read()


def store_invalid_orders(
    output: Output, order_states: DataFrame, days: DayRange
) -> None:
    """Overwrite the loaded dates in ``rejected_orders``. States with a null date are included in every load."""
    table = output.monthly_table("rejected_orders", "order_date")
    order_day = to_date("order_date")
    states = order_states.filter(null_or("order_date", days.holds("order_date")))
    replace_groups(
        table, validate_orders(states).rejected, order_day, states.select(order_day)
    )


@job
def daily_business_analytics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute daily order, revenue, status, customer and rating metrics, and return the KPI table.

    Orders are deduplicated to their latest valid state; invalid states go to ``rejected_orders``. Only the
    loaded dates are overwritten in ``daily_business_analytics``.
    """
    output = Output(spark, output_dir)
    days = DayRange(first_day, last_day)
    orders = read_orders(spark, input_dir, *KPI_ORDER_COLUMNS, days=days)
    order_states = read_table(spark, input_dir, "shop_orders")
    reviews = read_table(spark, input_dir, "feedback_docs").filter(
        days.holds("feedback_date")
    )
    kpis, _ = run_concurrently(
        spark,
        partial(
            store_kpis,
            output,
            orders,
            order_states.filter(days.holds("order_date")),
            reviews,
        ),
        partial(store_invalid_orders, output, order_states, days),
    )
    return kpis
