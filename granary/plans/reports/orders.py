"""Order and customer reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    row_number,
    unix_date,
)

from granary.functions.numbers import to_money, money_sum, safe_divide, rounded_mean
from granary.jobs import job
from granary.plans.warehouse.model import get_latest_states, read_orders
from granary.sources.tables import read_table


@job
def kpi_trailing_totals(
    spark: SparkSession, input_dir: str, days: int = 30
) -> DataFrame:
    """Compute daily order and revenue KPIs with rolling totals over the ``days`` calendar days ending on each date.

    The rolling average order value is the unweighted mean of the daily averages, to match the dashboard.
    ``is_latest`` flags the most recent ``days`` rows. The unpartitioned windows are safe because their input
    has only one row per day.
    """
    daily_metrics = (
        read_orders(spark, input_dir, "total_amount")
        .groupBy(col("order_day").alias("analytics_date"))
        .agg(
            count("*").alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
            rounded_mean("total_amount").alias("avg_order_value"),
        )
    )
    window = Window.orderBy(unix_date("analytics_date")).rangeBetween(1 - days, 0)
    return daily_metrics.withColumns(
        {
            f"orders_{days}d": F.sum("total_orders").over(window),
            f"revenue_{days}d": to_money(F.sum("total_revenue").over(window)),
            f"avg_order_value_{days}d": safe_divide(
                F.sum("avg_order_value").over(window), count("*").over(window)
            ),
            "is_latest": row_number().over(Window.orderBy(desc("analytics_date")))
            <= days,
        }
    )


@job
def customer_order_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the order count and total amount per customer, including customers with no orders.

    To mirror the source system, the latest state of each order is used without validation.
    """
    extracts = read_table(spark, input_dir, "shop_customers")
    order_states = read_table(spark, input_dir, "shop_orders")
    customers = get_latest_states(
        extracts, "customer_id", "email", "first_name", "last_name"
    ).select(
        "customer_id",
        "email",
        concat_ws(" ", "first_name", "last_name").alias("full_name"),
    )
    totals = (
        get_latest_states(order_states, "order_id", "customer_id", "total_amount")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            money_sum("total_amount").alias("total_amount"),
        )
    )
    return customers.join(totals, "customer_id", "left").fillna(0, ["order_count"])


@job
def new_vs_returning_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the new and returning customers who placed an order on each day.

    Orders are first deduplicated by customer and day, which bounds the window partition size for high-volume customers.
    """
    order_day = col("order_day")
    customer_days = (
        read_orders(spark, input_dir, "customer_id")
        .select("customer_id", order_day)
        .distinct()
    )
    is_new = col("is_new")
    return (
        customer_days.withColumn(
            "is_new",
            order_day == F.min(order_day).over(Window.partitionBy("customer_id")),
        )
        .groupBy(order_day.alias("analytics_date"))
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            count("*").alias("unique_customers"),
        )
    )
