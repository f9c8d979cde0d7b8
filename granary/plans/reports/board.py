"""Consolidated report of daily business KPIs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from granary.jobs import job
from granary.plans.reports.operations import delivery_kpis
from granary.plans.reports.orders import new_vs_returning_customers
from granary.plans.reports.sales import daily_product_kpis
from granary.plans.reports.web import web_conversion_kpis
from granary.plans.warehouse.kpis import KPI_ORDER_COLUMNS, daily_kpis
from granary.plans.warehouse.model import read_orders
from granary.sinks.output import Output
from granary.sources.tables import read_table


@job
def daily_kpi_board(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``daily_kpi_board``: one row per day with order, customer, product, web and delivery KPIs.

    Every date found in any source gets a row. If a source has no data for that date, its numeric metrics are 0
    and its string columns are null.
    """
    orders = read_orders(spark, input_dir, *KPI_ORDER_COLUMNS)
    kpi_dfs = [
        daily_kpis(orders, read_table(spark, input_dir, "feedback_docs")),
        new_vs_returning_customers(spark, input_dir).drop("unique_customers"),
        daily_product_kpis(spark, input_dir),
        web_conversion_kpis(spark, input_dir),
        delivery_kpis(spark, input_dir).withColumnRenamed(
            "pickup_date", "analytics_date"
        ),
    ]
    board = reduce(
        lambda left, right: left.join(right, "analytics_date", "full"), kpi_dfs
    )
    return Output(spark, output_dir).save("daily_kpi_board", board.fillna(0))
