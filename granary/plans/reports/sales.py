"""Sales reports by product, location and customer.

Jobs that accept ``warehouse_dir`` read the stored star schema when it is set, and otherwise derive the same
sales data from the source tables.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    month,
    struct,
    try_divide,
    when,
    year,
)

from granary.functions.columns import as_rows
from granary.functions.dates import date_from_key
from granary.functions.numbers import money_sum, null_to_zero, safe_divide
from granary.functions.parsing import parse_date
from granary.functions.rules import all_not_null
from granary.jobs import REPORTING_DATE, job
from granary.operators.groups import top_per_group, top_rows
from granary.operators.joins import broadcast_if_small, lookup
from granary.plans.warehouse.dimensions import customer_dimension, product_dimension
from granary.plans.warehouse.facts import read_order_facts
from granary.plans.warehouse.model import (
    CALENDAR,
    CUSTOMERS,
    join_customer_versions,
    current_products,
    customer_states,
    read_orders,
)
from granary.session import checkpoint, checkpoint_table, run_concurrently
from granary.sinks.output import Output
from granary.sources.tables import read_table


class Sales(NamedTuple):
    """Sales facts at order and line item grain, including cancelled orders.

    ``orders`` has each order's ``lines``, ``units`` and ``revenue``, plus customer attributes as of the order date.
    Line items are pre-aggregated, so even a very large order shuffles only a few rows.
    ``lines`` has the line item facts with each product's current category.
    """

    orders: DataFrame
    lines: DataFrame


def _order_totals(line_items: DataFrame, *group_cols: str) -> DataFrame:
    return line_items.groupBy("order_id", *group_cols).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        money_sum("total_price").alias("revenue"),
    )


def read_warehouse_sales(warehouse: Output) -> Sales:
    """Read sales from the stored star schema."""
    facts = read_order_facts(warehouse).withColumnRenamed("total_amount", "total_price")
    orders = _order_totals(facts, "customer_key", "date_key").withColumn(
        "order_day", date_from_key("date_key")
    )
    product_versions = product_dimension(warehouse).read()
    categories = product_versions.filter("is_current").select("product_id", "category")
    products = product_versions.select("product_key", "product_id").join(
        categories, "product_id"
    )
    return Sales(
        lookup(orders, customer_dimension(warehouse).read(), ["customer_key"], "inner"),
        lookup(facts, broadcast_if_small(products), ["product_key"], "inner"),
    )


def read_sales(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None, *attributes: str
) -> Sales:
    """Read sales from the warehouse, or derive them from the source tables with the requested dimension attributes."""
    if warehouse_dir:
        return read_warehouse_sales(Output(spark, warehouse_dir))
    customer_versions = CUSTOMERS.versions(
        customer_states(read_table(spark, input_dir, "shop_customers"))
    )
    products = current_products(read_table(spark, input_dir, "product_feed"))

    def select_attributes(dimension: DataFrame, *keys: str) -> DataFrame:
        return dimension.select(
            *keys, *(name for name in attributes if name in dimension.columns)
        )

    orders, product_lookup = run_concurrently(
        spark,
        lambda: checkpoint_table(read_orders(spark, input_dir, "customer_id")),
        lambda: broadcast_if_small(select_attributes(products, "product_id")),
    )
    joined = join_customer_versions(
        orders, select_attributes(customer_versions, "customer_id", "effective_date")
    )
    orders = joined.filter(all_not_null("effective_date") & CALENDAR.holds("order_day"))
    items = lookup(
        read_table(spark, input_dir, "order_items"),
        product_lookup,
        ["product_id"],
        "inner",
    )
    return Sales(
        _order_totals(items).join(orders, "order_id"),
        lookup(items, orders, ["order_id"], "left_semi"),
    )


@job
def revenue_by_city(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report order count, revenue and average line amount by year and the customer's city as of the order date."""
    orders = read_sales(spark, input_dir, warehouse_dir, "city").orders
    return orders.groupBy(year("order_day").alias("order_year"), "city").agg(
        F.count("*").alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        safe_divide(F.sum("revenue"), F.sum("lines")).alias("avg_line_amount"),
    )


@job
def top_cities(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Rank cities by revenue from the customers who currently live there.

    Only sales linked to a customer's current SCD2 version are included; orders before their last change are excluded.
    """
    orders = read_sales(
        spark, input_dir, warehouse_dir, "city", "is_current"
    ).orders.filter("is_current")
    city_totals = orders.groupBy("city").agg(
        F.count("*").alias("order_count"), money_sum("revenue").alias("revenue")
    )
    ranked = top_rows(
        city_totals, [desc("revenue"), asc_nulls_last("city")], count, "city_rank"
    )
    return ranked.select("city_rank", "city", "order_count", "revenue")


@job
def revenue_by_segment(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report distinct customers and revenue by customer segment as of the order date."""
    by_segment = read_sales(
        spark, input_dir, warehouse_dir, "customer_segment"
    ).orders.groupBy("customer_segment")
    return by_segment.agg(
        count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("revenue"),
    )


def _explode_by_panel(
    df: DataFrame, panels: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the panel columns into ``panel`` and ``label``, so a single aggregation covers all panels."""
    labels = as_rows(
        {"panel": panel, "label": col(column).cast("string")}
        for panel, column in panels.items()
    )
    return df.select(labels, *passthrough_cols)


@job
def sales_dashboard_breakdowns(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Compute dashboard order counts, units and revenue by country, category, top customers and top products."""
    sales = read_sales(spark, input_dir, warehouse_dir, "country", "category")
    customer_totals = (
        _explode_by_panel(
            sales.orders,
            {"country": "country", "customer": "customer_id"},
            "units",
            "revenue",
        )
        .groupBy("panel", "label")
        .agg(F.count("*"), F.sum("units"), money_sum("revenue"))
    )
    product_totals = (
        _explode_by_panel(
            sales.lines, {"category": "category", "product": "product_id"}, "*"
        )
        .groupBy("panel", "label")
        .agg(count_distinct("order_id"), F.sum("quantity"), money_sum("total_price"))
    )
    totals = checkpoint(
        customer_totals.union(product_totals).toDF(
            "panel", "label", "order_count", "units", "revenue"
        )
    )
    is_top_n_panel = col("panel").isin("customer", "product")
    sort_order = [desc("revenue"), col("label").cast("bigint")]
    top_n = top_per_group(
        totals.filter(is_top_n_panel), ["panel"], sort_order, top, "rank"
    ).drop("rank")
    return totals.filter(~is_top_n_panel).unionByName(top_n)


@job
def daily_product_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute units sold and the top category and product name by revenue for each day.

    Products missing from the catalogue count toward units sold but are not ranked. Ties are broken by name in
    ascending code-point order.
    """
    order_dates = read_orders(spark, input_dir).select(
        "order_id", col("order_day").alias("analytics_date")
    )
    product_sales = (
        lookup(
            read_table(spark, input_dir, "order_items"),
            order_dates,
            ["order_id"],
            "inner",
        )
        .groupBy("analytics_date", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    )
    enriched = lookup(
        product_sales,
        current_products(read_table(spark, input_dir, "product_feed")),
        ["product_id"],
    )
    panels = {"top_category": "category", "top_product": "product_name"}
    totals = (
        _explode_by_panel(enriched, panels, "analytics_date", "units", "revenue")
        .groupBy("analytics_date", "panel", "label")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    panel = col("panel")
    sort_key = struct(-col("revenue"), "label")
    return totals.groupBy("analytics_date").agg(
        F.sum(when(panel == "top_category", col("units"))).alias("total_products_sold"),
        *(
            F.min(when((panel == name) & all_not_null("label"), sort_key))[
                "label"
            ].alias(name)
            for name in panels
        ),
    )


@job
def revenue_trend_forecast(
    spark: SparkSession, input_dir: str, forecast_month: date = REPORTING_DATE
) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue and extrapolate it to ``forecast_month``.

    Each series runs from the product's first sale to the month before the forecast, with 0 for months without
    sales. Those months contribute nothing to the least-squares sums, so a single aggregation gives the exact
    fit for every product.
    """
    day = col("day")
    sales = read_table(spark, input_dir, "orders_raw").withColumn(
        "day", parse_date("order_date")
    )
    months_ago = (
        (forecast_month.year - year(day)) * 12 + forecast_month.month - month(day)
    )
    revenue = col("quantity") * col("price")
    regression_stats = (
        sales.filter(
            all_not_null("product_id", "quantity", "price")
            & (day < forecast_month.replace(day=1))
        )
        .groupBy("product_id")
        .agg(
            F.max(months_ago).alias("months"),
            F.sum(revenue).cast("decimal(24,2)").alias("total"),
            F.sum(revenue * months_ago).cast("decimal(28,2)").alias("moment"),
        )
    )
    months = col("months").cast("decimal(5,0)")
    total = col("total")
    slope_numerator = (months + 1) * total - 2 * col("moment")
    slope = null_to_zero(
        try_divide(6 * slope_numerator, months * (months * months - 1))
    )
    forecast = coalesce(
        try_divide((months - 1) * total + 3 * slope_numerator, months * (months - 1)),
        total,
    )
    return regression_stats.select(
        "product_id",
        "months",
        F.round(slope, 6).cast("double").alias("monthly_trend"),
        F.round(forecast, 6).cast("double").alias("forecast_revenue"),
    )
