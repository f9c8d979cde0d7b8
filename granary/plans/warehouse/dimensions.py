"""Dimension tables: customers and products (SCD2), date and time of day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from granary.functions.dates import date_key, time_key
from granary.functions.numbers import money_sum
from granary.jobs import job
from granary.operators.calendar import build_date_dimension, build_time_dimension
from granary.operators.versions import get_changed_key_versions
from granary.plans.warehouse.model import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    customer_states,
    product_states,
    read_orders,
)
from granary.session import run_concurrently
from granary.sinks.merge import insert_if_absent, merge_daily_states
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.sources.batches import SourceFiles, split_load_periods
from granary.sources.tables import read_table


def customer_dimension(output: Output) -> StoredTable:
    """Return the SCD2 customer dimension table."""
    return output.history_table("dim_customers", CUSTOMERS)


def product_dimension(output: Output) -> StoredTable:
    """Return the SCD2 product dimension table."""
    return output.history_table("dim_products", PRODUCTS)


def merge_customers(output: Output, extracts: DataFrame) -> None:
    """Merge customer extracts into the dimension, handling late, duplicate and out-of-order records."""
    merge_daily_states(
        customer_dimension(output), CUSTOMERS, customer_states(extracts), "extracted_at"
    )


def merge_products(output: Output, feed: DataFrame) -> None:
    """Merge the product feed into the dimension, handling late, duplicate and out-of-order records."""
    merge_daily_states(
        product_dimension(output), PRODUCTS, product_states(feed), "row_id"
    )


def catch_up_customers(input_dir: str, output: Output) -> None:
    """Merge new or changed customer extract files into the dimension."""
    files = SourceFiles(output.spark, input_dir, "shop_customers")
    files.load_changed(
        output.table("merged_customer_files"), partial(merge_customers, output)
    )


def catch_up_products(input_dir: str, output: Output) -> None:
    """Merge new or changed catalogue files into the dimension."""
    files = SourceFiles(output.spark, input_dir, "product_feed")
    files.load_changed(
        output.table("merged_catalogue_files"), partial(merge_products, output)
    )


def load_dimensions(input_dir: str, output: Output) -> None:
    """Update the customer and product dimensions concurrently."""
    run_concurrently(
        output.spark,
        *(
            partial(load, input_dir, output)
            for load in (catch_up_customers, catch_up_products)
        )
    )


def fill_date_dimension(output: Output) -> DataFrame:
    """Insert missing calendar dates into ``dim_date`` and return the dimension."""
    table = output.table("dim_date")
    insert_if_absent(
        table,
        build_date_dimension(output.spark, CALENDAR.first, CALENDAR.last),
        ["date_key"],
    )
    return table.read()


def fill_time_dimension(output: Output) -> DataFrame:
    """Insert missing minutes of the day into ``dim_time`` and return the dimension."""
    table = output.table("dim_time")
    insert_if_absent(table, build_time_dimension(output.spark), ["time_key"])
    return table.read()


@job
def dim_customers_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge the customer extracts into ``dim_customers`` and return the dimension.

    A new version starts when email, phone, city or country changes, ignoring case, surrounding whitespace and
    phone formatting. Existing versions keep their ``customer_key``, so stored facts stay valid. The input is
    merged in ``loads`` consecutive batches, and reprocessing previously merged dates is a no-op.
    """
    output = Output(spark, output_dir)
    extracts = read_table(spark, input_dir, "shop_customers")
    for period in split_load_periods(extracts, "extracted_at", loads):
        merge_customers(output, extracts.filter(period.holds("extracted_at")))
    return customer_dimension(output).read()


@job
def dim_products_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge the catalogue files into ``dim_products`` and return the dimension.

    A new version starts when name, category or price changes. Products missing from a file are left unchanged.
    ``dim_products_changes`` records the number of inserted, updated and unchanged products for each file in
    this run.
    """
    output = Output(spark, output_dir)
    feed = read_table(spark, input_dir, "product_feed")
    dimension = product_dimension(output)
    existing_versions = dimension.read() if dimension.exists() else None
    for period in split_load_periods(feed, "file_date", loads):
        merge_products(output, feed.filter(period.holds("file_date")))
    output.save(
        "dim_products_changes",
        PRODUCTS.change_counts(product_states(feed), existing_versions),
    )
    return dimension.read()


@job
def customer_change_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged customers per extract date."""
    return CUSTOMERS.change_counts(
        customer_states(read_table(spark, input_dir, "shop_customers"))
    )


@job
def customer_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every version of the customers who have changed, marked Current or Historical."""
    versions = CUSTOMERS.versions(
        customer_states(read_table(spark, input_dir, "shop_customers"))
    )
    return get_changed_key_versions(versions, "customer_id").select(
        "customer_id",
        "effective_date",
        "expiration_date",
        "city",
        "version_status",
        "version_count",
    )


@job
def dim_date_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate ``dim_date`` and return it with daily order counts, using 0 for dates without orders."""
    dim_date = fill_date_dimension(Output(spark, output_dir))
    orders = read_orders(spark, input_dir).groupBy(
        date_key("order_day").alias("date_key")
    )
    return dim_date.join(
        orders.agg(count("*").alias("order_count")), "date_key", "left"
    ).fillna(0, ["order_count"])


@job
def dim_time_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate ``dim_time`` and return it with order count and revenue per minute of the day, across all dates."""
    dim_time = fill_time_dimension(Output(spark, output_dir))
    orders = read_orders(spark, input_dir, "total_amount").groupBy(
        time_key("order_date").alias("time_key")
    )
    activity = orders.agg(
        count("*").alias("order_count"), money_sum("total_amount").alias("revenue")
    )
    return dim_time.join(activity, "time_key", "left").fillna(
        0, ["order_count", "revenue"]
    )
