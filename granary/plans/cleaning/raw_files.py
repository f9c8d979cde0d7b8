"""Cleaning and enriching the customer, order and catalog files. Each job writes its result as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, month, when, year

from granary.functions.columns import is_true
from granary.functions.numbers import bin_label, clamp, to_money, rounded_mean
from granary.functions.parsing import parse_date
from granary.functions.rules import in_range, is_after, null_or
from granary.functions.text import (
    clean_phone,
    normalize_text,
    replace_values,
    strip,
    title_case,
)
from granary.jobs import job
from granary.operators.dedup import first_per_key
from granary.operators.joins import distinct_lookup_keys, lookup
from granary.operators.missing import fill_with_group_median, handle_missing
from granary.operators.quality import cleaning_summary
from granary.operators.reshape import aggregate
from granary.operators.scaling import scale_min_max
from granary.plans.conventions import COUNTRY_CODE, VALID_AGE_RANGE
from granary.plans.raw_input import read_raw
from granary.session import checkpoint_table
from granary.sinks.formats import CSV, JSON
from granary.sinks.output import Output
from granary.sources.tables import read_table

# Map Latin and Cyrillic variants of genders and product categories to their canonical values.
GENDERS = {
    **dict.fromkeys(("M", "Male", "М", "м"), "male"),
    **dict.fromkeys(("F", "Female", "Ж", "ж"), "female"),
}
CATEGORIES = {
    **dict.fromkeys(("electronics", "ELECTRONICS", "электроника"), "Electronics"),
    **dict.fromkeys(("home", "HOME"), "Home"),
    "office": "Office",
    "sports": "Sports",
}

# Order size bins, as (edges, labels).
AMOUNT_BINS = ((0, 100, 500, 1000, 10000), ("small", "medium", "large", "xlarge"))
QUANTITY_BINS = ((0, 1, 3, 10, 100), ("single", "few", "many", "bulk"))
LARGE_ORDER_AMOUNT = 1000


@job
def clean_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Clean the raw customer file, or the CSV files at ``csv_path``, and write ``clean_customers``.

    Keeps the first row per ID, fills missing ages with the median and cities with Unknown, drops out-of-range ages,
    and normalizes email, gender and phone. Cleaning statistics are written to ``clean_customers_summary``.
    """
    output = Output(spark, output_dir)
    raw = read_raw(
        output, input_dir, "customers_raw", csv_path, delimiter, encoding, multi_line
    )
    normalized_columns = {
        "email": normalize_text("email"),
        "gender": replace_values("gender", GENDERS),
        "phone": clean_phone("phone", COUNTRY_CODE),
    }
    customers = (
        checkpoint_table(first_per_key(raw, ["customer_id"], ["row_id"]))
        .transform(handle_missing, {"age": "median", "city": "constant:Unknown"})
        .filter(in_range("age", *VALID_AGE_RANGE))
        .withColumns(normalized_columns)
    )
    written = output.save("clean_customers", customers, CSV)
    output.save(
        "clean_customers_summary", cleaning_summary(raw, written, ["customer_id"]), JSON
    )
    return written


@job
def clean_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw order file and write ``clean_orders``.

    Fills missing amounts with the mean and statuses with unknown, and drops orders with a negative amount or an
    unknown customer. Unparseable dates and delivery dates before the order date are set to null.
    """
    raw = read_table(spark, input_dir, "orders_raw")
    customer_keys = distinct_lookup_keys(
        read_table(spark, input_dir, "customers_raw"), "customer_id"
    )
    cleaned_columns = {
        "amount": coalesce(
            to_money("amount"), raw.agg(rounded_mean("amount")).scalar()
        ),
        "status": coalesce(normalize_text("status"), lit("unknown")),
        "order_date": parse_date("order_date"),
        "delivery_date": parse_date("delivery_date"),
    }
    orders = (
        raw.withColumns(cleaned_columns)
        .filter(null_or("amount", col("amount") >= 0))
        .transform(lookup, customer_keys, ["customer_id"], "left_semi")
        .withColumn(
            "delivery_date",
            when(~is_after("order_date", "delivery_date"), col("delivery_date")),
        )
        .select("row_id", "order_id", "customer_id", *cleaned_columns)
    )
    return Output(spark, output_dir).save("clean_orders", orders, CSV)


@job
def clean_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the catalog files and write ``clean_products``.

    Keeps the first row per file and product and drops non-positive prices. Categories are normalized before
    missing prices are imputed with the category median. Negative stock is clamped to 0 and names are title-cased.
    """
    feed = read_table(spark, input_dir, "product_feed").drop(
        "brand", "available", "supplier_id"
    )
    valid_products = (
        first_per_key(feed, ["file_date", "product_id"], ["row_id"])
        .filter(null_or("price", col("price") > 0))
        .withColumn("category", replace_values("category", CATEGORIES))
    )
    cleaned_columns = {
        "product_name": title_case(strip("product_name")),
        "category": coalesce("category", lit("Uncategorized")),
        "stock_quantity": clamp("stock_quantity", low=0),
    }
    products = fill_with_group_median(
        checkpoint_table(valid_products), "price", ["category"]
    ).withColumns(cleaned_columns)
    return Output(spark, output_dir).save("clean_products", products, CSV)


def parse_raw_orders(raw: DataFrame) -> DataFrame:
    """Parse raw order dates and add ``order_year``, ``order_month`` and ``total_check`` (quantity times price)."""
    parsed_dates = {name: parse_date(name) for name in ("order_date", "delivery_date")}
    return raw.withColumns(parsed_dates).withColumns(
        {
            "total_check": col("quantity") * col("price"),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
        }
    )


@job
def order_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Parse the raw order file, or the CSV files at ``csv_path``, and write derived features.

    ``order_features`` includes the list price, date parts, size bins and the amount min-max scaled to [0, 1].
    """
    output = Output(spark, output_dir)
    orders = parse_raw_orders(
        read_raw(
            output, input_dir, "orders_raw", csv_path, delimiter, encoding, multi_line
        )
    )
    features = scale_min_max(orders, "amount", "amount_scaled").select(
        "row_id",
        "order_id",
        "order_date",
        "delivery_date",
        "total_check",
        "order_year",
        "order_month",
        is_true(col("amount") > LARGE_ORDER_AMOUNT).alias("is_large_order"),
        bin_label("amount", *AMOUNT_BINS).alias("amount_category"),
        bin_label("quantity", *QUANTITY_BINS).alias("quantity_category"),
        "amount_scaled",
    )
    return output.save("order_features", features, CSV)


@job
def orders_monthly_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate raw orders by year and month and write ``orders_monthly_summary``."""
    orders = parse_raw_orders(read_table(spark, input_dir, "orders_raw"))
    aggregations = {
        "order_id": "count",
        "quantity": "sum",
        "price": "mean",
        "total_check": "sum",
    }
    summary = aggregate(orders, ["order_year", "order_month"], aggregations)
    return Output(spark, output_dir).save("orders_monthly_summary", summary, CSV)
