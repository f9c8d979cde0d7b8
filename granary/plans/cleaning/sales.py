"""Cleaning, enrichment and quality scoring for sales files in the landing zone."""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower, month

from granary.functions.columns import sum_columns
from granary.functions.numbers import bin_label
from granary.functions.rules import in_range, not_in_future, valid_email
from granary.functions.text import strip
from granary.jobs import REPORTING_DATE, job
from granary.operators.dedup import first_per_key
from granary.operators.missing import handle_missing
from granary.operators.quality import completeness, uniqueness
from granary.operators.validation import validation_report
from granary.session import checkpoint_table, run_concurrently
from granary.sinks.formats import CSV
from granary.sinks.output import Output
from granary.sources.delimited import read_delimited
from granary.sources.landing import filter_files
from granary.sources.tables import read_table

SALES_SCHEMA = """
    transaction_id string, customer_name string, product_name string, quantity int, price double,
    sale_date date, email string"""

# Minimum valid price, bins for the sale total, and metric weights for the data quality score.
MIN_PRICE = 0.01
TOTAL_BINS = ((0, 100, 500, math.inf), ("small", "medium", "large"))
SCORE_WEIGHTS = {"completeness": 0.4, "uniqueness": 0.6}


def _quality_report(sales: DataFrame) -> DataFrame:
    metrics = sales.agg(
        count("*").alias("total_records"),
        completeness(*sales.columns).alias("completeness"),
        uniqueness("transaction_id").alias("uniqueness"),
    )
    return metrics.withColumn(
        "quality_score",
        sum_columns(col(name) * weight for name, weight in SCORE_WEIGHTS.items()),
    )


@job
def clean_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Clean the landed sales files and write ``processed_sales``, plus validation and quality reports.

    Keeps the first record per transaction, fills missing names with Guest and prices with the median, and drops sales
    with no date or a price below ``MIN_PRICE``. Invalid emails and dates after ``run_date`` are flagged, not dropped.
    """
    files = read_delimited(
        filter_files(read_table(spark, input_dir, "landing_files"), "sales")
    )
    deduplicated = first_per_key(
        files.typed_records(SALES_SCHEMA),
        ["transaction_id"],
        ["file_path", "record_no"],
    )
    null_strategies = {
        "customer_name": "constant:Guest",
        "price": "median",
        "sale_date": "drop",
    }
    valid_sales = handle_missing(
        checkpoint_table(deduplicated), null_strategies
    ).filter(in_range("price", low=MIN_PRICE))
    total = col("price") * col("quantity")
    sales = valid_sales.select(
        "transaction_id",
        strip("customer_name").alias("customer_name"),
        lower("product_name").alias("product_name"),
        "quantity",
        "price",
        "sale_date",
        total.alias("total"),
        month("sale_date").alias("sale_month"),
        bin_label(total, *TOTAL_BINS, right=False).alias("amount_category"),
        valid_email("email").alias("valid_email"),
        not_in_future("sale_date", run_date).alias("valid_date"),
    )
    output = Output(spark, output_dir)
    written = output.save("processed_sales", sales, CSV)
    rules = {
        "price": in_range("price", low=MIN_PRICE),
        "email": col("valid_email"),
        "date": col("valid_date"),
    }
    run_concurrently(
        spark,
        partial(
            output.save_for_run,
            "sales_validation_report",
            validation_report(written, rules),
            run_date,
        ),
        partial(
            output.save_for_run,
            "sales_quality_report",
            _quality_report(written),
            run_date,
        ),
    )
    return written
