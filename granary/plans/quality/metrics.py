"""Data quality metrics for the customer and order tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, to_date

from granary.functions.dates import DayRange
from granary.functions.numbers import share
from granary.functions.rules import EMAIL_PATTERN, PHONE_PATTERN, in_range, valid_email
from granary.jobs import REPORTING_DATE, job
from granary.operators import quality
from granary.operators.validation import Rules
from granary.plans.conventions import VALID_AGE_RANGE
from granary.plans.raw_input import read_raw
from granary.sinks.merge import upsert
from granary.sinks.output import Output
from granary.sources.tables import read_table

SCORED_FIELDS = ("email", "age", "city")

# The expected prefix pattern for each column of the all-string customer table.
TEXT_FORMATS = {
    "email": EMAIL_PATTERN,
    "phone": PHONE_PATTERN,
    **dict.fromkeys(
        ("registration_date", "last_purchase_date"), "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    ),
    **dict.fromkeys(("total_purchases", "total_amount_spent", "age"), "[0-9]+"),
}


def _customer_rules() -> Rules:
    return {"email": valid_email("email"), "age": in_range("age", *VALID_AGE_RANGE)}


@job
def customer_quality_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    csv_path: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Measure and grade the completeness, uniqueness and validity of raw customer data, and compute an overall score.

    The report is saved to ``customer_quality_report`` by run date, so quality can be tracked over time.
    If ``csv_path`` is given, CSV files are read instead of the table.
    """
    output = Output(spark, output_dir)
    customers = read_raw(
        output, input_dir, "customers_raw", csv_path, delimiter, encoding, multi_line
    ).drop("row_id")
    report = quality.quality_metrics(
        customers, ["customer_id", "email"], _customer_rules()
    )
    return output.save_for_run("customer_quality_report", report, run_date)


@job
def row_quality_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Score every raw customer row from 0 to 100 based on its populated fields and the validation rules it passes.

    The mean, minimum and maximum scores are written to ``row_score_summary``.
    """
    customers = read_table(spark, input_dir, "customers_raw")
    scored_df = quality.with_row_quality_score(
        customers, SCORED_FIELDS, list(_customer_rules().values())
    )
    score = col("quality_score")
    summary = scored_df.agg(
        avg(score).alias("mean_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
    Output(spark, output_dir).save_for_run("row_score_summary", summary, run_date)
    return scored_df.select(
        "row_id", "customer_id", "filled_fields", "passed_rules", score
    )


@job
def daily_order_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Measure duplicates, missing values and invalid amounts in each day's order extract.

    The metrics are upserted into ``order_quality_history``, so rerunning a day replaces its row.
    """
    date_range = DayRange(first_day, last_day)
    extracts = read_table(spark, input_dir, "shop_orders").filter(
        date_range.holds("extracted_at")
    )
    row_count = count("*")
    order_count = count_distinct("order_id")
    customer_count = count_distinct("customer_id")
    daily_metrics = extracts.groupBy(to_date("extracted_at").alias("run_date")).agg(
        row_count.alias("total_records"),
        (row_count - order_count).alias("duplicate_records"),
        quality.missing_cells(*extracts.columns).alias("null_values"),
        (100 * quality.completeness(*extracts.columns)).alias("completeness_pct"),
        (100 * share(order_count, row_count)).alias("order_uniqueness_pct"),
        (100 * share(customer_count, row_count)).alias("customer_uniqueness_pct"),
        (100 * quality.validity(col("total_amount") > 0)).alias("valid_amount_pct"),
    )
    history_table = Output(spark, output_dir).table("order_quality_history")
    upsert(history_table, daily_metrics, ["run_date"])
    return history_table.read().filter(date_range.holds("run_date"))


@job
def format_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how often each column of the all-string customer table matches its expected prefix pattern."""
    return quality.format_consistency_report(
        read_table(spark, input_dir, "customers_text"), TEXT_FORMATS
    )
