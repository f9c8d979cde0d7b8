"""Type conversion and RFM segmentation for the all-string customer table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, datediff, least, lit, lower, when
from pyspark.sql.types import DateType, DecimalType, IntegerType

from granary.functions.columns import first_matching_label, sum_columns
from granary.functions.numbers import MONEY_TYPE
from granary.functions.parsing import (
    MIXED_DATE_FORMATS,
    parse_date,
    parse_decimal,
    parse_whole,
)
from granary.functions.rules import all_not_null, matches
from granary.functions.text import empty_to_null, strip
from granary.jobs import REPORTING_DATE, job
from granary.operators.dedup import first_per_key
from granary.operators.quantiles import with_quintile_scores
from granary.operators.schema import convert_types
from granary.session import checkpoint_table, repartition_for_parallelism
from granary.sinks.output import Output
from granary.sources.tables import read_table

TARGET_TYPES = {
    "registration_date": DateType(),
    "last_purchase_date": DateType(),
    "total_purchases": IntegerType(),
    "total_amount_spent": DecimalType(10, 2),
    "age": IntegerType(),
}

# Purchase count and amount formats that are valid for scoring.
COUNT_PATTERN = r"[0-9]{1,9}(\.0+)?"
AMOUNT_PATTERN = r"[0-9]{1,8}(\.[0-9]+)?"

CHAMPION_SCORE = 4


def deduplicate_customers(df: DataFrame) -> DataFrame:
    """Keep the first row per non-null customer ID, after trimming strings and converting empty strings to null."""
    trimmed_columns = {
        name: empty_to_null(strip(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    return first_per_key(
        df.withColumns(trimmed_columns).filter(all_not_null("customer_id")),
        ["customer_id"],
        ["row_id"],
    )


@job
def customer_text_typed_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the all-string customer table into ``typed_customers`` with unique IDs and emails.

    Deduplicates by ID and then by email, keeping the first row. Dates and numbers that cannot be converted
    become null instead of failing the load.
    """
    unique_by_id = deduplicate_customers(
        repartition_for_parallelism(
            read_table(spark, input_dir, "customers_text")
        ).drop("created_at")
    )
    # Rows with a null email are not duplicates of each other, so each gets a unique key.
    email_key = ["email", when(col("email").isNull(), col("row_id"))]
    customers = first_per_key(
        unique_by_id.withColumn("email", lower("email")), email_key, ["row_id"]
    )
    return Output(spark, output_dir).save(
        "typed_customers", convert_types(customers, TARGET_TYPES).drop("row_id")
    )


@job
def rfm_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write each customer's recency, frequency and monetary quintile scores (5 is best) to ``customer_rfm``.

    Champions score at least 4 on all three, Lost customers score 1 on recency, and the rest are Regular. Customers
    whose metrics cannot be parsed are excluded.
    """
    metric_columns = ("last_purchase_date", "total_purchases", "total_amount_spent")
    raw_customers = repartition_for_parallelism(
        read_table(spark, input_dir, "customers_text")
    )
    customers = deduplicate_customers(
        raw_customers.select("row_id", "customer_id", *metric_columns)
    )
    valid_customers = customers.filter(
        matches("total_purchases", COUNT_PATTERN)
        & matches("total_amount_spent", AMOUNT_PATTERN)
    )
    metrics = valid_customers.select(
        "customer_id",
        datediff(
            lit(as_of), parse_date("last_purchase_date", MIXED_DATE_FORMATS)
        ).alias("recency"),
        parse_whole("total_purchases", "int").alias("frequency"),
        parse_decimal("total_amount_spent", MONEY_TYPE).alias("monetary"),
    )
    score_inputs = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    segment_rules = {
        "Champions": least(*score_inputs) >= CHAMPION_SCORE,
        "Lost": col("r_score") == 1,
    }
    scored = with_quintile_scores(
        checkpoint_table(metrics).filter(all_not_null("recency")), score_inputs
    ).withColumns(
        {
            "rfm_score": concat_ws("", *score_inputs),
            "rfm_total": sum_columns(map(col, score_inputs)),
            "segment": first_matching_label(segment_rules, "Regular"),
        }
    )
    return Output(spark, output_dir).save("customer_rfm", scored)
