"""Web analytics reports. Events may be delivered more than once, producing exact duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    when,
)

from granary.functions.columns import as_rows
from granary.functions.dates import month_label
from granary.functions.numbers import share
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.profiling import hll_sketch
from granary.sources.tables import read_table


@job
def web_conversion_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily page views, signed-in visitors, buyers and visitor-to-buyer conversion rate."""
    event_type = col("event_type")
    events = (
        read_table(spark, input_dir, "web_events")
        .filter(all_not_null("event_timestamp"))
        .select(
            to_date("event_timestamp").alias("analytics_date"),
            "user_id",
            # Only page views are counted individually, so only they need an event ID for deduplication.
            when(event_type == "page_view", col("event_id")).alias("view_id"),
            (event_type == "purchase").alias("is_purchase"),
        )
    )
    visitors = (
        events.distinct()
        .groupBy("analytics_date", "user_id")
        .agg(
            count("view_id").alias("views"), bool_or("is_purchase").alias("has_bought")
        )
    )
    daily_metrics = visitors.groupBy("analytics_date").agg(
        F.sum("views").alias("total_page_views"),
        count("user_id").alias("unique_visitors"),
        count_if(all_not_null("user_id") & col("has_bought")).alias("buyers"),
    )
    return daily_metrics.withColumn(
        "conversion_rate", share("buyers", "unique_visitors")
    )


@job
def web_event_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events and exact distinct users by event type, by day and by device in a single scan."""
    groupings = {
        "event_type": col("event_type"),
        "day": to_date("event_timestamp"),
        "device": col("metadata.device"),
    }
    events = read_table(spark, input_dir, "web_events").withColumns(groupings)
    groups = as_rows(
        {"grouped_by": name, "group_value": col(name).cast("string")}
        for name in groupings
    )
    return (
        events.select("event_id", "user_id", *groupings)
        .distinct()
        .select(groups, "user_id")
        .groupBy("grouped_by", "group_value")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("unique_users"),
        )
    )


@job
def unique_visitors_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct visitors and sessions per day, per month and overall.

    A single scan builds daily HyperLogLog sketches, which are merged for the monthly and overall estimates.
    """
    metric_cols = {"approx_visitors": "user_id", "approx_sessions": "session_id"}
    sketch_exprs = [
        hll_sketch(column).alias(name) for name, column in metric_cols.items()
    ]
    daily_sketches = (
        read_table(spark, input_dir, "web_events")
        .filter(all_not_null("event_timestamp"))
        .groupBy(to_date("event_timestamp").alias("day"))
        .agg(count("*").alias("rows_read"), *sketch_exprs)
    )
    periods = {
        "day": col("day").cast("string"),
        "month": month_label("day"),
        "total": "all",
    }
    return (
        daily_sketches.select(
            as_rows(
                {"grain": grain, "period": period} for grain, period in periods.items()
            ),
            "*",
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_cols
            ),
        )
    )
