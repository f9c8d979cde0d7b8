"""Operational reports on deliveries and scheduled task runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date

from granary.functions.numbers import mean, null_to_zero, safe_divide
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.quality import validity
from granary.plans.extraction.deliveries import read_delivery_logs, parse_deliveries
from granary.sources.landing import filter_files
from granary.sources.tables import read_table


@job
def delivery_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute delivery count, average duration in minutes and success rate per pickup date from courier logs."""
    logs = read_delivery_logs(
        filter_files(read_table(spark, input_dir, "landing_files"), "deliveries")
    )
    daily_metrics = (
        parse_deliveries(logs)
        .groupBy(to_date("pickup_time").alias("pickup_date"))
        .agg(
            count("*").alias("total_deliveries"),
            null_to_zero(mean("delivery_duration_minutes")).alias(
                "avg_delivery_time_minutes"
            ),
            validity(col("status") == "delivered").alias("successful_delivery_rate"),
        )
    )
    return daily_metrics.filter(all_not_null("pickup_date"))


@job
def run_log_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise runs by DAG, task and day: counts by status, average duration and records processed."""
    runs = read_table(spark, input_dir, "task_runs")
    return runs.groupBy(
        "dag_id", "task_id", to_date("execution_date").alias("execution_day")
    ).agg(
        count("*").alias("total_runs"),
        count_if(col("status") == "success").alias("successful_runs"),
        count_if(col("status") == "failed").alias("failed_runs"),
        mean("duration_seconds").alias("avg_duration_seconds"),
        null_to_zero(F.sum("records_processed")).alias("total_records_processed"),
    )


@job
def load_performance_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the average, minimum and maximum throughput of successful loads by target table and day."""
    is_successful_load = (col("status") == "success") & all_not_null(
        "target_table", "records_processed"
    )
    loads = read_table(spark, input_dir, "task_runs").filter(
        is_successful_load & (col("duration_seconds") > 0)
    )
    throughput = safe_divide("records_processed", "duration_seconds")
    return loads.groupBy(
        "target_table", to_date("execution_date").alias("load_date")
    ).agg(
        count("*").alias("load_count"),
        avg(throughput).alias("avg_records_per_sec"),
        F.min(throughput).alias("min_records_per_sec"),
        F.max(throughput).alias("max_records_per_sec"),
    )
