"""Quarantine and reporting for landed payloads that the extraction jobs cannot fully parse.

The extraction jobs skip bad bodies so that other rows are unaffected. The jobs here report which payloads failed,
why they failed, and whether a retry has replaced them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, nullif, to_date

from granary.functions.columns import first_matching_label
from granary.functions.dates import DayRange
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.joins import lookup
from granary.operators.reduction import KeyedBatch
from granary.session import checkpoint_table, repartition_for_parallelism
from granary.sinks.merge import replace_whole_partitions
from granary.sinks.output import Output
from granary.sources.batches import DayIndex
from granary.sources.documents import (
    INVALID,
    MISSING,
    classify_invalid_json,
    is_valid_json_text,
    with_document,
)
from granary.sources.tables import read_table

# The key shared by all attempts to fetch the same page of a request.
PAGE_KEY_COLUMNS = ("request_id", "source_name", "page_no", "page_cursor")


def _validate_payloads(payloads: DataFrame) -> DataFrame:
    parsed_df = with_document(repartition_for_parallelism(payloads), "body", "reason")
    return parsed_df.select(
        "payload_id",
        to_date("extraction_date").alias("landing_date"),
        *PAGE_KEY_COLUMNS,
        "reason",
        "body"
    )


def with_replacements(failed_df: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add ``replaced_by``: the ID of the latest payload with valid JSON for the same page of the same request.

    Only payloads that are likely attempts at a failed page are parsed. A payload without a request ID has no retries.
    """
    batch = KeyedBatch(failed_df, PAGE_KEY_COLUMNS)
    attempts = _validate_payloads(
        batch.likely_related(payloads.filter(all_not_null("request_id")))
    )
    replacements = (
        attempts.filter(is_valid_json_text("reason"))
        .groupBy(*PAGE_KEY_COLUMNS)
        .agg(F.max("payload_id").alias("replaced_by"))
    )
    joined_df = lookup(batch.rows, replacements, PAGE_KEY_COLUMNS, match_nulls=True)
    return joined_df.withColumn("replaced_by", nullif("replaced_by", "payload_id"))


@job
def payload_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Quarantine the payloads that fail validation in a date range (all dates by default).

    Missing, invalid and oversized bodies are written to ``quarantined_payloads`` with that ``reason``. For invalid
    bodies, ``damage`` is blank, markup, cut_off or malformed. ``replaced_by`` identifies a valid response for the same
    page from any day; if there is none, the page must be refetched. Only the processed days' partitions are
    overwritten.
    """
    output = Output(spark, output_dir)
    date_range = DayRange(first_day, last_day)
    payload_index = DayIndex(
        input_dir, "raw_payloads", "extraction_date", "payload_id", output
    )
    payloads = payload_index.around(date_range).filter(
        date_range.holds("extraction_date")
    )
    failed_df = (
        _validate_payloads(payloads)
        .filter(all_not_null("reason"))
        .withColumn("damage", classify_invalid_json("body", "reason"))
    )
    table = output.table("quarantined_payloads", "landing_date")
    landing_dates = payloads.select(to_date("extraction_date").alias("landing_date"))
    replace_whole_partitions(
        table, with_replacements(failed_df, payload_index.rows), landing_dates
    )
    return table.read().filter(date_range.holds("landing_date")).drop("body")


@job
def payload_intake_summary(
    spark: SparkSession, input_dir: str, tolerated_loss: float = 0.05
) -> DataFrame:
    """Count valid, missing, invalid and lost (not recovered by a retry) payloads per source and day.

    ``status`` is complete if none were lost, degraded if the loss rate is at most ``tolerated_loss``, and failed
    otherwise.
    """
    payloads = read_table(spark, input_dir, "raw_payloads")
    group_keys = ["source_name", "landing_date"]
    validated_df = checkpoint_table(_validate_payloads(payloads).drop("body"))
    reason = col("reason")
    lost_df = with_replacements(
        validated_df.filter(~is_valid_json_text(reason)), payloads
    ).filter(isnull("replaced_by"))
    counts = validated_df.groupBy(group_keys).agg(
        count("*").alias("payloads"),
        count_if(is_valid_json_text(reason)).alias("valid_bodies"),
        count_if(reason == MISSING).alias("missing_bodies"),
        count_if(reason == INVALID).alias("invalid_bodies"),
    )
    lost_counts = lost_df.groupBy(group_keys).agg(count("*").alias("lost_bodies"))
    loss_rate = col("lost_bodies") / col("payloads")
    status = first_matching_label(
        {"complete": loss_rate == 0, "degraded": loss_rate <= tolerated_loss}, "failed"
    )
    return (
        lookup(counts, lost_counts, group_keys, match_nulls=True)
        .fillna(0, ["lost_bodies"])
        .withColumn("status", status)
    )
