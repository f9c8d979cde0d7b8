"""Exactly-once ingestion of site events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from granary.jobs import job
from granary.sinks.merge import compact, insert_if_absent
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.streaming.runner import StreamingRun


def _event_table(output: Output) -> StoredTable:
    return output.table("site_events", "event_day", sort_by=["event_id"])


def flatten_events(deliveries: DataFrame) -> DataFrame:
    """Add ``event_day``, flatten the ``metadata`` struct and deduplicate the events."""
    event_day = to_date("event_timestamp").alias("event_day")
    return deliveries.select(
        "event_id",
        "user_id",
        "event_type",
        "event_timestamp",
        event_day,
        "page",
        "session_id",
        "metadata.*",
    ).distinct()


def store_new_events(deliveries: DataFrame, output: Output, number: int) -> None:
    """Append the events that are not already in the table.

    Duplicates of an event share a date, so only the micro-batch's date partitions are scanned, using a Bloom
    filter of its event IDs. Unlike a watermark, this never drops late events, and unlike ``dropDuplicates``, it
    does not accumulate unbounded state.
    """
    table = _event_table(output)
    compact(
        table,
        insert_if_absent(
            table, flatten_events(deliveries), ["event_id"], keys_stay_in_partition=True
        ),
    )


@job
def stream_event_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream site events into ``site_events`` exactly once, flattened and partitioned by day."""
    output = Output(spark, output_dir)
    runner = StreamingRun(output, "site_events")
    stream_df = runner.follow(input_dir, "web_events", increments)
    runner.run(poll_seconds, events=runner.each_increment(stream_df, store_new_events))
    return _event_table(output).read()
