"""Maintain an SCD Type 2 history of customer contact details from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from granary.functions.dates import in_window
from granary.jobs import job
from granary.operators.joins import semi_join
from granary.operators.versions import TimedHistory
from granary.sinks.merge import compact, merge_history, get_month_partitions_since
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.streaming.runner import StreamingRun

CONTACT_HISTORY = TimedHistory("customer_id", ("email", "phone", "city", "country"))


def _history_table(output: Output) -> StoredTable:
    return output.history_table("contact_history", CONTACT_HISTORY)


def update_contact_history(extracts: DataFrame, output: Output, number: int) -> None:
    """Merge a micro-batch of customer extracts into the history table.

    A late-arriving snapshot can split an existing version, and finding where that version resumes requires
    snapshots that were previously no-ops. All snapshots are therefore kept in a journal, and those for the
    batch's customers are replayed from the batch's earliest timestamp.
    """
    snapshots_df = extracts.select(
        CONTACT_HISTORY.key,
        col("extracted_at").alias(CONTACT_HISTORY.start),
        *CONTACT_HISTORY.tracked,
    )
    journal = output.monthly_table("contact_journal", CONTACT_HISTORY.start)
    compact(journal, journal.append(snapshots_df), lambda df: df.distinct())
    history_table = _history_table(output)
    if not history_table.exists():
        merge_history(history_table, CONTACT_HISTORY, snapshots_df)
    elif min_timestamp := snapshots_df.agg(F.min(CONTACT_HISTORY.start)).first()[0]:
        replay_df = journal.read(
            get_month_partitions_since(journal, min_timestamp)
        ).filter(in_window(CONTACT_HISTORY.start, min_timestamp, None))
        merge_history(
            history_table,
            CONTACT_HISTORY,
            semi_join(replay_df, snapshots_df, [CONTACT_HISTORY.key]),
            min_timestamp.date(),
        )


@job
def stream_customer_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream customer extracts and record every version of their contact details in ``contact_history``.

    Late-arriving extracts are merged by extraction time, so the history is independent of arrival order.
    """
    output = Output(spark, output_dir)
    runner = StreamingRun(output, "contact_history")
    stream_df = runner.follow(input_dir, "shop_customers", increments)
    runner.run(
        poll_seconds, history=runner.each_increment(stream_df, update_contact_history)
    )
    history_df = _history_table(output).read()
    return history_df.select(
        CONTACT_HISTORY.key,
        CONTACT_HISTORY.start,
        CONTACT_HISTORY.end,
        "is_current",
        *CONTACT_HISTORY.tracked,
    )
