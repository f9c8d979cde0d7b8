"""Maintain daily order KPIs from a stream of order snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, struct, to_date

from granary.functions.dates import month_key_of
from granary.jobs import job
from granary.operators.dedup import last_per_key
from granary.operators.reduction import KeyedBatch
from granary.plans.warehouse.kpis import KPI_ORDER_COLUMNS, daily_order_metrics
from granary.plans.warehouse.model import validate_orders
from granary.session import checkpoint_with_metric
from granary.sinks.merge import compact, get_matching_rows
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.streaming.runner import StreamingRun

KPI_COLUMNS = (
    "analytics_date",
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "orders_delivered",
    "orders_cancelled",
    "unique_customers",
)


def _kpi_table(output: Output) -> StoredTable:
    return output.table("live_daily_kpis")


def store_invalid_states(
    invalid_states: DataFrame, output: Output, number: int
) -> None:
    """Idempotently append a micro-batch's invalid order snapshots."""
    table = output.monthly_table("rejected_order_states", "extracted_at")
    compact(table, table.append(invalid_states, load_id=f"increment {number}"))


def _get_latest_entries(journal: DataFrame) -> DataFrame:
    return last_per_key(journal, ["filed_under", "order_id"], ["extracted_at"])


def _build_journal_entries(journal: StoredTable, valid_states: DataFrame) -> DataFrame:
    """Return the latest snapshot of each order in the micro-batch, once per current or previous order date."""
    snapshot_columns = ("extracted_at", "order_date", *KPI_ORDER_COLUMNS)
    entries_df = valid_states.select(
        "order_id", *snapshot_columns, to_date("order_date").alias("filed_under")
    )
    if journal.exists():
        batch = KeyedBatch(entries_df, ["order_id"])
        entries_df = batch.rows.unionByName(get_matching_rows(journal, batch))
    orders_df = entries_df.groupBy("order_id").agg(
        F.max(struct(*snapshot_columns)).alias("state"),
        collect_set("filed_under").alias("days"),
    )
    return orders_df.select("order_id", "state.*", explode("days").alias("filed_under"))


def update_daily_kpis(valid_states: DataFrame, output: Output, number: int) -> None:
    """Recompute the KPIs for every current or previous order date of the orders in a micro-batch.

    Exact distinct counts are not additive, and a newer snapshot can change an order's date. Snapshots are
    therefore appended to a periodically compacted journal under the order's current date and all its previous
    dates. Each day's KPIs can then be computed from that day's entries alone.

    Order history is looked up in the journal, whose files are sorted by ``order_id``. Nothing is kept in Spark's
    state store between micro-batches, so no watermark is needed and corrections apply however late they arrive.
    """
    journal = output.monthly_table("order_journal", "filed_under", sort_by=["order_id"])
    kpi_table = _kpi_table(output)
    entries_df, affected_dates = checkpoint_with_metric(
        _build_journal_entries(journal, valid_states), collect_set("filed_under")
    )
    compact(journal, journal.append(entries_df), _get_latest_entries)
    affected_df = journal.read(map(month_key_of, affected_dates)).filter(
        col("filed_under").isin(affected_dates)
    )
    latest_df = _get_latest_entries(affected_df)
    kpis_df = daily_order_metrics(
        latest_df.filter(to_date("order_date") == col("filed_under"))
    ).select(*KPI_COLUMNS)
    if kpi_table.exists():
        kpis_df = kpis_df.unionByName(
            kpi_table.read().filter(~col("analytics_date").isin(affected_dates))
        )
    kpi_table.replace(kpis_df.hint("rebalance"))


@job
def stream_daily_kpi_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream order snapshots and upsert daily KPIs into ``live_daily_kpis``.

    Late-arriving snapshots always update their day's KPIs, and a day's row is deleted when it has no orders left.
    Invalid snapshots are written to ``rejected_order_states``.
    """
    output = Output(spark, output_dir)
    runner = StreamingRun(output, "live_daily_kpis")
    valid_df, invalid_df = validate_orders(
        runner.follow(input_dir, "shop_orders", increments)
    )
    runner.run(
        poll_seconds,
        figures=runner.each_increment(valid_df, update_daily_kpis),
        rejects=runner.each_increment(invalid_df, store_invalid_states),
    )
    return _kpi_table(output).read()
