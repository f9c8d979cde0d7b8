"""Tests for streaming jobs with late, duplicate and out-of-order records, and recovery from interrupted runs."""

from datetime import date, datetime

from granary.sinks.output import Output
from granary.streaming.customer_history import stream_customer_history
from granary.streaming.events import stream_event_ingest
from granary.streaming.order_kpis import stream_daily_kpi_upsert
from tests.support import assert_same_rows, order, stopping_before, write_table


def test_events_are_stored_exactly_once_across_restarts(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    timestamps = datetime(2020, 1, 1), None, datetime(2025, 1, 1)
    old_event, undated_event, new_event = (
        {"event_id": str(ts), "event_timestamp": ts} for ts in timestamps
    )
    input_dir = write_table(
        tmp_path, "web_events", [new_event, undated_event, new_event], "first"
    )
    stream_event_ingest(spark, input_dir, output_dir)
    write_table(tmp_path, "web_events", [old_event, undated_event, new_event], "second")
    with stopping_before("site_events"):
        stream_event_ingest(spark, input_dir, output_dir)
    for _ in range(2):
        events_df = stream_event_ingest(spark, input_dir, output_dir)
        assert_same_rows(
            events_df.select("event_day"),
            [(date(2020, 1, 1),), (None,), (date(2025, 1, 1),)],
        )


def test_order_date_change_updates_kpis_for_old_and_new_dates(spark, tmp_path):
    output = Output(spark, str(tmp_path / "out"))
    input_dir = write_table(
        tmp_path,
        "shop_orders",
        [order(1, day=1, seen=5), order(2, day=2, seen=5)],
        "first",
    )
    stream_daily_kpi_upsert(spark, input_dir, output.path)
    updated_order = order(1, day=2, seen=6, status="delivered")
    stale_order = order(2, day=3, seen=4)
    write_table(
        tmp_path,
        "shop_orders",
        [updated_order, stale_order, order(2, day=4, seen=9, status="lost")],
        "second",
    )
    with stopping_before("live_daily_kpis"):
        stream_daily_kpi_upsert(spark, input_dir, output.path, poll_seconds=1)
    assert not spark.streams.active
    kpi_cols = [
        "analytics_date",
        "total_orders",
        "orders_delivered",
        "unique_customers",
    ]
    assert_same_rows(
        stream_daily_kpi_upsert(spark, input_dir, output.path).select(kpi_cols),
        [(date(2025, 1, 2), 2, 1, 1)],
    )
    assert output.table("rejected_order_states").read().count() == 1

    write_table(tmp_path, "shop_orders", [order(1, day=1, seen=7)], "third")
    expected_after_revert = [(date(2025, 1, 1), 1, 0, 1), (date(2025, 1, 2), 1, 0, 1)]
    assert_same_rows(
        stream_daily_kpi_upsert(spark, input_dir, output.path).select(kpi_cols),
        expected_after_revert,
    )


def test_late_arriving_extracts_split_versions_and_backdate_valid_from(spark, tmp_path):
    def make_extracts(**months_by_city):
        return [
            {"customer_id": 1, "city": city, "extracted_at": datetime(2025, month, 1)}
            for city, months in months_by_city.items()
            for month in months
        ]

    output_dir = str(tmp_path / "out")
    input_dir = write_table(
        tmp_path, "shop_customers", make_extracts(A=[1, 3], C=[6]), "first"
    )
    stream_customer_history(spark, input_dir, output_dir)
    write_table(tmp_path, "shop_customers", make_extracts(B=[2], C=[5, 6]), "second")
    with stopping_before("contact_history"):
        stream_customer_history(spark, input_dir, output_dir)
    history_df = stream_customer_history(spark, input_dir, output_dir).selectExpr(
        "city", "month(valid_from)", "month(valid_to)"
    )
    assert_same_rows(
        history_df, [("A", 1, 2), ("B", 2, 3), ("A", 3, 5), ("C", 5, None)]
    )
