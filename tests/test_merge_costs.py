"""Test that merging a small batch needs little I/O and shuffle, regardless of target table size."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from granary.functions.dates import DayRange
from granary.operators.reduction import KeyedBatch, apply_bloom_filter
from granary.operators.versions import DailyHistory, TimedHistory
from granary.plans.warehouse.bulk_loads import orders_upsert
from granary.plans.warehouse.daily_run import daily_warehouse_run
from granary.plans.warehouse.facts import (
    fact_feedback_load,
    fact_orders_load,
    read_order_facts,
)
from granary.session import small_table
from granary.sinks.merge import (
    MAX_FOLDERS,
    insert_if_absent,
    merge_history,
    upsert,
    read_versions_since,
)
from granary.sinks.output import Output
from granary.sources.batches import DayIndex
from granary.statements import load_statement
from granary.streaming.events import store_new_events
from granary.streaming.order_kpis import stream_daily_kpi_upsert
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    measured_work,
    order,
    write_table,
)

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


def make_order_state(order_id, order_day, extract_day, status="pending"):
    """Build an order state record. `order_day` and `extract_day` are day offsets from NEW_YEAR."""
    order_ts = NEW_YEAR + timedelta(order_day)
    extract_ts = NEW_YEAR + timedelta(extract_day)
    return order(order_id, 1, 1, status) | {
        "order_date": order_ts,
        "created_at": order_ts,
        "extracted_at": extract_ts,
    }


def test_key_ranges_exclude_largest_gaps_despite_outliers(spark):
    ranges = [
        (-(2**63), -(2**63)),
        (7, 7),
        (10**6, 10**6 + 30_000),
        (9 * 10**6, 9 * 10**6 + 5),
        (2**63 - 1,) * 2,
    ]
    df = small_table(
        spark,
        [(key,) for low, high in ranges for key in (None, *range(low, high + 1))],
        "key bigint",
    )
    assert KeyedBatch(df, ["key"]).ranges == ranges
    assert KeyedBatch(df, ["key"], 4).ranges == [
        ranges[0],
        (7, 10**6 + 30_000),
        *ranges[3:],
    ]
    assert KeyedBatch(df.filter("key IS NULL"), ["key"]).ranges == []


@pytest.mark.parametrize(
    "key",
    [
        "xxhash64(id)",
        "int(id % 9)",
        "date_add('2020-01-01', int(id))",
        "date_add('0001-01-01', int(id) * 100)",
        "date_add('9999-01-01', int(id))",
        "repeat('ё', int(id % 300)) || md5(string(id))",
        "string(unhex(md5(string(id))))",
        "id / 7",
    ],
)
def test_batch_key_filters_have_no_false_negatives(spark, key):
    df = spark.range(9000).selectExpr("id", f"{key} AS key")
    filtered_df = KeyedBatch(df.filter("id % 3 = 0"), ["key"]).likely_related(df)
    assert filtered_df.filter("id % 3 = 0").count() == 3000


def test_bloom_filter_has_low_false_positive_rate(spark):
    batch_df = spark.range(0, 100_000, 20).select(col("id").cast("int"))
    assert (
        5000
        <= apply_bloom_filter(
            spark.range(100_000), batch_df, ["id"], blocks=128
        ).count()
        < 5000 + 1000
    )


@pytest.mark.parametrize(
    ("history", "start"),
    [
        (DailyHistory("id", ["city"], "version"), "date"),
        (TimedHistory("id", ["city"], "version"), "timestamp_ntz"),
    ],
    ids=["daily", "timed"],
)
def test_changing_one_key_rewrites_one_bucket(spark, output, history, start):
    def make_states_df(keys_df, city_expr, day):
        return keys_df.selectExpr(
            "id", f"{city_expr} AS city", f"cast('{day}' AS {start}) AS {history.start}"
        )

    table = output.history_table("homes", history)
    merge_history(
        table, history, make_states_df(spark.range(50_000), "'A'", "2025-01-01")
    )
    dirs_before = set(table.folders())
    batch_df = make_states_df(
        spark.range(777, 30_000, 20_000), "if(id = 777, 'B', 'A')", "2025-03-05"
    )
    with measured_work(spark) as metrics:
        merge_history(table, history, batch_df, date(2025, 3, 5))
    assert len(dirs_before) > 90 and len(dirs_before - set(table.folders())) == 1
    assert metrics["read"] < 2000 and metrics["written"] < 600
    versions_df = (
        table.read().filter("id = 777").select("version", "city", "is_current")
    )
    assert_same_rows(versions_df, [(778, "A", False), (50_001, "B", True)])
    assert table.read().count() == table.highest_serial() == 50_001


def test_serial_high_water_mark_persists_after_overwrite(spark, output):
    output.table("t", serial="id").replace(spark.range(10))
    output.table("t", serial="id").replace(spark.range(3))
    output.table("t").replace(spark.range(0))
    assert output.table("t", serial="id").highest_serial() == 9
    with pytest.raises(ValueError, match="serial"):
        output.table("t").highest_serial()


def test_small_upsert_scans_fraction_of_table(spark, tmp_path, output):
    states = [make_order_state(key, key // 200, key // 200) for key in range(60_000)]
    random.Random(0).shuffle(states)
    orders_upsert(
        spark,
        write_table(tmp_path / "all", "shop_orders", states),
        output.path,
        loads=1,
    )
    for file in Path(output.path, "current_orders").rglob("*.parquet"):
        ids = pq.ParquetFile(file).read(["order_id"])["order_id"].to_pylist()
        assert ids == sorted(ids)
    batch = [
        make_order_state(key, key // 200, 400, "shipped")
        for key in range(5, 60_000, 6000)
    ]
    with measured_work(spark) as metrics:
        current_df = orders_upsert(
            spark,
            write_table(tmp_path / "ten", "shop_orders", batch),
            output.path,
            loads=1,
        )
    assert metrics["read"] < 0.1 * len(states)
    assert_same_rows(
        current_df.groupBy("status").count(), [("pending", 59_990), ("shipped", 10)]
    )


def test_feedback_reload_scans_fraction_of_table_and_rewrites_only_changed_partition(
    spark, tmp_path, output
):
    def load_reviews(name, reviews):
        write_table(tmp_path / name, "shop_customers", [])
        return fact_feedback_load(
            spark, write_table(tmp_path / name, "feedback_docs", reviews), output.path
        )

    reviews = [
        {"feedback_id": f"f{n:06}", "feedback_date": NEW_YEAR + timedelta(n // 200)}
        for n in range(40_000)
    ]
    load_reviews("all", reviews)
    dirs_before = set(output.table("fact_feedback").folders())
    with measured_work(spark) as metrics:
        facts_df = load_reviews(
            "ten", [reviews[0] | {"category": "late"}, *reviews[4000::4000]]
        )
    assert (
        metrics["read"] < 0.1 * len(reviews)
        and len(dirs_before - set(output.table("fact_feedback").folders())) == 1
    )
    assert_same_rows(
        facts_df.groupBy("feedback_category").count(), [(None, 39_999), ("late", 1)]
    )


def test_upsert_supports_non_comparable_column_types(spark, output):
    table = output.table("t")
    for start_id in 0, 1:
        upsert(
            table,
            spark.range(start_id, start_id + 2).selectExpr(
                "id", f"map('first', {start_id}) AS notes"
            ),
            ["id"],
        )
    assert_same_rows(table.read().select("id", "notes.first"), [(0, 0), (1, 1), (2, 1)])


def test_insert_shuffle_does_not_scale_with_table_size(spark, tmp_path):
    def insert_customers(output, ids_df):
        insert_if_absent(
            output.table("stored"),
            ids_df.selectExpr("md5(string(id)) AS email"),
            ["email"],
        )
        return output.table("stored")

    def ingest_events(output, ids_df):
        blank_columns = {
            name: lit("") for name in ("user_id", "event_type", "page", "session_id")
        }
        df = ids_df.selectExpr(
            "md5(string(id)) event_id",
            "date '2025-01-01' event_timestamp",
            "struct(1) metadata",
        )
        store_new_events(df.withColumns(blank_columns), output, 0)
        return output.table("site_events")

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for insert in insert_customers, ingest_events:
        shuffle_sizes = []
        for table_size in 2000, 200_000:
            output = Output(session, str(tmp_path / f"{insert.__name__}-{table_size}"))
            insert(output, session.range(table_size))
            with measured_work(session) as metrics:
                table = insert(
                    output, session.range(table_size - 500, table_size + 500)
                )
            assert table.read().count() == table_size + 500
            shuffle_sizes.append(metrics["shuffled"])
        assert 0 < shuffle_sizes[1] < 1.2 * shuffle_sizes[0]


@pytest.mark.parametrize("load", [daily_warehouse_run, fact_orders_load])
def test_daily_load_with_late_order_update_scans_about_two_days_of_items(
    spark, tmp_path, output, load
):
    num_days = 100
    orders_per_day = 4
    items_per_day = 2000
    states = [
        make_order_state(key, key // orders_per_day * 4, 0)
        for key in range(num_days * orders_per_day)
    ]
    write_table(
        tmp_path, "shop_customers", [{"customer_id": 1, "extracted_at": NEW_YEAR}]
    )
    write_table(
        tmp_path,
        "product_feed",
        [{"row_id": 1, "product_id": 1, "file_date": NEW_YEAR.date()}],
    )
    write_table(tmp_path, "feedback_docs", [])
    lines = (state for state in states for _ in range(items_per_day // orders_per_day))
    items = [
        {"item_id": key, "product_id": 1, "total_price": Decimal(1), **state}
        for key, state in enumerate(lines)
    ]
    path = Path(write_table(tmp_path, "order_items", items), "order_items.parquet")
    pq.write_table(pq.read_table(path), path, row_group_size=items_per_day // 4)
    input_dir = write_table(tmp_path, "shop_orders", states, "first")
    load(spark, input_dir, output.path)

    write_table(tmp_path, "shop_orders", [make_order_state(21, 396, 396)], "correction")
    last_day = NEW_YEAR.date() + timedelta(396)
    with measured_work(spark) as metrics:
        load(spark, input_dir, output.path, last_day, last_day)
    assert items_per_day < metrics["order_items"] < 3 * items_per_day
    assert_matches_sql(
        read_order_facts(output), input_dir, load_statement("fact_orders_load")
    )


def test_day_index_prunes_scan_with_string_keys(spark, tmp_path, output):
    def read_feedback_ids_for_day():
        index = DayIndex(
            input_dir, "feedback_docs", "feedback_date", "feedback_id", output
        )
        return (
            index.around(date_range)
            .filter(date_range.holds("feedback_date"))
            .select("feedback_id")
            .toArrow()
        )

    target_ts = NEW_YEAR + timedelta(200)
    date_range = DayRange(target_ts.date(), target_ts.date())
    day_offsets = {f"f{n:06}": n // 200 for n in range(80_000)} | {"f000007": 200}
    reviews = [
        {"feedback_id": key, "feedback_date": NEW_YEAR + timedelta(offset)}
        for key, offset in day_offsets.items()
    ]
    input_dir = write_table(tmp_path, "feedback_docs", reviews, "first")
    path = Path(input_dir, "feedback_docs.parquet", "first.parquet")
    pq.write_table(pq.read_table(path), path, row_group_size=200)
    expected = [(key,) for key, offset in day_offsets.items() if offset == 200]
    assert_same_rows(read_feedback_ids_for_day(), expected)

    late_reviews = [
        {"feedback_id": key, "feedback_date": target_ts} for key in ("", "ё", None)
    ]
    write_table(tmp_path, "feedback_docs", late_reviews, "late")
    with measured_work(spark) as metrics:
        assert_same_rows(
            read_feedback_ids_for_day(), [*expected, ("",), ("ё",), (None,)]
        )
    assert metrics["feedback_docs"] < 3 * 200 and metrics["read"] < 0.3 * len(reviews)


def test_read_versions_since_skips_versions_expired_in_earlier_months(spark, output):
    history = DailyHistory("id", ["city"], "version")
    states = [
        (key, str(month), date(2025, month, 10))
        for key in (1, 999)
        for month in range(1, 13 if key == 1 else 2)
    ]
    table = output.history_table("homes", history)
    merge_history(
        table,
        history,
        small_table(spark, states, f"id bigint, city string, {history.start} date"),
    )
    date_range = DayRange(
        date(2025, 12, 1), date(2025, 12, 31), extra=(date(2025, 11, 9),)
    )
    versions_df = read_versions_since(table, date_range.earliest).select("id", "city")
    assert_same_rows(versions_df, [(1, "10"), (1, "11"), (1, "12"), (999, "1")])
    assert read_versions_since(table, DayRange().earliest).count() == len(states)


def test_order_stream_is_stateless_and_applies_late_correction(spark, tmp_path, output):
    for increment in range(30):
        states = [
            make_order_state(20 * increment + key, increment, increment)
            for key in range(20)
        ]
        input_dir = write_table(tmp_path, "shop_orders", states, str(increment))
    stream_daily_kpi_upsert(spark, input_dir, output.path, increments=30)
    write_table(
        tmp_path,
        "shop_orders",
        [make_order_state(3, 29, 400, "cancelled")],
        "correction",
    )
    kpis_df = stream_daily_kpi_upsert(spark, input_dir, output.path)
    assert_matches_sql(kpis_df, input_dir, load_statement("stream_daily_kpi_upsert"))
    assert output.table("live_daily_kpis").writes() == 31
    assert not list(Path(output.path, "streams").rglob("state"))
    assert len(output.table("order_journal").folders()) <= MAX_FOLDERS
