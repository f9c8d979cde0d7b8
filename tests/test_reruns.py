"""Test persisted job outputs across reruns, restarts and date-range loads."""

import inspect
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from granary.jobs import get_all_jobs
from granary.plans.cleaning.repair import customer_error_handling
from granary.plans.customers.catalog import user_catalog_merge
from granary.plans.extraction.api import api_payload_landing
from granary.plans.extraction.bookmarked import extract_new_orders
from granary.plans.extraction.files import json_files_scan, zip_member_scan
from granary.plans.extraction.incremental import (
    daily_incremental_extract,
    order_window_extract,
)
from granary.plans.extraction.multi_source import multi_source_extract
from granary.plans.quality.validation import customer_validation_gate
from granary.plans.reports.sales import sales_dashboard_breakdowns, top_cities
from granary.plans.warehouse.audit import warehouse_integrity_report
from granary.plans.warehouse.bulk_loads import monthly_orders_bulk_load, orders_upsert
from granary.plans.warehouse.daily_run import daily_warehouse_run
from granary.plans.warehouse.dimensions import customer_dimension, product_dimension
from granary.plans.warehouse.facts import fact_orders_load, read_order_facts
from granary.plans.warehouse.kpis import daily_business_analytics
from granary.sinks.output import Output
from granary.sources.bookmarks import BookmarkedSource
from granary.statements import load_statement, statement_files
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    order,
    run_sql,
    stopping_before,
    table_rows,
    write_table,
)

WRITING_JOBS = [
    name
    for name, job in get_all_jobs().items()
    if "output_dir" in inspect.signature(job).parameters
    and (name in statement_files() or hasattr(brute_force, name))
]


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


@pytest.mark.parametrize(("data_set", "runs"), [("sf0.001", 2)])
@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_rerun_is_idempotent(job_result, data_sets, name, data_set, runs):
    folder = data_sets[data_set]
    expected = (
        run_sql(folder, load_statement(name))
        if name in statement_files()
        else getattr(brute_force, name)(folder)
    )
    assert_same_rows(job_result(name, data_set, runs), expected)


def test_date_range_warehouse_loads_with_restart_match_full_load(
    spark, data_sets, output
):
    folder = data_sets["awkward"]
    daily_warehouse_run(spark, folder, output.path, last_day=date(2025, 2, 28))
    with stopping_before("fact_orders"):
        daily_warehouse_run(spark, folder, output.path, first_day=date(2025, 3, 1))
    daily_warehouse_run(spark, folder, output.path, first_day=date(2025, 2, 28))
    results = {
        "daily_warehouse_run": output.table("load_report").read(),
        "daily_business_analytics": output.table("daily_business_analytics").read(),
        "dim_customers_load": customer_dimension(output).read(),
        "dim_products_load": product_dimension(output).read(),
        "fact_orders_load": read_order_facts(output),
        "fact_orders_rejects": output.table("rejected_items").read().drop("order_day"),
        "top_cities": top_cities(spark, "", output.path),
        "sales_dashboard_breakdowns": sales_dashboard_breakdowns(
            spark, "", output.path
        ),
    }
    for name, df in results.items():
        assert_matches_sql(df, folder, load_statement(name))
    assert (
        output.table("dim_date").read().count(),
        output.table("dim_time").read().count(),
    ) == (4018, 1440)


def test_order_moved_into_load_range_is_removed_from_old_partition(
    spark, tmp_path, output
):
    write_table(
        tmp_path,
        "shop_customers",
        [{"customer_id": 1, "extracted_at": datetime(2025, 1, 1)}],
    )
    write_table(
        tmp_path,
        "product_feed",
        [{"row_id": 1, "product_id": 1, "file_date": date(2025, 1, 1)}],
    )
    write_table(
        tmp_path,
        "order_items",
        [{"item_id": key, "order_id": key, "product_id": 1} for key in (1, 2)],
    )
    folder = write_table(
        tmp_path,
        "shop_orders",
        [order(1, day=1, seen=1), order(2, day=1, seen=1)],
        "first",
    )
    fact_orders_load(spark, folder, output.path)
    write_table(tmp_path, "shop_orders", [order(1, day=2, seen=2)], "second")
    fact_orders_load(spark, folder, output.path, date(2025, 1, 2), date(2025, 1, 2))
    assert_same_rows(
        read_order_facts(output).select("item_id", "date_key"),
        [(1, 20250102), (2, 20250101)],
    )
    assert (
        not warehouse_integrity_report(spark, folder, output.path)
        .filter("invalid_records > 0")
        .collect()
    )


def test_fact_load_includes_late_arriving_products(spark, tmp_path, output):
    def make_feed_rows(product_id):
        return [
            {
                "row_id": product_id,
                "product_id": product_id,
                "file_date": date(2025, 1, product_id),
            }
        ]

    write_table(
        tmp_path,
        "shop_customers",
        [{"customer_id": 1, "extracted_at": datetime(2025, 1, 1)}],
    )
    write_table(tmp_path, "product_feed", make_feed_rows(5), "on time")
    write_table(
        tmp_path,
        "order_items",
        [{"item_id": key, "order_id": 1, "product_id": key} for key in (2, 5)],
    )
    folder = write_table(tmp_path, "shop_orders", [order(1, day=9, seen=9)])
    fact_orders_load(spark, folder, output.path)
    customer_folders = customer_dimension(output).folders()
    write_table(tmp_path, "product_feed", make_feed_rows(2), "late")
    facts = fact_orders_load(spark, folder, output.path, first_day=date(2025, 1, 9))
    assert_same_rows(facts.select("item_id", "product_key"), [(5, 1), (2, 2)])
    assert customer_dimension(output).folders() == customer_folders


def test_facts_can_be_reloaded_with_products_as_of_order_date(spark, tmp_path, output):
    feed = [
        {
            "row_id": day,
            "product_id": 1,
            "file_date": date(2025, 1, day),
            "price": Decimal(day),
        }
        for day in (2, 4)
    ]
    write_table(
        tmp_path,
        "shop_customers",
        [{"customer_id": 1, "extracted_at": datetime(2025, 1, 1)}],
    )
    write_table(tmp_path, "product_feed", feed)
    write_table(
        tmp_path,
        "order_items",
        [{"item_id": day, "order_id": day, "product_id": 1} for day in (1, 3)],
    )
    folder = write_table(
        tmp_path, "shop_orders", [order(day, day=day, seen=9) for day in (1, 3)]
    )
    for as_of_order, expected_prices in [(False, [(1, 4), (3, 4)]), (True, [(3, 2)])]:
        facts = fact_orders_load(
            spark, folder, output.path, products_as_of_order=as_of_order
        )
        assert_same_rows(facts.select("item_id", "catalog_price"), expected_prices)


def test_kpi_load_preserves_unaffected_dates_and_removes_empty_dates(
    spark, tmp_path, output
):
    extracts = {
        "first": [
            order(1, day=1, seen=1),
            order(2, day=2, seen=2),
            order(3, day=1, seen=1, status="lost"),
        ],
        "second": [order(2, day=2, seen=2), order(2, day=3, seen=3)],
    }
    for name, orders in extracts.items():
        write_table(tmp_path / name, "feedback_docs", [])
        kpis = daily_business_analytics(
            spark, write_table(tmp_path / name, "shop_orders", orders), output.path
        )
    assert_same_rows(
        kpis.select("analytics_date", "total_orders"),
        [(date(2025, 1, 1), 1), (date(2025, 1, 3), 1)],
    )
    assert_same_rows(
        output.table("rejected_orders").read().select("order_id", "failed_rules"),
        [(3, "status")],
    )


def test_upserting_stale_batch_does_not_overwrite_newer_data(spark, tmp_path, output):
    for extract_day, status in [(5, "shipped"), (2, "pending"), (5, "shipped")]:
        folder = write_table(
            tmp_path / status,
            "shop_orders",
            [order(1, day=1, seen=extract_day, status=status)],
        )
        result = orders_upsert(spark, folder, output.path)
    expected = [("shipped", datetime(2025, 1, 2), datetime(2025, 1, 5))]
    assert_same_rows(result.select("status", "first_loaded_at", "updated_at"), expected)


def test_bulk_load_retry_is_idempotent_and_new_file_gets_new_ids(
    spark, tmp_path, output
):
    row = {
        "customer_id": 1,
        "product_id": 1,
        "quantity": 1,
        "amount": Decimal(1),
        "status": "x",
    }
    rows = [
        {**row, "row_id": 4, "order_date": "2025-01-31"},
        {**row, "row_id": 9, "order_date": "2025-01-32"},
    ]
    first_folder, second_folder = (
        write_table(tmp_path / name, "orders_raw", rows) for name in ("first", "second")
    )
    with stopping_before("load_log"):
        monthly_orders_bulk_load(spark, first_folder, output.path)
    for folder in (first_folder, second_folder):
        summary = monthly_orders_bulk_load(spark, folder, output.path)
    assert_same_rows(
        summary.select("order_month", "records_loaded", "distinct_ids"),
        [("2025-01", 2, 2)],
    )
    assert output.table("rejected_monthly_orders").read().count() == 2
    log = output.table("load_log").read().filter("records_per_second > 0")
    assert_same_rows(
        log.select("table_name", "records_loaded"), [("monthly_orders", 1)] * 2
    )


def test_run_interrupted_before_bookmark_update_is_reprocessed(spark, tmp_path, output):
    folder = write_table(tmp_path, "shop_orders", [order(1, day=2, seen=2)], "first")
    extract_new_orders(spark, folder, output.path)
    write_table(
        tmp_path,
        "shop_orders",
        [order(2, day=2, seen=3), order(3, day=3, seen=3)],
        "second",
    )
    with stopping_before("orders"):
        extract_new_orders(spark, folder, output.path)
    for _ in range(2):
        extracted = extract_new_orders(spark, folder, output.path)
    assert_same_rows(extracted.select("run_no", "order_id"), [(1, 1), (2, 3)])
    jan_2 = datetime(2025, 1, 2)
    jan_3 = datetime(2025, 1, 3)
    runs = [
        ("orders", 1, 1, None, jan_2),
        ("orders", 2, 1, jan_2, jan_3),
        ("orders", 3, 0, jan_3, jan_3),
    ]
    assert_same_rows(
        BookmarkedSource(output, "orders", "created_at").log.read(),
        [(*run, None) for run in runs],
    )


def test_daily_extract_overwrites_only_requested_date_partition(
    spark, tmp_path, output
):
    write_table(
        tmp_path,
        "product_feed",
        [{"row_id": 1, "file_date": date(2025, 1, 1), "category": "Toys"}],
    )
    folder = write_table(
        tmp_path,
        "shop_orders",
        [order(1, day=1, seen=1), order(2, day=8, seen=8)],
        "first",
    )
    daily_incremental_extract(spark, folder, output.path)
    orders = output.table("daily_orders")
    last_day = date(2025, 1, 8)
    first_day_folders = orders.folders([date(2025, 1, 1)])
    write_table(
        tmp_path,
        "shop_orders",
        [order(3, day=1, seen=9), order(4, day=8, seen=9)],
        "second",
    )
    summary = daily_incremental_extract(spark, folder, output.path, last_day, last_day)
    assert_same_rows(
        summary.select("section", "records"),
        [("orders", 2), ("products", 1), ("category", 1)],
    )
    assert_same_rows(orders.read().select("order_id"), [(1,), (2,), (4,)])
    assert orders.folders([date(2025, 1, 1)]) == first_day_folders


def test_adjacent_extract_windows_have_no_overlap_or_gaps(spark, tmp_path):
    for name in ("shop_customers", "order_items"):
        write_table(tmp_path, name, [])
    folder = write_table(
        tmp_path, "shop_orders", [order(n, day=n, seen=9) for n in (1, 2, 3)]
    )
    boundary = datetime(2025, 1, 2)
    assert_same_rows(order_window_extract(spark, folder, end=boundary), [("order", 1)])
    assert_same_rows(
        order_window_extract(spark, folder, start=boundary),
        [("order", 2), ("order", 3)],
    )


def test_payload_landing_skips_or_overwrites_existing_dates(spark, tmp_path, output):
    def load_payloads(body, days, overwrite):
        responses = [
            {
                "payload_id": day,
                "source_type": "api",
                "extraction_date": datetime(2025, 1, day),
                "body": body,
            }
            for day in days
        ]
        api_payload_landing(
            spark,
            write_table(tmp_path / body, "raw_payloads", responses),
            output.path,
            overwrite,
        )
        return output.table("landed_responses").read().select("payload_id", "body")

    load_payloads("1", [1, 2], overwrite=False)
    assert_same_rows(
        load_payloads("2", [2, 3], overwrite=False), [(1, "1"), (2, "1"), (3, "2")]
    )
    assert_same_rows(
        load_payloads("3", [2], overwrite=True), [(1, "1"), (2, "3"), (3, "2")]
    )


def test_each_customer_row_is_either_accepted_or_quarantined(spark, data_sets, output):
    customer_error_handling(spark, data_sets["awkward"], output.path)
    accepted = output.dated_table("accepted_customers").read()
    quarantined = output.dated_table("quarantined_customers").read()
    customers = table_rows(data_sets["awkward"], "customers_raw")
    assert accepted.columns == [*customers[0], "run_date"]
    output_ids = accepted.select("row_id").union(quarantined.select("row_id"))
    assert_same_rows(output_ids, [(row["row_id"],) for row in customers])
    assert not quarantined.filter("errors = ''").collect()


@pytest.mark.parametrize(("dropped", "status"), [([], "PASSED"), (["city"], "FAILED")])
def test_validation_fails_on_missing_column_and_warns_on_type_mismatch(
    spark, tmp_path, output, dropped, status
):
    contact = {"email": "a@shop.test", "phone": "+70001112233"}
    row = {"customer_id": 1, "full_name": "A", "age": "30", "city": "SPB", **contact}
    pq.write_table(
        pa.Table.from_pylist([row]).drop_columns(dropped),
        tmp_path / "customers_raw.parquet",
    )
    assert (
        customer_validation_gate(spark, str(tmp_path), output.path).first().gate_status
        == status
    )
    findings = (
        output.dated_table("customer_structure_findings")
        .read()
        .select("severity", "column_name")
    )
    assert_same_rows(
        findings, [("warning", "age"), *(("error", name) for name in dropped)]
    )


def test_source_failure_does_not_block_other_sources(spark, tmp_path):
    customer = {
        "customer_id": 1,
        "first_name": "A",
        "last_name": "B",
        "email": "a@shop.test",
    }
    folder = write_table(
        tmp_path, "shop_customers", [{**customer, "extracted_at": datetime(2025, 1, 1)}]
    )
    write_table(tmp_path, "web_events", [])
    write_table(tmp_path, "raw_payloads", [], "a")
    # Simulate file corruption that is only detected when the table's rows are read.
    Path(folder, "raw_payloads.parquet", "b.parquet").write_text("not a Parquet file")
    statuses = {"postgres": "success", "mongodb": "no_data", "total": "success"}
    expected = {**statuses, **dict.fromkeys(["http_api", "ftp", "csv_files"], "error")}
    assert_same_rows(
        multi_source_extract(spark, folder).select("source", "status"), expected.items()
    )
    assert_same_rows(
        user_catalog_merge(spark, folder), [("a@shop.test", 1, "A B", "postgres")]
    )


def test_unreadable_files_are_reported(spark, tmp_path, output):
    contents = {
        "exports/cut.json": b"[{",
        "exports/fine.json": b"[]",
        "archives/cut.zip": b"PK",
    }
    files = [
        {"file_path": path, "content": content} for path, content in contents.items()
    ]
    folder = write_table(tmp_path, "landing_files", files)
    json_files_scan(spark, folder, output.path)
    zip_member_scan(spark, folder, output.path)
    assert_same_rows(
        output.table("unparsable_json_files").read(),
        [("exports/cut.json", None, "invalid_json")],
    )
    archives = output.table("unreadable_archives").read()
    assert_same_rows(archives, [("archives/cut.zip", "broken_archive")])
