"""Test job side outputs (tables and reports) against manually calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from granary.plans.cleaning.repair import customer_error_handling
from granary.plans.cleaning.sales import clean_sales
from granary.plans.extraction.api import api_posts_extract
from granary.plans.extraction.incremental import daily_incremental_extract
from granary.plans.extraction.multi_source import multi_source_extract
from granary.plans.quality.metrics import row_quality_scores
from granary.plans.quality.profiles import source_inventory
from granary.plans.quality.validation import order_rule_checks
from granary.plans.warehouse.bulk_loads import (
    customers_insert_if_absent,
    staged_customer_history_load,
)
from granary.plans.warehouse.dimensions import dim_products_load
from granary.sinks.output import Output
from tests.support import assert_same_rows, write_table

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


@pytest.fixture
def written(spark, tmp_path):
    """Provide a helper that runs a job and returns a function to read its outputs. Input defaults to ``tmp_path``."""

    def run_job(job, folder=tmp_path, **options):
        output = Output(spark, str(tmp_path / "out"))
        job(spark, str(folder), output.path, **options)
        return lambda name: output.table(name).read().drop("run_date")

    return run_job


def test_sales_reports(tmp_path, written):
    csv_text = (
        "transaction_id,customer_name,product_name,quantity,price,sale_date,email\n"
        "a,Ann,Pen,1,2,2025-01-01,a@shop.test\na,Ann,Pen,1,2,2025-01-01,\nb,Bo,,1,2,2035-01-01,bad\n"
    )
    write_table(
        tmp_path,
        "landing_files",
        [{"file_path": "sales/a.csv", "content": csv_text.encode()}],
    )
    read_output = written(clean_sales)
    assert_same_rows(
        read_output("sales_quality_report"), [(2, 21 / 22, 1.0, 0.4 * 21 / 22 + 0.6)]
    )
    failed_rule_rows = [(rule, 1, 1, 0.5) for rule in ("email", "date", "all")]
    assert_same_rows(
        read_output("sales_validation_report"),
        [("price", 2, 0, 1.0), *failed_rule_rows],
    )


def test_customer_and_order_reports(tmp_path, written):
    customers = [
        {
            "row_id": 1,
            "customer_id": 1,
            "email": "a@shop.test",
            "age": 30,
            "city": "SPB",
        },
        {"row_id": 2, "customer_id": 2},
        {
            "row_id": 3,
            "customer_id": 3,
            "email": " C@shop.test",
            "age": 40,
            "city": "SPB",
        },
    ]
    write_table(tmp_path, "customers_raw", customers)
    assert_same_rows(
        written(row_quality_scores)("row_score_summary"), [(175 / 3, 0.0, 100.0)]
    )
    log = [
        (2, 2, "email_invalid,age_missing", "", "quarantined"),
        (3, 3, "email_format", "email_cleaned", "fixed"),
    ]
    assert_same_rows(written(customer_error_handling)("customer_error_log"), log)

    valid = {
        "customer_id": 1,
        "product_id": 1,
        "amount": Decimal(1),
        "status": "pending",
        "order_date": "2025-01-01",
    }
    invalid = {**valid, "customer_id": 9, "amount": Decimal(-1)}
    write_table(
        tmp_path,
        "orders_raw",
        [{**row, "row_id": n, "order_id": n} for n, row in enumerate([valid, invalid])],
    )
    write_table(tmp_path, "product_feed", [{"row_id": 1, "product_id": 1}])
    failed_rules = ["amount_positive", "customer_exists", "all"]
    passed_rules = [
        "status_allowed",
        "order_unique",
        "product_exists",
        "delivery_after_order",
        "not_in_future",
    ]
    expected = [(rule, 1, 1, 0.5) for rule in failed_rules] + [
        (rule, 2, 0, 1.0) for rule in passed_rules
    ]
    assert_same_rows(written(order_rule_checks)("order_rule_report"), expected)


def test_product_catalog_outputs(tmp_path, written):
    rows = [
        (FIRST, 1, "a"),
        (FIRST, 2, "b"),
        (SECOND, 1, "a"),
        (SECOND, 2, "c"),
        (SECOND, 3, "d"),
    ]
    feed = [
        {"row_id": n, "file_date": day, "product_id": key, "category": text}
        for n, (day, key, text) in enumerate(rows)
    ]
    write_table(tmp_path, "product_feed", feed)
    write_table(tmp_path, "shop_orders", [])
    assert_same_rows(
        written(dim_products_load)("dim_products_changes"),
        [(FIRST, 2, 0, 0), (SECOND, 1, 1, 1)],
    )
    exported = written(daily_incremental_extract)("daily_products").select(
        "extract_date", "row_id"
    )
    assert_same_rows(
        exported, [(FIRST, 0), (FIRST, 1), *((SECOND, n) for n in range(5))]
    )


def test_customer_load_outputs(tmp_path, written):
    records = [(1, "a", 1), (2, "a", 1), (1, "a", 2), (3, "b", 2), (4, "c", 2)]
    rows = [
        {"customer_id": key, "email": email, "extracted_at": datetime(2025, 1, day)}
        for key, email, day in records
    ]
    write_table(tmp_path, "shop_customers", rows)
    batches = written(customers_insert_if_absent)("unique_customers_batches")
    assert_same_rows(batches, [(FIRST, FIRST, 2, 1), (SECOND, SECOND, 3, 2)])
    staged = written(staged_customer_history_load)("staging_customers")
    assert_same_rows(
        staged.selectExpr("customer_id", "email", "day(valid_from)"), records[2:]
    )
    extracted_at = datetime(2025, 5, 6, 7, 8)
    merged = written(multi_source_extract, extracted_at=extracted_at)("merged_sources")
    assert_same_rows(
        merged.select("source", "extracted_at"), [("postgres", extracted_at)] * 4
    )


def test_rejected_post_responses(tmp_path, written):
    bodies = ['[{"id": 1}]', "<html>", None]
    response = {"source_name": "posts", "extraction_date": datetime(2025, 1, 1)}
    write_table(
        tmp_path,
        "raw_payloads",
        [{**response, "payload_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    rejected = written(api_posts_extract)("rejected_post_responses")
    expected = [(1, "<html>", "invalid_json"), (2, None, "missing_text")]
    assert_same_rows(rejected.select("payload_id", "body", "reason"), expected)


def test_source_columns(data_sets, written):
    columns = [
        set(row)
        for row in written(source_inventory, data_sets["empty"])(
            "source_columns"
        ).collect()
    ]
    assert sum("order_items" in column for column in columns) == 7
    assert any(
        {"order_items", "unit_price", "decimal(10,2)"} <= column for column in columns
    )
