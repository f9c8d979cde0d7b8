"""Loads that hold only new rows, and that come late, twice or out of order."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from granary.plans.warehouse.audit import warehouse_integrity_report
from granary.plans.warehouse.bulk_loads import monthly_orders_bulk_load
from granary.plans.warehouse.daily_run import daily_warehouse_run
from granary.plans.warehouse.dimensions import (
    customer_dimension,
    dim_customers_load,
    dim_products_load,
)
from granary.plans.warehouse.facts import (
    fact_feedback_load,
    fact_orders_load,
    order_fact_table,
    read_order_facts,
)
from granary.session import run_concurrently, small_table
from granary.sinks.merge import MAX_FOLDERS, compact
from granary.sinks.output import Output
from granary.statements import load_statement
from tests.support import (
    assert_same_rows,
    order,
    run_sql,
    stopping_before,
    table_rows,
    write_table,
)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


def customer(key, email, day, hour=0):
    return {
        "customer_id": key,
        "email": email,
        "extracted_at": datetime(2025, 1, day, hour),
    }


def listing(row_id, day, price):
    return {
        "row_id": row_id,
        "product_id": 1,
        "file_date": date(2025, 1, day),
        "price": Decimal(price),
    }


def write_shop_tables(folder, *orders):
    write_table(
        folder, "shop_customers", [customer(1, "a", 1), customer(1, "b", 2, 8)], "first"
    )
    write_table(folder, "product_feed", [listing(1, 1, 5), listing(2, 2, 6)], "first")
    write_table(folder, "feedback_docs", [])
    lines = [
        {"item_id": row["order_id"], "product_id": 1, "total_price": Decimal(10), **row}
        for row in orders
    ]
    write_table(folder, "order_items", lines)
    return write_table(folder, "shop_orders", orders, "first")


def test_shuffled_and_repeated_loads_give_the_versions_of_one_load(
    spark, data_sets, tmp_path, output
):
    def check(load, table, surrogate_key):
        rows = table_rows(data_sets["awkward"], table)
        random.Random(0).shuffle(rows)
        owners = {}
        for number, part in enumerate([0, 1, 0, 2, 1]):
            folder = write_table(tmp_path / str(number), table, rows[part::3])
            versions = load(spark, folder, output.path, loads=1).toArrow()
            for key, owner in zip(
                *(column.to_pylist() for column in versions.columns[:2]), strict=True
            ):
                assert owners.setdefault(key, owner) == owner
        assert len(set(versions[surrogate_key].to_pylist())) == len(versions)
        expected = run_sql(data_sets["awkward"], load_statement(load.__name__))
        assert_same_rows(versions.drop([surrogate_key]), expected.drop([surrogate_key]))

    run_concurrently(
        spark,
        lambda: check(dim_customers_load, "shop_customers", "customer_key"),
        lambda: check(dim_products_load, "product_feed", "product_key"),
    )


def test_a_dropped_version_takes_no_fact_with_it_and_its_key_is_not_reused(
    spark, tmp_path, output
):
    folder = write_shop_tables(
        tmp_path, order(1, day=2, seen=2), order(2, day=5, seen=5)
    )
    later = date(2025, 1, 20)
    bound = [
        "item_id",
        "customer_key",
        "customer_email",
        "product_key",
        "catalog_price",
    ]
    assert_same_rows(
        fact_orders_load(spark, folder, output.path).select(bound),
        [(1, 2, "b", 2, 6), (2, 2, "b", 2, 6)],
    )
    write_table(tmp_path, "shop_customers", [customer(1, "a", 2, 20)], "second")
    write_table(tmp_path, "product_feed", [listing(3, 2, 5)], "second")
    with stopping_before("fact_orders"):
        fact_orders_load(spark, folder, output.path, later)
    write_table(
        tmp_path, "shop_customers", [customer(9, "z", 3), customer(1, "c", 4)], "third"
    )
    fact_orders_load(spark, folder, output.path, later)
    assert_same_rows(
        customer_dimension(output).read().select("customer_key", "email"),
        [(1, "a"), (3, "z"), (4, "c")],
    )
    assert_same_rows(
        read_order_facts(output).select(bound), [(1, 1, "a", 1, 5), (2, 4, "c", 1, 5)]
    )


def test_reviews_of_earlier_loads_follow_revised_versions(spark, tmp_path, output):
    def load(name, customers, reviews):
        write_table(tmp_path / name, "shop_customers", customers)
        rows = [
            {"feedback_id": key, "customer_id": 1, "feedback_date": moment}
            for key, moment in reviews.items()
        ]
        facts = fact_feedback_load(
            spark, write_table(tmp_path / name, "feedback_docs", rows), output.path
        )
        return facts.select("feedback_id", "customer_key", "customer_email")

    reviews = {
        "early": datetime(2025, 1, 1),
        "later": datetime(2025, 1, 3),
        "far": datetime(2035, 1, 1),
    }
    first = load("first", [customer(1, "a", 1), customer(1, "b", 2, 8)], reviews)
    assert_same_rows(first, [("early", 1, "a"), ("later", 2, "b"), ("far", 2, "b")])
    second = load("second", [customer(1, "a", 2, 20), customer(1, "c", 4)], {})
    assert_same_rows(second, [("early", 1, "a"), ("later", 1, "a"), ("far", 3, "c")])


@pytest.mark.parametrize("unwritten", ["dim_customers", "dim_customers_states"])
def test_a_first_load_that_wrote_only_one_of_its_tables_is_finished(
    spark, tmp_path, output, unwritten
):
    first = write_table(
        tmp_path / "first", "shop_customers", [customer(1, "a", 1), customer(1, "a", 5)]
    )
    with stopping_before(unwritten):
        dim_customers_load(spark, first, output.path, loads=1)
    dim_customers_load(spark, first, output.path, loads=1)
    late = write_table(tmp_path / "late", "shop_customers", [customer(1, "b", 3)])
    versions = dim_customers_load(spark, late, output.path, loads=1)
    assert_same_rows(
        versions.select("customer_key", "email"), [(1, "a"), (2, "b"), (3, "a")]
    )


def test_a_ranged_run_follows_moved_orders_to_every_day_that_they_left(
    spark, tmp_path, output
):
    folder = write_shop_tables(
        tmp_path,
        order(1, day=3, seen=3),
        order(2, day=4, seen=4),
        order(3, day=9, seen=9),
    )
    daily_warehouse_run(spark, folder, output.path)
    untouched = order_fact_table(output).folders([20250109])
    write_table(
        tmp_path,
        "shop_orders",
        [order(1, day=4, seen=10), order(2, day=5, seen=10)],
        "second",
    )
    daily_warehouse_run(spark, folder, output.path, date(2025, 1, 5), date(2025, 1, 5))
    stored = {"daily_warehouse_run": "load_report", "fact_orders_load": "fact_orders"}
    for name in (*stored, "daily_business_analytics"):
        assert_same_rows(
            output.table(stored.get(name, name)).read(),
            run_sql(folder, load_statement(name)),
        )
    assert order_fact_table(output).folders([20250109]) == untouched


def test_the_integrity_report_finds_planted_faults(spark, tmp_path, output):
    facts = fact_orders_load(
        spark, write_shop_tables(tmp_path, order(1, day=3, seen=3)), output.path
    )
    faults = [
        {},
        {"item_id": 2, "product_key": 99},
        {"item_id": 3, "customer_key": 99},
        {"item_id": 4, "customer_key": 1},
    ]
    for fault in faults:
        order_fact_table(output).append(
            facts.withColumns(
                {name: lit(key).cast("bigint") for name, key in fault.items()}
            )
        )
    versions = customer_dimension(output)
    versions.append(
        versions.read()
        .filter("is_current")
        .withColumn("customer_key", lit(7).cast("bigint"))
    )
    report = warehouse_integrity_report(spark, "", output.path).filter(
        "invalid_records > 0 AND check_name != 'all'"
    )
    expected = {
        "loaded_once": 2,
        "product_exists": 1,
        "customer_exists": 1,
        "customer_version_in_force": 2,
    }
    expected |= {"one_current_version": 1, "no_overlap": 1}
    assert_same_rows(report.select("check_name", "invalid_records"), expected.items())


def test_a_growing_folder_is_bulk_loaded_file_by_file(spark, tmp_path, output):
    def add(name, *row_ids):
        row = {
            "customer_id": 1,
            "product_id": 1,
            "quantity": 1,
            "amount": Decimal(1),
            "status": "x",
        }
        write_table(
            tmp_path,
            "orders_raw",
            [{**row, "row_id": key, "order_date": "2025-01-31"} for key in row_ids],
            name,
        )

    def loaded():
        return tuple(
            monthly_orders_bulk_load(spark, str(tmp_path), output.path).first()[1:3]
        )

    add("a", 1, 2)
    assert loaded() == (2, 2)
    add("b", 3)
    with stopping_before("load_log"):
        loaded()
    add("c", 4)
    assert loaded() == (4, 4)
    (tmp_path / "orders_raw.parquet" / "b.parquet").touch()
    assert loaded() == (4, 4)


@pytest.mark.parametrize("keep_vanished", [False, True])
def test_a_rewritten_file_adds_only_its_new_rows(
    spark, tmp_path, output, keep_vanished
):
    def load(amounts):
        row = {
            "customer_id": 1,
            "product_id": 1,
            "quantity": 1,
            "status": "x",
            "order_date": "2025-01-31",
        }
        rows = [
            {**row, "row_id": key, "amount": amount and Decimal(amount)}
            for key, amount in amounts.items()
        ]
        monthly_orders_bulk_load(
            spark, write_table(tmp_path, "orders_raw", rows), output.path, keep_vanished
        )
        return output.table("monthly_orders").read().select("id", "amount")

    assert_same_rows(load({1: 10, 2: None, 3: 30}), [(1, 10), (3, 30)])
    with stopping_before("monthly_orders"):
        load({1: 10, 2: None, 3: 30, 4: 40})
    assert_same_rows(load({1: 10, 2: None, 3: 30, 4: 40}), [(1, 10), (3, 30), (7, 40)])
    assert output.table("rejected_monthly_orders").read().count() == 1
    corrected = [(3, 30), (8, 11), (9, 20)] + [(1, 10), (7, 40)] * keep_vanished
    assert_same_rows(load({1: 11, 2: 20, 3: 30}), corrected)
    assert output.table("rejected_monthly_orders").read().count() == keep_vanished


def test_appends_leave_a_bounded_number_of_folders(spark, output):
    table = output.table("journal", "part")
    for number in range(30):
        compact(
            table,
            table.append(small_table(spark, [(number, 1)], "number int, part int")),
        )
        assert len(table.folders()) <= MAX_FOLDERS
    assert_same_rows(table.read(), [(number, 1) for number in range(30)])
