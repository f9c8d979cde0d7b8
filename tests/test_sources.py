"""Tests for file, database, API and bookmark sources. Malformed inputs are synthetic."""

import csv
import gzip
import json
import time
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, spark_partition_id

from granary.operators.schema import MissingColumnsError
from granary.plans.cleaning.raw_files import clean_customers, order_features
from granary.plans.extraction.api import api_parallel_fetch
from granary.plans.extraction.deliveries import delivery_files_ingest
from granary.plans.extraction.exports import database_customers_export
from granary.plans.extraction.files import csv_glob_union, recent_user_files
from granary.session import small_table
from granary.sinks.output import Output
from granary.sources.api import fetch_numbered_pages, live_page_source
from granary.sources.database import extract
from granary.sources.documents import flatten_documents
from granary.sources.files import read_json
from granary.sources.http import RetryPolicy, fetch_with_retries
from granary.sources.tables import read_table
from granary.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    table_rows,
    write_table,
)


def test_read_table_raises_on_missing_column_unless_derivable(spark, tmp_path):
    write_table(
        tmp_path,
        "order_items",
        [{"item_id": 1, "quantity": 3, "unit_price": Decimal("1.10")}],
    )
    path = tmp_path / "order_items.parquet"
    pq.write_table(pq.read_table(path).drop_columns("total_price"), path)
    assert read_table(
        spark, str(tmp_path), "order_items"
    ).first().total_price == Decimal("3.30")
    pq.write_table(pa.table({"order_id": [1]}), tmp_path / "shop_orders.parquet")
    with pytest.raises(
        MissingColumnsError, match="shop_orders lacks the columns customer_id"
    ):
        read_table(spark, str(tmp_path), "shop_orders")


def test_clean_customers_reads_windows_1251_csv(spark, tmp_path):
    header = "full_name;customer_id;email;age;city;gender;phone;registration_date\n"
    files = {
        "a.csv": '"Ёж; ""Ёжик""";1;A@shop.test;20.0;;м;80001112233;2024-01-02\nshort;2\nlong;3;;;;;;;\n',
        "b.csv": "Second copy;1;;99;;;;\nAgeless;4;;old;Kazan;;;never\n",
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes((header + lines).encode("windows-1251"))
    output = Output(spark, str(tmp_path / "out"))
    cleaned_df = clean_customers(
        spark, "", output.path, f"{tmp_path}/*.csv", ";", "windows-1251"
    )
    expected = [
        (
            1,
            1,
            "a@shop.test",
            'Ёж; "Ёжик"',
            20.0,
            "Unknown",
            "male",
            "+70001112233",
            date(2024, 1, 2),
        ),
        (3, 4, None, "Ageless", 20.0, "Kazan", None, None, None),
    ]
    assert_same_rows(cleaned_df, expected)
    malformed_df = output.table("customers_raw_malformed_lines").read()
    assert_same_rows(malformed_df.select("line"), [("short;2",), ("long;3;;;;;;;",)])
    assert_same_rows(output.table("clean_customers_summary").read(), [(3, 2, 1, 1, 11)])


def test_order_features_from_multiline_csv_match_reference_sql(
    spark, data_sets, tmp_path
):
    orders = table_rows(data_sets["awkward"], "orders_raw")
    with gzip.open(
        tmp_path / "orders.csv.gz", "wt", encoding="utf-8-sig", newline=""
    ) as file:
        writer = csv.DictWriter(file, orders[0], delimiter="|")
        writer.writeheader()
        writer.writerows(orders)
    features_df = order_features(
        spark, "", csv_path=str(tmp_path), delimiter="|", multi_line=True
    )
    assert_matches_sql(
        features_df, data_sets["awkward"], load_statement("order_features")
    )


def test_missing_csv_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        order_features(spark, "", str(tmp_path), csv_path=str(tmp_path / "absent.csv"))


def test_read_json_flattens_nested_fields(spark, tmp_path):
    (tmp_path / "list.json").write_text(
        '[{"id": 1,\n "address": {"geo": {"lat": 2}}}, {"id": 2}]'
    )
    (tmp_path / "object.json").write_text('{"id": 3}')
    users_df = read_json(spark, str(tmp_path))
    assert users_df.columns == ["address_geo_lat", "id"]
    assert_same_rows(users_df, [(2, 1), (None, 2), (None, 3)])


def test_delivery_ingest_filters_files_by_date_and_quarantines_malformed_input(
    spark, tmp_path
):
    header = b"order_id,delivery_id\n"
    log_dir = tmp_path / "logs" / "site"
    files = {
        "log_20250101.csv": header + b"1,1\n",
        "log_20250102.csv.gz": gzip.compress(header + b"2,1\n2\n2,2,2\n"),
        "log_20250103.csv.gz": gzip.compress(header + b"3,1\n")[:-4],
        "log_20250103.tsv": header + b"3,1\n",
        "other_20250102.csv": header + b"9,9\n",
    }
    log_dir.mkdir(parents=True)
    for name, content in files.items():
        (log_dir / name).write_bytes(content)
    output = Output(spark, str(tmp_path / "out"))
    for start_day, end_day, expected_orders in [(2, 3, [(2,)]), (1, 2, [(1,), (2,)])]:
        date_range = date(2025, 1, start_day), date(2025, 1, end_day)
        ingested_df = delivery_files_ingest(
            spark, "", output.path, log_dir.parent.as_uri(), "log_{date}.*", *date_range
        )
        assert_same_rows(ingested_df.select("order_id"), expected_orders)
    quarantine_df = (
        output.table("delivery_quarantine").read().select("reason", "record_no")
    )
    file_errors = [("undecodable_file", None), ("missing_required_column", None)]
    assert_same_rows(
        quarantine_df, [("too_few_fields", 2), ("too_many_fields", 3), *file_errors]
    )


def test_landing_files_support_column_union_and_latest_file_selection(spark, tmp_path):
    long_text = "x" * 200_000
    contents = [f"user_id,a.b\n1,{long_text}\n", "email,user_id\nb@shop.test,2\n"]
    files = [
        {
            "file_path": f"users/{day}.csv",
            "modified_at": datetime(2025, 1, day),
            "content": text.encode(),
        }
        for day, text in enumerate(contents, start=1)
    ]
    input_dir = write_table(tmp_path, "landing_files", files)
    expected = [
        ("users/1.csv", long_text, None, "1"),
        ("users/2.csv", None, "b@shop.test", "2"),
    ]
    assert_same_rows(csv_glob_union(spark, input_dir, columns=()), expected)
    assert_same_rows(
        recent_user_files(spark, input_dir, files=1).select("user_id"), [(2,)]
    )


def test_flatten_documents_handles_deep_nesting(spark):
    nested_json = '{"a": [' * 400 + '{"$oid": "x"}' + "]}" * 400
    bodies = [
        nested_json,
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        json.dumps({"a": chr(0xD800)}),
    ]
    leaves_df = flatten_documents(
        small_table(spark, list(enumerate(bodies)), "id int, body string"), "id", "body"
    )
    deepest_leaf = (0, ".".join(["a[0]"] * 400), "id", "x", None)
    assert_same_rows(
        leaves_df,
        [deepest_leaf, (2, "a", "number", None, 2.0), (3, "a", "string", "?", None)],
    )


def test_partitioned_database_read_does_not_drop_or_duplicate_rows(
    spark, tmp_path, database
):
    rows = [(key, f" Ёж {key}", key != 7) for key in [None, -5, 1, 1, 7, 2**40]]
    database.write(
        small_table(spark, rows, "ID bigint, NAME string, WANTED boolean"), "PEOPLE"
    )
    source = {"database": database, "table": "PEOPLE", "split_by": "ID"}
    exported_df = database_customers_export(
        spark, "", str(tmp_path), columns=["ID", "NAME"], condition="WANTED", **source
    )
    assert_same_rows(exported_df, [row[:2] for row in rows if row[2]])
    people_df = database.table(spark, "PEOPLE", "ID")
    assert_same_rows(
        people_df.groupBy(spark_partition_id()).count().select("count"),
        [(1,), (1,), (2,), (1,), (1,)],
    )
    assert "*GreaterThan(ID,1)" in final_plan(extract(people_df, ["ID"], col("ID") > 1))


def test_staging_table_can_be_reloaded_and_queried(spark, database):
    database.write(spark.range(100).toDF("ID"), "STAGE")
    database.write(spark.range(4).toDF("ID"), "STAGE", truncate=True)
    assert_same_rows(database.query(spark, "SELECT COUNT(*) AS N FROM STAGE"), [(4,)])
    assert_same_rows(
        database.sql(
            spark, "SELECT ID FROM STAGE WHERE ID > :least", ["STAGE"], {"least": 2}
        ),
        [(3,)],
    )
    assert_same_rows(
        extract(database.table(spark, "STAGE"), order=[desc("ID")], limit=2),
        [(3,), (2,)],
    )


def test_pagination_stops_at_last_page_or_first_failed_page(spark):
    def fake_fetch(page):
        request_id = page["request_id"]
        page_no = page["page_no"]
        if request_id == "failing" and page_no == 2:
            raise TimeoutError("made-up failure")
        if request_id == "holed" and page_no == 3:
            return 404, "{}"
        body = json.dumps(
            {
                "data": (
                    [0]
                    if (request_id, page_no) in [("long", 9), ("short", 1)]
                    else [0, 0]
                )
            }
        )
        return 200, body[:-1] if request_id == "cut off" else body

    requests_df = small_table(
        spark,
        [("long",), ("short",), ("holed",), ("failing",), ("cut off",)],
        "request_id string",
    )
    pages_df = fetch_numbered_pages(
        requests_df, live_page_source(fake_fetch, RetryPolicy(3, 0)), page_size=2
    )
    full_page, partial_page = (
        (size, 1, "landed", json.dumps({"data": [0] * size})) for size in (2, 1)
    )
    expected = [
        *(
            ("long", page_no, *(full_page if page_no < 9 else partial_page))
            for page_no in range(1, 10)
        ),
        *[
            ("short", 1, *partial_page),
            ("failing", 1, *full_page),
            ("failing", 2, None, 3, "exhausted", None),
        ],
        *[
            ("holed", 1, *full_page),
            ("holed", 2, *full_page),
            ("holed", 3, None, 1, "refused", None),
        ],
        ("cut off", 1, None, 1, "invalid_body", None),
    ]
    assert_same_rows(
        pages_df.select(
            "request_id", "page_no", "records", "attempts", "outcome", "body"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("statuses", "last", "pauses"),
    [
        ([503, 500, 200], 200, [1, 2]),
        ([429, 200], 200, [5]),
        ([401, 200], 401, []),
        ([599, 429, 429, 200], 429, [1, 10]),
    ],
)
def test_retries_only_transient_errors_with_longer_backoff_after_429(
    monkeypatch, statuses, last, pauses
):
    sleep_calls, status_iter = [], iter(statuses)
    monkeypatch.setattr(time, "sleep", sleep_calls.append)
    response = fetch_with_retries(
        {}, lambda page: (next(status_iter), "[]"), RetryPolicy(3, 1)
    )
    assert (response["attempts"], response["status_code"], sleep_calls) == (
        len(pauses) + 1,
        last,
        pauses,
    )


def test_api_parallel_fetch_paginates_by_url_offset(spark, tmp_path):
    input_dir = write_table(
        tmp_path, "raw_payloads", [{"request_id": 7}, {"request_id": 8}]
    )
    (tmp_path / "7-0").write_text("[1, 2 ,3]")
    (tmp_path / "7-3").write_text("[{}]")
    output = Output(spark, str(tmp_path / "out"))
    url = tmp_path.as_uri() + "/{request_id}-{offset}"
    pages_df = api_parallel_fetch(
        spark, input_dir, output.path, url, "raw_payloads", page_size=3, pause_seconds=0
    )
    successful_pages = [
        (7, 1, 1, None, 200, "landed", 3),
        (7, 2, 1, None, 200, "landed", 1),
    ]
    assert_same_rows(
        pages_df, [*successful_pages, (8, 1, 3, None, None, "exhausted", None)]
    )
    assert_same_rows(
        output.table("fetched_pages").read().select("body"),
        [("[1, 2 ,3]",), ("[{}]",), (None,)],
    )
