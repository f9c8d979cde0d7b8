"""Tests for ingestion from user-configured folders, tables and queries."""

import hashlib
import os
from datetime import datetime
from functools import partial

import pytest

from granary.plans.extraction import configured
from granary.plans.extraction.bookmarked import extract_new_orders
from granary.plans.extraction.configured import (
    TableSource,
    configured_sources_extract,
    extract_new_rows,
    extract_tables,
    sql_parameter_extract,
)
from granary.plans.extraction.files import csv_glob_union
from granary.plans.extraction.folders import ingest_folder
from granary.plans.quality.intake import user_file_intake
from granary.session import checkpoint_table, default_settings, small_table
from granary.sinks.output import Output
from granary.sources import file_tree
from granary.sources.landing import list_files
from granary.sources.tables import read_as_stored
from tests.support import assert_same_rows, order, stopping_before, write_table


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


def test_folder_is_ingested_incrementally_and_readable_by_file_jobs(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in box"

    def write_file(name, text, mtime=60):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)
        os.utime(input_dir / name, (mtime, mtime))

    files = {
        "users/a b/1.csv": "user_id\n1",
        "users/2.csv": "user_id\n2",
        "users/a b/0%.csv": "",
        "x.txt": "x",
    }
    for name, text in files.items():
        write_file(name, text)
    ingest_folder(spark, str(input_dir), output.path, "*.csv")
    write_file("users/2.csv", "user_id\n3", mtime=120)
    with stopping_before("landing_files"):
        ingest_folder(spark, str(input_dir), output.path, "*.csv")
    created = datetime(1970, 1, 1, 0, 1)
    updated = datetime(1970, 1, 1, 0, 2)
    expected = [
        ("users/a b/1.csv", 1, created, 9),
        ("users/a b/0%.csv", 1, created, 0),
        ("users/2.csv", 2, updated, 9),
    ]
    for _ in range(2):
        assert_same_rows(
            ingest_folder(spark, str(input_dir), output.path, "*.csv").drop(
                "content_sha256"
            ),
            expected,
        )
    assert_same_rows(
        csv_glob_union(spark, output.path).select("user_id"), [("1",), ("3",)]
    )


@pytest.mark.parametrize("skip_hidden", [False, True])
@pytest.mark.parametrize("mounted", [True, False], ids=["listed by tasks", "remote"])
def test_files_matching_glob_are_ingested_recursively(
    spark, tmp_path, remote, output, monkeypatch, mounted, skip_hidden
):
    input_dir = tmp_path / "in"
    visible = {
        "0.csv": b"",
        "a/b/c/d/1.tsv": b"",
        "a/2.csv": b"\xff" * 5 * 2**20,
        "_day=1/3 %[*]{?.csv": b"x",
    }
    hidden = {
        ".4.csv": b"4",
        "_5.csv": b"5",
        "_a/6.csv": b"6",
        "b._COPYING_/7.csv": b"7",
        "a/8.csv._COPYING_": b"8",
    }
    for name, content in (visible | hidden | {"a/9.csv.txt": b"x"}).items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
        os.utime(input_dir / name, ns=(0, 60_123_456_789))

    def small_table_with_row_limit(spark, rows, schema):
        assert len(rows) <= 3
        return small_table(spark, rows, schema)

    monkeypatch.setattr(file_tree, "PIECE_FILES", 3)
    monkeypatch.setattr(file_tree, "small_table", small_table_with_row_limit)
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda _: pytest.fail("All names were collected"),
    )
    uri = str(input_dir) if mounted else f"{remote}/in"
    mtime = datetime(1970, 1, 1, 0, 1, 0, 123_000)
    files = visible if skip_hidden else visible | hidden
    expected = [
        (name, 1, mtime, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    with stopping_before("landing_runs"):
        ingest_folder(spark, uri, output.path, "*.{csv,tsv,_COPYING_}", skip_hidden)
    assert_same_rows(
        ingest_folder(spark, uri, output.path, "*.{csv,tsv,_COPYING_}", skip_hidden),
        expected,
    )
    assert_same_rows(
        output.table("landing_runs").read(),
        [(1, len(files), sum(map(len, files.values())))],
    )


def test_modified_file_rewrites_only_its_previous_date_partition(
    spark, tmp_path, output
):
    def write_file(name, day):
        (tmp_path / "in" / name).write_text(f"{name} {day}")
        os.utime(tmp_path / "in" / name, (day * 86_400,) * 2)

    (tmp_path / "in").mkdir()
    for i in range(10):
        write_file(str(i), i // 2)
    ingest_folder(spark, str(tmp_path / "in"), output.path)
    dirs_before = set(output.table("landing_files").folders())
    write_file("0", 4)
    ingested_df = ingest_folder(spark, str(tmp_path / "in"), output.path)
    assert_same_rows(
        ingested_df.select("file_path", "run_no"),
        [(str(i), 1 + (i == 0)) for i in range(10)],
    )
    assert (
        len(dirs_before) == 5
        and len(dirs_before - set(output.table("landing_files").folders())) == 1
    )


def test_oversized_file_error_includes_file_name(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(file_tree, "MAX_FILE_BYTES", 3)
    (tmp_path / "large.csv").write_text("abc")
    with pytest.raises(ValueError, match="large.csv is too large"):
        ingest_folder(spark, str(tmp_path / "large.csv"), output.path)


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "remote"])
def test_oversized_file_does_not_block_other_files(
    spark, tmp_path, remote, output, monkeypatch, mounted
):
    monkeypatch.setattr(file_tree, "MAX_FILE_BYTES", 3)
    (tmp_path / "in").mkdir()
    for name in "a", "large", "z":
        (tmp_path / "in" / name).write_text(name)
    with pytest.raises(ValueError, match="large is too large"):
        ingest_folder(spark, f"{tmp_path if mounted else remote}/in", output.path)
    assert_same_rows(
        output.table("landing_files").read().select("file_path", "content"),
        [("a", b"a"), ("z", b"z")],
    )


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "remote"])
def test_file_removed_after_listing_is_skipped(spark, tmp_path, remote, mounted):
    for name in ("stays", "upload", "upload._COPYING_"):
        (tmp_path / name).write_text(name)
    root = str(tmp_path) if mounted else remote
    tree = file_tree.FileTree(spark, root)
    listing_df = checkpoint_table(tree.listing())
    for name in ("upload", "upload._COPYING_"):
        (tmp_path / name).rename(tmp_path / f"{name}.done")
    (batch,) = tree.pieces(listing_df)
    assert_same_rows(batch.files.select("file_path", "content"), [("stays", b"stays")])
    assert_same_rows(
        list_files(spark, f"{root}/stays").select("content"), [(b"stays",)]
    )
    with pytest.raises(Exception, match="FileNotFound"):
        file_tree.FileTree(spark, f"{root}/absent")


def test_each_run_is_reported_once_after_transient_source_failures(
    spark, tmp_path, output, monkeypatch
):
    input_dir = write_table(
        tmp_path, "shop_orders", [order(day, day=day, seen=9) for day in (1, 2, 3, 4)]
    )
    jan_1, jan_2, jan_3, jan_4 = window_ends = [
        datetime(2025, 1, day) for day in (1, 2, 3, 4)
    ]
    paths = iter(["absent", input_dir, input_dir, "absent", input_dir])
    monkeypatch.setattr(
        configured,
        "read_as_stored",
        lambda spark, _, name: read_as_stored(spark, next(paths), name),
    )

    def run_extract():
        sources = [TableSource("shop_orders", "created_at")]
        return configured_sources_extract(
            spark, input_dir, output.path, sources, window_ends
        ).drop("source_name")

    expected_runs = [(1, None, None, None), (2, 2, None, jan_2), (3, 1, jan_2, jan_3)]
    assert_same_rows(run_extract(), [*expected_runs, (4, None, jan_3, jan_3)])
    for _ in range(2):
        assert_same_rows(run_extract(), [*expected_runs, (4, 1, jan_3, jan_4)])
    attempts_df = (
        output.table("bookmarks/shop_orders")
        .read()
        .selectExpr("run_no", "contains(error, 'PATH_NOT_FOUND')")
    )
    assert_same_rows(
        attempts_df, [(1, True), (2, None), (3, None), (4, True), (4, None)]
    )


def test_interrupted_run_followed_by_failed_run_does_not_duplicate_rows(
    spark, tmp_path, output
):
    input_dir = write_table(tmp_path, "shop_orders", [order(1, day=1, seen=1)])
    with stopping_before("orders"):
        extract_new_orders(spark, input_dir, output.path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        extract_new_orders(spark, str(tmp_path / "absent"), output.path)
    assert_same_rows(
        extract_new_orders(spark, input_dir, output.path).select("run_no", "order_id"),
        [(2, 1)],
    )


def test_bookmarks_are_tracked_independently_per_table(spark, tmp_path, output, caplog):
    input_dir = write_table(
        tmp_path, "shop_orders", [order(day, day=day, seen=9) for day in (1, 2, 3, 4)]
    )
    sources = [
        TableSource(
            "shop_orders", "created_at", ["order_id", "absent"], "order_id != 4"
        ),
        TableSource("lost", "at"),
    ]
    jan_1, jan_2, jan_3 = (datetime(2025, 1, day) for day in (1, 2, 3))

    def run_extract(**window):
        report = extract_tables(
            partial(read_as_stored, spark, input_dir), output, sources, **window
        ).collect()
        assert report[1].records is None and "PATH_NOT_FOUND" in report[1].error
        return tuple(report[0])

    assert run_extract(end=jan_1) == (1, "shop_orders", 1, None, jan_1, None)
    assert "no columns absent" in caplog.text
    assert run_extract(start=jan_1, end=jan_2) == (
        None,
        "shop_orders",
        2,
        jan_1,
        jan_1,
        None,
    )
    with stopping_before("shop_orders"):
        run_extract()
    assert run_extract() == (2, "shop_orders", 2, jan_1, jan_3, None)
    assert_same_rows(
        output.table("landed_shop_orders").read(), [(1, 1), (2, 2), (3, 2)]
    )


@pytest.mark.parametrize("from_database", [False, True], ids=["folder", "database"])
def test_lookback_extracts_late_arriving_rows_exactly_once(
    spark, tmp_path, output, database, from_database
):
    source_rows = []

    def run_extract(*new_rows):
        source_rows.extend(
            order(order_id, day=day, seen=20) for order_id, day in new_rows
        )
        input_dir = write_table(
            tmp_path / str(len(source_rows)), "shop_orders", source_rows
        )
        if from_database:
            orders_df = read_as_stored(spark, input_dir, "shop_orders").select(
                "order_id", "created_at"
            )
            database.write(orders_df, "shop_orders", truncate=True)
        options = {
            "look_back_hours": 72,
            "database": database if from_database else None,
        }
        report = extract_new_rows(
            spark,
            input_dir,
            output.path,
            "shop_orders",
            "created_at",
            ["order_id"],
            **options,
        )
        return tuple(report.selectExpr("records", "day(new_bookmark)", "error").first())

    assert run_extract((1, 1), (2, 9), (3, 10)) == (3, 10, None)
    assert run_extract((2, 9), (4, 8), (5, 7)) == (2, 10, None)
    with stopping_before("shop_orders"):
        run_extract((6, 10), (7, 11))
    assert run_extract() == (2, 11, None)
    assert run_extract() == (0, 11, None)
    landed_df = output.table("landed_shop_orders").read().select("order_id", "run_no")
    assert_same_rows(
        landed_df, [(1, 1), (2, 1), (3, 1), (2, 2), (4, 2), (6, 3), (7, 3)]
    )


def test_lookback_is_rejected_when_landed_rows_lack_timestamp_column(
    spark, tmp_path, output
):
    input_dir = write_table(tmp_path, "shop_orders", [order(1, day=1, seen=1)])
    run_extract = partial(
        extract_new_rows,
        spark,
        input_dir,
        output.path,
        "shop_orders",
        "created_at",
        ["order_id"],
    )
    assert run_extract().first().records == 1
    assert "landed without created_at" in run_extract(look_back_hours=1).first().error
    assert output.table("landed_shop_orders").read().count() == 1


def test_bound_parameters_prevent_sql_injection(spark, tmp_path):
    # Sample SQL injection payload that tries to escape the string literal.
    payload = "x\\' OR '1' = '1' -- :since {shop_orders}"
    input_dir = write_table(
        tmp_path,
        "shop_orders",
        [order(1, day=1, seen=1), order(2, day=2, seen=2, status=payload)],
    )
    sql = "SELECT order_id FROM shop_orders WHERE status = :status AND created_at = :since AND '{}' != '' -- note"
    with default_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result_df = sql_parameter_extract(
            spark,
            input_dir,
            sql,
            ["shop_orders"],
            {"status": payload, "since": datetime(2025, 1, 2)},
        )
        assert_same_rows(result_df, [(2,)])
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        sql_parameter_extract(spark, input_dir, sql, ["shop_orders"], {"status": "x"})


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "remote"])
def test_user_files_are_ingested_from_folder(spark, tmp_path, remote, output, mounted):
    files = {
        "a.csv": "user_id;email;full_name\n1;A@shop.test;Ёж\n2; B@shop.test;B\n3;bad;C\n4;d@shop.test;\n5;short\n",
        "b.csv": "user_id;email\n1;a@shop.test\n",
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text, "windows-1251")
    uri = f"{tmp_path if mounted else remote}/in"
    report = user_file_intake(
        spark, "", output.path, uri=uri, delimiter=";", encoding="windows-1251"
    )
    expected = [
        (True, 4, 1, 1, 1, 2, 0.4 * 11 / 12 + 0.3 + 0.3 / 2, "FAILED"),
        (False, 0, 0, 0, 0, 0, 0.0, "FAILED"),
    ]
    assert_same_rows(report.drop("file_path"), [*expected, expected[-1]])
    accepted_df = output.table("accepted_users").read().select("email", "full_name")
    assert_same_rows(accepted_df, [("A@shop.test", "Ёж"), ("b@shop.test", "B")])
    reasons = [
        (3, "invalid_email"),
        (4, "missing_value"),
        (5, "too_few_fields"),
        (None, "missing_required_column"),
    ]
    assert_same_rows(
        output.table("user_quarantine").read().select("record_no", "reason"),
        [*reasons, reasons[-1]],
    )
