"""Test table storage, merges and reconciliation."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from granary.filesystem import Folder
from granary.session import small_table
from granary.sinks.formats import CSV, JSON
from granary.sinks.merge import insert_if_absent, replace_groups, upsert
from granary.sinks.output import Output
from granary.sinks.reconcile import ReconciliationError, reconcile
from tests.support import assert_same_rows, failing


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "with space"))


@pytest.fixture
def rows(spark):
    return lambda *values: small_table(spark, values, "key int, part int, value string")


@pytest.mark.parametrize("file_format", [CSV, JSON], ids=["csv", "json"])
def test_export_round_trips_special_characters(output, file_format):
    tokens = ["", "a", " ", '"', ",", "\\", "\r", "\n", "\0", "#", "😀", "null"]
    texts = [
        None,
        *{"".join(combination) for combination in itertools.product(tokens, repeat=3)},
    ]
    values = [(text, datetime(2025, 1, 1, 2, 3, 4, 5), text) for text in texts]
    df = small_table(
        output.spark, values, "first string, at timestamp_ntz, last string"
    )
    assert_same_rows(output.save("texts", df, file_format), values)


def test_failed_write_leaves_table_unchanged(output, rows):
    table = output.table("t", "part")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, 1, "old")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(rows((2, 1, "new")).union(failing(rows((3, 2, "new")))))
    assert_same_rows(output.table("t", "part").read(), [(1, 1, "old")])


def test_replace_partitions_does_not_delete_old_files(output, rows):
    table = output.table("t", "part")
    table.replace(rows((1, 1, "old"), (2, 2, "old"), (3, None, "old")))
    snapshot = table.read()
    original_folders = table.folders([1, None])
    table.replace_partitions(rows((4, 1, "new")))
    table.replace_partitions(rows(), [None])
    assert_same_rows(table.read(), [(4, 1, "new"), (2, 2, "old")])
    assert snapshot.count() == 3
    [empty_write_folder] = Path(table.path).glob("data/write_id=000003-*")
    assert table.obsolete_folders() == [*original_folders, str(empty_write_folder)]


def test_write_raises_on_partitioning_mismatch(output, rows):
    output.table("t", "part").replace(rows((1, 1, "a")))
    with pytest.raises(ValueError, match="divided by part"):
        output.table("t").append(rows((2, 1, "b")))


def test_append_is_idempotent_per_load_id(output, rows):
    loads = [
        output.table("t").append(rows((1, 1, "a"), (1, 1, "a")), load_id)
        for load_id in ("x", "x", "y")
    ]
    assert [load.rows for load in loads] == [2, 2, 2]
    assert output.table("t").read().count() == 4


def test_second_writer_cannot_overwrite_manifest(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_rerun_overwrites_only_its_run_date_partition(output, rows):
    for day, value in [(1, "kept"), (2, "replaced"), (2, None)]:
        output.save_for_run("report", rows((1, 1, value)), date(2025, 1, day))
    table = output.dated_table("report")
    assert_same_rows(
        table.read(), [(1, 1, "kept", date(2025, 1, 1)), (1, 1, None, date(2025, 1, 2))]
    )
    [folder] = map(Path, table.folders([date(2025, 1, 2)]))
    assert folder.name == "run_date=2025-01-02"
    assert (
        "".join(file.read_text() for file in folder.glob("*.json"))
        == '{"key":1,"part":1,"value":null}\n'
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(output, rows):
    table = output.table("t", "part")
    upsert(table, rows((1, 1, "old"), (2, 1, "old"), (3, 2, "old")), ["key"])
    unaffected_folders = table.folders([2])
    upsert(table, rows((1, 3, None), (4, 2, "new")), ["key"])
    assert_same_rows(
        table.read(), [(1, 3, None), (2, 1, "old"), (3, 2, "old"), (4, 2, "new")]
    )
    assert table.folders([2])[:1] == unaffected_folders


def test_insert_if_absent_preserves_existing_rows(output, rows):
    table = output.table("t")
    insert_if_absent(table, rows((1, 5, "old")), ["key"])
    load = insert_if_absent(
        table, rows((1, 1, "new"), (2, 2, "second"), (2, 1, "first")), ["key"], ["part"]
    )
    assert load.rows == 1
    assert_same_rows(table.read(), [(1, 5, "old"), (2, 1, "first")])


def test_replace_groups_clears_selected_groups_without_new_rows(output, rows):
    table = output.table("t")
    table.replace(
        rows(
            (1, 1, "kept"), (2, 2, "replaced"), (3, 3, "emptied"), (4, None, "emptied")
        )
    )
    replace_groups(
        table,
        rows((5, 2, "new")),
        "part",
        table.read().filter(col("key") > 1).select("part"),
    )
    assert_same_rows(table.read(), [(1, 1, "kept"), (5, 2, "new")])


@pytest.mark.parametrize(
    ("count", "checks", "message"),
    [
        (2, {"expected_rows": 3}, "has 2 rows"),
        (0, {"expected_rows": 0}, "is empty"),
        (2, {"expected_rows": 2, "required": ["absent"]}, "lacks the columns absent"),
        (2, {"expected_rows": 2, "key": ["key"]}, "repeat a value of key"),
    ],
)
def test_reconcile_raises_on_invalid_output(rows, count, checks, message):
    with pytest.raises(ReconciliationError, match=message):
        reconcile(rows(*[(1, 1, "a")] * count), **checks)
