"""Tests for partitioned JDBC reads, incremental extracts and table sync, using a database embedded in Spark's JVM."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from granary.plans.extraction.configured import extract_new_rows
from granary.plans.extraction.sync import sync_table
from granary.session import small_table
from granary.sinks.output import Output
from tests.support import as_tuples, assert_same_rows, measured_work, stopping_before

FIRST, SECOND, THIRD, FOURTH = (datetime(2025, 1, day) for day in range(1, 5))

KEYS = {
    "bigint": [*range(4000), 2**62, -(2**62), None],
    "int": [*(i**2 for i in range(3500)), *[None] * 500],
    "double": [1.01**i for i in range(4000)],
    "decimal(20,2)": [*(Decimal(i) / 100 for i in range(4000)), Decimal(10**17)],
    "date": [
        *(date(2025, 1, 1) + timedelta(i % 200) for i in range(4000)),
        date(9999, 12, 31),
    ],
    "timestamp_ntz": [
        *(FIRST + timedelta(microseconds=i) for i in range(4000)),
        datetime(1970, 1, 1),
    ],
}


def count_rows_per_partition(df):
    return sorted(
        count for _, count in as_tuples(df.groupBy(spark_partition_id()).count())
    )


@pytest.mark.parametrize("key_type", KEYS)
def test_partitions_stay_balanced_with_outlier_keys(spark, database, key_type):
    keys = [(key,) for key in KEYS[key_type]]
    database.write(small_table(spark, keys, f"id {key_type}"), "T", connections=1)
    df = database.table(spark, "T", "id")
    assert_same_rows(df, keys)
    counts = count_rows_per_partition(df)
    assert len(counts) == 8 and counts[-1] < 1.2 * len(keys) / 8


def test_hot_key_gets_dedicated_partition(spark, database):
    database.write(
        spark.range(3000).selectExpr("if(id % 3 = 0, 1500, id) AS id"),
        "T",
        connections=1,
    )
    *other_counts, hot_key_count = count_rows_per_partition(
        database.table(spark, "T", "id")
    )
    assert (
        hot_key_count == 1000 and sum(other_counts) == 2000 and max(other_counts) < 450
    )


def test_incremental_extract_reads_only_new_rows_from_database(
    spark, tmp_path, database
):
    timestamp_expr = (
        f"TIMESTAMP_NTZ '{FIRST}' + make_interval(0, 0, 0, 0, 0, 0, id) AS at"
    )
    database.write(spark.range(5000).selectExpr("id", timestamp_expr), "EVENTS")

    def run_extract():
        return extract_new_rows(
            spark, "", str(tmp_path), "EVENTS", "at", database=database.url
        ).first()

    assert run_extract().records == 5000
    database.write(spark.range(5000, 5080).selectExpr("id", timestamp_expr), "EVENTS")
    with measured_work(spark) as metrics:
        assert run_extract()[:3] == (2, "EVENTS", 80)
    assert metrics["read"] < 400


@pytest.mark.parametrize(
    "to_database", [True, False], ids=["to a database", "to a stored table"]
)
def test_sync_table_recovers_from_interrupted_and_failed_runs(
    spark, tmp_path, database, to_database
):
    output = Output(spark, str(tmp_path / "out"))

    def run_sync(as_of, *rows):
        source_df = small_table(
            spark, rows, "email string, city string, secret int, changed timestamp_ntz"
        )
        database.write(source_df, "PEOPLE", truncate=True)
        options = {
            "target": database if to_database else None,
            "columns": ["city"],
            "condition": "secret > 0",
        }
        return sync_table(
            spark,
            database.url,
            output.path,
            "PEOPLE",
            "email",
            "changed",
            as_of,
            **options,
        )

    rows = [
        ("a", " Ёж ", 1, FIRST),
        ("A", "", 1, SECOND),
        ("undated", "U", 1, None),
        ("hidden", "H", 0, FIRST),
    ]
    expected = [
        ("a", " Ёж ", FIRST, 1, 1),
        ("A", "", SECOND, 1, 1),
        ("undated", "U", None, 1, 1),
    ]
    assert_same_rows(run_sync(SECOND, *rows, ("new", "N", 1, THIRD)), expected)
    rows = [("a", None, 1, THIRD), *rows[1:], ("new", "N", 1, THIRD)]
    with stopping_before("PEOPLE_to_synced_PEOPLE"):
        run_sync(THIRD, *rows)
    expected = [
        ("a", None, THIRD, 1, 2),
        ("A", "", SECOND, 1, 2),
        expected[2],
        ("new", "N", THIRD, 2, 2),
    ]
    assert_same_rows(run_sync(THIRD, *rows), expected)
    with pytest.raises(ValueError, match="without a"):
        run_sync(FOURTH, ("a", "lost", 1, FOURTH), (None, "X", 1, FOURTH))
    assert_same_rows(run_sync(FOURTH, rows[1]), expected)
    run_log_df = (
        output.table("bookmarks/PEOPLE_to_synced_PEOPLE").read().drop("source_name")
    )
    failed_run = (3, None, THIRD, THIRD, "PEOPLE has rows without a value in email")
    successful_runs = [
        (1, 3, None, SECOND, None),
        (2, 3, SECOND, THIRD, None),
        (4, 0, THIRD, THIRD, None),
    ]
    assert_same_rows(run_log_df, [*successful_runs, failed_run])


def test_failed_upsert_leaves_target_unchanged_and_drops_staging_table(spark, database):
    def upsert(*rows):
        database.upsert(
            small_table(spark, rows, "id int, value int"), "T", ["id"], connections=1
        )

    upsert((1, 1), (2, 2))
    with pytest.raises(Exception, match="duplicate key"):
        upsert((1, 9), (3, 3), (3, 3))
    assert_same_rows(database.table(spark, "T"), [(1, 1), (2, 2)])
    assert_same_rows(
        database.query(
            spark, "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        ),
        [("T",)],
    )
