"""Tests for incremental merges into SCD Type 2 dimensions and history tables."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, unix_micros

from granary.operators.versions import DailyHistory, TimedHistory, audit_versions
from granary.session import default_settings, small_table
from granary.sinks.merge import merge_history
from granary.sinks.output import Output
from tests.support import assert_same_rows, failing

CITY_HISTORY = DailyHistory("person", ["city"], "version")
OPEN_END_DATE = date(9999, 12, 31)
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
JUNE = date(2025, 6, 15)
DAY = timedelta(days=1)
KEYS_AND_QUARTER_HOURS = st.tuples(st.integers(1, 3), st.integers(0, 40))


@pytest.fixture
def homes(spark, tmp_path):
    """Return an SCD2 dimension where person 1 changes city in March and June and person 2 is unchanged."""
    table = Output(spark, str(tmp_path)).history_table("homes", CITY_HISTORY)
    rows = [
        (1, "A", "new", JANUARY),
        (2, None, "new", JANUARY),
        (1, "B", "new", MARCH),
        (1, "C", "new", JUNE),
    ]
    merge(table, *rows)
    return table


def make_states_df(spark, *rows):
    return small_table(
        spark, rows, "person int, city string, segment string, effective_date date"
    )


def merge(table, *rows):
    merge_history(
        table,
        CITY_HISTORY,
        make_states_df(table.spark, *rows),
        min(row[-1] for row in rows),
    )


FIRST_VERSION = (1, 1, "A", "new", JANUARY, MARCH - DAY, False)
UNCHANGED_VERSION = (2, 2, None, "new", JANUARY, OPEN_END_DATE, True)
SECOND_VERSION = (3, 1, "B", "new", MARCH, JUNE - DAY, False)
THIRD_VERSION = (4, 1, "C", "new", JUNE, OPEN_END_DATE, True)


def test_incremental_load_expires_changed_versions_without_rewriting_old_partitions(
    homes,
):
    old_paths = homes.folders([202502])
    load_date = JUNE + 30 * DAY
    batch = [
        (1, "C", "vip", load_date),
        (2, "A", "vip", load_date),
        (3, "A", "new", load_date),
    ]
    assert_same_rows(
        CITY_HISTORY.change_counts(make_states_df(homes.spark, *batch), homes.read()),
        [(load_date, 1, 1, 1)],
    )
    merge(homes, *batch)
    changed_versions = [
        (2, 2, None, "new", JANUARY, load_date - DAY, False),
        (5, 2, "A", "vip", load_date, OPEN_END_DATE, True),
    ]
    assert_same_rows(
        homes.read(),
        [
            FIRST_VERSION,
            SECOND_VERSION,
            THIRD_VERSION,
            *changed_versions,
            (6, 3, "A", "new", load_date, OPEN_END_DATE, True),
        ],
    )
    assert homes.folders([202502]) == old_paths


def test_replayed_or_failed_load_leaves_history_unchanged(homes):
    merge(homes, (1, "B", "new", MARCH), (1, "B", "vip", MARCH + DAY))
    with pytest.raises(Exception, match="made-up failure"):
        merge_history(
            homes,
            CITY_HISTORY,
            failing(make_states_df(homes.spark, (1, "D", "new", JUNE + DAY))),
            JUNE,
        )
    assert_same_rows(
        homes.read(), [FIRST_VERSION, UNCHANGED_VERSION, SECOND_VERSION, THIRD_VERSION]
    )


def test_change_on_same_effective_date_overwrites_version(homes):
    merge(homes, (1, "D", "new", JUNE))
    assert_same_rows(
        homes.read(),
        [
            FIRST_VERSION,
            UNCHANGED_VERSION,
            SECOND_VERSION,
            (4, 1, "D", "new", JUNE, OPEN_END_DATE, True),
        ],
    )
    merge(homes, (1, "B", "new", JUNE))
    assert_same_rows(
        homes.read(),
        [
            FIRST_VERSION,
            UNCHANGED_VERSION,
            (3, 1, "B", "new", MARCH, OPEN_END_DATE, True),
        ],
    )


def test_late_arriving_record_backdates_version_and_preserves_surrogate_key(homes):
    merge(homes, (1, "C", "new", MARCH + DAY))
    adjusted_versions = [
        (3, 1, "B", "new", MARCH, MARCH, False),
        (4, 1, "C", "new", MARCH + DAY, OPEN_END_DATE, True),
    ]
    assert_same_rows(
        homes.read(), [FIRST_VERSION, UNCHANGED_VERSION, *adjusted_versions]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        KEYS_AND_QUARTER_HOURS, st.sampled_from(["a", "a", "", None]), min_size=60
    )
)
def test_timestamp_scd2_matches_python_reference(spark, observed):
    rows = [
        (key, datetime(2025, 1, 1) + timedelta(minutes=15 * n), observed[key, n])
        for key, n in sorted(observed)
    ]
    change_rows = [
        next(group) for _, group in groupby(rows, key=lambda row: (row[0], row[2]))
    ]
    end_times = [
        next_row[1] if next_row[0] == row[0] else None
        for row, next_row in pairwise(change_rows)
    ] + [None]
    source_df = small_table(
        spark, rows * 2, "key int, valid_from timestamp_ntz, value string"
    )
    expected = [
        (*row, valid_to, valid_to is None)
        for row, valid_to in zip(change_rows, end_times, strict=True)
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(TimedHistory("key", ["value"]).versions(source_df), expected)


def test_skewed_key_is_distributed_across_partitions(spark, many_partitions):
    skewed_df = spark.range(30_000).selectExpr(
        "1 AS key", "timestamp_micros(id) AS valid_from", "id div 3 AS value"
    )
    versions_df = TimedHistory("key", ["value"]).versions(skewed_df)
    rows = versions_df.select(
        unix_micros("valid_from"), unix_micros("valid_to"), spark_partition_id()
    ).collect()
    assert_same_rows([row[:2] for row in rows], pairwise([*range(0, 30_000, 3), None]))
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 0.6 * len(
        rows
    )


def test_audit_versions_detects_gaps_overlaps_and_inverted_ranges(spark):
    periods = {
        "sound": [(JANUARY, MARCH - DAY), (MARCH, OPEN_END_DATE)],
        "gap": [(JANUARY, MARCH), (JUNE, OPEN_END_DATE)],
        "doubled": [(JANUARY, OPEN_END_DATE)] * 3,
        "inverted": [(MARCH, JANUARY)],
    }
    rows = [
        (key, n, start, end, end == OPEN_END_DATE)
        for key in periods
        for n, (start, end) in enumerate(periods[key])
    ]
    schema = "key string, n int, effective_date date, expiration_date date, is_current boolean"
    versions_df = small_table(spark, rows, schema)
    expected = [
        ("sound", 2, 1, 0, 0, 0, True),
        ("gap", 2, 1, 0, 1, 0, False),
        ("doubled", 3, 3, 0, 0, 2, False),
        ("inverted", 1, 0, 1, 0, 0, False),
    ]
    assert_same_rows(audit_versions(versions_df, "key", "n"), expected)
