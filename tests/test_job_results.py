"""Validate each job against its reference SQL, brute-force implementation or error bounds."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from granary.jobs import get_all_jobs
from granary.plans.quality.profiles import UPDATE_TIME_COLUMNS
from granary.statements import load_statement, statement_files
from tests import brute_force
from tests.support import as_tuples, assert_matches_sql, assert_same_rows, table_rows

pytestmark = pytest.mark.parametrize("data_set", ["sf0.01", "awkward"])


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name in statement_files()]
)
def test_job_matches_reference_sql(job_result, data_sets, name, data_set):
    assert_matches_sql(
        job_result(name, data_set), data_sets[data_set], load_statement(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if hasattr(brute_force, name)]
)
def test_job_matches_brute_force_result(job_result, data_sets, name, data_set):
    expected = list(getattr(brute_force, name)(data_sets[data_set]))
    assert expected
    assert_same_rows(job_result(name, data_set), expected)


@pytest.mark.parametrize("name", ["source_inventory"])
def test_inventory_describes_every_table(job_result, data_sets, name, data_set):
    expected = []
    for table, time_column in UPDATE_TIME_COLUMNS.items():
        rows = table_rows(data_sets[data_set], table)
        last_updated = max(row[time_column] for row in rows if row[time_column])
        age_hours = (datetime(2025, 7, 1) - last_updated).total_seconds() / 3600
        expected.append((table, len(rows), len(rows[0]), last_updated, age_hours))
    result = job_result(name, data_set)
    assert_same_rows(result.drop_columns("size_bytes"), expected)
    assert min(result["size_bytes"].to_pylist()) > 0


@pytest.mark.parametrize("name", ["profile_columns_approx"])
def test_approximate_profile_is_within_error_bounds(
    job_result, data_sets, name, data_set
):
    items = table_rows(data_sets[data_set], "order_items")
    profile = as_tuples(job_result(name, data_set))
    assert [row[0] for row in profile] == [
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_price",
    ]
    for column, count, distinct_count, min_value, max_value, *quartiles in profile:
        assert count == len(items)
        assert is_close_count(distinct_count, len({item[column] for item in items}))
        if column.endswith("_id"):
            assert [min_value, max_value, *quartiles] == [None] * 5
            continue
        values = np.array([float(item[column]) for item in items])
        assert (min_value, max_value) == (values.min(), values.max())
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).mean() <= probability + 0.01
            assert (values <= estimate).mean() >= probability - 0.01


@pytest.mark.parametrize("name", ["unique_visitors_approx"])
def test_visitor_estimates_are_within_error_bounds(
    job_result, data_sets, name, data_set
):
    events_by_period = defaultdict(list)
    for event in table_rows(data_sets[data_set], "web_events"):
        if event_time := event["event_timestamp"]:
            for period in (
                ("day", f"{event_time:%F}"),
                ("month", f"{event_time:%Y-%m}"),
                ("total", "all"),
            ):
                events_by_period[period].append(event)
    estimates = as_tuples(job_result(name, data_set))
    assert sorted(row[:2] for row in estimates) == sorted(events_by_period)
    for grain, period, row_count, visitor_count, session_count in estimates:
        events = events_by_period[grain, period]
        assert row_count == len(events)
        assert is_close_count(
            visitor_count, len({event["user_id"] for event in events} - {None})
        )
        assert is_close_count(
            session_count, len({event["session_id"] for event in events} - {None})
        )


@pytest.mark.parametrize("name", ["feedback_sentiment_score"])
def test_every_review_is_labelled_split_and_scored(
    job_result, data_sets, name, data_set
):
    reviews = {
        row["feedback_id"]: row
        for row in table_rows(data_sets[data_set], "feedback_docs")
    }
    scored_rows = as_tuples(job_result(name, data_set))
    score_by_comment = {}
    assert sorted(row[0] for row in scored_rows) == sorted(reviews)
    for feedback_id, label, split, score in scored_rows:
        rating, comment, day = (
            reviews[feedback_id][field]
            for field in ("rating", "comment_text", "feedback_date")
        )
        is_blank = not (comment or "").strip()
        assert label == (None if rating is None or 2 < rating < 4 else int(rating >= 4))
        is_usable = label is not None and day and not is_blank
        assert split == (
            ("train" if day < datetime(2025, 4, 1) else "test")
            if is_usable
            else "other"
        )
        assert score is None if is_blank else 0 <= score <= 1
        assert score_by_comment.setdefault(comment, score) == score


@pytest.mark.parametrize("name", ["fuzzy_customer_matching"])
def test_fuzzy_matching_assigns_each_account_to_one_person(
    job_result, data_sets, name, data_set
):
    people = job_result(name, data_set)
    accounts = table_rows(data_sets[data_set], "customers_text")
    assert sum(people["accounts"].to_pylist()) == len(accounts)
    assert len(set(people["person_id"].to_pylist())) == people.num_rows < len(accounts)
