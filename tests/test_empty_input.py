"""Tests for jobs run on empty source tables."""

import pytest

from granary.jobs import get_all_jobs, requires_only_input
from granary.sinks.reconcile import ReconciliationError

pytestmark = pytest.mark.parametrize("data_set", ["empty"])

CHECKED_EXPORTS = [
    "database_customers_export",
    "feedback_export_round_trip",
    "user_catalog_merge",
]

# Reports that emit one row per rule, column, source, day or minute regardless of input.
FIXED_ROW_COUNTS = {
    "configured_sources_extract": 9,
    "customer_quality_metrics": 15,
    "customer_validation_gate": 10,
    "dim_date_activity": 4018,
    "dim_time_activity": 1440,
    "format_consistency": 7,
    "multi_source_extract": 6,
    "order_status_statistics": 1,
    "profile_columns": 9,
    "profile_columns_approx": 5,
    "source_inventory": 6,
    "user_catalog_statistics": 1,
    "warehouse_integrity_report": 15,
}

OTHER_JOBS = [
    name
    for name, job in get_all_jobs().items()
    if requires_only_input(job) and name not in CHECKED_EXPORTS
]


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_job_completes(job_result, name, data_set):
    assert job_result(name, data_set).num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", CHECKED_EXPORTS)
def test_empty_export_fails_reconciliation(job_result, name, data_set):
    with pytest.raises(ReconciliationError, match="is empty"):
        job_result(name, data_set)


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("customer_validation_gate", "pass_rate", {0.0}),
        ("customer_validation_gate", "gate_status", {"FAILED"}),
        ("customer_quality_metrics", "value", {0.0, 0.5}),
        ("format_consistency", "consistency", {0.0}),
        ("multi_source_extract", "status", {"no_data"}),
        ("profile_columns", "distinct_values", {0}),
        ("profile_columns_approx", "approx_distinct", {0}),
    ],
)
def test_ratios_and_counts_are_zero_for_empty_input(
    job_result, name, data_set, column, values
):
    assert set(job_result(name, data_set)[column].to_pylist()) == values
