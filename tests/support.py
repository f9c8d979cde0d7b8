"""Helpers for building small inputs and comparing results."""

import json
import math
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from granary.filesystem import Folder
from granary.operators.schema import to_struct_type
from granary.session import default_settings
from granary.sources.tables import SCHEMAS


def write_table(
    input_dir: Path,
    name: str,
    rows: Iterable[Mapping[str, Any]],
    part: str | None = None,
) -> str:
    """Write a source table or one of its part files, filling omitted columns with null. Return the input directory."""
    path = input_dir / f"{name}.parquet"
    path = path / f"{part}.parquet" if part else path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(to_struct_type(SCHEMAS[name]))
        ),
        path,
    )
    return str(input_dir)


def order(
    order_id: int, day: int, seen: int, status: str = "pending"
) -> dict[str, Any]:
    """Build an order record for customer 1, placed on ``day`` and extracted on ``seen`` (days of January 2025)."""
    placed_at = datetime(2025, 1, day)
    timestamps = {
        "order_date": placed_at,
        "created_at": placed_at,
        "extracted_at": datetime(2025, 1, seen),
    }
    return {
        "order_id": order_id,
        "customer_id": 1,
        "total_amount": Decimal(10),
        "status": status,
        **timestamps,
    }


def failing(df: DataFrame) -> DataFrame:
    """Return the DataFrame with an injected failure that is raised only when its rows are evaluated."""
    return df.filter(assert_true(spark_partition_id() < 0, "made-up failure").isNull())


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Inject a failure just before a write to the table is committed, and assert that the block raises it."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}/manifests"):
            raise RuntimeError("made-up failure")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="made-up failure"
    ):
        yield


def table_rows(input_dir: str | Path, name: str) -> list[dict[str, Any]]:
    """Read a source table's rows without Spark."""
    return pq.read_table(Path(input_dir) / f"{name}.parquet").to_pylist()


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, input_dir: str | Path, sql: str
) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(input_dir, sql)

    def get_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"got {get_schema(actual)}, expected {get_schema(expected)}"
    assert_same_rows(actual, expected)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _iter_scan_counters(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the output row accumulator ID and table name for each source table scan in a logged plan."""
    if match := re.search(r"(\w+)\.parquet]", node["metadata"].get("Location", "")):
        yield from (
            (m["accumulatorId"], match[1])
            for m in node["metrics"]
            if m["name"].endswith("output rows")
        )
    for child in node["children"]:
        yield from _iter_scan_counters(child)


def _aggregate_event_metrics(events: Iterable[dict]) -> Counter:
    metrics, scans = Counter(), {}
    for event in events:
        scans.update(
            _iter_scan_counters(event["sparkPlanInfo"])
            if "sparkPlanInfo" in event
            else ()
        )
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            for counter in event["Task Info"]["Accumulables"]:
                metrics.update(
                    {scans[counter["ID"]]: int(counter["Update"])}
                    if counter["ID"] in scans
                    else {}
                )
    return metrics


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect Spark metrics for the block from an event log. On exit, the yielded counter holds rows ``read`` and
    ``written``, bytes ``shuffled``, and rows read per source table, keyed by table name.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
                yield metrics
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        metrics.update(
            _aggregate_event_metrics(
                map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
            )
        )
    assert metrics["read"]
