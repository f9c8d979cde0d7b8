"""Config-driven extraction: incremental table loads with bookmarks, and parameterized SQL queries."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from granary.functions.dates import in_window
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.combine import union_by_name
from granary.session import run_concurrently, small_table
from granary.sinks.output import Output
from granary.sources.bookmarks import (
    RUN_ERRORS,
    BookmarkedSource,
    RunLog,
    error_summary,
)
from granary.sources.database import (
    Database,
    as_database,
    run_parameterized_query,
    extract,
)
from granary.sources.tables import read_as_stored

logger = logging.getLogger(__name__)

# A database, or a function that reads a table by name.
Tables = Database | Callable[[str], DataFrame]


@dataclass(frozen=True)
class TableSource:
    """Extraction config for a table: its name, timestamp column, and optional column list and SQL filter.

    Late-arriving rows are still extracted if their timestamp is less than ``look_back`` before the bookmark.
    """

    name: str
    time_column: str
    columns: Sequence[str] | None = None
    condition: str | None = None
    look_back: timedelta = timedelta()


SHOP_SOURCES = (
    TableSource(
        "order_items", "created_at", columns=("item_id", "order_id", "total_price")
    ),
    TableSource("web_events", "event_timestamp", condition="event_type = 'purchase'"),
    TableSource("feedback_docs", "feedback_date"),
)
QUARTER_ENDS = (datetime(2025, 1, 1), datetime(2025, 4, 1), datetime(2025, 7, 1))

REPORT_SCHEMA = """
    run_no int, source_name string, records bigint, old_bookmark timestamp_ntz, new_bookmark timestamp_ntz,
    error string"""

ACTIVE_CUSTOMERS_QUERY = """
    WITH customers AS (
        SELECT customer_id, max_by(struct(email, first_name, last_name), extracted_at) AS latest
        FROM shop_customers GROUP BY customer_id
    ), orders AS (
        SELECT max_by(struct(customer_id, status, created_at), extracted_at) AS latest
        FROM shop_orders GROUP BY order_id
    ), matching AS (
        SELECT latest.customer_id, count(*) AS orders
        FROM orders WHERE latest.status = :status AND latest.created_at > :since GROUP BY latest.customer_id
    )
    SELECT customer_id, latest.email, concat(latest.first_name, ' ', latest.last_name) AS full_name,
           coalesce(orders, 0) AS order_count
    FROM customers LEFT JOIN matching USING (customer_id)
    WHERE coalesce(orders, 0) > :min_orders"""
ACTIVE_CUSTOMERS_PARAMS = {
    "status": "delivered",
    "since": datetime(2025, 1, 1),
    "min_orders": 0,
}


def _resolve_columns(source: TableSource, table: DataFrame) -> list[str]:
    requested_columns = source.columns or table.columns
    if missing_columns := [
        name for name in requested_columns if name not in table.columns
    ]:
        logger.warning(
            "%s has no columns %s, so they are skipped",
            source.name,
            ", ".join(missing_columns),
        )
    if len(missing_columns) == len(requested_columns):
        raise ValueError(f"{source.name} has none of the chosen columns")
    return [name for name in requested_columns if name in table.columns]


def _extract_table(
    source: TableSource,
    tables: Tables,
    output: Output,
    start: datetime | None,
    end: datetime | None,
    run_no: int | None,
) -> tuple:
    """Extract one source table and return its report row."""
    bookmarked_source = BookmarkedSource(
        output, source.name, source.time_column, source.look_back
    )
    old_bookmark = bookmarked_source.bookmark
    try:
        with nullcontext() if start else bookmarked_source.attempt(run_no) as run_no:
            if isinstance(tables, Database):
                table = tables.window(
                    output.spark,
                    source.name,
                    source.time_column,
                    start or bookmarked_source.horizon,
                    end,
                )
            else:
                table = tables(source.name)
            is_in_window = all_not_null(source.time_column) & in_window(
                source.time_column, start, end, closed="both"
            )
            filtered = extract(table, condition=source.condition).filter(is_in_window)
            columns = _resolve_columns(source, filtered)
            if start:
                record_count = output.save(
                    f"window_{source.name}", filtered.select(columns)
                ).count()
            else:
                record_count = bookmarked_source.extract(
                    run_no, filtered, columns, read_back=True
                ).rows_taken
    except RUN_ERRORS as error:
        logger.warning("The source %s failed: %s", source.name, error)
        return (
            run_no,
            source.name,
            None,
            old_bookmark,
            old_bookmark,
            error_summary(error),
        )
    return (
        run_no,
        source.name,
        record_count,
        old_bookmark,
        bookmarked_source.bookmark,
        None,
    )


def extract_tables(
    tables: Tables,
    output: Output,
    sources: Sequence[TableSource],
    start: datetime | None = None,
    end: datetime | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Extract the sources concurrently and return one report row per source.

    Rows after each source's bookmark and up to ``end`` are written to ``landed_<name>`` under ``run_no``, which
    defaults to the source's next run number. If ``start`` is set, the inclusive window goes to ``window_<name>``
    instead and bookmarks are not advanced. Rows with a null timestamp are always skipped. A failed source is
    reported and logged with an ``error`` and no row count, and does not stop the others.
    """
    tasks = (
        partial(_extract_table, source, tables, output, start, end, run_no)
        for source in sources
    )
    return small_table(
        output.spark, run_concurrently(output.spark, *tasks), REPORT_SCHEMA
    )


def _get_table_reader(
    spark: SparkSession, input_dir: str, database: Database | str | None
) -> Tables:
    return (
        as_database(database) if database else partial(read_as_stored, spark, input_dir)
    )


@job
def extract_new_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str,
    time_column: str,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    database: Database | str | None = None,
    look_back_hours: float = 0,
) -> DataFrame:
    """Extract a table's rows after its stored bookmark, or from ``start`` through ``end``.

    Reads from the input directory, or from ``database`` (which may be a JDBC URL) with the time filter pushed down.
    Late-arriving rows with a timestamp less than ``look_back_hours`` before the bookmark are extracted exactly once.
    """
    source = TableSource(
        table, time_column, columns, condition, timedelta(hours=look_back_hours)
    )
    return extract_tables(
        _get_table_reader(spark, input_dir, database),
        Output(spark, output_dir),
        [source],
        start,
        end,
    )


@job
def configured_sources_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[TableSource] = SHOP_SOURCES,
    run_ends: Sequence[datetime] = QUARTER_ENDS,
    database: Database | str | None = None,
) -> DataFrame:
    """Extract each table from its own bookmark up to each cutoff in ``run_ends``, and report on every run.

    Reads from the input directory or from ``database``. A failed run is reported with null ``records``, and the
    source's next run picks up its rows. Rerunning the job resumes after each source's last successful run.
    """
    output = Output(spark, output_dir)
    tables = _get_table_reader(spark, input_dir, database)
    last_successful_runs = {
        source.name: RunLog(output, source.name).last_success.run_no
        for source in sources
    }
    for run_no, end in enumerate(run_ends, 1):
        pending_sources = [
            source for source in sources if last_successful_runs[source.name] < run_no
        ]
        extract_tables(tables, output, pending_sources, end=end, run_no=run_no)
    runs = union_by_name(RunLog(output, source.name).outcomes() for source in sources)
    return runs.select(
        "run_no",
        "source_name",
        col("rows_taken").alias("records"),
        "old_bookmark",
        "new_bookmark",
    )


@job
def sql_parameter_extract(
    spark: SparkSession,
    input_dir: str,
    sql: str | None = None,
    tables: Sequence[str] = ("shop_customers", "shop_orders"),
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query against tables in the input directory, binding each ``:name`` parameter from ``values``.

    The default query lists customers with more than ``min_orders`` orders in ``status`` created after ``since``.
    """
    sql, default_params = (
        (ACTIVE_CUSTOMERS_QUERY, ACTIVE_CUSTOMERS_PARAMS) if sql is None else (sql, {})
    )
    sources = {name: read_as_stored(spark, input_dir, name) for name in tables}
    return run_parameterized_query(
        spark, sql, sources, {**default_params, **(values or {})}
    )
