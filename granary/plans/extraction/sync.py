"""Incremental sync of a source table to another database or to an output table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)

from granary.functions.dates import in_window
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.dedup import last_per_key
from granary.operators.joins import lookup
from granary.session import checkpoint_with_metric
from granary.sinks.merge import upsert
from granary.sinks.output import Output, key_bucket
from granary.sources.bookmarks import RunLog
from granary.sources.database import Database, as_database, extract
from granary.sources.tables import read_as_stored


def _preserve_first_run(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    joined_df = lookup(
        batch, existing.select(key, col("first_run").alias("_first_run")), [key]
    )
    return joined_df.withColumn("first_run", least("_first_run", "first_run")).drop(
        "_first_run"
    )


@job
def sync_table(
    spark: SparkSession,
    source: Database | str,
    output_dir: str,
    table: str,
    key: str,
    time_column: str,
    run_time: datetime,
    target: Database | str | None = None,
    target_table: str | None = None,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Run one incremental sync of a table, and return the updated target table.

    ``source`` is a database, a JDBC URL or an input directory. Rows are written to ``target_table`` (by default
    ``synced_<table>``) in the ``target`` database if given, otherwise in ``output_dir``. The target has the selected
    ``columns``, the key, the time column, and the ``first_run`` and ``last_run`` that loaded each key.

    Only rows with ``time_column`` between the bookmark and ``run_time`` (inclusive) are extracted; the initial load
    also includes rows where it is null. Rows matching ``condition`` are upserted by ``key``. Other keys are untouched,
    so source deletes are not propagated. A null key raises an error. If any rows were loaded, the bookmark advances
    to ``run_time``. Every run is logged in ``bookmarks/<table>_to_<target_table>``, and an interrupted run is retried.
    """
    output = Output(spark, output_dir)
    target_name = target_table or f"synced_{table}"
    run_log = RunLog(output, f"{table}_to_{target_name}")
    with run_log.attempt() as run_no:
        if isinstance(source, Database) or source.startswith("jdbc:"):
            df = as_database(source).window(
                spark, table, time_column, run_log.bookmark, run_time, connections
            )
        else:
            df = read_as_stored(spark, source, table)
        in_sync_window = in_window(
            time_column, run_log.bookmark, run_time, closed="both"
        )
        selected_cols = (
            list(dict.fromkeys([key, *columns, time_column])) if columns else None
        )
        df = extract(
            df.filter(
                in_sync_window
                if run_log.bookmark
                else in_sync_window | isnull(time_column)
            ),
            selected_cols,
            condition,
        )
        latest_df = last_per_key(
            df, [key], [time_column, xxhash64(to_json(struct(*df.columns)))]
        )
        tagged_df = latest_df.withColumns(
            {"first_run": lit(run_no), "last_run": lit(run_no)}
        )
        batch, (row_count, non_null_key_count) = checkpoint_with_metric(
            tagged_df, array(count("*"), count_if(all_not_null(key)))
        )
        if non_null_key_count < row_count:
            raise ValueError(f"{table} has rows without a value in {key}")
        if target:
            as_database(target).upsert(
                batch, target_name, [key], ["first_run"], connections
            )
            synced_df = as_database(target).table(spark, target_name)
        else:
            output_table = output.table(
                target_name, "key_bucket", key_bucket(key), sort_by=[key]
            )
            upsert(
                output_table,
                batch,
                [key],
                lambda existing, incoming: _preserve_first_run(existing, incoming, key),
            )
            synced_df = output_table.read()
        run_log.succeed(run_no, row_count, run_time if row_count else None)
    return synced_df
