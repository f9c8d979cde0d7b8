"""Bulk loads outside the star schema: staged SCD2 merges, appends, upserts and inserts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from granary.functions.dates import month_label
from granary.functions.numbers import to_money, money_sum
from granary.functions.parsing import parse_date
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.joins import anti_join
from granary.operators.reduction import KeyedBatch
from granary.operators.validation import split_by_rules
from granary.operators.versions import TimedHistory
from granary.session import checkpoint_table, run_concurrently, small_table
from granary.sinks.merge import (
    delete_and_insert,
    insert_if_absent,
    merge_history,
    get_matching_rows,
    upsert,
)
from granary.sinks.output import Output
from granary.sinks.table import Load, StoredTable
from granary.sources.batches import FileLoad, SourceFiles, split_load_periods
from granary.sources.tables import read_table

CUSTOMER_HISTORY = TimedHistory(
    "customer_id",
    ("customer_name", "email", "phone", "address", "city", "country"),
    "version_id",
)

MONTHLY_FACT_COLUMNS = ("customer_id", "product_id", "quantity", "amount", "status")
ORDER_STATE_COLUMNS = (
    "customer_id",
    "order_date",
    "total_amount",
    "status",
    "payment_method",
)

# A loaded row is uniquely identified by its source file, row number and content hash.
_LINEAGE_COLUMNS = ("file_path", "row_id", "row_hash")


@job
def staged_customer_history_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Stage the customer extracts and merge them into ``customer_history``, a timestamp-grain SCD2 table.

    Unlike the customer dimension, this table records every change, including intraday changes, and compares raw
    values. Each of the ``loads`` batches overwrites ``staging_customers``, merges it and logs its throughput.
    """
    output = Output(spark, output_dir)
    staging = output.table("staging_customers")
    history = output.history_table("customer_history", CUSTOMER_HISTORY)
    states = (
        read_table(spark, input_dir, "shop_customers")
        .withColumn("customer_name", concat_ws(" ", "first_name", "last_name"))
        .select(
            "customer_id",
            *CUSTOMER_HISTORY.tracked,
            col("extracted_at").alias("valid_from")
        )
    )
    for period in split_load_periods(states, "valid_from", loads):
        staging_load = staging.replace(states.filter(period.holds("valid_from")))
        history_load = merge_history(
            history, CUSTOMER_HISTORY, staging.read(), period.first
        )
        output.log_loads([staging_load, history_load])
    return history.read()


def _sync_file_rows(
    table: StoredTable, rows: DataFrame, files: FileLoad, keep_vanished: bool
) -> Load:
    """Insert each file's new rows and, unless ``keep_vanished`` is set, delete rows removed from the file."""
    if files.rewritten is None:
        return table.append(rows, files.load_id)
    existing = checkpoint_table(
        get_matching_rows(table, KeyedBatch(files.rewritten, ["file_path"]))
    )
    removed = (
        existing.limit(0)
        if keep_vanished
        else anti_join(existing, rows, _LINEAGE_COLUMNS)
    )
    return delete_and_insert(
        table,
        removed,
        anti_join(rows, existing, _LINEAGE_COLUMNS),
        _LINEAGE_COLUMNS,
        files.load_id,
    )


def _append_orders(output: Output, keep_vanished: bool, files: FileLoad) -> None:
    orders = files.rows.withColumn(
        "row_hash", xxhash64(to_json(struct(*files.rows.columns)))
    )
    rules = {
        **{name: all_not_null(name) for name in MONTHLY_FACT_COLUMNS},
        "order_date": all_not_null(parse_date("order_date")),
    }
    accepted, rejected = split_by_rules(orders, rules)

    fact_table = output.monthly_table("monthly_orders", "order_date", serial="id")
    # Offset the unique source row ids past the highest stored id to generate new ids without a shuffle.
    new_id = (
        col("row_id")
        - orders.agg(F.min("row_id")).scalar()
        + fact_table.highest_serial()
        + 1
    )
    rows = accepted.select(
        new_id.alias("id"),
        "order_id",
        *MONTHLY_FACT_COLUMNS,
        parse_date("order_date").alias("order_date"),
        *_LINEAGE_COLUMNS
    )
    load, _ = run_concurrently(
        output.spark,
        partial(_sync_file_rows, fact_table, rows, files, keep_vanished),
        partial(
            _sync_file_rows,
            output.table("rejected_monthly_orders"),
            rejected,
            files,
            keep_vanished,
        ),
    )
    output.log_loads([load], files.load_id)


@job
def monthly_orders_bulk_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keep_vanished: bool = False,
) -> DataFrame:
    """Append the raw order files to ``monthly_orders`` and return a summary of each stored month.

    Rows with a missing required value or an invalid date go to ``rejected_monthly_orders``. ``loaded_order_files``
    tracks processed files, so retries and incremental runs never load a row twice.

    If a file was appended to, only its new rows are loaded. If it was corrected, rows removed from it are deleted
    and the rest keep their ids. Set ``keep_vanished`` to skip deletes for feeds that reuse one file name each day.
    """
    output = Output(spark, output_dir)
    files = SourceFiles(spark, input_dir, "orders_raw")
    files.load_each_once(
        output.table("loaded_order_files", "load_no"),
        partial(_append_orders, output, keep_vanished),
    )
    return (
        output.table("monthly_orders")
        .read()
        .groupBy(month_label("order_date").alias("order_month"))
        .agg(
            count("*").alias("records_loaded"),
            count_distinct("id").alias("distinct_ids"),
            F.sum("quantity").alias("quantity_sum"),
            money_sum("amount").alias("amount_sum"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def _current_orders(states: DataFrame) -> DataFrame:
    """Return one row per order with its latest state and earliest load timestamp."""
    latest = states.groupBy("order_id").agg(
        max_by(struct(*ORDER_STATE_COLUMNS), "updated_at").alias("state"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("updated_at").alias("updated_at"),
    )
    return latest.select("order_id", "state.*", "first_loaded_at", "updated_at")


@job
def orders_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the order extracts into ``current_orders`` in ``loads`` batches, keeping one row per order.

    The latest state is kept regardless of arrival order, so replayed and late batches are safe. An order stays in
    the partition of its first load date, and partitions without changes are not rewritten.
    """
    table = Output(spark, output_dir).daily_table(
        "current_orders", "first_loaded_at", sort_by=["order_id"]
    )
    extracted_at = col("extracted_at")
    states = read_table(spark, input_dir, "shop_orders").withColumns(
        {
            "total_amount": to_money("total_amount"),
            "first_loaded_at": extracted_at,
            "updated_at": extracted_at,
        }
    )
    for period in split_load_periods(states, "extracted_at", loads):
        batch = _current_orders(states.filter(period.holds(extracted_at)))
        upsert(
            table,
            batch,
            ["order_id"],
            lambda existing, incoming: _current_orders(existing.unionByName(incoming)),
        )
    return table.read()


@job
def customers_insert_if_absent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Insert customers into ``unique_customers``, deduplicating on exact email match.

    The earliest row for each email is kept and never updated. ``unique_customers_batches`` records the attempted
    and inserted row counts for each of the ``loads`` batches.
    """
    output = Output(spark, output_dir)
    table = output.table("unique_customers", sort_by=["email"])
    customers = read_table(spark, input_dir, "shop_customers").select(
        "email",
        "customer_id",
        "first_name",
        "last_name",
        "city",
        col("extracted_at").alias("inserted_at"),
    )
    for period in split_load_periods(customers, "inserted_at", loads):
        batch = customers.filter(period.holds("inserted_at"))
        load = insert_if_absent(
            table, batch, ["email"], order=["inserted_at", "customer_id"]
        )
        batch_stats = [(period.first, period.last, batch.count(), load.rows)]
        output.table("unique_customers_batches").append(
            small_table(
                spark,
                batch_stats,
                "first_day date, last_day date, attempted bigint, inserted bigint",
            )
        )
    return table.read()
