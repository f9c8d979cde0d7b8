"""Column profiling and source table inventory jobs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from granary.functions.numbers import to_money
from granary.functions.rules import all_not_null
from granary.jobs import REPORTING_TIME, job
from granary.operators import profiling
from granary.operators.combine import union_by_name
from granary.operators.schema import describe_columns
from granary.session import run_concurrently
from granary.sinks.formats import JSON
from granary.sinks.output import Output
from granary.sources.tables import read_as_stored, read_table, table_size

# Column used to measure the freshness of each source table.
UPDATE_TIME_COLUMNS = {
    "shop_customers": "extracted_at",
    "shop_orders": "extracted_at",
    "order_items": "created_at",
    "feedback_docs": "feedback_date",
    "web_events": "event_timestamp",
    "raw_payloads": "extraction_date",
}


@job
def profile_columns(
    spark: SparkSession, input_dir: str, table: str = "orders_raw"
) -> DataFrame:
    """Compute exact value, null and distinct counts for each column, plus statistics for numeric columns."""
    return profiling.exact_profile(
        read_as_stored(spark, input_dir, table).drop("row_id")
    )


@job
def profile_columns_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile ``order_items``, the largest table, in a single scan with approximate distinct counts and quartiles."""
    items = read_table(spark, input_dir, "order_items")
    return profiling.approximate_profile(
        items, ["order_id", "product_id"], ["quantity", "unit_price", "total_price"]
    )


@job
def profile_top_values(
    spark: SparkSession, input_dir: str, table: str = "customers_text", count: int = 5
) -> DataFrame:
    """List the most frequent values in each string column to help detect placeholder values."""
    df = read_as_stored(spark, input_dir, table)
    return profiling.top_values(
        df, [name for name, data_type in df.dtypes if data_type == "string"], count
    )


@job
def order_status_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise raw order amounts by status. The row with a null status covers all orders."""
    orders = read_table(spark, input_dir, "orders_raw")
    by_status = partial(
        profiling.summary_statistics,
        orders.filter(all_not_null("status")),
        "amount",
        ["status"],
    )
    summary = union_by_name(
        run_concurrently(
            spark, by_status, partial(profiling.summary_statistics, orders, "amount")
        )
    )
    money_cols = {
        f"amount_{name}": to_money(f"amount_{name}")
        for name in ("sum", "min", "max", "range", "median")
    }
    return summary.withColumns(money_cols).select(
        *summary.drop("amount_std").columns, "amount_std"
    )


@job
def source_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Report each source table's row count, column count, size in bytes and freshness at ``as_of``.

    Column names, types and nullability are written to ``source_columns``.
    """
    summaries, schema_dfs = [], []
    for name, time_column in UPDATE_TIME_COLUMNS.items():
        df = read_as_stored(spark, input_dir, name)
        table_name_col = lit(name).alias("table_name")
        summary = profiling.describe_table(
            df, time_column, as_of, table_size(spark, input_dir, name)
        )
        summaries.append(summary.select(table_name_col, "*"))
        schema_dfs.append(describe_columns(df).select(table_name_col, "*"))
    Output(spark, output_dir).save(
        "source_columns", union_by_name(schema_dfs).coalesce(1), JSON
    )
    return union_by_name(summaries)
