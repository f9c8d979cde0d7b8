"""Incremental extraction jobs: by day, by time window, or by changes since a timestamp."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    to_date,
)

from granary.functions.dates import DayRange, in_window
from granary.functions.numbers import mean, money_sum
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.combine import union_by_name
from granary.operators.joins import (
    find_changed_rows,
    semi_join_by_id_range,
    semi_join,
    anti_join,
)
from granary.plans.warehouse.model import (
    filter_latest_orders,
    get_latest_states,
    get_orders_for_days,
)
from granary.session import (
    checkpoint,
    checkpoint_table,
    run_concurrently,
    repartition_for_parallelism,
)
from granary.sinks.formats import CSV, JSON
from granary.sinks.merge import replace_groups, replace_whole_partitions
from granary.sinks.output import Output
from granary.sources.tables import read_table

DEFAULT_WINDOW = (datetime(2025, 3, 1), datetime(2025, 4, 1))

CONTACT_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "country",
)


def _explode_extract_dates(
    catalogue: DataFrame, dates: DataFrame, look_back_days: int
) -> DataFrame:
    """Explode each catalogue row into one row per extract date whose lookback window includes it.

    ``dates`` has at most one row per calendar day, so it is small enough to broadcast.
    """
    extract_date = explode(sequence("file_date", date_add("file_date", look_back_days)))
    return catalogue.withColumn("extract_date", extract_date).join(
        broadcast(dates), "extract_date", "left_semi"
    )


def _daily_summaries(
    orders: DataFrame, catalogue_counts: DataFrame, dates: DataFrame
) -> DataFrame:
    order_totals = orders.groupBy("extract_date").agg(
        count("*").alias("records"),
        money_sum("total_amount").alias("total_amount"),
        mean("total_amount").alias("avg_amount"),
    )
    record_count = F.sum("count").alias("records")
    product_counts = catalogue_counts.groupBy("extract_date").agg(record_count)
    category_counts = catalogue_counts.groupBy("extract_date", "category").agg(
        record_count
    )
    sections = {
        "orders": dates.join(order_totals, "extract_date", "left").fillna(0),
        "products": dates.join(product_counts, "extract_date", "left").fillna(0),
        "category": category_counts.filter(all_not_null("category")),
    }
    summaries = union_by_name(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    return summaries.select(
        "extract_date", "section", "category", "records", "total_amount", "avg_amount"
    )


@job
def daily_incremental_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    look_back_days: int = 7,
) -> DataFrame:
    """Export and summarise each day's orders and the catalogue rows in its lookback window (a week by default).

    ``daily_orders`` and ``daily_products`` are written as CSV partitioned by day, and ``daily_summaries`` as JSON.
    Rerunning a date range overwrites the output for those days only.
    """
    output = Output(spark, output_dir)
    date_range = DayRange(first_day, last_day)
    order_states = read_table(spark, input_dir, "shop_orders").withColumn(
        "extract_date", to_date("order_date")
    )
    orders = checkpoint_table(
        get_orders_for_days(order_states, date_range).filter(all_not_null("order_date"))
    )
    file_date_range = DayRange(
        first_day and first_day - timedelta(look_back_days), last_day
    )
    feed = read_table(spark, input_dir, "product_feed").filter(
        file_date_range.holds("file_date")
    )

    def get_extract_dates(orders_df: DataFrame) -> DataFrame:
        return (
            orders_df.select("extract_date")
            .union(feed.select("file_date"))
            .filter(date_range.holds("extract_date"))
        )

    dates = checkpoint(get_extract_dates(orders).distinct())
    overwrite_dates = get_extract_dates(order_states)
    products = _explode_extract_dates(
        repartition_for_parallelism(feed), dates, look_back_days
    )
    counts = _explode_extract_dates(
        feed.groupBy("file_date", "category").count(), dates, look_back_days
    )
    get_daily_table = partial(
        output.table, partition_by="extract_date", file_format=CSV
    )
    summary_table = output.table("daily_summaries", file_format=JSON)
    run_concurrently(
        spark,
        partial(
            replace_whole_partitions,
            get_daily_table("daily_orders"),
            orders,
            overwrite_dates,
        ),
        partial(
            replace_whole_partitions,
            get_daily_table("daily_products"),
            products,
            overwrite_dates,
        ),
        partial(
            replace_groups,
            summary_table,
            _daily_summaries(orders, counts, dates),
            "extract_date",
            overwrite_dates,
        ),
    )
    return summary_table.read().filter(date_range.holds("extract_date"))


@job
def order_window_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Extract the orders dated in ``[start, end)``, along with their customers and items.

    Writes ``window_orders``, ``window_customers`` and ``window_items``, and returns the entity IDs they contain.
    The window is half-open, so adjacent windows have no overlaps or gaps. Either bound may be omitted; if both
    are, the window defaults to March 2025.
    """
    output = Output(spark, output_dir)
    window = (start, end) if start or end else DEFAULT_WINDOW
    window_orders = filter_latest_orders(
        read_table(spark, input_dir, "shop_orders"), in_window("order_date", *window)
    )
    orders = output.save("window_orders", window_orders)
    window_customers = semi_join(
        read_table(spark, input_dir, "shop_customers"), orders, ["customer_id"]
    )
    window_items = semi_join_by_id_range(
        read_table(spark, input_dir, "order_items"), orders, "order_id"
    )
    customers, items = run_concurrently(
        spark,
        partial(
            output.save,
            "window_customers",
            get_latest_states(window_customers, "customer_id"),
        ),
        partial(output.save, "window_items", window_items),
    )
    return union_by_name(
        df.select(lit(entity).alias("entity"), col(f"{entity}_id").alias("entity_id"))
        for entity, df in {
            "order": orders,
            "customer": customers,
            "item": items,
        }.items()
    )


@job
def customer_changes_since(
    spark: SparkSession, input_dir: str, since: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Return customers that are new or whose contact details differ from a snapshot taken just before ``since``.

    The result is the delta that brings that snapshot up to date. Changes that were later reverted are excluded.
    """
    extracts = read_table(spark, input_dir, "shop_customers")
    snapshot = get_latest_states(
        extracts.filter(in_window("extracted_at", None, since)),
        "customer_id",
        *CONTACT_DETAILS,
    )
    latest = get_latest_states(
        extracts.filter(in_window("extracted_at", since, None)),
        "customer_id",
        *CONTACT_DETAILS,
    )
    changes = {
        "new": anti_join(latest, snapshot, ["customer_id"]),
        "changed": find_changed_rows(
            latest, snapshot, ["customer_id"], CONTACT_DETAILS
        ),
    }
    return union_by_name(
        df.withColumn("change", lit(change_type)) for change_type, df in changes.items()
    )
