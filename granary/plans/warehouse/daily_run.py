"""End-to-end daily load, from source extracts to KPIs, dimensions and facts."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    size,
    to_date,
)

from granary.functions.dates import DayRange, date_from_key
from granary.functions.numbers import to_money, null_to_zero
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.combine import union_by_name
from granary.operators.joins import semi_join
from granary.operators.reduction import KeyedBatch
from granary.plans.warehouse.dimensions import fill_date_dimension, fill_time_dimension
from granary.plans.warehouse.facts import (
    index_order_states,
    get_items_for_days,
    resolve_order_line_keys,
    build_order_facts,
    refresh_dimensions,
    store_order_facts,
    store_skipped_items,
    read_order_facts,
)
from granary.plans.warehouse.kpis import (
    KPI_ORDER_COLUMNS,
    store_invalid_orders,
    store_kpis,
)
from granary.plans.warehouse.model import (
    get_latest_states,
    get_valid_orders,
    validate_orders,
)
from granary.session import alongside, checkpoint_table, run_concurrently
from granary.sinks.merge import replace_groups, upsert
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.sources.batches import DayIndex

REPORT_METRICS = (
    "rows_read",
    "rows_invalid",
    "orders_loaded",
    "facts_loaded",
    "fact_revenue",
    "items_skipped",
    "feedback_read",
)


def load_report(
    order_states: DataFrame,
    orders: DataFrame,
    facts: DataFrame,
    skipped_items: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Summarise the rows read, rejected and loaded per ``business_date``."""

    def group_by_day(df: DataFrame, date_column: str) -> GroupedData:
        return df.filter(all_not_null(date_column)).groupBy(
            to_date(date_column).alias("business_date")
        )

    count = F.count("*")
    fact_totals = facts.groupBy("date_key").agg(
        count.alias("facts_loaded"), F.sum("total_amount").alias("fact_revenue")
    )
    metrics = [
        group_by_day(order_states, "order_date").agg(count.alias("rows_read")),
        group_by_day(validate_orders(order_states).rejected, "order_date").agg(
            count.alias("rows_invalid")
        ),
        group_by_day(orders, "order_day").agg(count.alias("orders_loaded")),
        fact_totals.withColumn("business_date", date_from_key("date_key")),
        group_by_day(skipped_items, "order_day").agg(count.alias("items_skipped")),
        group_by_day(reviews, "feedback_date").agg(count.alias("feedback_read")),
    ]
    grouped = union_by_name(metrics).groupBy("business_date")
    totals = grouped.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in REPORT_METRICS)
    )
    has_input_rows = col("rows_read") + col("feedback_read") > 0
    return totals.filter(has_input_rows).withColumn(
        "fact_revenue", to_money("fact_revenue")
    )


def _expand_load_range(
    state_index: DayIndex, loaded_orders: StoredTable, days: DayRange
) -> DayRange:
    """Expand ``days`` to cover the old and new dates of orders moved into or out of it since they were loaded."""
    valid_states = validate_orders(state_index.rows).accepted
    while days.is_bounded and loaded_orders.exists():
        loaded = loaded_orders.read()
        candidate_states = validate_orders(state_index.around(days)).accepted
        order_ids = [
            candidate_states.filter(days.holds("order_date")),
            loaded.filter(days.holds("order_day")),
        ]
        order_ids = KeyedBatch(
            union_by_name(df.select("order_id") for df in order_ids), ["order_id"]
        )
        matching_states = semi_join(
            valid_states.filter(order_ids.in_ranges()), order_ids.rows, order_ids.keys
        )
        latest = get_latest_states(matching_states, "order_id", "order_date")
        order_dates = array_distinct(array("order_day", to_date("order_date")))
        joined = latest.join(loaded.filter(order_ids.in_ranges()), "order_id")
        affected_days = joined.filter(size(order_dates) > 1).select(
            explode(order_dates).alias("day")
        )
        if not (
            extra_days := affected_days.filter(~days.holds("day"))
            .agg(collect_set("day"))
            .first()[0]
        ):
            break
        days = replace(days, extra=(*days.extra, *extra_days))
    return days


@job
def daily_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load the warehouse for a date range (all dates by default) and return the daily load report.

    The KPI table and the four dimensions are updated first, then the facts that reference the dimensions.
    Invalid orders go to ``rejected_orders``, skipped lines to ``rejected_items`` and the report to
    ``load_report``. Each step overwrites its dates atomically and the run is idempotent, so an interrupted run
    can be restarted. If an order's date has moved into or out of the range, both its old and new dates are
    loaded and reported.
    """
    output = Output(spark, output_dir)
    with alongside(spark, partial(refresh_dimensions, input_dir, output)):
        state_index = index_order_states(input_dir, output)
        item_index = DayIndex(input_dir, "order_items", "created_at", "item_id", output)
        review_index = DayIndex(
            input_dir, "feedback_docs", "feedback_date", "feedback_id", output
        )
        loaded_orders = output.monthly_table(
            "loaded_orders", "order_day", sort_by=["order_id"]
        )
        days = _expand_load_range(
            state_index, loaded_orders, DayRange(first_day, last_day)
        )
        candidate_states = state_index.around(days)
        order_states = candidate_states.filter(days.holds("order_date"))
        reviews = review_index.around(days).filter(days.holds("feedback_date"))
        orders = checkpoint_table(
            get_valid_orders(
                candidate_states, *KPI_ORDER_COLUMNS, "payment_method", days=days
            )
        )
        run_concurrently(
            spark,
            partial(fill_date_dimension, output),
            partial(fill_time_dimension, output),
            partial(store_kpis, output, orders, order_states, reviews),
            partial(store_invalid_orders, output, candidate_states, days),
            state_index.update,
            item_index.update,
            review_index.update,
        )
        items = get_items_for_days(item_index, state_index.rows, orders, days)
    lines = resolve_order_line_keys(output, items, orders, days, read_twice=True)
    _, skipped_items = run_concurrently(
        spark,
        partial(
            store_order_facts,
            output,
            build_order_facts(lines.accepted),
            orders,
            candidate_states,
            days,
        ),
        partial(store_skipped_items, output, lines.rejected, items),
    )
    facts = read_order_facts(output, days)
    report_table = output.table("load_report")
    report = load_report(
        order_states,
        orders,
        facts,
        skipped_items.filter(days.holds("order_day")),
        reviews,
    )
    upsert(report_table, report, ["business_date"])
    loaded_days = order_states.select(to_date("order_date"))
    replace_groups(
        loaded_orders, orders.select("order_id", "order_day"), "order_day", loaded_days
    )
    return report_table.read().filter(days.holds("business_date"))
