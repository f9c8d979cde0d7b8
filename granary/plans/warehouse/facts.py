"""Fact tables for orders (one row per order line) and feedback (one row per review)."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, substring, to_date, when

from granary.functions.columns import is_true
from granary.functions.dates import DayRange, date_key, date_from_key, time_key
from granary.functions.numbers import to_money
from granary.functions.rules import null_or
from granary.functions.text import empty_to_null
from granary.jobs import job
from granary.operators.dedup import last_per_key
from granary.operators.joins import (
    as_of_join,
    broadcast_if_small,
    distinct_lookup_keys,
    lookup,
    semi_join_by_id_range,
    semi_join,
    anti_join,
)
from granary.operators.reduction import KeyedBatch, apply_bloom_filter
from granary.operators.validation import ValidationResult
from granary.operators.versions import OPEN_END, DailyHistory
from granary.plans.warehouse.dimensions import (
    catch_up_customers,
    customer_dimension,
    load_dimensions,
    product_dimension,
)
from granary.plans.warehouse.model import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    join_order_lines,
    read_orders,
    get_valid_orders,
    validate_orders,
)
from granary.session import checkpoint_table, run_concurrently
from granary.sinks.merge import (
    replace_groups,
    revision_log,
    upsert,
    read_versions_since,
)
from granary.sinks.output import Output
from granary.sinks.table import StoredTable
from granary.sources.batches import DayIndex
from granary.sources.tables import read_table

MAX_LABEL_LENGTH = 50


def _truncate_label(column: str) -> Column:
    return substring(column, 1, MAX_LABEL_LENGTH)


def order_fact_table(output: Output) -> StoredTable:
    """Return the order fact table, partitioned by order date."""
    return output.table("fact_orders", "date_key")


def feedback_fact_table(output: Output) -> StoredTable:
    """Return the review fact table, partitioned by date. Rows keep ``feedback_day`` even outside the calendar."""
    return output.table("fact_feedback", "date_key", sort_by=["feedback_id"])


def index_order_states(input_dir: str, output: Output) -> DayIndex:
    """Return the order states indexed by order date."""
    return DayIndex(input_dir, "shop_orders", "order_date", "order_id", output)


def get_items_for_days(
    items: DayIndex, order_states: DataFrame, orders: DataFrame, days: DayRange
) -> DataFrame:
    """Return the items of the ``orders`` in the date range, using a single scan over a few id ranges.

    Orphan items (no valid order) are included by creation date, or in every load if that date is null.
    """
    if not days.is_bounded:
        return items.rows
    valid_states = validate_orders(order_states).accepted
    order_ids = KeyedBatch(orders.select("order_id"), ["order_id"])
    candidate_items = checkpoint_table(
        items.rows.filter(order_ids.in_ranges() | items.is_around(days))
    )
    period_items = candidate_items.filter(
        null_or("created_at", days.holds("created_at"))
    )
    orphans = anti_join(
        period_items,
        semi_join_by_id_range(valid_states, period_items, "order_id"),
        ["order_id"],
    )
    return semi_join(candidate_items, orders, ["order_id"]).unionByName(orphans)


def _read_customer_keys(output: Output, since: date = date.min) -> DataFrame:
    versions = read_versions_since(customer_dimension(output), since)
    return versions.select("customer_id", "effective_date", "customer_key", "email")


def resolve_order_line_keys(
    output: Output,
    items: DataFrame,
    orders: DataFrame,
    days: DayRange,
    products_as_of_order: bool = False,
    read_twice: bool = False,
) -> ValidationResult:
    """Join items to the orders in the date range and look up their customer and product surrogate keys."""
    customers = _read_customer_keys(output, days.earliest)
    customers = (
        apply_bloom_filter(customers, orders, ["customer_id"])
        if days.is_bounded
        else customers
    )
    dim_products = product_dimension(output)
    columns = ["product_id", "product_key", "price"]
    if products_as_of_order:
        products = read_versions_since(dim_products, days.earliest).select(
            *columns, "effective_date"
        )
    else:
        products = (
            read_versions_since(dim_products, date.max)
            .filter("is_current")
            .select(columns)
        )
    return join_order_lines(items, orders, customers, products, read_twice)


def build_order_facts(lines: DataFrame) -> DataFrame:
    """Map accepted order lines to the fact table schema."""
    return lines.select(
        "item_id",
        "order_id",
        "customer_key",
        "product_key",
        col("email").alias("customer_email"),
        col("price").alias("catalog_price"),
        date_key("order_day").alias("date_key"),
        time_key("order_date").alias("time_key"),
        "quantity",
        to_money("unit_price").alias("unit_price"),
        to_money("total_price").alias("total_amount"),
        empty_to_null(_truncate_label("status")).alias("order_status"),
        empty_to_null(_truncate_label("payment_method")).alias("payment_method"),
    )


def store_order_facts(
    output: Output,
    facts: DataFrame,
    orders: DataFrame,
    order_states: DataFrame,
    days: DayRange,
) -> None:
    """Write the facts for ``orders``, overwriting each partition in ``days`` whose date appears in ``order_states``.

    An order whose date has moved into the range is also removed from its old partition to avoid duplicate lines.
    """
    table = order_fact_table(output)

    def get_partitions(states: DataFrame) -> set[str]:
        return set(
            table.partitions_of(states.select(date_key("order_date").alias("date_key")))
        )

    target_partitions = (
        get_partitions(order_states.filter(days.holds("order_date")))
        if table.exists()
        else set()
    )
    if table.exists() and days.is_bounded:
        old_partitions = (
            get_partitions(semi_join(order_states, orders, ["order_id"]))
            - target_partitions
        )
        old_partitions = set(
            table.partitions_of(
                semi_join(table.read(old_partitions), orders, ["order_id"])
            )
        )
        facts = facts.unionByName(
            anti_join(table.read(old_partitions), orders, ["order_id"])
        )
        target_partitions |= old_partitions
    table.replace_partitions(facts, target_partitions)


def read_order_facts(output: Output, days: DayRange = DayRange()) -> DataFrame:
    """Read the order fact partitions in the date range."""
    table = order_fact_table(output)
    return table.read(
        [
            partition
            for partition in table.partitions()
            if date.fromisoformat(partition) in days
        ]
    )


def _rekey_fact_table(
    table: StoredTable,
    fact_date: Column,
    scd: DailyHistory,
    revisions: DataFrame,
    versions: DataFrame,
    as_of: Column,
) -> None:
    """Update facts with a revised surrogate key, from its ``first_day`` on, to the version effective at ``as_of``."""
    if table.exists() and (since := revisions.agg(F.min("first_day")).first()[0]):
        key = scd.surrogate_key
        revisions = broadcast_if_small(
            revisions.groupBy(key, scd.key).agg(F.min("first_day").alias("first_day"))
        )
        is_stale = is_true(fact_date >= col("first_day"))
        candidates = table.read().filter(fact_date >= since)
        if stale_partitions := table.partitions_of(
            lookup(candidates, revisions, [key]).filter(is_stale)
        ):
            facts = lookup(table.read(stale_partitions), revisions, [key])
            stale_facts = (
                facts.filter(is_stale)
                .drop(*versions.drop(scd.key).columns)
                .withColumn("as_of", as_of)
            )
            rekeyed = as_of_join(
                stale_facts, versions, scd.key, "as_of", scd.start
            ).select(candidates.columns)
            table.replace_partitions(
                facts.filter(~is_stale).select(candidates.columns).union(rekeyed),
                stale_partitions,
            )


def rekey_facts(output: Output) -> None:
    """Rekey order and review facts whose surrogate keys are stale after a dimension merge.

    Customer keys are refreshed on any revision of their version. Product keys change only if their version is dropped.
    """
    customer_log, product_log = map(
        revision_log, (customer_dimension(output), product_dimension(output))
    )
    order_facts = order_fact_table(output)
    order_day = date_from_key("date_key")
    if customer_log.partitions():
        customers = _read_customer_keys(output).withColumnRenamed(
            "email", "customer_email"
        )
        for table, fact_date in (order_facts, order_day), (
            feedback_fact_table(output),
            col("feedback_day"),
        ):
            _rekey_fact_table(
                table,
                fact_date,
                CUSTOMERS,
                customer_log.read(),
                customers,
                as_of=fact_date,
            )
        customer_log.replace(customer_log.read([]))
    if product_log.partitions():
        dropped = (
            product_log.read()
            .filter("is_dropped")
            .withColumn("first_day", lit(CALENDAR.first))
        )
        products = (
            product_dimension(output).read().withColumnRenamed("price", "catalog_price")
        )
        products = products.select(
            "product_id", "effective_date", "product_key", "catalog_price"
        )
        _rekey_fact_table(
            order_facts,
            order_day,
            PRODUCTS,
            dropped,
            products,
            as_of=lit(OPEN_END).cast("date"),
        )
        product_log.replace(product_log.read([]))


def refresh_dimensions(input_dir: str, output: Output) -> None:
    """Update the customer and product dimensions, then rekey the affected facts."""
    load_dimensions(input_dir, output)
    rekey_facts(output)


def store_skipped_items(
    output: Output, lines: DataFrame, items: DataFrame
) -> DataFrame:
    """Write rejected lines to ``rejected_items``, remove any ``items`` no longer rejected, and return the table."""
    rejected = lines.select("item_id", "order_id", "product_id", "reason", "order_day")
    table = output.monthly_table("rejected_items", "order_day")
    if table.exists():
        items = lookup(
            items,
            distinct_lookup_keys(table.read(), "item_id"),
            ["item_id"],
            "left_semi",
        )
    replace_groups(table, rejected, "item_id", items.select("item_id"))
    return table.read()


@job
def fact_orders_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    products_as_of_order: bool = False,
) -> DataFrame:
    """Load one fact per order line into ``fact_orders``, overwriting the loaded dates, and return those facts.

    Each fact references the customer version effective on the order date, so later address changes never
    reattribute past revenue. It references the current product version unless ``products_as_of_order`` is set.
    Both dimensions are refreshed first.
    """
    output = Output(spark, output_dir)
    days = DayRange(first_day, last_day)
    order_states = index_order_states(input_dir, output).around(days)
    orders = get_valid_orders(
        order_states, "customer_id", "status", "payment_method", days=days
    )
    orders, _ = run_concurrently(
        spark,
        partial(checkpoint_table, orders),
        partial(refresh_dimensions, input_dir, output),
    )
    items = read_table(spark, input_dir, "order_items")
    items = (
        semi_join_by_id_range(items, orders, "order_id") if days.is_bounded else items
    )
    lines = resolve_order_line_keys(output, items, orders, days, products_as_of_order)
    store_order_facts(
        output, build_order_facts(lines.accepted), orders, order_states, days
    )
    return read_order_facts(output, days)


@job
def fact_orders_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines that fail referential integrity checks to ``rejected_items``, with the first failure reason.

    The reasons, in order: no_order, no_customer_version (the customer was first extracted after the order
    date, or never), no_product and no_date (the order date is outside the calendar).
    """
    items = read_table(spark, input_dir, "order_items")
    # Only each customer's earliest effective date is needed, so skip building the SCD2 history.
    customers = read_table(spark, input_dir, "shop_customers").groupBy("customer_id")
    first_versions = customers.agg(
        to_date(F.min("extracted_at")).alias("effective_date")
    )
    products = (
        read_table(spark, input_dir, "product_feed").select("product_id").distinct()
    )
    lines = join_order_lines(
        items, read_orders(spark, input_dir, "customer_id"), first_versions, products
    )
    return store_skipped_items(Output(spark, output_dir), lines.rejected, items).drop(
        "order_day"
    )


@job
def fact_feedback_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one fact per review into ``fact_feedback``, using the customer version effective on the review date.

    Reviews from unknown customers or dated outside the calendar are kept with null keys. Reloaded reviews
    overwrite their facts, and other facts are rekeyed if their customer version was revised.
    """
    output = Output(spark, output_dir)
    catch_up_customers(input_dir, output)
    rekey_facts(output)
    reviews = read_table(spark, input_dir, "feedback_docs").withColumns(
        {
            "feedback_day": to_date("feedback_date"),
            "comment_length": length("comment_text"),
        }
    )
    customers = apply_bloom_filter(
        _read_customer_keys(output), reviews, ["customer_id"]
    )
    facts = as_of_join(
        reviews, customers, "customer_id", "feedback_day", "effective_date"
    ).select(
        "feedback_id",
        "customer_key",
        col("email").alias("customer_email"),
        "order_id",
        when(CALENDAR.holds("feedback_day"), date_key("feedback_day")).alias(
            "date_key"
        ),
        "rating",
        _truncate_label("category").alias("feedback_category"),
        "comment_length",
        "feedback_day",
    )
    table = feedback_fact_table(output)
    upsert(table, facts, ["feedback_id"])
    return table.read().drop("feedback_day")


@job
def items_at_catalog_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the price charged on each order line with the catalogue price effective on the order date.

    A catalogue price applies until the product's next entry. Lines sold before their product was listed are
    kept with null catalogue columns.
    """
    items = read_table(spark, input_dir, "order_items").select(
        "item_id", "order_id", "product_id", "unit_price"
    )
    lines = lookup(
        items,
        read_orders(spark, input_dir).select("order_id", "order_day"),
        ["order_id"],
        "inner",
    )
    feed = read_table(spark, input_dir, "product_feed").select(
        "product_id", "file_date", "price", "row_id"
    )
    price_history = last_per_key(feed, ["product_id", "file_date"], ["row_id"]).drop(
        "row_id"
    )
    return as_of_join(
        checkpoint_table(lines), price_history, "product_id", "order_day", "file_date"
    ).select(
        "item_id",
        "product_id",
        "order_day",
        col("file_date").alias("catalog_date"),
        to_money("price").alias("catalog_price"),
        to_money(col("unit_price") - col("price")).alias("price_difference"),
    )
