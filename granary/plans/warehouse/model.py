"""Business rules for orders, customer and product versions, and sales, shared by loads and reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, upper

from granary.functions.columns import all_of, first_matching_label
from granary.functions.dates import DayRange
from granary.functions.numbers import MONEY_TYPE
from granary.functions.parsing import parse_local_time
from granary.functions.rules import all_not_null, in_range, one_of
from granary.functions.text import (
    digits,
    empty_to_null,
    normalize_text,
    strip,
    title_case,
)
from granary.operators.dedup import last_per_key
from granary.operators.joins import (
    as_of_join,
    broadcast_if_small,
    lookup,
    semi_join_by_id_range,
)
from granary.operators.schema import conform_to_schema
from granary.operators.validation import ValidationResult, split_by_rules
from granary.operators.versions import DailyHistory
from granary.session import checkpoint_table
from granary.sources.tables import read_table

# Order validation constraints and the range covered by the date dimension.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
MAX_ORDER_AMOUNT = 1_000_000
CALENDAR = DayRange(date(2020, 1, 1), date(2030, 12, 31))

CUSTOMERS = DailyHistory(
    "customer_id", ("email", "phone", "city", "country"), "customer_key"
)
PRODUCTS = DailyHistory(
    "product_id", ("product_name", "category", "price"), "product_key"
)

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "country",
    "customer_segment",
)
PRODUCT_STATE_SCHEMA = f"""
    product_id bigint, product_name string, category string, subcategory string, price {MONEY_TYPE}, cost {MONEY_TYPE},
    effective_date date, row_id bigint"""

_NORMALIZERS = {
    "email": lambda email: empty_to_null(normalize_text(email)),
    "phone": lambda phone: empty_to_null(digits(phone)),
    "city": lambda city: title_case(empty_to_null(strip(city))),
    "country": lambda country: upper(empty_to_null(strip(country))),
    "order_date": lambda timestamp: parse_local_time(timestamp.cast("string")),
    "total_amount": lambda amount: amount.try_cast(MONEY_TYPE),
}


def normalize_records(df: DataFrame) -> DataFrame:
    """Normalise the email, phone, city, country, order date and amount columns, where present."""
    return df.withColumns(
        {
            name: func(col(name))
            for name, func in _NORMALIZERS.items()
            if name in df.columns
        }
    )


def validate_orders(order_states: DataFrame) -> ValidationResult:
    """Validate order states, rejecting those with a null date, an out-of-range amount or an unknown status."""
    rules = {
        "order_date": all_not_null("order_date"),
        "total_amount": in_range("total_amount", 0, MAX_ORDER_AMOUNT),
        "status": one_of("status", ORDER_STATUSES),
    }
    return split_by_rules(order_states, rules)


def get_latest_states(extracts: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the most recently extracted state per key. Pass only the needed ``columns`` to reduce shuffle size."""
    output_columns = [key, *columns] if columns else extracts.columns
    projected = extracts.filter(all_not_null(key)).select(
        *dict.fromkeys([*output_columns, "extracted_at"])
    )
    return last_per_key(projected, [key], ["extracted_at"]).select(output_columns)


def filter_latest_orders(order_states: DataFrame, condition: Column) -> DataFrame:
    """Return the orders whose latest state matches ``condition``, such as a time window filter.

    A later state can move an order out of the window, so the condition first selects candidate orders and is
    then reapplied to each candidate's latest state.
    """
    candidates = semi_join_by_id_range(
        order_states, order_states.filter(condition), "order_id"
    )
    return get_latest_states(candidates, "order_id").filter(condition)


def get_orders_for_days(order_states: DataFrame, days: DayRange) -> DataFrame:
    """Return the orders whose latest state has an order date in ``days``."""
    if days.is_bounded:
        return filter_latest_orders(order_states, days.holds("order_date"))
    return get_latest_states(order_states, "order_id")


def get_valid_orders(
    order_states: DataFrame, *columns: str, days: DayRange = DayRange()
) -> DataFrame:
    """Return each order's latest valid state, with ``order_id``, ``order_date``, ``order_day`` and ``columns``."""
    valid_states = validate_orders(order_states).accepted.select(
        "order_id", "order_date", *columns, "extracted_at"
    )
    return (
        get_orders_for_days(valid_states, days)
        .drop("extracted_at")
        .withColumn("order_day", to_date("order_date"))
    )


def read_orders(
    spark: SparkSession, input_dir: str, *columns: str, days: DayRange = DayRange()
) -> DataFrame:
    """Read ``shop_orders`` and apply :func:`get_valid_orders`."""
    return get_valid_orders(
        read_table(spark, input_dir, "shop_orders"), *columns, days=days
    )


def customer_states(extracts: DataFrame) -> DataFrame:
    """Return the latest normalised state per customer and extract date."""
    effective_date = to_date("extracted_at").alias("effective_date")
    states = extracts.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, effective_date, "extracted_at"
    )
    return normalize_records(
        last_per_key(states, ["customer_id", "effective_date"], ["extracted_at"])
    )


def _to_product_states(feed: DataFrame) -> DataFrame:
    cleaned = feed.withColumns(
        {name: empty_to_null(name) for name in ("product_name", "category")}
    )
    return conform_to_schema(
        cleaned, PRODUCT_STATE_SCHEMA, {"file_date": "effective_date"}
    )


def _listed_products(feed: DataFrame) -> DataFrame:
    return feed.filter(all_not_null("product_id")).select(
        "product_id", *PRODUCTS.tracked, "file_date", "row_id"
    )


def product_states(feed: DataFrame) -> DataFrame:
    """Return one state per product and catalogue file date, keeping the last row among duplicates."""
    return _to_product_states(
        last_per_key(_listed_products(feed), ["product_id", "file_date"], ["row_id"])
    )


def current_products(feed: DataFrame) -> DataFrame:
    """Return each product's state from the latest file that contains it."""
    return _to_product_states(
        last_per_key(_listed_products(feed), ["product_id"], ["file_date", "row_id"])
    )


def join_customer_versions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order to the customer version as of its order date; ``effective_date`` is null if none matches."""
    return as_of_join(
        orders,
        customers.drop("expiration_date"),
        "customer_id",
        "order_day",
        "effective_date",
    )


def join_order_lines(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    read_twice: bool = False,
) -> ValidationResult:
    """Join each item to its order, the customer version effective on the order date and its product.

    ``products`` has one row per product, or versions with an ``effective_date`` for an as-of join on the order date.
    Items with no match, or ordered outside the calendar, are rejected with the first ``reason`` that applies.
    Customers are joined to orders before the much larger item table is joined. Set ``read_twice`` to
    checkpoint the join so that reading both accepted and rejected rows does not recompute it.
    """
    order_items = lookup(items, join_customer_versions(orders, customers), ["order_id"])
    catalogue = products.withColumn("is_listed", lit(True))
    if PRODUCTS.start in products.columns:
        versions = catalogue.withColumnRenamed(PRODUCTS.start, "listed_on")
        lines = as_of_join(
            order_items, versions, "product_id", "order_day", "listed_on"
        )
    else:
        lines = lookup(order_items, broadcast_if_small(catalogue), ["product_id"])
    lines = checkpoint_table(lines) if read_twice else lines
    rules = {
        "no_order": all_not_null("order_day"),
        "no_customer_version": all_not_null("effective_date"),
        "no_product": all_not_null("is_listed"),
        "no_date": CALENDAR.holds("order_day"),
    }
    reason = first_matching_label({name: ~is_valid for name, is_valid in rules.items()})
    return ValidationResult(
        lines.filter(all_of(rules.values())),
        lines.withColumn("reason", reason).filter(all_not_null("reason")),
    )
