"""Integrity checks for the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from granary.functions.columns import is_true
from granary.functions.dates import date_from_key
from granary.functions.rules import all_not_null
from granary.jobs import job
from granary.operators.combine import union_by_name
from granary.operators.joins import lookup
from granary.operators.validation import (
    validation_report,
    with_foreign_key_flag,
    with_unique_flag,
)
from granary.operators.versions import DailyHistory, audit_versions
from granary.plans.warehouse.dimensions import customer_dimension, product_dimension
from granary.plans.warehouse.facts import fact_orders_load, read_order_facts
from granary.plans.warehouse.model import CUSTOMERS, PRODUCTS
from granary.sinks.output import Output


def _dimension_report(versions: DataFrame, scd_spec: DailyHistory) -> DataFrame:
    rules = {
        "one_current_version": col("current_versions") == 1,
        "no_inverted_period": col("inverted_count") == 0,
        "no_gap": col("gap_count") == 0,
        "no_overlap": col("overlap_count") == 0,
    }
    return validation_report(
        audit_versions(versions, scd_spec.key, scd_spec.surrogate_key), rules
    )


def _fact_report(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    flagged = (
        with_unique_flag(facts, ["item_id"], "loaded_once", spread_by=["date_key"])
        .transform(
            with_foreign_key_flag,
            "product_key",
            products,
            "product_key",
            "product_exists",
        )
        .transform(lookup, customers, ["customer_key"])
    )
    in_validity_period = date_from_key("date_key").between(
        col("effective_date"), col("expiration_date")
    )
    rules = {
        "loaded_once": col("loaded_once"),
        "product_exists": col("product_exists"),
        "customer_exists": all_not_null("customer_id"),
        "customer_version_in_force": is_true(in_validity_period),
    }
    return validation_report(flagged, rules)


@job
def warehouse_integrity_report(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check validity periods per business key in both SCD2 dimensions, and key integrity per order fact row.

    Run this after date-range loads to detect facts made stale by a late-arriving customer extract.
    If ``warehouse_dir`` is not set, the checks run against a trial load of the input.
    """
    warehouse = Output(spark, warehouse_dir)
    if warehouse_dir is None:
        fact_orders_load(spark, input_dir, warehouse.path)
    customers = customer_dimension(warehouse).read()
    products = product_dimension(warehouse).read()
    reports = {
        "dim_customers": _dimension_report(customers, CUSTOMERS),
        "dim_products": _dimension_report(products, PRODUCTS),
        "fact_orders": _fact_report(read_order_facts(warehouse), customers, products),
    }
    return union_by_name(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
