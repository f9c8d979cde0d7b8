"""Validation jobs for customers, orders and payment documents."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from granary.functions import rules
from granary.functions.columns import all_of, is_true
from granary.functions.parsing import parse_date
from granary.jobs import REPORTING_DATE, job
from granary.operators.schema import ISSUE_SCHEMA, check_schema
from granary.operators.validation import (
    RuleLevel,
    validation_gate,
    validation_report,
    with_foreign_key_flag,
    with_unique_flag,
)
from granary.plans.conventions import VALID_AGE_RANGE, RAW_ORDER_STATUSES
from granary.plans.raw_input import read_raw
from granary.session import run_concurrently, small_table
from granary.sinks.output import Output
from granary.sources.documents import violations, with_document
from granary.sources.tables import read_payloads, read_table

logger = logging.getLogger(__name__)

# Customer quality gate requirements: expected schema, served cities and minimum adult age.
CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "email": "string",
    "full_name": "string",
    "age": "int",
    "city": "string",
    "phone": "string",
}
SERVED_CITIES = ("Moscow", "SPB", "Kazan", "Ekaterinburg", "Novosibirsk")
ADULT_AGE = 18

# Weight of each validation level in the quality gate score.
STRUCTURE_WEIGHT = 0.3
DOMAIN_WEIGHT = 0.4
BUSINESS_WEIGHT = 0.3

# Expected fields and types of a payment document.
REQUIRED_PAYMENT_FIELDS = {
    "payment_id": "string",
    "order_id": "integer",
    "amount": "decimal",
    "payment_date": "date",
    "status": "string",
}
OPTIONAL_PAYMENT_FIELDS = {"created_at": "date", "updated_at": "date"}


def _customer_rule_levels() -> dict[str, RuleLevel]:
    age = F.col("age").try_cast("double")
    domain_rules = {
        "valid_email": rules.valid_email("email"),
        "valid_phone": rules.valid_phone("phone"),
        "valid_age_range": rules.in_range(age, *VALID_AGE_RANGE),
        "required_fields": rules.all_not_null("customer_id", "email", "full_name"),
        "unique_id": F.col("unique_id"),
    }
    business_rules = {
        "is_adult": rules.null_or("age", rules.in_range(age, low=ADULT_AGE)),
        "valid_city": rules.null_or(
            "city", rules.one_of(F.col("city").cast("string"), SERVED_CITIES)
        ),
        "has_valid_email": rules.valid_email("email"),
    }
    return {
        "domain": RuleLevel(domain_rules, DOMAIN_WEIGHT),
        "business": RuleLevel(business_rules, BUSINESS_WEIGHT),
    }


@job
def customer_validation_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    threshold: float = 0.8,
    csv_path: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Run the pre-load quality gate on raw customer data and write ``customer_validation_report``.

    The gate passes if no required column is missing and, for both the domain and business levels, the fraction
    of rows passing all rules exceeds ``threshold``. Type mismatches are only warnings. Schema issues are written
    to ``customer_structure_findings``. If ``csv_path`` is set, CSV files are read instead of the source table.
    """
    output = Output(spark, output_dir)
    csv_options = (delimiter, encoding, multi_line)
    customers = read_raw(
        output, input_dir, "customers_raw", csv_path, *csv_options, allow_missing=True
    )
    schema_issues = check_schema(customers, CUSTOMER_COLUMNS, CUSTOMER_COLUMNS)
    for issue in schema_issues:
        logger.warning("customers_raw.%s: %s", issue.column_name, issue.message)
    missing = {
        col: lit(None).cast(dtype)
        for col, dtype in CUSTOMER_COLUMNS.items()
        if col not in customers.columns
    }
    salt_cols = ["row_id"] if "row_id" in customers.columns else customers.columns
    flagged = with_unique_flag(
        customers.withColumns(missing), ["customer_id"], "unique_id", salt_cols
    )
    report = validation_gate(
        flagged, _customer_rule_levels(), not missing, STRUCTURE_WEIGHT, threshold
    )
    schema_report = small_table(spark, schema_issues, ISSUE_SCHEMA)
    saved_report, _ = run_concurrently(
        spark,
        partial(output.save_for_run, "customer_validation_report", report, run_date),
        partial(
            output.save_for_run, "customer_structure_findings", schema_report, run_date
        ),
    )
    return saved_report


@job
def order_rule_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Validate raw orders for allowed values, ranges, uniqueness, referential integrity and date ordering.

    Writes row-level flags to ``order_rule_flags`` and per-rule pass rates to ``order_rule_report``.
    """
    customers = read_table(spark, input_dir, "customers_raw")
    products = read_table(spark, input_dir, "product_feed")
    order_date = parse_date("order_date")
    delivery_date = parse_date("delivery_date")
    row_level_rules = {
        "status_allowed": rules.one_of("status", RAW_ORDER_STATUSES),
        "amount_positive": is_true(F.col("amount") > 0),
        "delivery_after_order": rules.null_or(
            "delivery_date", rules.is_after(delivery_date, order_date)
        ),
        "not_in_future": rules.not_in_future(order_date, run_date),
    }
    flagged = (
        read_table(spark, input_dir, "orders_raw")
        .withColumns(row_level_rules)
        .transform(with_unique_flag, ["order_id"], "order_unique", ["row_id"])
        .transform(
            with_foreign_key_flag,
            "customer_id",
            customers,
            "customer_id",
            "customer_exists",
        )
        .transform(
            with_foreign_key_flag,
            "product_id",
            products,
            "product_id",
            "product_exists",
        )
        .select(
            "row_id",
            "status_allowed",
            "amount_positive",
            "order_unique",
            "customer_exists",
            "product_exists",
            "delivery_after_order",
            "not_in_future",
        )
    )
    rule_results = {name: F.col(name) for name in flagged.drop("row_id").columns}
    output = Output(spark, output_dir)
    saved_flags = output.save(
        "order_rule_flags",
        flagged.withColumn("all_valid", all_of(rule_results.values())),
    )
    output.save_for_run(
        "order_rule_report", validation_report(saved_flags, rule_results), run_date
    )
    return saved_flags


@job
def payment_document_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the fields and types of each payment document and partition the output by validity.

    ``checked_payments`` has the partitions ``is_valid=true`` and ``is_valid=false``; invalid documents include
    their violations. ``json_problem`` distinguishes a missing or malformed body from one with an element too
    large to parse.
    """
    payments = with_document(
        read_payloads(spark, input_dir, "payments"), "body", "json_problem"
    )
    violations_col = violations(REQUIRED_PAYMENT_FIELDS, OPTIONAL_PAYMENT_FIELDS)
    validated = payments.select(
        "payload_id", "body", "json_problem", violations_col.alias("violations")
    )
    table = Output(spark, output_dir).table(
        "checked_payments", "is_valid", rebalance=False
    )
    table.replace(validated.withColumn("is_valid", F.col("violations") == ""))
    return table.read().select("payload_id", "is_valid", "violations")
