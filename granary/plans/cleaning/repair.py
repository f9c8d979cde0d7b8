"""Repairing invalid customer rows, quarantining unrepairable ones, and logging both."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from granary.functions.columns import (
    all_matching_labels,
    as_rows,
    first_matching_label,
    is_true,
)
from granary.functions.rules import in_range, null_or, valid_email
from granary.functions.text import clean_phone, normalize_text
from granary.jobs import REPORTING_DATE, job
from granary.operators.quantiles import global_median
from granary.plans.conventions import COUNTRY_CODE, VALID_AGE_RANGE
from granary.plans.raw_input import read_raw
from granary.session import checkpoint_table, run_concurrently
from granary.sinks.formats import CSV
from granary.sinks.output import Output
from granary.sources.tables import read_table

# Map each repairable column to the label used for its fix in the logs.
REPAIRED_COLUMNS = {
    "email": "email_cleaned",
    "age": "age_filled",
    "phone": "phone_cleaned",
}


def triage_customers(customers: DataFrame) -> DataFrame:
    """Add each row's original validation ``errors``, its ``repaired`` values and its ``outcome``.

    The outcome is clean if the row has no errors, fixed if it passes validation after repair, and quarantined otherwise.
    """
    email, age = col("email"), col("age")
    is_invalid_email = ~valid_email(email)
    has_at_sign = is_true(email.contains("@"))
    errors = {
        "email_format": is_invalid_email & has_at_sign,
        "email_invalid": ~has_at_sign,
        "age_outlier": ~null_or(age, in_range(age, *VALID_AGE_RANGE)),
        "age_missing": age.isNull(),
    }
    repaired = struct(
        when(is_invalid_email, normalize_text(email)).otherwise(email).alias("email"),
        coalesce(age, global_median(customers, "age")).alias("age"),
        clean_phone("phone", COUNTRY_CODE).alias("phone"),
    )
    is_valid_after_repair = valid_email("repaired.email") & in_range(
        "repaired.age", *VALID_AGE_RANGE
    )
    outcome = first_matching_label(
        {"clean": col("errors") == "", "fixed": is_valid_after_repair}, "quarantined"
    )
    validated = customers.withColumns(
        {
            "age": age.cast("double"),
            "errors": all_matching_labels(errors),
            "repaired": repaired,
        }
    )
    return validated.withColumn("outcome", outcome)


@job
def customer_error_handling(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    csv_path: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Repair invalid customer rows where possible, quarantine the rest, and return every row's outcome.

    Each row is written to either ``accepted_customers`` or ``quarantined_customers``; the latter keeps the
    original values and their errors. ``customer_error_log`` lists the fixed and quarantined rows. If
    ``csv_path`` is set, CSV files are read instead of the raw table.
    """
    output = Output(spark, output_dir)
    customers = read_raw(
        output, input_dir, "customers_raw", csv_path, delimiter, encoding, multi_line
    )
    is_quarantined = col("outcome") == "quarantined"
    final_values = {
        name: when(is_quarantined, col(name)).otherwise(col("repaired")[name])
        for name in REPAIRED_COLUMNS
    }
    fix_conditions = {
        fix: ~col(name).eqNullSafe(final_values[name])
        for name, fix in REPAIRED_COLUMNS.items()
    }
    triaged = checkpoint_table(
        triage_customers(customers)
        .withColumns({"fixes": all_matching_labels(fix_conditions), **final_values})
        .drop("repaired")
    )
    accepted = triaged.filter(~is_quarantined).select(customers.columns)
    quarantined = triaged.filter(is_quarantined).select(*customers.columns, "errors")
    error_log = triaged.filter(col("outcome") != "clean").select(
        "row_id", "customer_id", "errors", "fixes", "outcome"
    )
    run_concurrently(
        spark,
        partial(output.save_for_run, "accepted_customers", accepted, run_date, CSV),
        partial(
            output.save_for_run, "quarantined_customers", quarantined, run_date, CSV
        ),
        partial(output.save_for_run, "customer_error_log", error_log, run_date),
    )
    return triaged.select(
        "row_id", "customer_id", "errors", "outcome", *REPAIRED_COLUMNS
    )


@job
def repair_audit_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Write the old and new value of every repaired customer field to ``repair_audit_log``.

    Quarantined rows are excluded because they are not repaired.
    """
    triaged = triage_customers(read_table(spark, input_dir, "customers_raw"))
    changes = as_rows(
        {
            "fix": fix,
            "old_value": col(name).cast("string"),
            "new_value": col("repaired")[name].cast("string"),
        }
        for name, fix in REPAIRED_COLUMNS.items()
    )
    audit_log = (
        triaged.filter(col("outcome") != "quarantined")
        .select("row_id", "customer_id", changes)
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("row_id", "fix", "customer_id", "old_value", "new_value")
    )
    return Output(spark, output_dir).save_for_run(
        "repair_audit_log", audit_log, run_date
    )
