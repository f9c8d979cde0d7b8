"""User file ingestion with per-file validation, repair and quality scoring."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    map_values,
    size,
    struct,
    when,
)

from granary.functions.columns import first_matching_label, sum_columns
from granary.functions.numbers import share
from granary.functions.rules import all_not_null, valid_email
from granary.functions.text import normalize_text
from granary.jobs import REPORTING_DATE, job
from granary.operators.combine import union_by_name
from granary.operators.validation import with_unique_flag
from granary.session import checkpoint_table, run_concurrently
from granary.sinks.formats import PARQUET
from granary.sinks.output import Output
from granary.sources.codecs import CsvLayout
from granary.sources.delimited import DelimitedFiles, read_delimited
from granary.sources.landing import filter_files, list_files
from granary.sources.tables import read_table

REQUIRED_FIELDS = ("user_id", "email", "full_name")

# The weights of a file's quality score, and the fraction of clean records that a file must exceed to pass.
COMPLETENESS_WEIGHT = 0.4
UNIQUENESS_WEIGHT = 0.3
VALIDITY_WEIGHT = 0.3
MIN_PASS_RATE = 0.8


def _validate_records(files: DelimitedFiles) -> DataFrame:
    """Return each well-formed record with its validation ``outcome`` and, if quarantined, the ``reason``."""
    records = files.records(REQUIRED_FIELDS, others="other_fields").drop("modified_at")
    records = with_unique_flag(
        records, ["file_path", "user_id"], "is_unique", ["record_no"]
    )
    violations = {
        "missing_value": ~all_not_null(*REQUIRED_FIELDS),
        "invalid_email": ~valid_email("email") & ~valid_email(normalize_text("email")),
        "repeated_user_id": ~col("is_unique"),
    }
    outcome = first_matching_label(
        {"quarantined": all_not_null("reason"), "clean": valid_email("email")}, "fixed"
    )
    return (
        records.withColumn("reason", first_matching_label(violations))
        .withColumn("outcome", outcome)
        .drop("is_unique")
    )


def _file_report(files: DelimitedFiles, records: DataFrame) -> DataFrame:
    other_filled_cells = size(array_remove(map_values("other_fields"), ""))
    filled_cells = sum_columns(
        [
            other_filled_cells,
            *(all_not_null(name).cast("int") for name in REQUIRED_FIELDS),
        ]
    )
    outcome_conditions = {
        f"{name}_records": col("outcome") == name
        for name in ("clean", "fixed", "quarantined")
    }
    counts = records.groupBy("file_path").agg(
        count("*").alias("records"),
        *(
            count_if(has_outcome).alias(name)
            for name, has_outcome in outcome_conditions.items()
        ),
        F.sum(filled_cells).alias("filled_cells"),
        count_distinct(struct("user_id")).alias("user_ids"),
        count_if(valid_email("email")).alias("valid_emails"),
    )
    score = (
        COMPLETENESS_WEIGHT
        * share("filled_cells", col("records") * col("column_count"))
        + UNIQUENESS_WEIGHT * share("user_ids", "records")
        + VALIDITY_WEIGHT * share("valid_emails", "records")
    )
    file_stats = files.audit().join(counts, "file_path", "left").fillna(0)
    return file_stats.select(
        "file_path",
        col("is_valid").alias("structure_valid"),
        "records",
        when(col("is_valid"), col("malformed_records"))
        .otherwise(0)
        .alias("malformed_records"),
        *outcome_conditions,
        score.alias("quality_score"),
        when(share("clean_records", "records") > MIN_PASS_RATE, "PASSED")
        .otherwise("FAILED")
        .alias("gate_status"),
    )


@job
def user_file_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    uri: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    skip_hidden: bool = False,
) -> DataFrame:
    """Validate, repair and score user files from the landing area or ``uri``, and apply a quality gate to each.

    A record is clean if it has an ID that is unique within its file, a name and a valid email. It is fixed if it
    passes once the email is trimmed and lowercased. Both kinds are written to ``accepted_users``. Invalid records,
    malformed records and unusable files are written to ``user_quarantine`` with a reason. ``user_file_report`` scores
    every file before repair, including empty files. ``uri`` may be a directory path or a URI. See ``ingest_folder``
    for ``skip_hidden``.
    """
    if uri:
        source_files = list_files(spark, uri, skip_hidden=skip_hidden)
    else:
        source_files = filter_files(
            read_table(spark, input_dir, "landing_files"), "users"
        )
    chunks = read_delimited(source_files, CsvLayout(delimiter, encoding)).chunks
    files = DelimitedFiles(checkpoint_table(chunks), REQUIRED_FIELDS)
    records = checkpoint_table(_validate_records(files))
    is_rejected = all_not_null("reason")
    email = when(col("outcome") == "fixed", normalize_text("email")).otherwise(
        col("email")
    )
    accepted_df = records.filter(~is_rejected).drop("reason").withColumn("email", email)
    quarantine_df = union_by_name(
        [records.filter(is_rejected).drop("outcome"), files.quarantine()]
    )
    output = Output(spark, output_dir)
    report, *_ = run_concurrently(
        spark,
        partial(
            output.save_for_run,
            "user_file_report",
            _file_report(files, records),
            run_date,
        ),
        partial(output.save_for_run, "accepted_users", accepted_df, run_date, PARQUET),
        partial(
            output.save_for_run, "user_quarantine", quarantine_df, run_date, PARQUET
        ),
    )
    return report
