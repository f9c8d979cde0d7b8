"""Data quality metrics.

The metrics are aggregate expressions, so any number of them can be computed in one scan, globally or per group.
Ratios are 0 for empty input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from granary.functions.columns import (
    as_rows,
    first_matching_label,
    is_true,
    sum_columns,
)
from granary.functions.numbers import share
from granary.functions.rules import starts_with_match

# Minimum ratio required for each grade; anything lower is BAD.
COMPLETENESS_GRADES = {"GOOD": 1.0, "WARN": 0.8}
VALIDITY_GRADES = {"GOOD": 0.9, "WARN": 0.7}

# Weight of each metric in a table's weighted score.
SCORE_WEIGHTS = {"completeness": 0.4, "uniqueness": 0.3, "validity": 0.3}


def missing_cells(*columns: str) -> Column:
    """Return the total null count across the columns."""
    return sum_columns(count("*") - count(column) for column in columns)


def completeness(*columns: str) -> Column:
    """Return the fraction of non-null values across the columns. Empty strings count as populated."""
    return share(
        sum_columns(count(column) for column in columns), count("*") * len(columns)
    )


def count_duplicate_rows(*columns: str) -> Column:
    """Count duplicate rows by the given columns, excluding first occurrences. Nulls compare equal."""
    return count("*") - count_distinct(struct(*columns))


def uniqueness(*columns: str) -> Column:
    """Return the ratio of distinct value combinations to total rows. Null counts as a value."""
    return share(count_distinct(struct(*columns)), count("*"))


def validity(rule: Column) -> Column:
    """Return the fraction of rows that pass a rule."""
    return share(count_if(rule), count("*"))


def report_score(columns: Sequence[str], rule: Column | None = None) -> Column:
    """Return the mean of completeness, the non-duplicate rate and, if a rule is given, its pass rate."""
    non_duplicate_rate = 1 - share(count_duplicate_rows(*columns), count("*"))
    components = [
        completeness(*columns),
        non_duplicate_rate,
        *([] if rule is None else [validity(rule)]),
    ]
    return sum_columns(components) / len(components)


def grade(value: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the first grade whose threshold the value meets, or BAD if it meets none."""
    return first_matching_label(
        {name: value >= threshold for name, threshold in thresholds.items()}, "BAD"
    )


def quality_metrics(
    df: DataFrame,
    unique_columns: Sequence[str],
    rules: Mapping[str, Column],
    weights: Mapping[str, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """Build a quality report with one row per ``metric`` and ``subject``, holding its ``value`` and ``grade``.

    Covers the completeness of every column, the uniqueness of ``unique_columns``, the validity of each
    rule, and the dataset's duplicate count, report score and weighted score. The first unique column is
    treated as the primary key and supplies the uniqueness component of the weighted score.
    """
    components = {
        "completeness": completeness(*df.columns),
        "uniqueness": uniqueness(unique_columns[0]),
        "validity": (
            sum_columns(map(validity, rules.values())) / len(rules)
            if rules
            else lit(1.0)
        ),
    }

    def build_row(
        name: str,
        subject: str,
        value: Column,
        thresholds: Mapping[str, float] | None = None,
    ) -> dict:
        grade_label = (
            grade(value, thresholds) if thresholds else lit(None).cast("string")
        )
        return {
            "metric": name,
            "subject": subject,
            "value": value.cast("double"),
            "grade": grade_label,
        }

    metrics = [
        *(
            build_row("completeness", column, completeness(column), COMPLETENESS_GRADES)
            for column in df.columns
        ),
        *(
            build_row("uniqueness", column, uniqueness(column))
            for column in unique_columns
        ),
        *(
            build_row("validity", subject, validity(rule), VALIDITY_GRADES)
            for subject, rule in rules.items()
        ),
        build_row("duplicate_rows", "dataset", count_duplicate_rows(*df.columns)),
        build_row("report_score", "dataset", report_score(df.columns)),
        build_row(
            "weighted_score",
            "dataset",
            sum_columns(components[name] * weight for name, weight in weights.items()),
        ),
    ]
    return df.agg(as_rows(metrics))


def format_consistency_report(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Report, per column, the count and fraction of rows that start with a match of its pattern."""
    rules = {
        column: starts_with_match(column, pattern)
        for column, pattern in patterns.items()
    }
    return df.agg(
        as_rows(
            {
                "column_name": column,
                "total_rows": count("*"),
                "consistent_rows": count_if(rule),
                "consistency": validity(rule),
            }
            for column, rule in rules.items()
        )
    )


def with_row_quality_score(
    df: DataFrame, columns: Sequence[str], rules: Sequence[Column] = ()
) -> DataFrame:
    """Add ``filled_fields``, ``passed_rules`` and ``quality_score`` to each row.

    The score is the mean of the fill rate and the rule pass rate, as a percentage. Without rules, the pass rate is 1.
    """
    counts = {
        "filled_fields": sum_columns(
            col(column).isNotNull().cast("int") for column in columns
        ),
        "passed_rules": sum_columns(is_true(rule).cast("int") for rule in rules),
    }
    pass_rate = col("passed_rules") / len(rules) if rules else lit(1.0)
    score = 100 * (col("filled_fields") / len(columns) + pass_rate) / 2
    return df.withColumns(counts).withColumn("quality_score", score)


def cleaning_summary(
    raw_df: DataFrame, cleaned_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Summarize a cleaning step in one row: rows before, after and removed, and input duplicate and null counts."""
    raw_stats = raw_df.agg(
        count("*").alias("rows_before"),
        count_duplicate_rows(*keys).alias("duplicate_rows"),
        missing_cells(*raw_df.columns).alias("missing_cells"),
    )
    return raw_stats.withColumn(
        "rows_after", cleaned_df.agg(count("*")).scalar()
    ).select(
        "rows_before",
        "rows_after",
        (col("rows_before") - col("rows_after")).alias("rows_removed"),
        "duplicate_rows",
        "missing_cells",
    )
