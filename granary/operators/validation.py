"""Uniqueness and referential integrity checks, validation reports and quality gates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from granary.functions.columns import (
    all_matching_labels,
    all_of,
    as_rows,
    is_true,
    sum_columns,
)
from granary.operators.groups import with_group_aggregates
from granary.operators.joins import distinct_lookup_keys, lookup
from granary.operators.quality import validity

Rules = Mapping[str, Column]

ALL_RULES = "all"


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Every input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class RuleLevel:
    """A set of rules and the weight of its pass rate in the quality gate score."""

    rules: Rules
    weight: float


def split_by_rules(df: DataFrame, rules: Rules) -> ValidationResult:
    """Split rows into accepted and rejected, listing the rules each rejected row failed in ``failed_rules``."""
    failures = {name: ~is_true(rule) for name, rule in rules.items()}
    is_valid = all_of(rules.values())
    return ValidationResult(
        df.filter(is_valid),
        df.filter(~is_true(is_valid)).withColumn(
            "failed_rules", all_matching_labels(failures)
        ),
    )


def with_unique_flag(
    df: DataFrame, keys: Sequence[str], name: str, spread_by: Sequence[str]
) -> DataFrame:
    """Flag rows with a unique key. All rows sharing a duplicate key fail, and nulls compare equal.

    ``spread_by`` lists columns that distinguish the rows of a skewed key, ideally a row ID.
    """
    df_with_counts = with_group_aggregates(
        df, keys, {name: count("*")}, spread_by, min_rows=2
    )
    return df_with_counts.withColumn(name, col(name).isNull())


def with_foreign_key_flag(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str
) -> DataFrame:
    """Flag rows whose foreign key exists in ``parent``. Null keys fail; duplicate parent keys cause no fan-out."""
    parent_keys = (
        distinct_lookup_keys(parent, parent_column)
        .toDF(column)
        .withColumn(name, lit(True))
    )
    return lookup(df, parent_keys, [column]).withColumn(name, col(name).isNotNull())


def _rule_metrics(rules: Rules) -> list[dict[str, object]]:
    return [
        {
            "check_name": name,
            "valid_records": count_if(rule),
            "invalid_records": count("*") - count_if(rule),
            "pass_rate": validity(rule),
        }
        for name, rule in {**rules, ALL_RULES: all_of(rules.values())}.items()
    ]


def validation_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Report valid and invalid row counts and the pass rate per rule and for ``all`` rules, in a single scan."""
    return df.agg(as_rows(_rule_metrics(rules)))


def validation_gate(
    df: DataFrame,
    levels: Mapping[str, RuleLevel],
    schema_is_valid: bool,
    schema_weight: float,
    threshold: float,
) -> DataFrame:
    """Build a :func:`validation_report` per level, adding the table's ``quality_score`` and ``gate_status``.

    The score is the weighted sum of schema validity (1 or 0) and each level's fraction of rows passing all its rules.
    The status is PASSED if the schema is valid and every level's pass rate exceeds the threshold.
    """
    pass_rates = [
        (level.weight, validity(all_of(level.rules.values())))
        for level in levels.values()
    ]
    score = sum_columns(
        [
            lit(schema_weight * schema_is_valid),
            *(rate * weight for weight, rate in pass_rates),
        ]
    )
    passed = all_of(
        [lit(schema_is_valid), *(rate > threshold for _, rate in pass_rates)]
    )
    summary = {
        "quality_score": score,
        "gate_status": when(passed, "PASSED").otherwise("FAILED"),
    }
    rows = [
        {"level": name, **row, **summary}
        for name, level in levels.items()
        for row in _rule_metrics(level.rules)
    ]
    return df.agg(as_rows(rows))
