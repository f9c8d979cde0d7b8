"""Column and table profiling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from granary.functions.columns import ColumnOrName, as_column, as_rows
from granary.functions.dates import hours_between, timestamp_ntz_literal
from granary.functions.numbers import null_to_zero, share
from granary.operators.groups import top_per_group
from granary.operators.joins import lookup
from granary.operators.quantiles import exact_quantiles, quantiles_from_counts
from granary.session import checkpoint

# 2**15 registers give a distinct count with a standard error of about 0.6%.
SKETCH_BITS = 15

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def hll_sketch(column: ColumnOrName) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    value = as_column(column)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value_text`` per ``column_name`` in a single scan."""
    unpivoted = df.select(
        as_rows(
            {"column_name": name, "value_text": col(name).cast("string")}
            for name in columns
        )
    )
    non_null_df = unpivoted.filter(col("value_text").isNotNull())
    return non_null_df.groupBy("column_name", "value_text").agg(
        count("*").alias("occurrences")
    )


def top_values(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return each column's most frequent values with their ``value_rank``, breaking ties by ascending text."""
    order_by = [desc("occurrences"), "value_text"]
    ranked = top_per_group(
        value_counts(df, columns), ["column_name"], order_by, top_n, "value_rank"
    )
    return ranked.select("column_name", "value_rank", "value_text", "occurrences")


def exact_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact non-null, null and distinct counts, plus numeric statistics."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

    def build_column_stats(name: str) -> dict[str, object]:
        numeric_value = (col(name) if name in numeric_columns else lit(None)).cast(
            "double"
        )
        null_count = count("*") - count(name)
        return {
            "column_name": name,
            "kind": "number" if name in numeric_columns else "text",
            "non_null": count(name),
            "missing": null_count,
            "missing_share": share(null_count, count("*")),
            "mean_value": avg(numeric_value),
            "std_value": stddev_samp(numeric_value),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    counts = checkpoint(value_counts(df, df.columns))
    distinct_counts = counts.groupBy("column_name").agg(
        count("*").alias("distinct_values")
    )
    numeric_counts = counts.filter(col("column_name").isin(numeric_columns))
    medians = quantiles_from_counts(
        numeric_counts.withColumn("value", col("value_text").cast("double")),
        {"median_value": 0.5},
        ["column_name"],
    )
    return (
        df.agg(as_rows(map(build_column_stats, df.columns)))
        .join(distinct_counts, "column_name", "left")
        .join(medians, "column_name", "left")
        .select(
            "column_name",
            "kind",
            "non_null",
            "missing",
            "missing_share",
            null_to_zero("distinct_values").alias("distinct_values"),
            "mean_value",
            "std_value",
            "min_value",
            "max_value",
            "median_value",
        )
    )


def approximate_profile(
    df: DataFrame, id_columns: Sequence[str], measure_columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts for all given columns and quartiles for the measure columns.

    Runs in a single scan and shuffles only fixed-size sketches.
    """

    def build_column_stats(name: str) -> dict[str, object]:
        numeric_value = (col(name) if name in measure_columns else lit(None)).cast(
            "double"
        )
        quartiles = percentile_approx(
            numeric_value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY
        )
        return {
            "column_name": name,
            "value_count": count(name),
            "approx_distinct": hll_sketch_estimate(hll_sketch(name)),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "approx_q1": quartiles[0],
            "approx_median": quartiles[1],
            "approx_q3": quartiles[2],
        }

    return df.agg(as_rows(map(build_column_stats, [*id_columns, *measure_columns])))


def summary_statistics(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the ``<column>_`` count, sum, mean, min, max, range, std and median per group.

    Uses the population standard deviation and the upper median, which is always a value from the column.
    """
    stats = {
        "count": count(column),
        "sum": null_to_zero(F.sum(column)),
        "mean": avg(col(column).cast("double")),
        "min": F.min(column),
        "max": F.max(column),
        "range": F.max(column) - F.min(column),
        "std": stddev_pop(column),
    }
    agg_exprs = [expr.alias(f"{column}_{name}") for name, expr in stats.items()]
    summary = df.groupBy(*keys).agg(count("*").alias("row_count"), *agg_exprs)
    medians = exact_quantiles(
        df, column, {f"{column}_median": 0.5}, keys, interpolation="higher"
    )
    if not keys:
        return summary.withColumn(f"{column}_median", medians.scalar())
    return lookup(summary, medians, keys, match_nulls=True)


def describe_table(
    df: DataFrame, time_column: str, as_of: datetime, size_bytes: int | None = None
) -> DataFrame:
    """Return one row with a table's row count, column count, size, last update time and age in hours.

    If ``size_bytes`` is omitted, the size is measured by serializing the rows to JSON, which requires a full scan.
    """
    json_size = null_to_zero(F.sum(octet_length(to_json(struct("*")))))
    last_update = F.max(time_column).cast("timestamp_ntz")
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        last_update.alias("last_update"),
        hours_between(last_update, timestamp_ntz_literal(as_of)).alias("age_hours"),
        (json_size if size_bytes is None else lit(size_bytes))
        .cast("bigint")
        .alias("size_bytes"),
    )
