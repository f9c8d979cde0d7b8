"""Distributed exact quantiles.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory. This module
instead sorts value counts into range-partitioned blocks and searches only the blocks containing a target rank.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, lit, struct, when

from granary.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    as_rows,
    sum_columns,
)
from granary.operators.ordering import (
    BLOCK_ID_COLUMN,
    SEQUENCE_COLUMN,
    join_block_summary,
    sort_into_blocks,
)

# How to resolve a rank that falls between two values. "discrete" never interpolates: it takes the first value
# whose cumulative distribution reaches the requested probability.
Interpolation = Literal["linear", "lower", "higher", "discrete"]


def _quantile_rank(probability: float, interpolation: Interpolation) -> Column:
    """Return the quantile's 0-based rank among the sorted values, as a decimal to keep it exact."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability lies in 0..1, not at {probability}")
    prob = lit(Decimal(str(probability)))
    total = col("_total")
    return (
        greatest(ceil(prob * total) - 1, lit(0))
        if interpolation == "discrete"
        else prob * (total - 1)
    )


def _interpolate_at_rank(rank: Column, interpolation: Interpolation) -> Column:
    lower = F.max(when(col("_before") <= floor(rank), col("value")))
    higher = F.max(when(col("_before") <= ceil(rank), col("value")))
    weight = F.max(rank % 1)
    interpolated = when(lower == higher, lower).otherwise(
        lower * (1 - weight) + higher * weight
    )
    return {
        "linear": interpolated,
        "lower": lower,
        "higher": higher,
        "discrete": lower,
    }[interpolation]


def quantiles_from_counts(
    counts: DataFrame,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    interpolation: Interpolation = "linear",
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the ``occurrences`` of each non-null ``value`` per group."""
    ranks = {
        name: _quantile_rank(probability, interpolation)
        for name, probability in probabilities.items()
    }
    blocks = sort_into_blocks(
        counts.select(*keys, "value", "occurrences"), [*keys, "value"]
    )
    window = Window.partitionBy(*keys)
    start, size = col("_start"), col("_size")
    target_blocks = (
        blocks.groupBy(BLOCK_ID_COLUMN, *keys)
        .agg(F.sum("occurrences").alias("_size"))
        .withColumns(
            {
                "_start": F.sum(size).over(window.orderBy(BLOCK_ID_COLUMN)) - size,
                "_total": F.sum(size).over(window),
            }
        )
        .filter(
            any_of(
                (start <= ceil(rank)) & (floor(rank) < start + size)
                for rank in ranks.values()
            )
        )
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy(BLOCK_ID_COLUMN, *keys).orderBy(SEQUENCE_COLUMN)
    )
    return (
        join_block_summary(blocks, target_blocks, keys)
        .withColumn("_before", start + running_count - col("occurrences"))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_at_rank(rank, interpolation).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def exact_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    interpolation: Interpolation = "linear",
) -> DataFrame:
    """Compute exact quantiles per group, one column per named probability, ignoring nulls and all-null groups.

    Without ``keys``, the result always has exactly one row. Integers and decimals are interpolated as decimals
    to avoid rounding errors.
    """
    value = as_column(column)
    grouped = df.filter(value.isNotNull()).groupBy(*keys, value.alias("value"))
    return quantiles_from_counts(
        grouped.agg(count("*").alias("occurrences")), probabilities, keys, interpolation
    )


def global_median(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the column's median as a scalar subquery of type double, null if there are no values."""
    return (
        exact_quantiles(df, column, {"median": 0.5})
        .select(col("median").cast("double"))
        .scalar()
    )


def with_quintile_scores(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a quintile score from 1 (lowest) to 5 (highest) for each numeric metric. Ties get the lower score.

    The score is 1 plus the number of quintile boundaries strictly below the value, so rows are not ranked or shuffled.
    """
    unpivoted = df.select(
        as_rows({"score": name, "merit": metric} for name, metric in metrics.items())
    )
    quantiles = {f"border_{quintile}": quintile / 5 for quintile in range(1, 5)}
    boundaries = exact_quantiles(
        unpivoted, "merit", quantiles, ["score"], interpolation="discrete"
    )
    boundary_structs = [
        F.max(when(col("score") == name, struct(*quantiles))).alias(name)
        for name in metrics
    ]
    scores = {
        name: 1
        + sum_columns(
            (metric > col("_borders")[name][boundary]).cast("int")
            for boundary in quantiles
        )
        for name, metric in metrics.items()
    }
    all_boundaries = boundaries.agg(struct(*boundary_structs)).scalar()
    return (
        df.withColumn("_borders", all_boundaries).withColumns(scores).drop("_borders")
    )
