"""Skew-safe group aggregates and top-k selections that never put a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from granary.functions.columns import ColumnOrName
from granary.operators.joins import lookup

# Number of salt buckets that a skewed group is split across.
SALT_BUCKETS = 1024


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Add aggregates of each row's group; they are null in groups below ``min_rows``. Null keys form a group.

    This is a skew-safe equivalent of a window over ``keys``. Rows are salted by a hash of ``spread_by``,
    ideally their id. Aggregates are replicated for each salt in the group and joined back on key and salt.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)).cast("int")
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.count("*").alias("_rows"), collect_set("_salt").alias("_salts")
    )
    replicated_df = groups.filter(col("_rows") >= min_rows).select(
        *keys, *aggregates, explode("_salts").alias("_salt")
    )
    return lookup(salted_df, replicated_df, [*keys, "_salt"], match_nulls=True).drop(
        "_salt"
    )


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], count: int, rank: str
) -> DataFrame:
    """Return the top ``count`` rows, ranked from 1. Each task keeps only its top rows, which avoids a global sort."""
    return (
        df.orderBy(*order)
        .limit(count)
        .withColumn(rank, row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so a skewed group
    shuffles only a few rows per task.
    """
    ranked_df = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank) <= count)
