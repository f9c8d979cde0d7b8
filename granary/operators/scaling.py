"""Numeric scaling and outlier removal.

Global column statistics are attached through a scalar subquery, so the input rows are never shuffled.
The statistics are computed once, before any rows are removed.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, struct, when

from granary.functions.numbers import safe_divide
from granary.operators.quantiles import exact_quantiles


def scale_min_max(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Min-max scale a column to [0, 1], in place or as ``name``. A constant column yields null."""
    bounds = df.agg(
        struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    scaled = safe_divide(
        col(column) - col("_span.low"), col("_span.high") - col("_span.low")
    )
    return (
        df.withColumn("_span", bounds).withColumn(name or column, scaled).drop("_span")
    )


def scale_z_score(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Standardize a column to z-scores using the sample standard deviation, in place or as ``name``.

    A constant column yields null, because its computed standard deviation is only floating-point noise.
    """
    value = col(column).cast("double")
    stddev = when(F.min(value) < F.max(value), stddev_samp(value))
    moments = df.agg(
        struct(avg(value).alias("mean"), stddev.alias("deviation"))
    ).scalar()
    scaled = safe_divide(value - col("_moments.mean"), "_moments.deviation")
    return (
        df.withColumn("_moments", moments)
        .withColumn(name or column, scaled)
        .drop("_moments")
    )


def remove_outliers_iqr(
    df: DataFrame, column: str, threshold: float = 1.5
) -> DataFrame:
    """Keep rows within ``[Q1 - threshold * IQR, Q3 + threshold * IQR]``, inclusive, using exact quartiles.

    Drops nulls and adds ``lower_fence`` and ``upper_fence``.
    """
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * lit(Decimal(str(threshold)))
    fences = struct(
        (q1 - margin).alias("lower_fence"), (q3 + margin).alias("upper_fence")
    )
    quartiles = exact_quantiles(df, column, {"q1": 0.25, "q3": 0.75})
    df_with_fences = df.withColumn("_fences", quartiles.select(fences).scalar()).select(
        *df.columns, "_fences.*"
    )
    return df_with_fences.filter(
        col(column).between(col("lower_fence"), col("upper_fence"))
    )


def remove_outliers_z_score(
    df: DataFrame, column: str, threshold: float = 1.5
) -> DataFrame:
    """Keep rows within ``threshold`` standard deviations of the mean. A constant column has no outliers.

    Drops nulls and adds ``z_score``.
    """
    is_inlier = coalesce(F.abs("z_score") <= threshold, lit(True))
    return scale_z_score(df, column, "z_score").filter(
        col(column).isNotNull() & is_inlier
    )
