"""Arithmetic, binning and aggregates with explicit handling of nulls, empty input and division by zero."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

from granary.functions.columns import ColumnOrName, as_column, first_matching_label

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to two decimal places, rounding ties away from zero."""
    return as_column(amount).cast(MONEY_TYPE)


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(column, lit(0).cast("tinyint"))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total`` as a double, or 0 if the total is 0 or either input is null."""
    return null_to_zero(safe_divide(part, total))


def mean(column: ColumnOrName) -> Column:
    """Compute the unrounded mean of a group. Spark's ``avg`` would round the mean of a decimal column."""
    return safe_divide(F.sum(column), count(column))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts as ``MONEY_TYPE``. Return 0 if there are no non-null values."""
    return to_money(null_to_zero(F.sum(amount)))


def rounded_mean(column: ColumnOrName) -> Column:
    """Compute the group mean of a decimal column to two places, rounding ties away from zero."""
    return to_money(try_divide(F.sum(column), count(column)))


def clamp(
    column: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp values to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    result = as_column(column)
    if low is not None:
        result = when(result < low, low).otherwise(result)
    if high is not None:
        result = when(result > high, high).otherwise(result)
    return result


def bin_label(
    column: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range.

    Bins include their right edge, and the first bin also includes its left edge. With ``right=False``, bins include
    only their left edge.
    """
    if len(edges) != len(set(labels)) + 1 or any(
        low >= high for low, high in pairwise(edges)
    ):
        raise ValueError(
            "Bins need rising edges and one distinct label between each two of them"
        )
    value = as_column(column)
    upper_edges = zip(labels, edges[1:], strict=True)
    bin_conditions = {
        label: value <= edge if right else value < edge for label, edge in upper_edges
    }
    return when(value >= edges[0], first_matching_label(bin_conditions))
