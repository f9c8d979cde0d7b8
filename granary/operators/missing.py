"""Strategies for dropping and imputing missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    isnan,
    last,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from granary.functions.columns import ColumnOrName, quoted
from granary.operators.joins import broadcast_if_small, lookup
from granary.operators.ordering import (
    BLOCK_ID_COLUMN,
    SEQUENCE_COLUMN,
    join_block_summary,
    repartition_by_block,
    sort_into_blocks,
)
from granary.operators.quantiles import exact_quantiles, global_median
from granary.operators.schema import require_columns

CONSTANT_PREFIX = "constant:"

# Maps each order-dependent strategy to the suffix of its fill_gaps output column.
_ORDERED_STRATEGIES = {"ffill": "forward", "bfill": "backward", "interpolate": "linear"}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. Spark treats NaN as greater than any other number."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: when(~isnan(quoted(name)), quoted(name)) for name in float_columns}
    )


def table_mode(df: DataFrame, column: str) -> Column:
    """Return a column's most frequent non-null value as a scalar subquery. Ties resolve to the smallest value."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("_occurrences"))
    )
    return counts.agg(min_by(column, struct(-col("_occurrences"), column))).scalar()


def _get_fill_value(df: DataFrame, column: str, strategy: str) -> Column:
    if strategy == "mean":
        return df.agg(avg(col(column).cast("double"))).scalar()
    if strategy == "median":
        return global_median(df, column)
    if strategy == "mode":
        return table_mode(df, column)
    if strategy.startswith(CONSTANT_PREFIX):
        return lit(strategy.removeprefix(CONSTANT_PREFIX)).cast(
            df.schema[column].dataType
        )
    raise ValueError(
        f"Unknown strategy {strategy!r} for the missing values of {column}"
    )


def handle_missing(
    df: DataFrame, strategies: Mapping[str, str], order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Apply one strategy per column in the given order, each to the output of the previous one.

    A strategy is ``drop``, ``mean``, ``median``, ``mode``, ``constant:VALUE`` or, given a row ``order``,
    ``ffill``, ``bfill`` or ``interpolate``. Mean, median and interpolation cast the column to double.
    NaN counts as missing, and a column without any known value stays null.
    """
    require_columns(df, strategies)
    df = nan_to_null(df)
    for column, strategy in strategies.items():
        if strategy == "drop":
            df = df.filter(col(column).isNotNull())
        elif strategy in _ORDERED_STRATEGIES:
            filled = col(f"{column}_{_ORDERED_STRATEGIES[strategy]}")
            df = (
                fill_gaps(df, column, order)
                .withColumn(column, filled)
                .select(df.columns)
            )
        else:
            df = df.withColumn(
                column, coalesce(column, _get_fill_value(df, column, strategy))
            )
    return df


def fill_with_group_median(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with the exact median of the row's group, as a double. Rows with a null key are not filled."""
    medians = broadcast_if_small(exact_quantiles(df, column, {"_median": 0.5}, keys))
    filled = coalesce(col(column).cast("double"), col("_median").cast("double"))
    return lookup(df, medians, keys).withColumn(column, filled).drop("_median")


def _known_point(position: Column, value: Column) -> Column:
    """Return a struct of a value and its position in the series, or null if the value is missing."""
    return when(
        value.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )


def _last_known_point(
    point: Column, order: Column, partition_by: Sequence[str] = (), through: int = 0
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, through)
    )
    return last(point, ignorenulls=True).over(window)


def _get_block_boundary_points(blocks: DataFrame, column: str) -> DataFrame:
    """Return each block's offset from sequence number to global position, and the nearest known points outside it."""
    point = _known_point(col(SEQUENCE_COLUMN), col(column))
    summary = blocks.groupBy(BLOCK_ID_COLUMN).agg(
        count("*").alias("rows"),
        F.min(SEQUENCE_COLUMN).alias("first_serial"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )
    offset = (
        F.sum("rows").over(Window.orderBy(BLOCK_ID_COLUMN))
        - col("rows")
        - col("first_serial")
    )
    first_point = _known_point(
        col("first.position") + col("_shift"), col("first.value")
    )
    last_point = _known_point(col("last.position") + col("_shift"), col("last.value"))
    return summary.withColumn("_shift", offset).select(
        BLOCK_ID_COLUMN,
        "_shift",
        _last_known_point(last_point, asc(BLOCK_ID_COLUMN), through=-1).alias(
            "_before"
        ),
        _last_known_point(first_point, desc(BLOCK_ID_COLUMN), through=-1).alias(
            "_after"
        ),
    )


def fill_gaps(df: DataFrame, column: str, order: Sequence[ColumnOrName]) -> DataFrame:
    """Treat the whole table as one series and add filled copies of ``column``.

    ``<column>_forward`` and ``<column>_backward`` hold the forward-filled and backward-filled values.
    For numeric columns, ``<column>_linear`` interpolates by row position; it is null before the first
    known value and forward-filled after the last one. A gap may span any number of blocks.
    """
    if not order:
        raise ValueError(f"Filling {column} from its neighbours needs a row order")
    blocks = sort_into_blocks(df, order)
    position = col(SEQUENCE_COLUMN) + col("_shift")
    point = _known_point(position, col(column))
    nearest_points = {
        "_before": coalesce(
            _last_known_point(point, asc(SEQUENCE_COLUMN), [BLOCK_ID_COLUMN]), "_before"
        ),
        "_after": coalesce(
            _last_known_point(point, desc(SEQUENCE_COLUMN), [BLOCK_ID_COLUMN]), "_after"
        ),
    }
    prev_point = col("_before")
    next_point = col("_after")
    fill_exprs = {
        f"{column}_forward": prev_point["value"],
        f"{column}_backward": next_point["value"],
    }
    if isinstance(df.schema[column].dataType, NumericType):
        start = prev_point["value"].cast("double")
        end = next_point["value"].cast("double")
        fraction = try_divide(
            position - prev_point["position"],
            next_point["position"] - prev_point["position"],
        )
        fill_exprs[f"{column}_linear"] = coalesce(
            start + (end - start) * fraction, start
        )
    joined_df = join_block_summary(
        repartition_by_block(blocks), _get_block_boundary_points(blocks, column)
    )
    return (
        joined_df.withColumns(nearest_points)
        .withColumns(fill_exprs)
        .select(*df.columns, *fill_exprs)
    )
