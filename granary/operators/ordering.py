"""Row numbering and lead values over a global ordering or a skewed group.

A plain window would move all those rows into one task. These operators range-partition the rows into sorted
blocks, process each block in parallel, and exchange only per-block summaries across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from granary.functions.columns import ColumnOrName
from granary.operators.joins import lookup
from granary.session import checkpoint

BLOCK_ID_COLUMN = "_block"
SEQUENCE_COLUMN = "_serial"


def sort_into_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` into sorted blocks of roughly equal size, one per partition.

    Adds :data:`BLOCK_ID_COLUMN`, which increases with the sort order, and :data:`SEQUENCE_COLUMN`, which is
    consecutive within a block. Range boundaries are sampled, so the result is checkpointed to ensure that
    downstream consumers and retried tasks see the same blocks.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        BLOCK_ID_COLUMN: spark_partition_id(),
        SEQUENCE_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(id_columns))


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block ID for a window over :data:`BLOCK_ID_COLUMN`, avoiding the skew of hash partitioning."""
    return blocks.repartitionById(
        max(blocks.rdd.getNumPartitions(), 1), BLOCK_ID_COLUMN
    )


def join_block_summary(
    blocks: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its summary on the block ID and any grouping ``keys``.

    Without ``keys``, the summary has at most one row per shuffle partition, so it is safe to broadcast.
    """
    if not keys:
        return blocks.join(broadcast(summary), BLOCK_ID_COLUMN)
    return lookup(blocks, summary, [BLOCK_ID_COLUMN, *keys], "inner", match_nulls=True)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, within each group of ``keys`` or globally."""
    blocks = sort_into_blocks(df, [*keys, *order_by])
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(BLOCK_ID_COLUMN)
    ) - col("_rows")
    offsets = (
        blocks.groupBy(BLOCK_ID_COLUMN, *keys)
        .agg(count("*").alias("_rows"), F.min(SEQUENCE_COLUMN).alias("_first"))
        .select(
            BLOCK_ID_COLUMN, *keys, (preceding_rows + 1 - col("_first")).alias("_shift")
        )
    )
    row_number = col(SEQUENCE_COLUMN) + col("_shift")
    return (
        join_block_summary(blocks, offsets, keys)
        .withColumn(name, row_number)
        .drop(BLOCK_ID_COLUMN, SEQUENCE_COLUMN, "_shift")
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    column: str,
    name: str,
) -> DataFrame:
    """Add the lead value of ``column`` per key, ordered by ``order_by``. The last row of each key gets null."""
    blocks = sort_into_blocks(df, [*keys, *order_by])
    row = struct(struct(*keys).alias("key"), col(column).alias("value"))
    first_rows = blocks.groupBy(BLOCK_ID_COLUMN).agg(
        min_by(row, SEQUENCE_COLUMN).alias("_next")
    )
    next_block_first_rows = first_rows.withColumn(
        "_next", lead("_next").over(Window.orderBy(BLOCK_ID_COLUMN))
    )
    next_row = coalesce(
        lead(row).over(Window.partitionBy(BLOCK_ID_COLUMN).orderBy(SEQUENCE_COLUMN)),
        "_next",
    )
    return (
        join_block_summary(repartition_by_block(blocks), next_block_first_rows)
        .withColumn("_next", next_row)
        .withColumn(name, when(col("_next.key") == struct(*keys), col("_next.value")))
        .drop(BLOCK_ID_COLUMN, SEQUENCE_COLUMN, "_next")
    )
