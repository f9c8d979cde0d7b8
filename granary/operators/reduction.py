"""Semi-join reduction: prefilter a large table by a batch's join keys to reduce scan and shuffle volume.

These filters allow false positives but no false negatives, so they must be followed by an exact join.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    substring,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

from granary.functions.columns import all_of, any_of
from granary.session import checkpoint_with_metric

Key = int | str | date

# Capped because every scanned row is checked against each range.
MAX_RANGES = 32

# Number of 512-bit Bloom filter blocks. A full filter takes about 50 MB and has a 3% false positive rate for a batch
# of 30 million keys. Only the blocks that a batch uses are materialized.
BLOOM_BLOCKS = 2**19
_WORDS_PER_BLOCK = 8

# Approximate limit on the number of key buckets. Only their bounds are collected to the driver.
_MAX_BUCKETS = 1024

_STRING_PREFIX_LENGTHS = (256, 64, 48, 32, 24, 20, 16, 14, 12, 10, 8, 6, 4, 2, 1, 0)


def _bucket_expressions(key: Column, data_type: DataType) -> list[Column]:
    """Return expressions that bucket adjacent keys, from finest to coarsest. Empty for unsupported key types."""
    if not isinstance(data_type, IntegralType | DateType | StringType):
        return []
    if isinstance(data_type, StringType):
        return [substring(key, 1, length) for length in _STRING_PREFIX_LENGTHS]
    numeric_key = unix_date(key) if isinstance(data_type, DateType) else key
    return [shiftright(numeric_key.cast("bigint"), bits) for bits in range(0, 64, 4)]


def _place(key: Key) -> int:
    if isinstance(key, str):
        return int.from_bytes(
            key.encode()[: _STRING_PREFIX_LENGTHS[0]].ljust(
                _STRING_PREFIX_LENGTHS[0], b"\0"
            )
        )
    return key.toordinal() if isinstance(key, date) else key


def _cells(
    df: DataFrame, key: str, bucket_expr: Column
) -> list[tuple[Key, Key]] | None:
    """Collect each bucket's min and max key, or return None if a bound has no exact literal (e.g. invalid UTF-8)."""
    is_string = isinstance(df.schema[key].dataType, StringType)
    value = col(key).cast("binary") if is_string else col(key)
    try:
        bounds = (
            df.filter(isnotnull(key))
            .groupBy(bucket_expr)
            .agg(F.min(value), F.max(value))
            .collect()
        )
        return sorted(
            (low.decode(), high.decode()) if is_string else (low, high)
            for _, low, high in bounds
        )
    except (ValueError, OverflowError):
        return None


def _split_at_largest_gaps(
    bounds: Sequence[tuple[Key, Key]], max_ranges: int
) -> list[tuple[Key, Key]]:
    gaps = {
        i: _place(low) - _place(high)
        for i, ((_, high), (low, _)) in enumerate(pairwise(bounds), 1)
    }
    split_points = sorted(
        (i for i, gap in gaps.items() if gap > 1), key=gaps.get, reverse=True
    )[: max_ranges - 1]
    return [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(sorted({0, *split_points, len(bounds)}))
    ]


def apply_bloom_filter(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], blocks: int = BLOOM_BLOCKS
) -> DataFrame:
    """Return the rows whose ``keys`` pass a split-block Bloom filter of the batch's keys. Null counts as a value.

    The filter is a table of at most ``blocks`` rows, so it is safe to broadcast regardless of batch size. Each key sets
    one bit in each word of its block.
    """

    def hash_key(key_columns: Sequence[Column]) -> tuple[Column, list[Column]]:
        bit_hash = xxhash64(lit(1), *key_columns)
        one = lit(1).cast("bigint")
        offsets = (
            shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        )
        return pmod(xxhash64(*key_columns), lit(blocks)), [
            call_function("shiftleft", one, n) for n in offsets
        ]

    block_id, masks = hash_key(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = batch.groupBy(block_id.alias("_block")).agg(
        array(*map(bit_or, masks)).alias("_words")
    )
    block_id, masks = hash_key([col(key) for key in keys])
    all_bits_set = all_of(
        col("_words")[word].bitwiseAND(mask) != 0 for word, mask in enumerate(masks)
    )
    return rows.join(
        broadcast(bloom_filter), (col("_block") == block_id) & all_bits_set, "left_semi"
    )


class KeyedBatch:
    """A batch of checkpointed ``rows``, with at most ``max_ranges`` inclusive ``ranges`` covering its first key.

    Keys are bucketed at the finest granularity that yields few enough non-empty buckets, so an outlier does not widen
    the other ranges. Ranges are then split at the largest gaps between buckets. ``ranges`` is None unless the key is
    an integer, date or string.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_ranges: int = MAX_RANGES
    ) -> None:
        self.keys = list(keys)
        bucket_exprs = _bucket_expressions(col(keys[0]), rows.schema[keys[0]].dataType)
        cardinality_metric = array(
            F.count("*"), *(approx_count_distinct(expr, 0.2) for expr in bucket_exprs)
        )
        self.rows, (_, *bucket_counts) = checkpoint_with_metric(
            rows, cardinality_metric
        )
        candidates = [
            expr
            for expr, count in zip(bucket_exprs, bucket_counts, strict=True)
            if count <= _MAX_BUCKETS
        ]
        bounds = _cells(self.rows, keys[0], candidates[0]) if candidates else None
        self.ranges = bounds and _split_at_largest_gaps(bounds, max_ranges)

    def in_ranges(self, column: str | None = None) -> Column:
        """Return a predicate testing whether the first key, or another ``column`` of its type, is in any range.

        The predicate is pushed down to the scan, skipping most row groups and pages if files are roughly sorted by key.
        """
        if self.ranges is None:
            return lit(True)
        key = col(column or self.keys[0])
        key_type = self.rows.schema[self.keys[0]].dataType
        return any_of(
            key.between(*(lit(str(bound)).cast(key_type) for bound in bounds))
            for bounds in self.ranges
        )

    def likely_related(self, rows: DataFrame) -> DataFrame:
        """Return the rows that fall within the key ranges and pass the batch's Bloom filter."""
        return apply_bloom_filter(rows.filter(self.in_ranges()), self.rows, self.keys)
