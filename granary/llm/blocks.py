"""Group billions of small integer records by key without creating a Spark row per record.

A corpus has one record per word, so shuffling them as rows would move several times the corpus size. Records are
instead packed into *cells*: a cell is one row holding a task's records for one *block* of keys as compressed columns.
Spark groups the cells by block, and NumPy processes one block at a time. To keep block sizes bounded, callers scale
the number of blocks with their data and pre-aggregate hot keys before the shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from granary.llm.batches import release_memory
from granary.llm.words import run_starts, mix64

# Records in columnar layout: one array of 64-bit integers per field.
Records = tuple[np.ndarray, ...]

# ``part`` identifies the record type stored in a cell.
CELL_SCHEMA = "block int, part string, columns array<binary>"
_CELL_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "part": pa.string(), "columns": pa.list_(pa.binary())}
)

# Target number of records per block, and number of records a task buffers before emitting them.
BLOCK_RECORDS = 2**19
CHUNK_RECORDS = 2**19

# Each value is encoded in three bytes, with one bit flagging whether six more bytes hold its high bits.
_LOW_BITS = 23


def _to_byte_planes(values: np.ndarray, num_planes: int) -> list[np.ndarray]:
    return [
        (values >> 8 * byte_index).astype(np.uint8) for byte_index in range(num_planes)
    ]


def _compress(column: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress a column as byte planes, least significant first. Most values are small, so they compress well."""
    values = column.astype(np.int64, copy=False).view(np.uint64)
    overflow_indices = np.flatnonzero(values >= 2**_LOW_BITS)
    low = values.astype(np.uint32)
    low[overflow_indices] |= 2**_LOW_BITS
    high = np.concatenate(_to_byte_planes(values[overflow_indices] >> _LOW_BITS, 6))
    stream = compressor.compressobj(3 * len(low) + high.size)
    buffers = [len(low).to_bytes(4, "little")]
    for plane in _to_byte_planes(low, 3):
        buffers += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*buffers, stream.compress(high), stream.flush()])


def _from_byte_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    values = planes[-1].astype(dtype)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def _decompress(payload: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(payload[4:]), np.uint8)
    num_low_bytes = 3 * int.from_bytes(payload[:4], "little")
    low = _from_byte_planes(planes[:num_low_bytes].reshape(3, -1), np.int32)
    overflow_indices = np.flatnonzero(low >= 2**_LOW_BITS)
    values = (low & 2**_LOW_BITS - 1).astype(np.int64)
    values[overflow_indices] |= (
        _from_byte_planes(planes[num_low_bytes:].reshape(6, -1), np.int64) << _LOW_BITS
    )
    return values


def _cells(
    part: str, block_ids: list[int], offsets: list[int], records: Records
) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=1)
    columns = [
        [_compress(field[start:end], compressor) for field in records]
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        [block_ids, [part] * len(block_ids), columns], schema=_CELL_ARROW_SCHEMA
    )


def argsort_by_block(block_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by block id. Records sent together keep this order."""
    offsets = block_ids - block_ids.min(initial=0)
    return np.argsort(
        offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
    )


def _cells_by_block(
    part: str, block_ids: np.ndarray, records: Records
) -> pa.RecordBatch:
    order = argsort_by_block(block_ids)
    starts = np.flatnonzero(run_starts(block_ids[order]))
    sorted_records = tuple(field[order] for field in records)
    return _cells(
        part,
        block_ids[order[starts]].tolist(),
        [*starts.tolist(), len(order)],
        sorted_records,
    )


def _records(cells: Iterable[dict]) -> Iterator[Records]:
    decompressor = zstandard.ZstdDecompressor()
    return (
        tuple(_decompress(column, decompressor) for column in cell["columns"])
        for cell in cells
    )


def _concat_records(batches: Iterable[Records]) -> Records:
    return tuple(map(np.concatenate, zip(*batches, strict=True)))


def chunks(
    batches: Iterable[Records], min_records: int = CHUNK_RECORDS
) -> Iterator[Records]:
    """Concatenate consecutive batches into chunks of at least ``min_records``. The last chunk may be smaller."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered >= min_records:
            chunk = _concat_records(buffer)
            buffer = []
            num_buffered = 0
            yield chunk
    if buffer:
        yield _concat_records(buffer)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each group id in ``range(num_groups)``."""
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, each group's start offset in that order, and the distinct keys.

    ``np.sort`` is several times faster than ``np.argsort``, so the index is packed into the key when it fits.
    """
    index_bits = len(keys).bit_length()
    if keys.dtype == np.int64 and not (keys >> 63 - index_bits).any():
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & 2**index_bits - 1
        sorted_keys = packed >> index_bits
    else:
        sorted_keys = keys[order := np.argsort(keys)]
    starts = np.flatnonzero(run_starts(sorted_keys))
    return order, starts, sorted_keys[starts]


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> Records:
    """Return the sorted distinct keys and the per-key sums of each column."""
    order, starts, distinct_keys = group_by_key(keys)
    return distinct_keys, *(
        np.add.reduceat(column[order], starts, dtype=np.int64) for column in columns
    )


class Block:
    """The cells shuffled to a single block."""

    def __init__(self, cell_batches: Iterable[pa.RecordBatch]) -> None:
        self._cells = [cell for batch in cell_batches for cell in batch.to_pylist()]
        self.number = self._cells[0]["block"]

    def _pieces(self, part: str) -> Iterator[Records]:
        return _records(cell for cell in self._cells if cell["part"] == part)

    def read(self, part: str, num_fields: int) -> Records:
        """Return all records of ``part``. Order is guaranteed only if they came from a single cell."""
        return _concat_records(
            [(np.zeros(0, np.int64),) * num_fields, *self._pieces(part)]
        )

    def chunks(self, part: str) -> Iterator[Records]:
        """Iterate over the records of ``part`` in chunks of bounded size."""
        return chunks(self._pieces(part))

    def keep(self, part: str, *records: np.ndarray) -> pa.RecordBatch:
        """Pack records into a single cell assigned to this block."""
        return _cells(part, [self.number], [0, len(records[0])], records)

    def all_but(self, part: str) -> pa.RecordBatch:
        """Return all cells except those of ``part``, unchanged."""
        return pa.RecordBatch.from_pylist(
            [cell for cell in self._cells if cell["part"] != part], _CELL_ARROW_SCHEMA
        )


def _reroute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split cells assigned to a block range into per-block cells. Each record's last field is its target block id."""
    for batch in batches:
        needs_reroute = batch["block"].to_numpy() < 0
        yield batch.filter(~needs_reroute)
        for (part, _), cells in groupby(
            batch.filter(needs_reroute).to_pylist(), itemgetter("part", "block")
        ):
            for *records, block_ids in chunks(_records(cells)):
                yield _cells_by_block(part, block_ids, tuple(records))


@dataclass(frozen=True)
class Blocks:
    """Hash partitioner that assigns keys to ``count`` blocks.

    With very many blocks, a task would have only a few records per block. Above ``fan_out`` blocks, records are
    therefore shuffled in two stages, first by block range, so that cells stay large at any corpus size.
    """

    count: int
    fan_out: int = 4096

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        num_records: int,
        records_per_block: int = BLOCK_RECORDS,
    ) -> "Blocks":
        """Create a partitioner sized for ``num_records``, with at least one block per core."""
        return cls(
            max(
                math.ceil(num_records / records_per_block),
                spark.sparkContext.defaultParallelism,
            )
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the block id of each key."""
        return ((mix64(keys) >> 32) * np.uint64(self.count) >> 32).view(np.int64)

    def send(
        self, part: str, block_ids: np.ndarray, *records: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into cells for shuffling to their target blocks."""
        if self.count <= self.fan_out:
            return _cells_by_block(part, block_ids, records)
        return _cells_by_block(
            part, -1 - block_ids // math.isqrt(self.count), (*records, block_ids)
        )

    def delivered(self, *cell_dfs: DataFrame) -> DataFrame:
        """Union the DataFrames, rerouting cells where needed so that each targets a single block."""
        cells_df = reduce(DataFrame.union, cell_dfs)
        if self.count <= self.fan_out:
            return cells_df
        return (
            cells_df.hint("rebalance", "block")
            .sortWithinPartitions("part", "block")
            .mapInArrow(_reroute_cells, CELL_SCHEMA)
        )

    def apply(
        self,
        kernel: Callable[[Block], Iterable[pa.RecordBatch]],
        *cell_dfs: DataFrame,
        schema: str = CELL_SCHEMA,
    ) -> DataFrame:
        """Apply ``kernel`` to every block that has cells. The kernel yields new cells or rows matching ``schema``."""

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from kernel(Block(batches))
            release_memory()

        return (
            self.delivered(*cell_dfs)
            .groupBy("block")
            .applyInArrow(apply_kernel, schema)
        )

    def summed(self, cells_df: DataFrame, part: str, *column_names: str) -> DataFrame:
        """Sum records by key, returning one row per key. The first field is the key and must determine the block."""

        def sum_block(block: Block) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                list(sum_by_key(*block.read(part, len(column_names)))),
                names=column_names,
            )

        return self.apply(
            sum_block,
            cells_df,
            schema=", ".join(f"{name} bigint" for name in column_names),
        )


def cells_to_rows(cells_df: DataFrame, part: str, *column_names: str) -> DataFrame:
    """Unpack the cells that blocks stored under ``part`` into one row per record."""

    def unpack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(list(records), names=column_names)
                for records in _records(batch.to_pylist())
            )

    return cells_df.filter(col("part") == part).mapInArrow(
        unpack_cells, ", ".join(f"{name} bigint" for name in column_names)
    )
