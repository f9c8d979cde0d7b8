"""Helpers for processing text with NumPy in size-bounded batches and converting the results to Arrow arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for the arrays derived from one slice to fit in the CPU cache.
MAX_SLICE_BYTES = 2**19


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of ``texts``, each exceeding ``max_bytes`` by at most one text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes)
    )
    release_memory()


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a non-null text column and any additional columns.

    The UDF is marked non-deterministic only so that Spark evaluates it once, however often its result is referenced.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[rows] for column in columns))
                for rows in iter_text_slices(columns[0])
            ]
        )

    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_row_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)
