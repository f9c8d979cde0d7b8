"""Internal pattern matching: find the occurrences of one substring of a sequence within another.

The suffixes that start with a substring form a contiguous range of the suffix array, so finding its next occurrence
from a given position is a range successor query. Every method is vectorised over an array of queries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from granary.llm.words import run_starts

# Number of blocks queried per batch. Bounds working memory regardless of the sequence length.
BLOCKS_AT_ONCE = 2**13


class _RankBitVector:
    """A bit vector with rank queries that uses two bits per flag.

    Each 64-bit word holds 32 flags in its lower half and the count of all earlier set flags in its upper half.
    """

    def __init__(self, flags: np.ndarray) -> None:
        packed = np.zeros(4 * (len(flags) // 32 + 1), np.uint8)
        packed[: (len(flags) + 7) // 8] = np.packbits(flags, bitorder="little")
        counts = np.bitwise_count(packed.view("<u4")).astype(np.int64)
        self._words = np.cumsum(counts) - counts << 32 | packed.view("<u4")
        self.total = int(counts.sum())

    def before(self, places: np.ndarray) -> np.ndarray:
        """Count the set flags before each index in ``places``."""
        words = self._words.take(places >> 5)
        return (words >> 32) + np.bitwise_count(
            words & (np.int64(1) << (places & 31)) - 1
        )


class WaveletTree:
    """Range successor queries over a permutation of 0, 1, 2, ..., with the tree's nodes laid out level by level."""

    def __init__(self, values: np.ndarray) -> None:
        self._size = len(values)
        self._zeros: dict[int, _RankBitVector] = {}
        for bit in reversed(range(self._size.bit_length())):
            is_zero = values & 1 << bit == 0
            self._zeros[bit] = _RankBitVector(is_zero)
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successors(self, ranges: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``least`` in each slice ``ranges[0]:ranges[1]``, or the tree size if none."""
        n_smaller = self._count_below(ranges, np.minimum(least, self._size))
        has_successor = n_smaller < ranges[1] - ranges[0]
        result = np.full(len(least), self._size)
        result[has_successor] = self._select(
            ranges[:, has_successor], n_smaller[has_successor]
        )
        return result

    def _count_below(self, ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(bounds), np.int64)
        for bit, zeros in self._zeros.items() if len(bounds) else ():
            left = zeros.before(ranges)
            goes_right = bounds & 1 << bit > 0
            counts += goes_right * (left[1] - left[0])
            ranges = np.where(goes_right, zeros.total + ranges - left, left)
        return counts

    def _select(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for zeros in self._zeros.values() if len(ranks) else ():
            left = zeros.before(ranges)
            goes_right = ranks >= left[1] - left[0]
            ranks = ranks - goes_right * (left[1] - left[0])
            values = 2 * values + goes_right
            ranges = np.where(goes_right, zeros.total + ranges - left, left)
        return values


class Progressions(NamedTuple):
    """Arithmetic progressions: each ``block`` occurs ``count`` times in a window, from ``first`` and ``step`` apart."""

    block: np.ndarray
    first: np.ndarray
    step: np.ndarray
    count: np.ndarray


class SuffixIndex:
    """A wavelet tree over the suffix array of an integer sequence, which must end in a unique sentinel.

    Suffixes are sorted by prefix doubling. The ranks at each *level* ``k`` are retained: they identify the substrings
    of length ``2**k`` and give the start of each one's suffix array range. All substrings at the last level are unique.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._size = len(symbols)
        self._ranks: list[np.ndarray] = []
        suffixes = np.arange(self._size, dtype=np.int32)
        ranks = np.zeros(self._size, np.int32)
        slots = np.arange(self._size)
        tied = np.arange(self._size)
        keys = symbols
        while len(tied):
            order = np.argsort(keys)
            suffixes[slots] = tied = tied[order]
            group_starts = np.flatnonzero(run_starts(keys[order]))
            group_sizes = np.diff(group_starts, append=len(tied))
            ranks = ranks.copy()
            ranks[tied] = np.repeat(slots[group_starts], group_sizes)
            still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
            slots, tied = slots[still_tied], tied[still_tied]
            keys = (
                ranks[tied].astype(np.int64) << 32 | ranks[tied + 2 ** len(self._ranks)]
            )
            self._ranks.append(ranks)
        self.levels = len(self._ranks)
        self._tree = WaveletTree(suffixes)

    def periodic_stretches(
        self, positions: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the maximal substring with each period that covers ``[position, position + period)``."""
        starts = positions.copy()
        ends = positions + periods
        for level, ranks in reversed(
            list(enumerate(self._ranks)) if len(positions) else []
        ):
            candidate_starts = np.maximum(starts - 2**level, 0)
            starts -= 2**level * (
                (starts >= 2**level)
                & (ranks[candidate_starts] == ranks[candidate_starts + periods])
            )
            ends += 2**level * (ranks[ends] == ranks[ends - periods])
        return starts, ends

    def block_occurrences(
        self, level: int, distances: np.ndarray
    ) -> Iterator[Progressions]:
        """Search for each aligned block of ``2**level`` symbols in the windows at ``distances`` after its start.

        A window covers ``2**level`` start positions, so the occurrences in it overlap and form a single arithmetic
        progression. Windows without a match are omitted. Results are yielded in batches of blocks.
        """
        size, ranks = 2**level, self._ranks[level]
        lows = ranks[::size]
        counts = np.bincount(ranks)[lows]
        repeated_blocks = np.flatnonzero(counts > 1)
        for start in range(0, len(repeated_blocks), BLOCKS_AT_ONCE):
            queries = np.repeat(
                repeated_blocks[start : start + BLOCKS_AT_ONCE], len(distances)
            )
            blocks = queries * size
            ranges = np.stack([lows[queries], lows[queries] + counts[queries]])
            yield self._progressions(
                blocks,
                size,
                ranges,
                blocks + np.tile(distances, len(queries) // len(distances)),
            )

    def _progressions(
        self, blocks: np.ndarray, size: int, ranges: np.ndarray, win_starts: np.ndarray
    ) -> Progressions:
        win_ends = np.minimum(win_starts + size, self._size)
        first = self._tree.successors(ranges, win_starts)
        matched = np.flatnonzero(first < win_ends)
        first = first[matched]
        win_ends = win_ends[matched]
        step = self._tree.successors(ranges[:, matched], first + 1) - first
        count = np.ones(len(matched), np.int64)
        repeated = np.flatnonzero(first + step < win_ends)
        _, run_ends = self.periodic_stretches(first[repeated], step[repeated])
        count[repeated] += (
            np.minimum(run_ends - size, win_ends[repeated] - 1) - first[repeated]
        ) // step[repeated]
        return Progressions(blocks[matched], first, step, count)
