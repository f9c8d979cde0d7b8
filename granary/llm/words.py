"""Vectorised tokenisation and word hashing for batches of texts, without a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separator bytes. Both sets include the space, and neither splits a multi-byte character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Words longer than this many bytes are rare enough to be hashed individually.
_LONG_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit integers uniformly."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row."""
    differs = np.ones(len(columns[0]), dtype=bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


class Words:
    """A tokenised batch of non-null texts, with ASCII letters lowercased.

    ``data`` holds the texts' bytes, with text ``t`` at offset ``origins[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``
    and belongs to text ``owners[w]``. Text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.data = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).lower()
        self.origins = np.cumsum(np.append(1, pc.binary_length(texts).to_numpy() + 1))
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[positions]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        first_bytes = self._bytes_at(self.starts) & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(first_bytes + lengths.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            next_bytes = self._bytes_at(
                self.starts[pending] + offset
            ) & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def stem_hashes(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix size (up to eight bytes), yield the indices and prefix hashes of words at least that long."""
        lengths = self.ends - self.starts
        first_bytes = self._bytes_at(self.starts)
        for size in sizes:
            word_indices = np.flatnonzero(lengths >= size)
            yield word_indices, mix64(first_bytes[word_indices] & _LOW_BYTE_MASKS[size])

    def window_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each n from 1 to ``max_length``, yield n and the hash of the n-gram starting at every word.

        A hash is valid only where :meth:`remaining` is at least n.
        """
        word_hashes = ngram_hashes = self.hashes()
        yield 1, ngram_hashes
        for shift in range(1, max_length):
            ngram_hashes = ngram_hashes * _GOLDEN_RATIO
            ngram_hashes[:-shift] += word_hashes[shift:]
            yield shift + 1, ngram_hashes

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))


class HashIndex:
    """An index over sorted, uniformly distributed 64-bit hashes that needs about one probe per lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._firsts = np.searchsorted(
            hashes, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching values, and the position of each one's first match in the index."""
        slots = self._firsts.take((values >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._hashes.take(slots) < values)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes.take(slots[pending]) < values[pending]]
        found = np.flatnonzero(
            (self._hashes.take(slots) == values) & (slots < len(self._hashes) - 1)
        )
        return found, slots[found]
