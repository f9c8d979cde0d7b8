"""Represent documents as sets of word n-grams (shingles), each identified by a 64-bit hash."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from granary.llm.words import Words, run_starts


class ShingleSets:
    """The distinct shingles of ``size`` words for each text in a batch of non-null texts.

    A shorter text has a single shingle of all its words, and a text without words has none. The hashes of text ``t``
    are the ``sizes[t]`` entries of ``grams`` where ``owners == t``, sorted in ascending order.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = Words(texts)
        is_shingle_start = (
            words.remaining() >= np.minimum(words.counts, size)[words.owners]
        )
        short_text_hashes = []
        for length, window_hashes in words.window_hashes(size):
            text_starts = words.bounds[:-1][words.counts == length]
            short_text_hashes.append((text_starts, window_hashes[text_starts]))
        for text_starts, hashes in short_text_hashes:
            window_hashes[text_starts] = hashes
        grams = window_hashes[is_shingle_start]
        text_indices = words.owners[is_shingle_start]
        for start, end in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        ):
            grams[start:end].sort()
        distinct_mask = run_starts(grams, text_indices)
        self.grams = grams[distinct_mask]
        self.owners = text_indices[distinct_mask]
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash of each set as two 64-bit integers."""
        bounds = pairwise([0, *np.cumsum(self.sizes).tolist()])
        digests = b"".join(
            xxhash.xxh3_128_digest(self.grams[start:end]) for start, end in bounds
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 2)

    def parities(self, words: int) -> np.ndarray:
        """Return a parity bitmap of ``words`` 64-bit words per set, in which each n-gram toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        bit_indices = self.owners * 64 * words + (
            self.grams % np.uint64(64 * words)
        ).view(np.int64)
        is_odd = np.bincount(bit_indices, minlength=len(self.sizes) * 64 * words) & 1
        return np.packbits(is_odd).view("<i8").reshape(-1, words)

    def places(self) -> np.ndarray:
        """Return each n-gram's position in the global hash order, normalised to [0, 1)."""
        return (self.grams >> 32).view(np.int64) / 2**32
