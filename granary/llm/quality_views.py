"""Extract the two disjoint feature sets (views) used by the quality classifiers.

``content`` describes the text: character and word distributions, hashed n-grams and repetition rates.
``metadata`` describes the page's attributes and layout: source, language, declared and stored size, line count and
line lengths. It reads the text only to locate line breaks.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, length, lit, pmod, xxhash64

from granary.llm.batches import as_row_lists, make_text_udf
from granary.llm.corpus import sanitized_text
from granary.llm.words import Words, run_starts

VIEWS = ("content", "metadata")

# Character groups for the frequency features. All other bytes fall into one additional group.
_CHARACTER_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\",
    "#$%&*+=@^_`~",
    "<>[]{}",
)
_GROUP_OF_BYTE = bytes(
    next(
        (
            group_id
            for group_id, group in enumerate(_CHARACTER_GROUPS, 1)
            if chr(code) in group
        ),
        0,
    )
    for code in range(256)
)
_MAX_WORD_LENGTH = 16
_REPEATED_NGRAM_SIZES = (1, 2, 5)

# Byte trigrams are hashed to 2**7 features; word unigrams and bigrams share 2**5 features.
_TRIGRAM_BITS, _WORD_BITS = 7, 5

# Number of log2 buckets in the line length histogram.
_LINE_CLASSES = 12

# Number of hash buckets used to one-hot encode each categorical metadata column.
_METADATA_BUCKETS = {"source": 32, "lang": 8}


def _shares(
    text_indices: np.ndarray, buckets: np.ndarray, num_texts: int, num_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency per text, which boosts small frequencies."""
    counts = np.bincount(
        text_indices * num_buckets + buckets, minlength=num_texts * num_buckets
    ).reshape(num_texts, num_buckets)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repeated_ngram_fraction(
    words: Words, ngram_size: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the number of word n-grams that repeat an earlier one in the same text, divided by its word count."""
    is_complete = words.remaining() >= ngram_size
    keys = np.sort(
        words.owners[is_complete] << 40 | (hashes[is_complete] >> 24).view(np.int64)
    )
    return np.bincount(
        keys[~run_starts(keys)] >> 40, minlength=len(words.counts)
    ) / np.maximum(words.counts, 1)


def _trigram_frequencies(
    data: bytes, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return hashed byte trigram features for each text.

    The last two bytes of a text cannot start a trigram, so they are counted in a dummy row that is then dropped.
    """
    trigrams = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,)) << 8
    hashes = (trigrams ^ trigrams >> 15) * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS
    text_indices = np.where(
        text_indices == np.append(text_indices, [-1, -1])[2:], text_indices, num_texts
    )
    return _shares(text_indices, hashes, num_texts + 1, 2**_TRIGRAM_BITS)[:-1]


def _content(texts: pa.Array, data: bytes, sizes: np.ndarray) -> np.ndarray:
    words, num_texts = Words(texts), len(texts)
    text_indices = np.repeat(np.arange(num_texts), sizes)
    char_groups = np.frombuffer(data.translate(_GROUP_OF_BYTE), np.uint8)
    ngram_hashes = {
        size: hashes
        for size, hashes in words.window_hashes(max(_REPEATED_NGRAM_SIZES))
        if size in _REPEATED_NGRAM_SIZES
    }
    repetition_rates = np.column_stack(
        [_repeated_ngram_fraction(words, *item) for item in ngram_hashes.items()]
    )
    has_next = words.remaining() > 1
    ngram_buckets = (
        np.append(ngram_hashes[1], ngram_hashes[2][has_next]) >> 64 - _WORD_BITS
    ).view(np.int64)
    return np.column_stack(
        [
            _shares(text_indices, char_groups, num_texts, len(_CHARACTER_GROUPS) + 1),
            _shares(
                words.owners,
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
                num_texts,
                _MAX_WORD_LENGTH,
            ),
            _trigram_frequencies(data, text_indices, num_texts),
            _shares(
                np.append(words.owners, words.owners[has_next]),
                ngram_buckets,
                num_texts,
                2**_WORD_BITS,
            ),
            repetition_rates,
            repetition_rates**4,
        ]
    )


def _metadata(data: bytes, sizes: np.ndarray, *metadata_cols: pa.Array) -> np.ndarray:
    declared_size, *buckets = (column.to_numpy() for column in metadata_cols)
    text_ends = np.cumsum(sizes)
    line_ends = np.union1d(
        np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1,
        text_ends[sizes > 0],
    )
    text_indices = np.searchsorted(text_ends, line_ends)
    line_lengths = np.diff(line_ends, prepend=0)
    num_lines = np.bincount(text_indices, minlength=len(sizes))
    longest_line = np.zeros(len(sizes), np.int64)
    np.maximum.at(longest_line, text_indices, line_lengths)
    log_stats = np.log1p(
        np.column_stack([declared_size, sizes, num_lines, longest_line])
    )
    ratios = np.column_stack(
        [longest_line / (sizes + 1), np.sqrt(num_lines / (sizes + 1))]
    )
    line_histogram = _shares(
        text_indices,
        np.minimum(np.frexp(line_lengths)[1], _LINE_CLASSES) - 1,
        len(sizes),
        _LINE_CLASSES,
    )
    one_hot = (
        np.eye(num_buckets)[bucket]
        for bucket, num_buckets in zip(buckets, _METADATA_BUCKETS.values(), strict=True)
    )
    return np.column_stack(
        [log_stats, log_stats**2, ratios, ratios**2, line_histogram, *one_hot]
    )


def _concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each text."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(contents), np.fromiter(map(len, contents), np.int64)


def _views(texts: pa.Array, *metadata_cols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = _concat_text_bytes(texts)
    return _content(texts, data, sizes).astype(np.float32), _metadata(
        data, sizes, *metadata_cols
    ).astype(np.float32)


def _extract_garbled_features(texts: pa.Array) -> pa.Array:
    def garble(content: bytes) -> bytes:
        codes = np.frombuffer(content, np.uint8)
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(content))
        letters = rng.integers(ord("a"), ord("z"), len(codes), np.uint8, endpoint=True)
        return np.where(
            (codes >= ord("a")) & (codes <= ord("z")), letters, codes
        ).tobytes()

    garbled_texts = pa.array(
        map(garble, texts.cast(pa.large_binary()).to_pylist()), pa.string()
    )
    return as_row_lists(
        _content(garbled_texts, *_concat_text_bytes(garbled_texts)).astype(np.float32)
    )


def garbled_content_features(text: Column) -> Column:
    """Return content features for non-null text after randomly replacing its a-z letters, seeded by the text."""
    return make_text_udf(_extract_garbled_features, "array<float>")(text)


def apply_to_views(
    docs: DataFrame,
    kernel: Callable[[np.ndarray, np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``kernel`` to both feature matrices of the full documents. Missing metadata columns are treated as null."""

    def get_column_or_null(name: str) -> Column:
        return col(name) if name in docs.columns else lit(None)

    declared_size = greatest(
        coalesce(get_column_or_null("n_chars").try_cast("bigint"), length("text")),
        lit(0),
    )
    buckets = [
        pmod(xxhash64(get_column_or_null(name).cast("string")), lit(num_buckets))
        for name, num_buckets in _METADATA_BUCKETS.items()
    ]
    return make_text_udf(lambda *columns: kernel(*_views(*columns)), result_type)(
        sanitized_text(), declared_size, *buckets
    )


def document_views(docs: DataFrame) -> Column:
    """Return a struct of ``content`` and ``metadata`` feature arrays computed from the full document."""

    def to_struct_array(*matrices: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(as_row_lists, matrices)), VIEWS)

    return apply_to_views(
        docs, to_struct_array, "struct<content:array<float>,metadata:array<float>>"
    )
