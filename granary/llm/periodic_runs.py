"""Detect and collapse consecutively repeated passages, such as those produced by a looping text generator.

A *run* is a maximal periodic span of words that is at least twice as long as its smallest period. Runs are found by
internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, SODA 2015). A run whose period is two to four
times a power of two contains an aligned block of that size, which recurs one period later. Each dyadic block is
therefore looked up in its neighbouring windows. The distances to its occurrences are candidate periods, and each
candidate is extended in both directions. This takes O(n log n) steps for n words, however repetitive the input is.

Runs never cross document boundaries, so no shuffle is needed. All texts in a batch slice share one index.
"""

import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from granary.llm.batches import to_list_array, make_text_udf
from granary.llm.corpus import sanitized_text
from granary.llm.suffix_index import Progressions, SuffixIndex
from granary.llm.words import run_starts

_RUN_ANALYSIS_SCHEMA = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"

# Matches a word with its leading whitespace, or trailing whitespace at the end of the text.
_TOKEN_PATTERN = re.compile(r"\s*+\S+|\s+", re.ASCII)


def _find_candidate_periods(
    index: SuffixIndex, matches: Progressions, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return block positions and their candidate periods, the distances to other occurrences of each block.

    A long progression means the block and its occurrences lie in two spans with the same short period. A run can
    extend beyond those spans only if its period aligns their starts or their ends. Other distances matter only
    where the spans meet, so it is sufficient to generate them for the last blocks before that point.
    """
    block, first, step, count = (values[matches.count > 2] for values in matches)
    span_start, span_end = index.periodic_stretches(block, step)
    other_start, other_end = index.periodic_stretches(first, step)
    shifts = np.stack([other_start - span_start, other_end - span_end])
    side_idx, aligned_idx = np.nonzero(
        (block + shifts > first) & (block + shifts < first + count * step)
    )
    near_boundary = (
        (span_start < other_start)
        & (other_start <= span_end)
        & (span_end < block + 3 * block_size)
    )

    candidate_counts = matches.count.copy()
    candidate_counts[matches.count > 2] = np.where(near_boundary, count, 1)
    row_idx = np.repeat(np.arange(len(candidate_counts)), candidate_counts)
    term_idx = (
        np.arange(len(row_idx))
        - (np.cumsum(candidate_counts) - candidate_counts)[row_idx]
    )
    distances = (
        matches.first[row_idx]
        + term_idx * matches.step[row_idx]
        - matches.block[row_idx]
    )
    return np.append(matches.block[row_idx], block[aligned_idx]), np.append(
        distances, shifts[side_idx, aligned_idx]
    )


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep only the smallest period for each span, since multiples of a period produce the same span.

    The result is sorted by start, then period: of two runs with the same start, the longer has the longer period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_starts(runs[0], runs[1])]


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return run starts, ends and periods, sorted by start, then period. The last symbol must be a unique sentinel."""
    index = SuffixIndex(symbols)
    # At least half of a run recurs one period later, so blocks at this level also cover all shorter periods.
    min_level = max((min_length + 3) // 4, 1).bit_length() - 1
    runs = [np.zeros((3, 0), np.int64)]
    for level in range(min_level, index.levels - 1):
        block_size = 2**level
        distances = np.arange(
            1 if level == min_level else 2 * block_size - 1,
            4 * block_size - 1,
            block_size,
        )
        for matches in index.block_occurrences(level, distances):
            blocks, periods = _find_candidate_periods(index, matches, block_size)
            starts, ends = index.periodic_stretches(blocks, periods)
            is_run = ends - starts >= np.maximum(min_length, 2 * periods)
            runs.append(_deduplicate_runs(np.stack([starts, ends, periods])[:, is_run]))
    return _deduplicate_runs(np.concatenate(runs, axis=1))


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words and end-of-text sentinels as integers, and return them with each text's start offset.

    Two symbols are equal only if they represent the same word in the same text.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    word_ids = tokens.flatten().filter(is_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    symbols = -1 - np.arange(len(word_ids) + len(texts))
    symbols[np.arange(len(word_ids)) + text_indices] = text_indices << 32 | word_ids
    return symbols, np.append(0, np.flatnonzero(symbols < 0) + 1)


def _analyze_runs(texts: pa.Array, min_length: int) -> pa.Array:
    symbols, text_offsets = _encode_symbols(texts)
    starts, ends, periods = find_runs(symbols, min_length)
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    runs = pa.record_batch(
        {
            "start": starts - text_offsets[text_indices],
            "length": ends - starts,
            "period": periods,
        }
    )

    repeat_deltas = np.bincount(starts + periods, minlength=len(symbols)) - np.bincount(
        ends, minlength=len(symbols)
    )
    keep_mask = np.cumsum(repeat_deltas) == 0
    collapsed = [None] * len(texts)
    for text_idx in np.unique(text_indices).tolist():
        token_mask = keep_mask[
            text_offsets[text_idx] : text_offsets[text_idx + 1]
        ].tolist()
        collapsed[text_idx] = "".join(
            compress(_TOKEN_PATTERN.findall(texts[text_idx].as_py()), token_mask)
        )
    return pa.record_batch(
        {
            "n_words": np.diff(text_offsets) - 1,
            "runs": to_list_array(
                runs.to_struct_array(), np.bincount(text_indices, minlength=len(texts))
            ),
            "collapsed": pa.array(collapsed, pa.string()),
        }
    ).to_struct_array()


def _run_analysis_column(min_length: int) -> Column:
    if min_length < 1:
        raise ValueError("A run needs a positive length")
    return make_text_udf(
        partial(_analyze_runs, min_length=min_length), _RUN_ANALYSIS_SCHEMA
    )(sanitized_text())


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` of at least ``min_length`` words and ``collapsed`` text for each row.

    Each run has a zero-based word offset ``start``, a ``length`` and its smallest ``period``. Runs may nest or overlap
    and are sorted by start, then period. Collapsing removes every word that falls after the first period of any run
    containing it, along with its leading whitespace. The rest of the text is unchanged.

    Words are split on ASCII whitespace and compared exactly, including case. Texts are never truncated. Null text is
    treated as empty and has no runs. Rows are processed independently, including duplicates and rows with a null ID.
    Other columns are not read, and empty input yields empty output.
    """
    analysis_df = docs.select(
        "doc_id", "text", _run_analysis_column(min_length).alias("found")
    )
    collapsed = coalesce("found.collapsed", sanitized_text()).alias("collapsed")
    return analysis_df.select("doc_id", "found.n_words", "found.runs", collapsed)


def collapse_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Collapse the runs in ``text`` as described in :func:`find_periodic_runs`, preserving nulls."""
    return docs.withColumn(
        "text", coalesce(_run_analysis_column(min_length)["collapsed"], "text")
    )
