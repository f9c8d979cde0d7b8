import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm import suffix_index
from granary.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    find_runs,
)
from granary.llm.queries import periodic_run_report, summarize_runs
from granary.llm.suffix_index import SuffixIndex, WaveletTree
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_length):
    """Return (start, length, period) for every run by comparing the words with each shifted copy."""
    codes = {word: code for code, word in enumerate(words)}
    symbols = np.array([codes[word] for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(min_length, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist(), strict=True):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_summary(doc_id, words):
    runs = brute_force_runs(words, 12)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def found_runs(symbols, min_length):
    return [
        (start, end - start, period)
        for start, end, period in find_runs(np.array([*symbols, -1]), min_length).T
    ]


def generate_nested_repeats(rng, depth):
    """Generate randomly truncated nested repeats, giving adjacent, nested and overlapping runs of varied periods."""
    if not depth:
        return [rng.randrange(2) for _ in range(rng.randrange(1, 4))]
    unit = generate_nested_repeats(rng, depth - 1)
    symbols = []
    for _ in range(rng.randrange(1, 4)):
        repeated = unit * rng.randrange(1, 40 // depth**2 + 1)
        symbols += repeated[rng.randrange(len(unit)) :] + [2] * (rng.random() < 0.3)
    return symbols[:700]


def test_wavelet_tree_successors_match_brute_force():
    values = np.random.default_rng(0).permutation(16)
    queries = [
        (low, high, min_value)
        for high in range(17)
        for low in range(high + 1)
        for min_value in range(20)
    ]
    expected = [
        min((value for value in values[low:high] if value >= min_value), default=16)
        for low, high, min_value in queries
    ]
    low, high, min_value = np.array(queries).T
    assert (
        WaveletTree(values).successors(np.stack([low, high]), min_value).tolist()
        == expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_progressions_list_all_block_occurrences_within_windows(seed):
    symbols = generate_nested_repeats(random.Random(seed), 2)
    index = SuffixIndex(np.array([*symbols, -1]))
    for level in range(index.levels):
        size = 2**level
        batches = index.block_occurrences(level, np.array([1, 1 + size]))
        progressions = [
            progression for batch in batches for progression in zip(*batch, strict=True)
        ]
        assert [
            (block, first + i * step)
            for block, first, step, count in progressions
            for i in range(count)
        ] == [
            (block, position)
            for block in range(0, len(symbols) - size, size)
            for position in range(block + 1, block + 1 + 2 * size)
            if symbols[position : position + size] == symbols[block : block + size]
        ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 1), max_size=90), st.integers(1, 30))
def test_runs_match_brute_force_on_binary_sequences(symbols, min_length):
    assert found_runs(symbols, min_length) == brute_force_runs(symbols, min_length)


@pytest.mark.parametrize("min_length", [2, 12, 13, 70])
def test_nested_and_adjacent_runs_match_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(150):
        symbols = generate_nested_repeats(rng, rng.randrange(1, 4))
        assert found_runs(symbols, min_length) == brute_force_runs(symbols, min_length)


def test_candidate_count_is_bounded_for_highly_repetitive_sequences(monkeypatch):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 6000:
        previous, fibonacci = fibonacci, fibonacci + previous
    original_method = SuffixIndex.periodic_stretches
    candidate_counts = []

    def count_candidates(index, positions, periods):
        candidate_counts.append(len(positions))
        return original_method(index, positions, periods)

    monkeypatch.setattr(SuffixIndex, "periodic_stretches", count_candidates)
    for symbols in (
        fibonacci,
        [0] * 6000,
        ([0, 1] * 1500 + [0]) * 2,
        ([0] * 500 + [1]) * 12,
    ):
        candidate_counts.clear()
        assert found_runs(symbols, 12) == brute_force_runs(symbols, 12)
        assert sum(candidate_counts) < 10 * len(symbols)


def test_collapse_keeps_first_period_and_surrounding_text(spark):
    periodic_text = "Intro:\n" + "buy  now\t" * 7 + "buy é.\n"
    rows = [
        (1, periodic_text),
        (1, periodic_text),
        (None, "no No " * 3 + "NO no " * 3),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    collapsed_rows = [
        (doc_id, "Intro:\nbuy  now é.\n" if doc_id == 1 else text)
        for doc_id, text in rows
    ]
    assert_same_rows(
        collapse_periodic_runs(docs_df),
        [(*row, *CLASHING_NAMES) for row in collapsed_rows],
    )
    run = {"start": 1, "length": 15, "period": 2}
    expected = [
        (doc_id, len(split_words(text)), [run] * (doc_id == 1), collapsed_text or "")
        for (doc_id, text), (_, collapsed_text) in zip(
            rows, collapsed_rows, strict=True
        )
    ]
    assert_same_rows(find_periodic_runs(docs_df), expected)


def test_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(0)
    texts = [" \v".join(map(str, generate_nested_repeats(rng, 2))) for _ in range(30)]
    texts += [
        *["a b " * 4] * 9,
        "a\x1fa\xa0a " * 12,
        "x " * 12 + "y " * 12,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        brute_force_summary(doc_id, split_words(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(summarize_runs(documents(spark, texts)), expected)


def test_finds_run_at_end_of_long_document(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 200_000)
    unit = generate_text(rng, 70_001)
    result_df = find_periodic_runs(documents(spark, [f"{prefix} begin {unit} {unit}"]))
    run = {"start": 200_001, "length": 140_002, "period": 70_001}
    assert_same_rows(result_df, [(0, 340_003, [run], f"{prefix} begin {unit}")])


def test_empty_input_returns_no_rows(spark):
    assert summarize_runs(documents(spark, [])).count() == 0


def test_periodic_run_report_matches_brute_force(spark, corpora):
    rows = table_rows(corpora / "sf0.01", "documents")
    expected = [
        brute_force_summary(row["doc_id"], split_words(row["text"])) for row in rows
    ]
    assert_same_rows(periodic_run_report(spark, str(corpora / "sf0.01")), expected)


@pytest.mark.parametrize("seed", range(5))
def test_runs_are_independent_of_block_batch_size(monkeypatch, seed):
    monkeypatch.setattr(suffix_index, "BLOCKS_AT_ONCE", 3)
    symbols = generate_nested_repeats(random.Random(seed), 3)
    assert found_runs(symbols, 12) == brute_force_runs(symbols, 12)


def test_peak_memory_is_bounded_for_single_repeated_word():
    symbols = np.append(np.zeros(2**18, np.int64), -1)
    tracemalloc.start()
    try:
        assert find_runs(symbols, 12).T.tolist() == [[0, 2**18, 1]]
        assert tracemalloc.get_traced_memory()[1] < 160 * len(symbols)
    finally:
        tracemalloc.stop()
