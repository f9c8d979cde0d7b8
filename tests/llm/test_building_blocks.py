"""Tests for tokenization, hash lookups, block shuffles, connected components and sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when, xxhash64

from granary.llm.batches import iter_text_slices
from granary.llm.blocks import CELL_SCHEMA, Block, Blocks
from granary.llm.components import find_connected_components, label_components
from granary.llm.corpus import sample_keys
from granary.llm.shingles import ShingleSets
from granary.llm.words import HashIndex, Words
from granary.session import small_table
from tests.llm.corpora import smallest_connected, words_of
from tests.support import assert_same_rows

TEXTS = st.lists(
    st.text("aAb \n\x00é😀", max_size=30) | st.text("ab", min_size=28, max_size=40),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(texts))
    expected = [word for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_ngram_overlap(texts, size):
    sets = ShingleSets(pa.array(texts), size)
    hashed = [set(sets.grams[sets.owners == row]) for row in range(len(texts))]
    unhashed = [
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        - {()}
        for words in map(words_of, texts)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@given(
    st.lists(st.integers(0, 2**64 - 1), max_size=20),
    st.lists(st.integers(0, 2**64 - 1), max_size=20),
)
def test_hash_index_finds_only_indexed_keys(keys, other_keys):
    keys, queries = sorted(keys), [*other_keys, *keys, 2**64 - 1]
    found, slots = HashIndex(np.array(keys, np.uint64)).find(
        np.array(queries, np.uint64)
    )
    assert dict(zip(found, slots, strict=True)) == {
        i: keys.index(key) for i, key in enumerate(queries) if key in keys
    }


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * size for size in (0, 5, 100, 3, 3, 3, 0, 9)])
    assert [
        text for rows in iter_text_slices(texts, 10) for text in texts[rows].to_pylist()
    ] == texts.to_pylist()
    assert all(
        sum(map(len, texts[rows].to_pylist()[1:])) <= 10
        for rows in iter_text_slices(texts, 10)
    )


@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(2**23 - 2, 2**23 + 1),
        min_size=1,
        max_size=30,
    )
)
def test_cells_round_trip_integers(numbers):
    block = Block(
        [
            Blocks(1).send(
                "values", np.zeros(len(numbers), np.int64), np.array(numbers, np.int64)
            )
        ]
    )
    assert block.read("values", 1)[0].tolist() == numbers
    assert (
        Block([block.keep("nothing", np.zeros(0, np.int64))])
        .read("nothing", 1)[0]
        .tolist()
        == []
    )


@pytest.mark.parametrize(
    "blocks", [Blocks(5), Blocks(40, fan_out=4)], ids=["one shuffle", "two shuffles"]
)
def test_blocks_sum_values_by_key(spark, blocks):
    def emit_cells(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            keys = (ids % 101 - 50) * 2**56
            yield blocks.send("values", blocks.of(keys), keys, -ids)

    expected = Counter()
    for number in range(3000):
        expected[(number % 101 - 50) * 2**56] -= number
    cells = spark.range(3000, numPartitions=3).mapInArrow(emit_cells, CELL_SCHEMA)
    assert_same_rows(blocks.summed(cells, "values", "key", "total"), expected.items())


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_in_memory(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(label_components(30, src, dst))) == smallest_connected(
        range(30), edges
    )


def test_connected_components_across_blocks(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    edges = [(nodes[i], nodes[i + 1]) for i in range(39) if i != 20] + [
        (nodes[40], leaf) for leaf in nodes[41:]
    ]
    components = find_connected_components(
        small_table(spark, edges, "a bigint, b bigint"), block_links=30
    )
    assert_same_rows(components, smallest_connected(nodes, edges).items())


@pytest.mark.parametrize(
    ("keys", "size"), [(0, 5), (3, 5), (50_000, 1), (50_000, 2000)]
)
def test_sample_keys_selects_smallest_hashes(spark, keys, size):
    distinct_keys = spark.range(keys).toDF("doc_id")
    duplicates_and_nulls = distinct_keys.select(when(col("doc_id") % 4 > 0, 0))
    expected = distinct_keys.orderBy(xxhash64("doc_id", lit(7))).limit(size)
    assert_same_rows(
        sample_keys(distinct_keys.union(duplicates_and_nulls), size, seed=7), expected
    )
