import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from granary.llm import max_score
from granary.llm.max_score import (
    PostingList,
    quantize_embeddings,
    search_shard,
    top_k_search,
)
from granary.llm.queries import nearest_embeddings
from granary.session import small_table
from granary.statements import load_statement
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows


def make_vectors_df(spark, rows):
    records = [(vec_id, list(vector), list(vector.values())) for vec_id, vector in rows]
    return small_table(
        spark, records, "vec_id bigint, terms array<bigint>, weights array<bigint>"
    ).repartition(3)


def brute_force_top_k(rows, queries, k, exclude_self=True):
    for query_id, query in queries:
        scored = [
            (
                vec_id,
                sum(weight * vector.get(term, 0) for term, weight in query.items()),
            )
            for vec_id, vector in rows
            if vec_id is None or vec_id != query_id or not exclude_self
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1))


def generate_random_vectors(count, vocab_size, term_counts, weights):
    rng = random.Random(count)

    def random_vector(size):
        return {
            term: rng.choice(weights) for term in rng.sample(range(vocab_size), size)
        }

    return [
        (vec_id, random_vector(rng.choice(term_counts)))
        for vec_id in rng.sample(range(-count, count), count)
    ]


@pytest.mark.parametrize(
    ("vocabulary", "terms", "weights", "k"),
    [
        (16, [16], range(-99, 100), 5),
        (4, [3, 4], range(-1, 2), 7),
        (300, range(9), range(1, 50), 3),
        (300, range(5), range(-50, 9), 400),
        (8, [8], range(-(2**29), 2**29), 1),
    ],
    ids=["dense", "ties", "sparse", "zero and negative scores", "large weights"],
)
def test_top_k_matches_brute_force(spark, vocabulary, terms, weights, k):
    rows = generate_random_vectors(1500, vocabulary, terms, weights)
    result_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[:40]),
        k,
        shard_postings=700 * max(terms),
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:40], k))


def test_non_essential_posting_lists_are_probed_instead_of_traversed(monkeypatch):
    counts = Counter()
    traverse = PostingList.traverse
    probe = PostingList.probe
    monkeypatch.setattr(
        PostingList,
        "traverse",
        lambda *args: counts.update(read=len(args[1])) or traverse(*args),
    )
    monkeypatch.setattr(
        PostingList,
        "probe",
        lambda *args: counts.update(probed=len(args[1])) or probe(*args),
    )
    matrix = (
        np.random.default_rng(0).normal(size=(20_000, 32)) * 200 * 0.8 ** np.arange(32)
    ).astype(np.int64)
    ids = np.arange(len(matrix))
    shard = pa.table(
        {
            "row": ids,
            "vec_id": ids,
            "terms": [np.arange(32)] * len(matrix),
            "weights": list(matrix),
        }
    )
    result = search_shard(shard, shard[:20], 5, False, np.int64)
    assert (
        result["score"].to_pylist()
        == np.sort(matrix[:20] @ matrix.T)[:, :-6:-1].ravel().tolist()
    )
    assert 0 < counts["probed"] < counts["read"] < 0.2 * 20 * matrix.size


def test_later_waves_return_far_fewer_than_k_rows_per_shard(spark, monkeypatch):
    hit_dfs, merge = [], max_score.top_per_group
    monkeypatch.setattr(
        max_score,
        "top_per_group",
        lambda df, *args: hit_dfs.append(df) or merge(df, *args),
    )
    rows = generate_random_vectors(3000, 8, [8], range(-99, 100))
    num_shards = 64
    k = 5
    result_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[:40]),
        k,
        shard_postings=3000 * 9 // 63,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:40], k))
    assert (
        len(hit_dfs) == 3
        and sum(df.count() for df in hit_dfs) < 0.3 * num_shards * k * 40
    )


def test_ties_across_shards_are_broken_by_smallest_id(spark):
    rows = [(vec_id, {0: 3, 1: -4}) for vec_id in [*range(400), None]]
    result_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[:3]),
        9,
        shard_postings=100,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:3], 9))


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_identical_vectors_duplicate_rows_and_null_ids(spark, skip_own):
    vector = {0: 3, 1: -4}
    rows = [
        *((vec_id, vector) for vec_id in range(600)),
        (1, vector),
        (None, {0: 9}),
        (None, vector),
        (700, {}),
        (701, {5: 1}),
    ]
    queries = [rows[0], *rows[-5:], rows[0]]
    result_df = top_k_search(
        with_clashing_columns(make_vectors_df(spark, rows)),
        make_vectors_df(spark, queries),
        4,
        skip_own,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, queries, 4, skip_own))


def test_invalid_vectors_are_excluded(spark):
    valid_embeddings = [[0.5, -0.001], [1.0], [], [0.0, 0.25, 1.0]]
    rows = list(
        enumerate([*valid_embeddings, None, [None, 1.0], [math.nan], [1.0, -math.inf]])
    )
    vectors_df = quantize_embeddings(
        with_clashing_columns(
            small_table(spark, rows, "vec_id bigint, embedding array<float>")
        )
    )
    invalid_rows = [
        (10, None, None),
        (11, [0], [None]),
        (12, [0, 0], [1, 1]),
        (13, [0, 1], [1]),
        (14, [0, None], [1]),
    ]
    vectors_df = vectors_df.union(
        small_table(
            spark,
            invalid_rows,
            "vec_id bigint, terms array<int>, weights array<bigint>",
        )
    )
    quantized_rows = list(enumerate([{0: 128, 1: -1}, {0: 256}, {}, {1: 64, 2: 256}]))
    assert_same_rows(
        top_k_search(vectors_df, vectors_df),
        brute_force_top_k(quantized_rows, quantized_rows, 5),
    )


def test_large_weights_score_exactly_unless_result_overflows(spark):
    rows = [(vec_id, {0: 2**40 + vec_id, 1: -(2**40)}) for vec_id in range(200)]
    queries = [(999, {0: 2**40, 1: 2**40})]
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(
        top_k_search(vectors_df, make_vectors_df(spark, queries)),
        brute_force_top_k(rows, queries, 5),
    )
    with pytest.raises(Exception, match="too large"):
        top_k_search(vectors_df, vectors_df).count()


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, {0: 1})])
    assert [
        top_k_search(*dfs).count()
        for dfs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]


def test_nearest_embeddings_matches_sql(spark, corpora):
    corpus_dir = corpora / "sf0.1"
    assert_matches_sql(
        nearest_embeddings(spark, str(corpus_dir)),
        corpus_dir,
        load_statement("nearest_embeddings"),
    )
