import math

import numpy as np
import pytest

from granary.llm import embedding_dedup
from granary.llm.embedding_dedup import PivotIndex, deduplicate_embeddings
from granary.llm.queries import embedding_groups
from granary.session import small_table
from tests.llm.corpora import smallest_connected, with_clashing_columns
from tests.support import assert_same_rows, table_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows, element_type="float"):
    return small_table(
        spark, list(rows), f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors.astype(np.float64))
        @ normalize_vectors(vectors.astype(np.float64)).T
        >= 0.95
    )
    components = smallest_connected(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(degree) - 1, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = normalize_vectors(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.where(np.arange(3000) < 2000, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [originals, 3 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    ).astype(np.float32)
    result = (
        deduplicate_embeddings(embeddings(spark, enumerate(vectors.tolist())))
        .toPandas()
        .sort_values("vec_id")
    )
    expected = np.array([n_links for _, n_links, _, _ in brute_force_dedup(vectors)])
    assert (result.n_links <= expected).all()
    assert expected.sum() == 4000 and result.n_links.sum() >= 0.95 * 4000


@pytest.mark.parametrize("directions", [1, 10])
def test_index_prunes_candidates_for_anisotropic_vectors(
    spark, monkeypatch, directions
):
    rng = np.random.default_rng(0)
    centers = normalize_vectors(rng.normal(size=(directions, 64)))[
        np.arange(10_000) % directions
    ]
    originals = normalize_vectors(
        math.sqrt(0.85) * centers
        + math.sqrt(0.15) * normalize_vectors(rng.normal(size=centers.shape))
    )
    noise = rng.normal(size=(500, 64))
    orthogonal = normalize_vectors(
        noise - (noise * originals[:500]).sum(axis=1, keepdims=True) * originals[:500]
    )
    vectors = np.vstack(
        [originals, 0.9501 * originals[:500] + math.sqrt(1 - 0.9501**2) * orthogonal]
    )
    list_entries = embedding_dedup._list_entries
    pair_counts = []

    def spy_list_entries(*args):
        entries = list_entries(*args)
        pair_counts.extend(
            math.comb(row["count"], 2)
            for row in entries.groupBy("pivot", "second").count().collect()
        )
        return entries

    monkeypatch.setattr(embedding_dedup, "_list_entries", spy_list_entries)
    result = deduplicate_embeddings(embeddings(spark, enumerate(vectors.tolist())))
    assert result.filter("vec_id >= 10000 AND NOT kept").count() >= 0.9 * 500
    assert sum(pair_counts) < 0.25 * math.comb(len(vectors), 2), sum(
        pair_counts
    ) / math.comb(len(vectors), 2)


def test_cosine_threshold_is_inclusive(spark):
    df = embeddings(spark, enumerate([[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0]]))
    link_counts = [
        deduplicate_embeddings(df, threshold).first().n_links
        for threshold in (0.5, math.nextafter(0.5, 1))
    ]
    assert link_counts == [1, 0]


def test_skewed_cluster_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 32)).astype(np.float32)
    vectors[:300] = vectors[0] + 0.01 * vectors[:300]
    vectors[300:400], vectors[400:410] = vectors[500], vectors[7]
    vectors = rng.permutation(vectors)
    result = deduplicate_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), index=PivotIndex(tile_rows=64)
    )
    assert_same_rows(result, brute_force_dedup(vectors))


@pytest.mark.parametrize("min_shared", [2, 3])
def test_splitting_long_posting_lists_reduces_replication_and_preserves_links(
    spark, monkeypatch, min_shared
):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(250, 16)), (4, 1)) + rng.normal(
        0, 0.2, (1000, 16)
    )
    vectors[:100] = vectors[0] + 0.001 * vectors[:100]
    df = embeddings(spark, enumerate(vectors.tolist()), "double")
    list_entries = embedding_dedup._list_entries
    replica_counts = []

    def spy_list_entries(*args):
        entries = list_entries(*args)
        replica_counts.append(entries.groupBy().sum("pieces").first()[0])
        return entries

    def run_dedup(part_overhead):
        monkeypatch.setattr(embedding_dedup, "_PART_OVERHEAD", part_overhead)
        index = PivotIndex(
            signature_size=4,
            lists=2,
            min_shared=min_shared,
            max_pivots=20,
            tile_rows=24,
            min_recall=0,
        )
        return deduplicate_embeddings(df, index=index).toArrow()

    monkeypatch.setattr(embedding_dedup, "_list_entries", spy_list_entries)
    split_result = run_dedup(part_overhead=0)
    unsplit_result = run_dedup(part_overhead=10**9)
    assert_same_rows(split_result, unsplit_result)
    assert (
        sum(split_result["n_links"].to_pylist()) > 10_000
        and replica_counts[0] < replica_counts[1]
    )


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [-2.0, -2.0])]
    expected = [(row, 0, row, True) for row in range(12)] + [
        (20, 3, 20, True),
        (21, 3, 20, False),
    ]
    expected += [(22, 3, 20, False)] * 2 + [
        (23, 0, 23, True),
        (24, 1, 24, True),
        (None, 1, 24, False),
    ]
    assert_same_rows(
        deduplicate_embeddings(
            with_clashing_columns(embeddings(spark, rows, "double"))
        ),
        expected,
    )


def test_empty_input(spark):
    assert deduplicate_embeddings(embeddings(spark, [])).count() == 0


def test_embedding_groups_match_brute_force_on_corpus(spark, corpora):
    rows = sorted(
        table_rows(corpora / "sf0.01", "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert_same_rows(embedding_groups(spark, str(corpora / "sf0.01")), expected)
