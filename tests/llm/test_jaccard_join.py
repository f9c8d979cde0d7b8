import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from granary.llm import jaccard_join
from granary.llm.jaccard_join import JaccardJoin
from granary.llm.queries import near_duplicate_groups
from granary.session import default_settings
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    smallest_connected,
    with_clashing_columns,
    words_of,
)
from tests.support import as_tuples, assert_same_rows, table_rows


def brute_force_jaccard_join(texts, size, threshold):
    """Return the expected group rows and the Jaccard similarity of each pair that meets the threshold."""
    sets = [
        frozenset(
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        )
        - {()}
        for words in map(words_of, texts)
    ]
    links, min_jaccard = {}, Fraction(str(threshold))
    for a, b in combinations(range(len(sets)), 2):
        if (overlap := len(sets[a] & sets[b])) and overlap >= min_jaccard * (
            union := len(sets[a]) + len(sets[b]) - overlap
        ):
            links[a, b] = overlap / union
    components = smallest_connected(range(len(sets)), links)
    rows = [
        (i, len(ngrams), components[i], sets.index(ngrams) if ngrams else i)
        for i, ngrams in enumerate(sets)
    ]
    return rows, links


def generate_near_duplicates(seed):
    """Generate clusters of near-duplicate texts through successive small edits. Many share the same boilerplate."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 40)
    texts = [generate_text(rng, rng.randrange(1, 90), 30) for _ in range(12)]
    texts += [
        f"{generate_text(rng, rng.randrange(1, 12))} {boilerplate}" for _ in range(40)
    ]
    for _ in range(250):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_text(
                rng, rng.randrange(2), 30
            ).split()
        texts.append(rng.choice([" ", "\n "]).join(words))
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, "X", None, ""]


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (1, 0.6)])
def test_groups_and_links_match_brute_force(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard_join, "_PIECE_SETS", 16)
    monkeypatch.setattr(jaccard_join, "_PASS_GROWTH", 8)
    texts = generate_near_duplicates(size)
    groups, links = brute_force_jaccard_join(texts, size, threshold)
    join = JaccardJoin(documents(spark, texts), size, threshold)
    assert_same_rows(join.groups(), groups)
    classes = [class_id for *_, class_id in groups]
    class_links = {
        (a, b): score
        for (a, b), score in links.items()
        if classes[a] == a and classes[b] == b
    }
    expected = [
        (a, b, classes.count(b), score)
        for pair, score in class_links.items()
        for a, b in (pair, pair[::-1])
    ]
    assert_same_rows(join.links(), expected)
    counts = Counter(chain.from_iterable(links))
    assert_same_rows(
        join.link_counts(), [(row, counts[row]) for row in range(len(texts))]
    )


def test_large_near_duplicate_group_needs_linear_comparisons(spark, monkeypatch):
    verify = JaccardJoin._links_among
    candidate_counts = []

    def spy_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_links_among", spy_verify)
    original = generate_text(random.Random(0), 80)
    groups = JaccardJoin(
        documents(spark, [f"{original} copy{number}" for number in range(3000)])
    ).groups()
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 3000)])
    assert sum(candidate_counts) == 2999


@pytest.mark.parametrize(("slots", "most_verified"), [(20, 0.02), (9, 0.5)])
def test_templated_text_pairs_are_pruned_and_verified_at_most_once(
    spark, monkeypatch, slots, most_verified
):
    verify = JaccardJoin._links_among
    verified_pairs = Counter()

    def spy_verify(join, candidates):
        verified_pairs.update(as_tuples(candidates))
        return verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_links_among", spy_verify)
    rng = random.Random(0)
    template = [generate_text(rng, 200 // slots - 1) for _ in range(slots)]
    texts = [
        " ".join(f"{part} {rng.choice('xy')}" for part in template) for _ in range(400)
    ]
    assert_same_rows(
        JaccardJoin(documents(spark, texts), 4, 0.85).groups(),
        brute_force_jaccard_join(texts, 4, 0.85)[0],
    )
    assert max(verified_pairs.values()) == 1
    assert len(verified_pairs) < most_verified * 400 * 399 / 2


def test_no_links_are_lost_with_nondeterministic_row_order(spark):
    """A task retried after executor loss may receive its rows in a different order."""

    def permute_rows(batches):
        rows = pa.concat_batches(list(batches))
        yield rows.take(np.random.default_rng().permutation(len(rows)))

    rng = random.Random(0)
    originals = [generate_text(rng, 80) for _ in range(50)]
    docs = documents(
        spark, [f"{text} {suffix}" for text in originals for suffix in ("this", "that")]
    ).coalesce(1)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        groups = JaccardJoin(docs.mapInArrow(permute_rows, docs.schema)).groups()
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(row, row - row % 2) for row in range(100)],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_exclusive_ngram_counts_are_independent_of_partitioning(spark, partitions):
    texts = pa.array(["a b c d", "a b c d", "a b c", "a e f g", "h i"])
    summaries = spark.createDataFrame(
        pa.Table.from_struct_array(jaccard_join._summarize_shingle_sets(texts, 1, 1.0))
    )
    assert_same_rows(
        jaccard_join._count_exclusive_ngrams(summaries.repartition(partitions)).drop(
            "key"
        ),
        [(1,), (3,), (2,)],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    # The second text shares four of the first text's five shingles, so their similarity equals the threshold.
    rows = [
        (5, "a b c d e f g h i"),
        (3, "A b c d e f g h"),
        (3, "A b c d e f g h"),
        (None, "a b c d e f g h i"),
    ]
    rows += [(3, "another text"), (None, "no id"), (7, None), (8, None), (9, "")]
    docs = with_clashing_columns(
        documents(spark, [text for _, text in rows], [key for key, _ in rows])
    )
    assert_same_rows(
        JaccardJoin(docs).deduplicated(),
        [(*row, *CLASHING_NAMES) for row in [rows[1], *rows[4:]]],
    )


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).groups().count() == 0


def test_near_duplicate_groups_match_brute_force_on_corpus(spark, corpora):
    rows = sorted(
        table_rows(corpora / "sf0.01", "documents"), key=lambda row: row["doc_id"]
    )
    groups, _ = brute_force_jaccard_join([row["text"] for row in rows], 4, 0.85)
    ids = [row["doc_id"] for row in rows]
    expected = [
        (ids[row], size, ids[component], ids[class_id])
        for row, size, component, class_id in groups
    ]
    assert_same_rows(near_duplicate_groups(spark, str(corpora / "sf0.01")), expected)
