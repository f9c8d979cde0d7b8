import random
import re

import pytest

from granary.llm import decontamination
from granary.llm.decontamination import Decontaminator
from granary.llm.queries import benchmark_overlap
from granary.llm.words import Words
from granary.session import small_table
from granary.statements import load_statement
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, final_plan


def benchmark(spark, items):
    return small_table(spark, items, "item_id bigint, text string")


def brute_force_contamination(text, items, window):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), window)
        ngrams = (
            [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
            if item_words
            else []
        )
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def generate_random_case():
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("abcdÉéAB") + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(number % 25, make_text(rng.randrange(3, 9))) for number in range(30)]
    items += [(None, make_text(6)), (90, None), (91, "?!"), (92, "x")]
    return [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(30)) for _ in range(200)),
    ], items


@pytest.mark.parametrize(
    "share_bytes", [2**20, 250], ids=["one broadcast", "several broadcasts"]
)
def test_find_matches_brute_force(spark, share_bytes):
    texts, items = generate_random_case()
    ids = [None, *(row // 2 for row in range(1, len(texts)))]
    result = Decontaminator(benchmark(spark, items), 4, share_bytes).find(
        documents(spark, texts, ids)
    )
    expected = [
        (key, *brute_force_contamination(text, items, 4))
        for key, text in zip(ids, texts, strict=True)
    ]
    assert_same_rows(result.drop("spans"), expected)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    class CollidingWords(Words):
        def hashes(self):
            return super().hashes() >> 63 << 63

    monkeypatch.setattr(decontamination, "Words", CollidingWords)
    texts, items = generate_random_case()
    result = Decontaminator(benchmark(spark, items), 4).find(documents(spark, texts))
    assert_same_rows(
        result.drop("spans"),
        [
            (row, *brute_force_contamination(text, items, 4))
            for row, text in enumerate(texts)
        ],
    )


def test_removes_contaminated_passages_or_documents(spark):
    decontaminator = Decontaminator(
        benchmark(spark, [(1, "What is the café's name?")]), window=3
    )
    clean = [*EDGE_CASE_TEXTS, "what is", "the name"]
    padding = "😀 " * 200_000
    docs = with_clashing_columns(
        documents(spark, [*clean, f"{padding}WHAT is\nthe café! Ö, café's name"])
    )
    assert_same_rows(
        decontaminator.remove_documents(docs),
        [(*row, *CLASHING_NAMES) for row in enumerate(clean)],
    )
    expected = enumerate([*clean, f"{padding}! Ö, "])
    assert_same_rows(
        decontaminator.remove_passages(docs),
        [(*row, *CLASHING_NAMES) for row in expected],
    )


def test_empty_tables(spark):
    assert_same_rows(
        Decontaminator(benchmark(spark, [])).find(documents(spark, ["a b"])),
        [(0, 2, 0, [], [])],
    )
    assert (
        Decontaminator(benchmark(spark, [(1, "a")])).find(documents(spark, [])).count()
        == 0
    )


def test_documents_are_scanned_once_and_not_shuffled(spark, corpora):
    docs = spark.read.parquet(str(corpora / "sf0.001" / "documents.parquet"))
    plan = final_plan(
        Decontaminator(benchmark(spark, [(1, "a b c")])).remove_documents(docs)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_overlap_matches_reference_sql(spark, corpora):
    corpus_dir = str(corpora / "sf0.001")
    report = benchmark_overlap(spark, corpus_dir).toArrow()
    assert_matches_sql(report, corpus_dir, load_statement("benchmark_overlap"))
    assert any(report["contaminated"].to_pylist())
