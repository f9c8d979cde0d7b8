import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm.flow import allocate_capped_shares, solve_min_cost_flow
from granary.llm.mixing import SourceMix, round_robin_weights
from granary.llm.queries import source_mix
from granary.session import small_table
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, final_plan, table_rows

PATTERNS = [("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")]


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    shares = allocate_capped_shares(
        Fraction(100),
        {"a": 5, "b": 2, "c": 1, "d": 0},
        {"a": 10, "b": 50, "c": 500, "d": 9},
    )
    assert shares == {"a": 10, "b": 50, "c": 40, "d": 0}


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.sampled_from(PATTERNS), st.integers(0, 2), min_size=1, max_size=3
    ),
    st.fixed_dictionaries({source: st.integers(0, 4) for source in "abc"}),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[key] > 2 * sizes[key] for key in sizes) or any(
            inflow[key] > quotas[key] for key in quotas
        ):
            return -1, 0
        return sum(amounts), -sum(
            max(outflow[pattern] - size, 0) for pattern, size in sizes.items()
        )

    flows = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_overlapping_sources_meet_targets_without_unnecessary_duplicates(spark):
    rng = random.Random(0)
    memberships = [
        ["web"],
        ["web", "code"],
        ["code", "web", "web"],
        ["code", "books"],
        ["books"],
    ]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(1, 20)), memberships[doc_id % 5])
        for doc_id in range(2000)
    ]
    docs_df = small_table(spark, rows, "doc_id bigint, text string, tags array<string>")
    weights = {"web": 1, "code": 5, "books": 2}
    total_words = sum(len(words_of(text)) for _, text, _ in rows)

    def collect_choices(num_partitions, seed):
        return sorted(
            SourceMix(
                docs_df.repartition(num_partitions),
                weights,
                0.8,
                source="tags",
                seed=seed,
            )
            .choices()
            .collect()
        )

    choices = collect_choices(2, seed=1)
    for source, weight in weights.items():
        assert (
            abs(
                sum(row.size * row.taken_for.count(source) for row in choices)
                - total_words * weight / 10
            )
            <= 40
        )
    assert all(
        len(row.taken_for) <= 1 and set(row.taken_for) <= set(row.sources)
        for row in choices
    )
    assert choices == collect_choices(5, seed=1) != collect_choices(2, seed=2)


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "x y", None), (9, "z", "B"), (9, "z", "B"), (10, "", "wordless")]
    docs_df = with_clashing_columns(
        small_table(spark, rows, "doc_id bigint, text string, source string")
    )
    mix = SourceMix(docs_df, round_robin_weights(5, 2, 1), budget=3)
    assert_same_rows(
        mix.documents(),
        [(*row, *CLASHING_NAMES) for row in rows if words_of(row[1])] * 2,
    )
    assert_same_rows(
        mix.targets(),
        [
            ("B", 2, 4.0, 4),
            ("a", 7, 14.0, 14),
            ("wordless", 0, 0.0, 0),
            (None, 2, 4.0, 4),
        ],
    )
    assert SourceMix(docs_df.limit(0), {}).documents().count() == 0
    with pytest.raises(ValueError, match="combinations of sources"):
        SourceMix(docs_df, {}, max_patterns=3)


def test_documents_plan_has_no_shuffle(spark, corpora):
    docs_df = spark.read.parquet(str(corpora / "sf0.001" / "documents.parquet"))
    assert "ShuffleQueryStage" not in final_plan(
        SourceMix(docs_df, round_robin_weights(2, 1)).documents()
    )


def test_source_mix_report_meets_capped_targets(spark, corpora):
    rows = table_rows(corpora / "sf0.01", "documents")
    report = source_mix(spark, str(corpora / "sf0.01")).toPandas()
    assert dict(zip(report.doc_id, report["size"], strict=True)) == {
        row["doc_id"]: len(words_of(row["text"])) for row in rows
    }
    assert (report.taken <= 2 * report["size"]).all()

    sizes = report.groupby("source")["size"].sum().to_dict()
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))
    }, {}
    while len(targets) < len(sizes):
        remaining = [source for source in sizes if source not in targets]
        per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            source: 2 * sizes[source]
            for source in remaining
            if per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: per_weight * weights[source] for source in remaining
        }
    for source, group in report.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2 + 1
