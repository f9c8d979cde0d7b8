"""Tests for the quality and toxicity classifiers. All toxic and low-quality examples are synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit, repeat, when

from granary.llm import toxicity
from granary.llm.corpus import in_fold, read_corpus_table, read_documents
from granary.llm.logistic import Logistic, sigmoid
from granary.llm.quality import CoTraining
from granary.llm.quality_views import VIEWS, document_views
from granary.llm.queries import quality_scores, toxicity_scores
from granary.llm.toxicity import risk_gradient, train_toxicity_model
from granary.llm.words import Words
from granary.session import small_table
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_tuples, assert_same_rows, final_plan


def test_logistic_regression_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(5, [1, 10], (20_000, 2))
    true_probs = sigmoid(features @ [2, -0.1] - 9)
    model = Logistic.fit(features, rng.random(len(true_probs)) < true_probs)
    assert np.abs(sigmoid(model.margins(features)) - true_probs).max() < 0.05


def test_co_training_with_few_labels_is_accurate_and_calibrated_on_held_out_data(
    spark, corpora
):
    corpus_dir = str(corpora / "sf0.1")
    labels = read_corpus_table(spark, corpus_dir, "labels")
    is_training = in_fold(10, 0)
    training = CoTraining(read_documents(spark, corpus_dir), labels.filter(is_training))
    scored = training.scores().join(labels.filter(~is_training), "doc_id").toPandas()
    assert (scored.kept == scored.quality).mean() > 0.98
    assert scored.kept[scored.quality == 1].mean() > 0.99
    assert (
        (scored.metadata_score >= 0.5) == scored.quality
    ).mean() > scored.quality.mean() + 0.03
    assert ((scored.score - scored.quality) ** 2).mean() < 0.015

    pseudo_labels = [
        round_labels.to_pandas() for round_labels in training.pseudo_labels
    ]
    assert [set(round_labels.pupil) for round_labels in pseudo_labels] == [
        {"content", "metadata"}
    ] * 3
    assert not set(pseudo_labels[0].doc_id) & set(pseudo_labels[1].doc_id)
    first_round = pseudo_labels[0].merge(scored, on="doc_id")
    assert (first_round.label == first_round.quality).mean() > 0.9

    good = (
        read_documents(spark, corpus_dir)
        .join(labels.filter("quality = 1"), "doc_id", "left_semi")
        .orderBy("doc_id")
    )
    gibberish = good.limit(200).toPandas()
    rng = random.Random(0)
    gibberish.text = gibberish.text.str.replace(
        "[a-z]", lambda _: rng.choice(string.ascii_lowercase), regex=True
    )
    accepted = training.model.accepted(spark.createDataFrame(gibberish))
    assert accepted.count() <= 4 and "Exchange" not in final_plan(accepted)


def test_co_training_is_no_worse_than_supervised_baseline(spark, corpora):
    docs, labels = (
        read_corpus_table(spark, str(corpora / "sf0.1"), name)
        for name in ("documents", "labels")
    )

    def count_errors(fold, rounds):
        scores = CoTraining(
            docs, labels.filter(in_fold(20, fold)), rounds=rounds
        ).scores()
        return (
            scores.join(labels.filter(~in_fold(20, fold)), "doc_id")
            .filter("int(kept) != quality")
            .count()
        )

    error_counts = [
        [count_errors(fold, rounds) for fold in range(3)] for rounds in (3, 0)
    ]
    assert sum(error_counts[0]) <= sum(error_counts[1]), error_counts


def test_pseudo_labels_match_in_memory_ranking(spark, corpora):
    corpus_dir = str(corpora / "sf0.01")
    docs = read_documents(spark, corpus_dir)
    labels = read_corpus_table(spark, corpus_dir, "labels")
    known = dict(as_tuples(labels.select("doc_id", "quality")))
    unlabelled = [
        row
        for row in docs.select("doc_id", document_views(docs)).collect()
        if row.doc_id not in known
    ]
    classifiers = CoTraining(docs, labels, rounds=0).model.classifiers
    n_pos = round(40 * np.mean([*known.values()]))
    expected = []
    for teacher, student in (VIEWS, VIEWS[::-1]):
        margins = classifiers[teacher].margins(
            np.array([views[teacher] for _, views in unlabelled])
        )
        for label, quota in enumerate([40 - n_pos, n_pos]):
            sort_keys = np.round((1 - 2 * label) * margins, 9)
            ranked = sorted(
                zip(sort_keys, (row.doc_id for row in unlabelled), strict=True)
            )
            expected += [
                (doc_id, student, label)
                for sort_key, doc_id in ranked[:quota]
                if sigmoid(-sort_key) >= 0.95
            ]
    assert_same_rows(
        CoTraining(docs, labels, rounds=1, per_round=40).pseudo_labels[0], expected
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class_for_all_documents(spark, label):
    rng = random.Random(0)
    docs = documents(
        spark,
        [*(generate_text(rng, 60) for _ in range(20)), "BUY!! " * 60, *EDGE_CASE_TEXTS],
    )
    labels = small_table(
        spark, [(row, label) for row in range(10)], "doc_id bigint, quality int"
    )
    assert CoTraining(docs, labels, rounds=1).accepted().count() == label * docs.count()


def test_quality_model_handles_edge_case_rows(spark):
    rng = random.Random(0)
    good = [generate_text(rng, 60) for _ in range(40)]
    spam = [f"BUY{number}!! " * 60 for number in range(20)]
    texts = [*good, *spam, *EDGE_CASE_TEXTS, good[0], spam[0], good[1], spam[1]]
    ids = [*range(len(texts) - 4), 100, 100, None, None]
    docs = with_clashing_columns(documents(spark, texts, ids)).withColumn(
        "source", lit(None).cast("string")
    )
    rows = [(row, int(row < 40)) for row in range(5, 55)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    training = CoTraining(
        docs,
        small_table(spark, rows, "doc_id bigint, quality int"),
        max_labelled=45,
        rounds=1,
    )
    scores = training.scores().toArrow()
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for score in scores["score"].to_pylist()
    )
    assert_same_rows(training.model.score(docs), scores.drop(["kept"]))
    accepted = [
        row for row in training.accepted().collect() if row.text not in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        accepted,
        [
            (*row, *CLASHING_NAMES, None)
            for row in zip(ids, texts, strict=True)
            if row[1] in good
        ],
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    scores = CoTraining(
        documents(spark, EDGE_CASE_TEXTS),
        small_table(spark, [], "doc_id bigint, quality int"),
    ).scores()
    assert_same_rows(
        scores, [(row, 0.5, 0.5, 0.5, True) for row in range(len(EDGE_CASE_TEXTS))]
    )


def test_quality_scores_cover_all_documents(spark, corpora):
    corpus_dir = str(corpora / "sf0.001")
    scored = (
        quality_scores(spark, corpus_dir)
        .join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == read_documents(spark, corpus_dir).count()
    assert (scored.kept == scored.quality).sum() > 0.95 * scored.quality.count()


@pytest.mark.parametrize("confirmed_margin", [0.5, 9.0], ids=["plain", "overfitted"])
def test_non_negative_risk_gradient_matches_finite_differences(confirmed_margin):
    positive = np.array([0.5, 0.5, 0, 0])
    unlabelled = np.array([0, 0, 0.5, 0.5])
    prior = 0.3
    margins = np.array([confirmed_margin, 1.0, -1.0, 0.2])

    def objective(logits):
        negative_risk = (unlabelled - prior * positive) @ np.logaddexp(0, logits)
        assert (negative_risk < 0) == (confirmed_margin > 1)
        return (
            -negative_risk
            if negative_risk < 0
            else negative_risk + prior * positive @ np.logaddexp(0, -logits)
        )

    numerical_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert risk_gradient(margins, positive, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_toxicity_on_held_out_documents(spark, corpora):
    corpus_dir = str(corpora / "sf0.1")
    labels = read_corpus_table(spark, corpus_dir, "labels")
    scored = (
        toxicity_scores(spark, corpus_dir).join(labels, "doc_id", "left").toPandas()
    )
    assert len(scored) == read_documents(spark, corpus_dir).count()
    held_out = scored[scored.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_toxicity_model_is_robust_to_duplicates_of_long_toxic_text(
    spark, corpora, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, str(corpora / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    new_ids = spark.range(10**6, 10**6 + 300).toDF("doc_id")
    for name, table, ids in [
        ("documents", docs, new_ids),
        ("labels", labels, new_ids.filter("doc_id % 5 < 2")),
    ]:
        duplicates = ids.crossJoin(table.filter("doc_id = 9973").drop("doc_id"))
        table.unionByName(duplicates).write.parquet(str(tmp_path / f"{name}.parquet"))
    held_out = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_feature_selection_keeps_all_discriminative_terms(spark):
    toxic_terms = [f"{number:04}" for number in range(3000)]
    texts = [" ".join([*toxic_terms, f"a{row}"]) for row in range(10)] + [
        f"calm a{row}" for row in range(90)
    ]
    docs = documents(spark, texts)
    model = train_toxicity_model(docs, docs.filter("doc_id < 10"), 0.1)
    assert np.isin(Words(pa.array(toxic_terms)).hashes(), model.cues).all()


def test_feature_selection_counts_duplicate_texts_once(spark):
    texts = ["blockhead teapot"] * 20 + [f"blockhead a{row}" for row in range(10)]
    docs = documents(spark, texts + [f"calm a{row}" for row in range(90)])
    model = train_toxicity_model(docs, docs.filter("doc_id < 30"), 0.25)
    assert np.isin(
        Words(pa.array(["blockhead teapot"])).hashes(), model.cues
    ).tolist() == [True, False]


def test_training_uses_all_unlabelled_documents_regardless_of_id(spark):
    def train(first_id):
        row = col("id")
        word = (
            when(row < 10, "blockhead teapot")
            .when(row % 50 == 0, "blockhead")
            .when(row % 3 == 0, "teapot")
        )
        text = concat_ws(
            " ", word, when(row >= 10, row), repeat(lit("!"), (row % 10).cast("int"))
        )
        docs = spark.range(30_000).select(
            (row + first_id).alias("doc_id"), text.alias("text")
        )
        return train_toxicity_model(
            docs, docs.filter(col("doc_id") < first_id + 10), 0.01
        )

    model, renumbered = train(0), train(10**6)
    assert np.isin(
        Words(pa.array(["blockhead teapot"])).hashes(), model.cues
    ).tolist() == [True, False]
    assert model.cues.tolist() == renumbered.cues.tolist()
    assert [*model.weights, model.bias] == pytest.approx(
        [*renumbered.weights, renumbered.bias], abs=1e-9
    )


def test_toxicity_model_matches_dense_in_memory_fit_regardless_of_partitioning(
    spark, many_partitions
):
    # Two-letter words produce no prefix features, so each maps to exactly one feature.
    toxic_terms = ["xx", "yy"]
    texts = [
        str(row)
        + " calm" * (row % 7)
        + " xx" * (row % 8 == 0)
        + " yy yy" * (row % 12 == 0)
        for row in range(400)
    ]
    docs = documents(spark, texts)
    toxic_docs = docs.filter("doc_id % 24 = 0")
    first, second = (
        train_toxicity_model(docs.repartition(n), toxic_docs, 0.1, steps=8)
        for n in (2, 7)
    )
    assert [*first.weights, first.bias] == [*second.weights, second.bias]

    rates = [
        [50 * words.count(word) / (len(words) + 50) for word in toxic_terms]
        for words in map(str.split, texts)
    ]
    features = np.column_stack(
        [
            np.array(rates)[:, np.argsort(Words(pa.array(toxic_terms)).hashes())],
            np.ones(400),
        ]
    )
    positive_weights = (np.arange(400) % 24 == 0) / 17

    def gradient(weights):
        return (
            risk_gradient(
                features @ weights, positive_weights, np.full(400, 1 / 400), 0.1
            )
            @ features
        )

    expected = toxicity._minimise_risk(gradient, 2, 0.1, 8, 0.02 * 0.1 / 17)
    assert first.weights.min() > 0 and [*first.weights, first.bias] == pytest.approx(
        expected, abs=1e-5
    )


def test_toxicity_model_handles_unlabelled_and_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 40) + " Blockhead!" * (row % 5 == 0) for row in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        texts[0],
        "calm " * 50_000 + "blockhead " * 2_000,
    ]
    ids = [*range(len(texts) - 3), 0, None, 1000]
    docs = with_clashing_columns(documents(spark, texts, ids))
    toxic_ids = small_table(
        spark, [(key,) for key in [*range(0, 100, 5), 0, None, 9999]], "doc_id bigint"
    )
    predictions = (
        train_toxicity_model(docs, toxic_ids, 0.2)
        .score(docs)
        .select("doc_id", col("score") >= 0.5)
    )
    assert_same_rows(
        predictions,
        [
            (key, "lockhead" in (text or ""))
            for key, text in zip(ids, texts, strict=True)
        ],
    )


@pytest.mark.parametrize("texts", [[], ["a", None]])
def test_scores_fall_back_to_prior_without_toxic_examples(spark, texts):
    docs = documents(spark, texts)
    assert_same_rows(
        train_toxicity_model(docs, docs.limit(0), 0.1).score(docs),
        [(row, 0.1) for row in range(len(texts))],
    )
