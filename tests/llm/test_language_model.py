import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from granary.llm import language_model
from granary.llm.blocks import Blocks
from granary.llm.keyed_random import KeyedRandom
from granary.llm.language_model import PitmanYor, score_documents
from granary.llm.queries import language_model_scores
from granary.llm.seating import Restaurants
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import as_tuples, assert_same_rows, table_rows

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def compute_add_one_scores(texts, is_training):
    counts = Counter(
        token
        for key, text in texts.items()
        if is_training(key)
        for token in [*words_of(text), None]
    )
    total = counts.total()
    for key, text in texts.items():
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield key, len(token_counts), sum(map(bool, token_counts)), total, score


def compute_table_count_weights(customers, discount, rate):
    """Return the probabilities of 1, 2, ... tables in a Chinese restaurant process, adding one customer at a time."""
    weights = np.ones(1)
    for seated in range(1, customers):
        weights = np.append(
            weights * (seated - discount * np.arange(1, seated + 1)), 0
        ) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.5), (9, 3.0), (128, 40.0), (129, 0.3), (600, 50.0), (300, 5000.0)],
)
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    draws = Restaurants(0.8, 1.0).draw_tables(
        np.full(20_000, customers),
        np.full(20_000, rate),
        KeyedRandom(np.arange(20_000)),
    )
    observed = np.bincount(draws, minlength=customers + 1)[1:] / len(draws)
    ks_distance = np.abs(
        np.cumsum(observed - compute_table_count_weights(customers, 0.8, rate))
    ).max()
    assert ks_distance < (0.015 if customers <= 128 else 0.05)


def test_sampler_converges_to_single_restaurant_posterior():
    restaurant = Restaurants(0.6, 2.0)
    customers = np.array([4, 3])
    parent = np.array([0.3, 0.05])
    weights = [
        compute_table_count_weights(count, 0.6, prob)
        for count, prob in zip(customers, parent, strict=True)
    ]
    posterior = np.outer(*weights)
    for i, j in product(range(4), range(3)):
        posterior[i, j] *= math.prod(2.0 + 0.6 * table for table in range(i + j + 2))

    tables = np.ones((30_000, 2), np.int64)
    for sweep in range(6):
        rates = (
            restaurant.draw_table_rates(
                tables.sum(axis=1), KeyedRandom(sweep, np.arange(30_000))
            )[:, None]
            * parent
        )
        streams = KeyedRandom(sweep, *np.divmod(np.arange(60_000), 2))
        tables = restaurant.draw_tables(
            np.tile(customers, len(tables)), rates.ravel(), streams
        ).reshape(-1, 2)
    observed = np.bincount((tables - 1) @ [3, 1], minlength=12).reshape(4, 3) / len(
        tables
    )
    assert observed == pytest.approx(posterior / posterior.sum(), abs=0.01)


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    model = PitmanYor(
        Restaurants(0.5, 2.0), Restaurants(0.25, 3.0), burn_in=0, samples=2
    )
    p_known = (1 - 0.25 + (3 + 0.25 * 3) / 4) / 6
    p_unknown = (3 + 0.25 * 3) / 4 / 6
    p_seen_bigram = (1 - 0.5 + 2.5 * p_known) / 3
    p_new_table = 2.5 / 3
    expected = [
        p_seen_bigram**3,
        (p_new_table * p_known) ** 3,
        p_seen_bigram * p_new_table * p_unknown * p_known,
    ]
    scores = score_documents(
        documents(spark, ["a b", "b a", "A z"]), col("doc_id") == 0, model
    )
    assert_same_rows(
        scores.select("doc_id", "score"), enumerate(map(math.log10, expected))
    )


def test_keyed_draws_match_expected_moments_and_are_independent_of_other_keys():
    keys = np.arange(100_000)
    for shape in 0.3, 1.0, 50.0:
        draws = KeyedRandom(7, keys).gamma(shape)
        assert (draws.mean(), draws.var()) == pytest.approx((shape, shape), rel=0.04)
    trials = np.where(keys % 2, 1000, keys % 5)
    probs = np.full(len(keys), 0.3)
    draws = KeyedRandom(7, keys).binomial(trials, probs)
    assert (draws[1::2].mean(), draws[1::2].var()) == pytest.approx(
        (300, 210), rel=0.02
    )
    assert (
        KeyedRandom(7, keys[::2]).binomial(trials[::2], probs[::2]).tolist()
        == draws[::2].tolist()
    )


def generate_zipf_texts(count):
    rng = random.Random(0)
    words = [f"w{number}" for number in range(60)]
    return [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 61)], k=30))
        for _ in range(count)
    ]


def score_with_reference_sampler(train_texts, texts, model, sweeps=40):
    """Score texts with a Gibbs sampler that reseats one customer at a time, averaging the last 30 sweeps."""
    rng = random.Random(0)
    table_sizes = defaultdict(list)
    totals = defaultdict(lambda: [0, 0])

    def get_bigrams(text):
        return list(pairwise(["", *words_of(text), ""]))

    def compute_weights(context, word):
        prior = model.root if context is None else model.contexts
        parent_prob = (
            1 / (vocab_size + 1)
            if context is None
            else sum(compute_weights(None, word))
        )
        new_table_weight = (
            prior.strength + prior.discount * totals[context][1]
        ) * parent_prob
        weights = [
            *(size - prior.discount for size in table_sizes[context, word]),
            new_table_weight,
        ]
        return [weight / (prior.strength + totals[context][0]) for weight in weights]

    def update_seating(context, word, delta):
        tables = table_sizes[context, word]
        weights = compute_weights(context, word) if delta > 0 else tables
        (table,) = rng.choices(range(len(weights)), weights)
        prev_table_count = len(tables)
        tables[table : table + 1] = filter(
            None, [sum(tables[table : table + 1]) + delta]
        )
        totals[context] = [
            totals[context][0] + delta,
            totals[context][1] + len(tables) - prev_table_count,
        ]
        if len(tables) != prev_table_count and context is not None:
            update_seating(None, word, delta)

    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    mean_probs = Counter()
    vocab_size = len({word for _, word in train_bigrams})
    for sweep in range(sweeps):
        for bigram, delta in product(train_bigrams, [-1, 1] if sweep else [1]):
            update_seating(*bigram, delta)
        if sweep >= sweeps - 30:
            mean_probs.update(
                {
                    bigram: sum(compute_weights(*bigram)) / 30
                    for text in texts
                    for bigram in get_bigrams(text)
                }
            )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in texts
    ]


def test_scores_are_within_three_percent_of_reference_sampler(spark):
    texts = generate_zipf_texts(120)
    scores = (
        score_documents(documents(spark, texts), col("doc_id") < 100)
        .toPandas()
        .sort_values("doc_id")
        .score
    )
    expected = score_with_reference_sampler(texts[:100], texts, PitmanYor())
    assert scores.tolist() == pytest.approx(expected, rel=0.03)
    assert scores.sum() == pytest.approx(sum(expected), rel=0.01)


def test_scores_are_independent_of_partition_and_block_counts(spark, monkeypatch):
    def compute_scores(n_partitions, n_blocks):
        monkeypatch.setattr(
            language_model,
            "Blocks",
            Mock(wraps=Blocks, holding=lambda *_: Blocks(n_blocks)),
        )
        docs = documents(spark, generate_zipf_texts(200)).repartition(n_partitions)
        scored = score_documents(
            docs, col("doc_id") % 7 > 0, PitmanYor(samples=1, block_tokens=2000)
        )
        return sorted(as_tuples(scored))

    assert compute_scores(2, 3) == compute_scores(7, 16)


def test_probabilities_sum_to_one_when_skewed_bigrams_span_blocks(spark):
    # The training texts are one word long, so nearly all probability mass is on texts of at most two words.
    rng = random.Random(0)
    words = [f"w{number}" for number in range(10)]
    train_texts = [rng.choice(["w0", generate_text(rng, 1, 10)]) for _ in range(6000)]
    texts = [
        " ".join(tokens)
        for length in range(3)
        for tokens in product([*words, "unknown"], repeat=length)
    ]
    model = PitmanYor(Restaurants(0.3, 1.0), samples=1, block_tokens=800)
    scores = score_documents(
        documents(spark, texts + train_texts), col("doc_id") >= len(texts), model
    ).toPandas()
    probs = 10 ** scores.sort_values("doc_id").score.to_numpy()[: len(texts)]
    assert 0.9999 < probs.sum() < 1
    assert probs[1:11] == pytest.approx(
        [train_texts.count(word) / 6000 for word in words], rel=0.02
    )


def test_handles_edge_case_rows(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "x y " * 100_000, "x", "twice"])) | {
        None: "no id"
    }
    docs = with_clashing_columns(
        documents(spark, [*texts.values(), "twice"], [*texts, 9])
    )
    scores = score_documents(
        docs, col("doc_id") % 2 == 0, PitmanYor(burn_in=0, samples=1)
    ).toArrow()
    expected = [
        (
            key,
            n_tokens * (n_copies := 1 + (key == 9)),
            n_known * n_copies,
            total,
            score * n_copies,
        )
        for key, n_tokens, n_known, total, score in compute_add_one_scores(
            texts, lambda key: key in (0, 2, 4, 6, 8)
        )
    ]
    assert_same_rows(scores.select(BASE_COLUMNS), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_empty_training_set(spark, texts):
    scores = score_documents(
        documents(spark, texts), lit(False), PitmanYor(burn_in=0, samples=1)
    )
    assert_same_rows(scores, [(0, 3, 0, 0, 0.0, 0.0, 1.0)][: len(texts)])


def test_model_outperforms_unigram_baseline_on_corpus(spark, corpora):
    texts = {
        row["doc_id"]: row["text"]
        for row in table_rows(corpora / "sf0.01", "documents")
    }
    scores = language_model_scores(spark, str(corpora / "sf0.01")).toArrow()
    assert_same_rows(
        scores.select(BASE_COLUMNS),
        compute_add_one_scores(texts, lambda key: zlib.crc32(b"%d" % key) % 7 != 2),
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert ((held_out.score - held_out.base_score) / held_out.n_tokens).median() > 0.1
