"""A toxicity classifier trained with positive-unlabelled (PU) learning, so it needs no labelled clean examples.

Unlabelled text is a mix of toxic and clean text in a known proportion, the class *prior*. The risk on clean text is
therefore the risk on unlabelled text minus the prior times the risk on toxic text. Overfitting drives this estimate
below zero, so training applies the non-negative PU correction (Kiryo et al., NeurIPS 2017).

The model is linear in the rates of *cues*: words and word prefixes that are overrepresented in the toxic examples.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    size,
    unhex,
)

from granary.llm.batches import to_list_array, split_batches, make_text_udf
from granary.llm.blocks import Records, chunks, sum_by_group, sum_by_key
from granary.llm.corpus import sample_keys, store, sanitized_text
from granary.llm.logistic import sigmoid
from granary.llm.words import NON_ALPHANUMERIC, HashIndex, Words, run_starts
from granary.operators.joins import broadcast_if_small, lookup
from granary.session import cached

_STEM_BYTES = range(3, 9)

# Rates are occurrences per this many words. It is also added to the word count, so that one word cannot dominate.
_RATE_WORDS = 50

# Cue selection thresholds: lift in document frequency (toxic vs. other documents) and log-likelihood ratio.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 5.0

# Target number of rates that one task processes per training step.
_RATES_PER_TASK = 2**22

# Gradients are summed as integer multiples of this unit, so that sums do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-50

# A gradient below this fraction of the prior may be rounding error, which Adam would amplify to a full step.
_GRADIENT_EPSILON = 1e-7


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text indices, term hashes)`` for all words and their prefixes."""
    yield words.owners, words.hashes()
    for word_indices, hashes in words.stem_hashes(_STEM_BYTES):
        yield words.owners[word_indices], hashes


def _count_documents_per_term(batch: pa.RecordBatch) -> Records:
    """Return each term in the batch with its document frequency."""
    text_indices, hashes = map(
        np.concatenate,
        zip(*_terms(Words(batch["text"], NON_ALPHANUMERIC)), strict=True),
    )
    codes, terms = pd.factorize(hashes.view(np.int64))
    pairs = np.sort(codes << 32 | text_indices)
    return terms, np.bincount(pairs[run_starts(pairs)] >> 32, minlength=len(terms))


def _occurrences(words: Words, vocabulary: HashIndex) -> np.ndarray:
    """Return every occurrence of a vocabulary term, packed as text index (high 32 bits) and term index (low)."""
    matches = []
    for text_indices, hashes in _terms(words):
        positions, term_indices = vocabulary.find(hashes)
        matches.append(text_indices[positions] << 32 | term_indices)
    return np.concatenate(matches)


def _compute_document_frequencies(
    docs: DataFrame, terms: np.ndarray, duplicate_counts: DataFrame
) -> np.ndarray:
    """Count the distinct texts that contain each of the sorted terms.

    Rows are weighted by the inverse of their count in ``duplicate_counts``, which avoids a shuffle to deduplicate them.
    """
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(terms)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashIndex(broadcast_terms.value)
        sums = np.zeros(len(broadcast_terms.value))
        for batch in split_batches(batches):
            pairs = np.sort(
                _occurrences(Words(batch["text"], NON_ALPHANUMERIC), vocabulary)
            )
            pairs = pairs[run_starts(pairs)]
            np.add.at(sums, pairs & 2**32 - 1, batch["share"].to_numpy()[pairs >> 32])
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "texts": sums[indices]})

    weighted_df = lookup(docs, duplicate_counts, ["digest"]).select(
        "text", (1 / coalesce("copies", lit(1))).alias("share")
    )
    summed = (
        weighted_df.mapInArrow(count_terms, "place bigint, texts double")
        .groupBy("place")
        .sum("texts")
        .toArrow()
    )
    return np.rint(
        np.bincount(
            summed["place"].to_numpy(), summed["sum(texts)"].to_numpy(), len(terms)
        )
    )


def _select_cues(docs: DataFrame) -> np.ndarray:
    """Select the terms that are overrepresented in the confirmed texts. Duplicate texts count once."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in chunks(map(_count_documents_per_term, split_batches(batches))):
            yield pa.record_batch(list(sum_by_key(*counts)), names=["term", "texts"])

    docs = docs.withColumn("digest", unhex(md5("text")))
    texts = store(
        docs.groupBy("digest").agg(
            count("*").alias("copies"), F.max("is_confirmed").alias("is_confirmed")
        )
    )
    n_confirmed, n_other = texts.agg(
        count_if("is_confirmed"), count_if(~col("is_confirmed"))
    ).first()
    if not n_confirmed:
        return np.zeros(0, np.uint64)
    counts = (
        docs.filter("is_confirmed")
        .select("text")
        .distinct()
        .mapInArrow(count_terms, "term bigint, texts bigint")
    )
    candidates = counts.groupBy("term").sum("texts").toArrow()
    terms, confirmed_freq = sum_by_key(
        candidates["term"].to_numpy().view(np.uint64),
        candidates["sum(texts)"].to_numpy(),
    )
    duplicate_counts = broadcast_if_small(
        texts.filter("copies > 1").select("digest", "copies")
    )
    other_freq = (
        _compute_document_frequencies(docs, terms, duplicate_counts) - confirmed_freq
    )
    expected_freq = (other_freq + 1) * n_confirmed / (n_other + 1)
    log_likelihood_ratio = (
        confirmed_freq * np.log(confirmed_freq / expected_freq)
        - confirmed_freq
        + expected_freq
    )
    return terms[
        (confirmed_freq >= _MIN_LIFT * expected_freq)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ]


def _compute_cue_rates(
    texts: pa.Array, cues: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-cue rate matrix in COO format: rows, columns and values."""
    words = Words(texts, NON_ALPHANUMERIC)
    entries, counts = np.unique(_occurrences(words, cues), return_counts=True)
    rows = entries >> 32
    return (
        rows,
        entries & 2**32 - 1,
        counts * _RATE_WORDS / (words.counts[rows] + _RATE_WORDS),
    )


def _to_sparse_rows(texts: pa.Array, cues: HashIndex) -> pa.Array:
    rows, columns, rates = _compute_cue_rates(texts, cues)
    lengths = np.bincount(rows, minlength=len(texts))
    return pa.record_batch(
        {
            "cues": to_list_array(columns, lengths),
            "rates": to_list_array(rates, lengths),
        }
    ).to_struct_array()


def _compute_risk_terms(
    margins: np.ndarray,
    confirmed_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-example estimated clean risk, its gradient, and the gradient of the toxic risk."""
    clean_weights = unlabelled_weights - prior * confirmed_weights
    probability = sigmoid(margins)
    return (
        clean_weights * np.logaddexp(0, margins),
        clean_weights * probability,
        -prior * confirmed_weights * (1 - probability),
    )


def _select_gradient(
    clean_risk: float, clean_grad: np.ndarray, toxic_grad: np.ndarray
) -> np.ndarray:
    return -clean_grad if clean_risk < 0 else clean_grad + toxic_grad


def risk_gradient(
    margins: np.ndarray,
    confirmed_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the non-negative risk with logistic loss with respect to each example's margin.

    ``confirmed_weights`` and ``unlabelled_weights`` are sample weights that each sum to one. When the estimated
    clean risk is negative, its negated gradient is returned instead, so that a descent step corrects the overfitting.
    """
    risks, clean_grad, toxic_grad = _compute_risk_terms(
        margins, confirmed_weights, unlabelled_weights, prior
    )
    return _select_gradient(risks.sum(), clean_grad, toxic_grad)


def _sum_risk_terms(
    examples: pa.RecordBatch, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return fixed-point sums of the clean risk and of the weight gradients of the clean and toxic risks."""

    def to_fixed_point(values: np.ndarray) -> np.ndarray:
        return np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)

    rows = np.repeat(
        np.arange(len(examples)), np.asarray(pc.list_value_length(examples["cues"]))
    )
    cues, rates = (
        np.asarray(pc.list_flatten(examples[name])) for name in ("cues", "rates")
    )
    margins = np.bincount(rows, rates * weights[cues], len(examples)) + weights[-1]
    risks, *margin_grads = _compute_risk_terms(
        margins,
        examples["confirmed"].to_numpy(),
        examples["unlabelled"].to_numpy(),
        prior,
    )
    weight_grads = [
        (
            sum_by_group(cues, to_fixed_point(rates * grad[rows]), len(weights) - 1),
            to_fixed_point(grad).sum(),
        )
        for grad in margin_grads
    ]
    return np.hstack([to_fixed_point(risks).sum(), *weight_grads[0], *weight_grads[1]])


def _compute_gradient(
    examples: DataFrame, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Compute the full-batch gradient. It depends on the sign of the total clean risk, so tasks sum both components."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_sum_risk_terms(batch, prior, weights) for batch in batches),
            np.zeros(1 + 2 * len(weights), np.int64),
        )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "units": sums[indices]})

    summed = (
        examples.mapInArrow(sum_partition, "place bigint, units bigint")
        .groupBy("place")
        .sum("units")
        .toArrow()
    )
    totals = (
        sum_by_group(
            summed["place"].to_numpy(),
            summed["sum(units)"].to_numpy(),
            1 + 2 * len(weights),
        )
        * _FIXED_POINT_UNIT
    )
    return _select_gradient(totals[0], *totals[1:].reshape(2, -1))


def _minimise_risk(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_cues: int,
    prior: float,
    steps: int,
    weight_decay: float,
) -> np.ndarray:
    """Minimise the risk with Adam and return the non-negative cue weights followed by the bias.

    Each step is a full pass over the examples, so there are few steps and Adam uses low beta values.
    """
    l2_penalty = np.append(np.full(n_cues, weight_decay), 0)
    weights = np.append(np.zeros(n_cues), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_cues + 1))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights) + l2_penalty * weights
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = 0.6 * (1 - step / (steps + 1))
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + _GRADIENT_EPSILON * prior)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _fit(
    docs: DataFrame, cues: np.ndarray, prior: float, steps: int, penalty: float
) -> np.ndarray:
    """Fit the weights and bias. All documents count as unlabelled; those with equal rates form one weighted example."""
    rates_udf = make_text_udf(
        partial(_to_sparse_rows, cues=HashIndex(cues)),
        "struct<cues:array<bigint>,rates:array<double>>",
    )
    features_df = (
        docs.withColumn("row", rates_udf("text"))
        .select("doc_id", "is_confirmed", "row.*")
        .distinct()
    )
    count_exprs = count_if("is_confirmed").alias("confirmed"), count("*").alias(
        "unlabelled"
    )
    counts_df = store(features_df.groupBy("cues", "rates").agg(*count_exprs))
    n_confirmed, n_docs, n_rates = counts_df.agg(
        F.sum("confirmed"), F.sum("unlabelled"), F.sum(size("cues"))
    ).first()
    sample_weights = {
        "confirmed": col("confirmed") / n_confirmed,
        "unlabelled": col("unlabelled") / n_docs,
    }
    n_partitions = max(
        n_rates // _RATES_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    with cached(
        counts_df.withColumns(sample_weights).repartition(n_partitions)
    ) as examples:
        weight_decay = penalty * prior / n_confirmed
        return _minimise_risk(
            partial(_compute_gradient, examples, prior),
            len(cues),
            prior,
            steps,
            weight_decay,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: sorted cue hashes, their weights, and the bias. Scores depend only on the text."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic, based on the whole text."""
        cues = HashIndex(self.cues)

        def score(texts: pa.Array) -> pa.Array:
            rows, columns, rates = _compute_cue_rates(texts, cues)
            return pa.array(
                sigmoid(
                    np.bincount(rows, rates * self.weights[columns], len(texts))
                    + self.bias
                )
            )

        return make_text_udf(score, "double")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, without a shuffle. A null or empty text has no cues."""
        return docs.select("doc_id", self.probability(sanitized_text()).alias("score"))


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    steps: int = 40,
    penalty: float = 0.02,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``docs``, of which a fraction ``prior`` is toxic, given the ``doc_id`` of ``confirmed`` toxic ones.

    At most ``max_confirmed`` confirmed documents are used as positive examples, sampled by a hash of their id. All
    documents are used as unlabelled examples, and every term overrepresented in the positives becomes a cue. Full texts
    are read on the executors, and each of the ``steps`` is one Spark job over their cue rates. Duplicate rows count
    once, and null or unknown ids are ignored. If there are no confirmed examples or no cues, every text
    gets the prior as its score.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    texts = docs.select("doc_id", sanitized_text().alias("text")).dropna(
        subset="doc_id"
    )
    confirmed_ids = texts.select("doc_id").join(
        confirmed.select("doc_id"), "doc_id", "left_semi"
    )
    positives = store(sample_keys(confirmed_ids, max_confirmed, seed)).withColumn(
        "is_confirmed", lit(True)
    )
    training_df = texts.join(broadcast(positives), "doc_id", "left").fillna(False)

    cues = _select_cues(training_df)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0), float(np.log(prior / (1 - prior))))
    weights = _fit(training_df, cues, prior, steps, penalty)
    return ToxicityModel(cues, weights[:-1], float(weights[-1]))
