"""Train a document quality classifier with co-training (Blum and Mitchell, COLT 1998).

One classifier uses document content and the other uses page metadata. In each round, both score all unlabelled
documents and pass their most confident predictions to the other as pseudo-labels. The student (``pupil``) drops
pseudo-labels it confidently disagrees with, and rejects the whole batch if its cross-validation loss increases.
Finally, each classifier is calibrated on out-of-fold predictions, and a third model combines the calibrated views.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    isnull,
    length,
    lit,
    regexp_count,
    size,
    spark_partition_id,
    struct,
)

from granary.llm.batches import as_matrix
from granary.llm.corpus import sample_keys, store, sanitized_text
from granary.llm.logistic import Logistic, sigmoid
from granary.llm.quality_views import (
    VIEWS,
    document_views,
    apply_to_views,
    garbled_content_features,
)
from granary.operators.groups import top_per_group
from granary.operators.joins import broadcast_if_small, lookup

_CALIBRATION_FOLDS = 3

# Every nth positive example is also garbled into a synthetic negative, if its a-z fraction exceeds this minimum.
_GARBLED_EVERY, _LEAST_LETTERS = 8, 0.5

_SCORES_SCHEMA = "struct<content_score:double,metadata_score:double,score:double>"
_PSEUDO_LABELS_SCHEMA = (
    "doc_id bigint, pupil string, label int, certainty double, features array<float>"
)


@dataclass(frozen=True)
class QualityModel:
    """A classifier and calibrator for each view, plus the model that combines their outputs."""

    classifiers: dict[str, Logistic]
    calibrations: dict[str, Logistic]
    combination: Logistic

    def _scores(self, *matrices: np.ndarray) -> pa.Array:
        logits = {
            f"{view}_score": self.calibrations[view].margins(
                self.classifiers[view].margins(features)[:, None]
            )
            for view, features in zip(VIEWS, matrices, strict=True)
        }
        logits["score"] = self.combination.margins(
            np.column_stack(list(logits.values()))
        )
        return pa.StructArray.from_arrays(
            list(map(sigmoid, logits.values())), list(logits)
        )

    def probabilities(self, views: Column) -> Column:
        """Return the probability of high quality as ``content_score``, ``metadata_score`` and combined ``score``."""

        def score(*columns: pa.Array) -> pa.Array:
            return self._scores(
                *map(
                    as_matrix,
                    columns,
                    (len(self.classifiers[view].centre) for view in VIEWS),
                )
            )

        return arrow_udf(score, _SCORES_SCHEMA).asNondeterministic()(
            *(views[view] for view in VIEWS)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the three scores for each row of any corpus, without a shuffle."""
        scored_df = docs.select(
            "doc_id", apply_to_views(docs, self._scores, _SCORES_SCHEMA).alias("scores")
        )
        return scored_df.select("doc_id", "scores.*")

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter any corpus to documents with a combined score of at least ``threshold``, without a shuffle."""
        return docs.filter(
            apply_to_views(docs, self._scores, _SCORES_SCHEMA)["score"] >= threshold
        )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: dict[str, Logistic],
    quotas: list[int],
    confidence: float,
) -> pa.Table:
    """Select the most confident predictions per view and label as training examples for the other view.

    Top-k selection runs in two stages to limit each task's fan-in to about the square root of the partition count.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for teacher, student in (VIEWS, VIEWS[::-1]):
                margins = classifiers[teacher].margins(
                    as_matrix(batch[teacher], len(classifiers[teacher].centre))
                )
                for label, logits in enumerate(np.round([-margins, margins], 9)):
                    top_indices = np.lexsort((batch["doc_id"].to_numpy(), -logits))[
                        : quotas[label]
                    ]
                    top_indices = top_indices[
                        sigmoid(logits[top_indices]) >= confidence
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"]
                            .take(top_indices)
                            .cast(pa.int64()),
                            "pupil": pa.repeat(student, len(top_indices)),
                            "label": np.full(len(top_indices), label, np.int32),
                            "certainty": logits[top_indices],
                            "features": batch[student].take(top_indices),
                        }
                    )

    def select_top_k(candidates_df: DataFrame, *salt_cols: str) -> DataFrame:
        return top_per_group(
            candidates_df,
            ["pupil", "label", *salt_cols],
            [desc("certainty"), "doc_id"],
            max(quotas),
            "rank",
        )

    num_buckets = math.isqrt(unlabelled_df.rdd.getNumPartitions()) + 1
    candidates_df = unlabelled_df.mapInArrow(
        generate_candidates, _PSEUDO_LABELS_SCHEMA
    ).withColumn("heat", spark_partition_id() % num_buckets)
    ranked_df = select_top_k(select_top_k(candidates_df, "heat").drop("heat", "rank"))
    selected = (
        ranked_df.filter(col("rank") <= lit(quotas)[col("label")])
        .drop("rank")
        .toArrow()
    )
    return selected.sort_by([("doc_id", "ascending"), ("pupil", "ascending")])


class CoTraining:
    """Train a :class:`QualityModel` on ``docs``, where ``labels`` assigns a ``quality`` of 0 or 1 to some of the IDs.

    At most ``max_labelled`` labelled documents are sampled by ID hash and collected to the driver. Each of the
    ``rounds`` rounds scores all unlabelled documents, and each view pseudo-labels up to about ``per_round`` of them
    with a probability of at least ``confidence``. Class quotas follow the label distribution, and ties go to the
    smaller ID. Labels rarely cover prose-like gibberish, so the content view also trains on garbled copies of
    positive examples as synthetic negatives.

    Labels that are null, not 0 or 1, or conflicting for an ID are ignored. Null text is treated as empty, and null
    metadata is a separate category. Every row is scored in full, including duplicates and rows with a null ID. With
    no labels, all scores are 0.5 and every document is kept. With single-class labels, every document is assigned
    that class. The threshold is inclusive, and empty input yields empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 10_000,
        rounds: int = 3,
        per_round: int = 300,
        confidence: float = 0.95,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        quality = col("quality").try_cast("double")
        mean_labels_df = (
            labels.filter(quality.isin(0, 1))
            .groupBy("doc_id")
            .agg(avg(quality).alias("label"))
        )
        views_df = docs.select("doc_id", document_views(docs).alias("views"))
        self._views = store(
            lookup(
                views_df,
                broadcast_if_small(mean_labels_df.filter(col("label").isin(0, 1))),
                ["doc_id"],
            )
        )
        features_df = self._views.select("doc_id", "label", "views.*").dropna(
            subset="doc_id"
        )

        sample_ids_df = sample_keys(
            features_df.dropna(subset="label"), max_labelled, seed
        )
        sample = (
            features_df.join(broadcast(sample_ids_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max(struct(*VIEWS)))
        )
        sample = sample.toDF("doc_id", "label", "views").select(
            "doc_id", "label", "views.*"
        )
        sample = sample.toArrow().sort_by("doc_id")
        feature_dims = self._views.select(
            *(size(f"views.{view}") for view in VIEWS)
        ).first() or (0, 0)
        self._labels = sample["label"].to_numpy()
        self._examples = {
            view: as_matrix(sample[view], dim)
            for view, dim in zip(VIEWS, feature_dims, strict=True)
        }
        self._taught = {view: [] for view in VIEWS}
        self.pseudo_labels: list[pa.Table] = []
        self._unseen = dict.fromkeys(VIEWS, np.zeros(len(self._labels)))

        if 0 < self._labels.sum() < len(self._labels):
            self._learn_nonsense(
                sample.filter(self._labels == 1).select(["doc_id"])[::_GARBLED_EVERY]
            )
            self._unseen = {view: self._unseen_margins(view) for view in VIEWS}
            unlabelled_df = features_df.filter(isnull("label")).drop("label")
            for _ in range(rounds):
                unlabelled_df = self._exchange(
                    unlabelled_df, min(per_round, len(self._labels) // 4), confidence
                )
        self.model = self._calibrated()

    def _learn_nonsense(self, positive_ids: pa.Table) -> None:
        positives_df = self._docs.join(
            broadcast(self._docs.sparkSession.createDataFrame(positive_ids)),
            "doc_id",
            "left_semi",
        )
        texts_df = positives_df.groupBy("doc_id").agg(
            F.max(sanitized_text()).alias("text")
        )
        latin_df = texts_df.filter(
            regexp_count("text", lit("[a-z]")) > _LEAST_LETTERS * length("text")
        )
        garbled = latin_df.select(
            "doc_id", garbled_content_features(col("text")).alias("content")
        ).toArrow()
        features = as_matrix(
            garbled.sort_by("doc_id")["content"], self._examples["content"].shape[1]
        )
        self._taught["content"].append((features, np.zeros(len(features))))

    def _classifier(
        self, view: str, train_rows: np.ndarray | slice = slice(None)
    ) -> Logistic:
        """Fit a view's classifier on the selected labelled rows plus its pseudo-labelled and synthetic examples."""
        features, labels = zip(
            (self._examples[view][train_rows], self._labels[train_rows]),
            *self._taught[view],
            strict=True,
        )
        return Logistic.fit(np.concatenate(features), np.concatenate(labels))

    def _unseen_margins(self, view: str) -> np.ndarray:
        """Return the out-of-fold log odds for each labelled row."""
        folds = np.arange(len(self._labels)) % _CALIBRATION_FOLDS
        margins = np.zeros(len(self._labels))
        for fold in range(_CALIBRATION_FOLDS):
            margins[folds == fold] = self._classifier(view, folds != fold).margins(
                self._examples[view][folds == fold]
            )
        return margins

    def _teach(
        self, view: str, student: Logistic, pseudo_labels: pa.Table, confidence: float
    ) -> None:
        features = as_matrix(pseudo_labels["features"], len(student.centre))
        labels = pseudo_labels["label"].to_numpy()
        keep_mask = sigmoid((1 - 2 * labels) * student.margins(features)) < confidence
        self._taught[view].append((features[keep_mask], labels[keep_mask]))
        margins_before = self._unseen[view]
        margins_after = self._unseen_margins(view)
        loss_before, loss_after = np.logaddexp(
            0, (1 - 2 * self._labels) * [margins_before, margins_after]
        ).sum(axis=1)
        if loss_after <= loss_before:
            self._unseen[view] = margins_after
        else:
            self._taught[view].pop()

    def _exchange(
        self, unlabelled_df: DataFrame, quota: int, confidence: float
    ) -> DataFrame:
        """Run one co-training round and return the documents not yet selected for pseudo-labelling."""
        positive_quota = round(quota * self._labels.mean())
        classifiers = {view: self._classifier(view) for view in VIEWS}
        selected = _select_pseudo_labels(
            unlabelled_df,
            classifiers,
            [max(quota - positive_quota, 1), max(positive_quota, 1)],
            confidence,
        )
        for view in VIEWS:
            self._teach(
                view,
                classifiers[view],
                selected.filter(np.asarray(selected["pupil"]) == view),
                confidence,
            )
        self.pseudo_labels.append(selected.select(["doc_id", "pupil", "label"]))
        selected_ids_df = unlabelled_df.sparkSession.createDataFrame(
            selected.select(["doc_id"])
        )
        return unlabelled_df.join(broadcast(selected_ids_df), "doc_id", "left_anti")

    def _calibrated(self) -> QualityModel:
        calibrations = {
            view: Logistic.calibration(self._unseen[view][:, None], self._labels)
            for view in VIEWS
        }
        logits = [
            calibrations[view].margins(self._unseen[view][:, None]) for view in VIEWS
        ]
        combination = Logistic.calibration(np.column_stack(logits), self._labels)
        return QualityModel(
            {view: self._classifier(view) for view in VIEWS}, calibrations, combination
        )

    def scores(self, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, the three scores and a ``kept`` flag (``score >= threshold``) for each row."""
        scored_df = self._views.withColumn(
            "scores", self.model.probabilities(col("views"))
        )
        return scored_df.select(
            "doc_id", "scores.*", (col("scores.score") >= threshold).alias("kept")
        )

    def accepted(self, threshold: float = 0.5) -> DataFrame:
        """Return the documents that meet the threshold, unchanged. Rescoring on read avoids shuffling the text."""
        return self.model.accepted(self._docs, threshold)
