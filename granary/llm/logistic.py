"""Logistic regression on a small dense matrix."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50

# Clip features to this many standard deviations from the training mean, so no single feature dominates.
_MAX_DEVIATIONS = 6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    standardized = np.clip(
        (features - centre) / scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
    )
    return np.column_stack([standardized, np.ones(len(features))])


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model: feature means, standard deviations, and weights with the bias last."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Fit targets in [0, 1] using Newton's method with an L2 penalty. With no rows, the model predicts 0.5."""
        n_rows, n_features = features.shape
        centre = features.sum(axis=0, dtype=np.float64) / max(n_rows, 1)
        scale = np.sqrt(((features - centre) ** 2).sum(axis=0) / max(n_rows, 1)) + 0.01
        design = _build_design_matrix(features, centre, scale)
        weights = np.zeros(n_features + 1)
        penalties = np.append(np.full(n_features, penalty), 0.01)

        def loss(candidate: np.ndarray) -> float:
            margins = design @ candidate
            return (
                np.logaddexp(0, margins) - targets * margins
            ).sum() + penalties @ candidate**2 / 2

        for _ in range(_MAX_ITERATIONS):
            predicted = sigmoid(design @ weights)
            gradient = design.T @ (predicted - targets) + penalties * weights
            step = np.linalg.solve(
                (design.T * (predicted * (1 - predicted))) @ design
                + np.diag(penalties),
                gradient,
            )
            if gradient @ step < 1e-4:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights = weights - step
        return cls(centre, scale, weights)

    @classmethod
    def calibration(cls, margins: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling on columns of margins. Smoothed targets prevent overconfidence on small samples."""
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        return cls.fit(
            margins,
            np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)),
            penalty=0.01,
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return _build_design_matrix(features, self.centre, self.scale) @ self.weights
