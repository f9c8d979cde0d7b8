"""Deterministic random numbers seeded by key, independent of task assignment and execution order."""

import numpy as np

from granary.llm.words import mix64

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


class KeyedRandom:
    """One SplitMix64 stream per key. Each key part is an integer, or an array with one integer per stream."""

    def __init__(self, *key_parts: int | np.ndarray) -> None:
        self._states = np.zeros(1, np.uint64)
        for key_part in key_parts:
            self._states = mix64(
                ~self._states ^ np.atleast_1d(key_part).astype(np.uint64)
            )

    def __getitem__(self, indices: np.ndarray) -> "KeyedRandom":
        """Derive new streams seeded from the current states of the selected ones."""
        return KeyedRandom(self._states[indices])

    def uniform(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Draw a uniform variate in the open interval (0, 1) from each selected stream (all by default)."""
        self._states[indices] += _SPLITMIX_INCREMENT
        return ((mix64(self._states[indices]) >> 12) + 0.5) / 2**52

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Draw a Gamma variate with scale 1 from each stream (Marsaglia and Tsang, 2000)."""
        shapes = np.broadcast_to(shapes, self._states.shape)
        draws = np.empty(len(shapes))
        pending = np.arange(len(shapes))
        while len(pending):
            d = shapes[pending] + (shapes[pending] < 1) - 1 / 3
            normal = np.sqrt(-2 * np.log(self.uniform(pending))) * np.cos(
                2 * np.pi * self.uniform(pending)
            )
            v = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
            draws[pending] = d * v
            pending = pending[
                np.log(self.uniform(pending)) >= normal**2 / 2 + d * (1 - v + np.log(v))
            ]
        small_shape_indices = np.flatnonzero(shapes < 1)
        draws[small_shape_indices] *= self.uniform(small_shape_indices) ** (
            1 / shapes[small_shape_indices]
        )
        return draws

    def binomial(self, trials: np.ndarray, probs: np.ndarray) -> np.ndarray:
        """Draw a binomial variate from each stream.

        Each iteration samples the median order statistic from a Beta distribution, resolving half the remaining trials.
        """
        successes = np.zeros_like(trials)
        while trials.any():
            median_rank = (trials + 1) // 2
            gamma_a = self.gamma(np.maximum(median_rank, 1))
            gamma_b = self.gamma(trials + 1 - median_rank)
            median = gamma_a / (gamma_a + gamma_b)
            is_success = median <= probs
            successes += median_rank * is_success
            trials = np.where(
                is_success, trials - median_rank, np.maximum(median_rank - 1, 0)
            )
            probs = np.where(
                is_success, (probs - median) / (1 - median), probs / median
            )
        return successes
