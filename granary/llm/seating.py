"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish, so only those counts are sampled.
With discount d and strength theta, the probability of t tables for the c customers of a dish is proportional to
``S(c, t) * p**t``, where S is the generalised Stirling number and p the dish's probability in the parent restaurant.
A restaurant's dishes are coupled only by the factor ``d**T * Gamma(theta/d + T)``, where T is its total table count.
That factor is an integral over an auxiliary Gamma variable. Conditioned on this variable, the dishes are independent
and can all be resampled at once.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from granary.llm.keyed_random import KeyedRandom

_CELLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Restaurants:
    """Pitman-Yor restaurants that share a ``discount`` between 0 and 1 and a positive ``strength``.

    Table counts are sampled exactly for dishes with up to ``exact_customers`` customers, and from a saddle-point
    approximation otherwise.
    """

    discount: float
    strength: float
    exact_customers: int = 128

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def probability(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its counts and the restaurant's totals."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * parent_prob) / (
            self.strength + total_customers
        )

    def draw_table_rates(
        self, total_tables: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample each restaurant's new-table weight, before it is multiplied by the parent probability."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample a table count t for each dish, with probability proportional to ``S(customers, t) * rate**t``."""
        tables = np.minimum(customers, 1)
        sizes = np.minimum(customers, self.exact_customers + 1).astype(
            np.min_scalar_type(self.exact_customers + 1)
        )
        order = np.argsort(sizes, kind="stable")
        offsets = np.searchsorted(
            sizes[order], np.arange(self.exact_customers + 2, dtype=sizes.dtype)
        )
        for size in range(2, self.exact_customers + 1):
            for start in range(
                offsets[size], offsets[size + 1], _CELLS_PER_BATCH // size
            ):
                dishes = order[
                    start : min(start + _CELLS_PER_BATCH // size, offsets[size + 1])
                ]
                tables[dishes] = self._draw_exactly(
                    size, rates[dishes], rng.uniform(dishes)
                )
        large_dishes = order[offsets[-1] :]
        tables[large_dishes] = self._draw_for_crowds(
            customers[large_dishes], rates[large_dishes], rng[large_dishes]
        )
        return tables

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Tabulate ``log S(c, t)``. Each new customer opens a table, or joins one with total weight ``c - d * t``."""
        log_s = np.full((self.exact_customers + 1, self.exact_customers + 1), -np.inf)
        log_s[1, 1] = 0
        for n_customers in range(1, self.exact_customers):
            tables = np.arange(1, n_customers + 1)
            log_join_weights = log_s[n_customers, tables] + np.log(
                n_customers - self.discount * tables
            )
            log_s[n_customers + 1, tables] = np.logaddexp(
                log_s[n_customers, tables - 1], log_join_weights
            )
            log_s[n_customers + 1, n_customers + 1] = 0
        return log_s

    def _draw_exactly(
        self, n_customers: int, rates: np.ndarray, uniform_samples: np.ndarray
    ) -> np.ndarray:
        tables = np.arange(1, n_customers + 1)[:, None]
        log_weights = self._log_stirling[n_customers, tables] + tables * np.log(rates)
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        return 1 + (cumulative < uniform_samples * cumulative[-1]).sum(axis=0)

    def _draw_for_crowds(
        self, customers: np.ndarray, rates: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample table counts as one plus a binomial whose mean and variance match the saddle-point approximation.

        The customers after the first have the generating function ``(1-z)**(d-1) * exp(rate * (1 - (1-z)**d) / d)``.
        Bisection finds the odds ``z / (1-z)`` at which their expected count equals the observed count.
        """
        d, n_remaining = self.discount, customers - 1
        low = np.full(len(n_remaining), -50.0)
        high = np.full(len(n_remaining), 50.0)
        for _ in range(40):
            mid = (low + high) / 2
            odds = np.exp(mid)
            new_table_customers = rates * odds / (1 + odds) ** d
            is_below_target = new_table_customers + (1 - d) * odds < n_remaining
            low = np.where(is_below_target, mid, low)
            high = np.where(is_below_target, high, mid)
        mean = -rates * np.expm1(-d * np.log1p(odds)) / d
        customer_variance = new_table_customers * (1 + (1 - d) * odds) + (
            1 - d
        ) * odds * (1 + odds)
        trials = np.clip(
            np.ceil(customer_variance * (mean / new_table_customers) ** 2),
            1,
            n_remaining,
        )
        return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
