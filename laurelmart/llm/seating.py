"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish, so only those
counts are sampled (Buntine and Hutter, 2010). Given one auxiliary gamma variable per restaurant and
the parent distribution, the dishes are independent: ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * rate ** t``, where the generalised Stirling number ``S`` sums over all
seating arrangements. The table counts of all dishes can therefore be resampled in parallel.

Given the table counts, each level's discount and strength are then sampled on a grid (Ritter and Tanner,
1992). Their log likelihood is a sum over restaurants and dishes, so each task computes a partial sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from laurelmart.llm.texts import iter_group_indices

# Stirling numbers are tabulated up to this customer count. Larger counts use a normal approximation of the conditional.
TABULATED_CUSTOMERS = 256

# Hyperparameter grid for each level, with a uniform prior.
DISCOUNTS = np.arange(1, 20) / 20
STRENGTHS = np.logspace(-2, 5, 15)


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    @classmethod
    def drawn(cls, log_likelihood: np.ndarray, rng: np.random.Generator) -> Prior:
        """Sample from the posterior, given the log likelihood of each discount (rows) and strength (columns)."""
        row, column = divmod(
            (log_likelihood + rng.gumbel(size=log_likelihood.shape)).argmax(),
            len(STRENGTHS),
        )
        return cls(float(DISCOUNTS[row]), float(STRENGTHS[column]))

    def unseated(self, tables: np.ndarray | int) -> np.ndarray | float:
        """Return the new-table weight for a restaurant with this table count, where each customer has weight 1."""
        return self.strength + self.discount * tables

    def draw_unseated(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample the gamma variable with mean ``unseated(tables)``. A dish's rate is this times its parent probability."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + tables
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count, between 1 and its customer count."""
        tables = np.ones_like(customers)
        multi_customer = np.flatnonzero(customers > 1)
        stirling = log_stirling(self.discount)
        for count, indices in iter_group_indices(
            np.minimum(customers[multi_customer], TABULATED_CUSTOMERS + 1).astype(
                np.int16
            )
        ):
            dishes = multi_customer[indices]
            if count > TABULATED_CUSTOMERS:
                tables[dishes] = self._draw_crowded(
                    customers[dishes], rates[dishes], rng
                )
                continue
            for batch in np.array_split(dishes, len(dishes) * count // 2**20 + 1):
                log_weights = stirling[count, 1 : count + 1, None] + np.arange(count)[
                    :, None
                ] * np.log(rates[batch])
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[batch] = 1 + (
                    cum_weights < rng.random(len(batch)) * cum_weights[-1]
                ).sum(axis=0)
        return tables

    def _draw_crowded(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for high-count dishes from a normal approximation.

        The mean and variance are taken at the saddle point of the generating function of
        ``S(c, t) * rate ** t``. Excluding the first customer's table, that function is ``gap ** (d - 1)``
        times ``exp(rate * (1 - gap ** d) / d)``, expanded in powers of ``1 - gap``.
        """
        d = self.discount
        low = np.full(len(rates), -60.0)
        high = np.zeros(len(rates))
        for _ in range(50):
            gap = np.exp((low + high) / 2)
            other_table_customers = rates * (1 - gap) * gap ** (d - 1)
            exceeds_target = (
                other_table_customers + (1 - d) * (1 - gap) / gap > customers - 1
            )
            low = np.where(exceeds_target, np.log(gap), low)
            high = np.where(exceeds_target, high, np.log(gap))
        mean = rates * (1 - gap**d) / d
        customer_variance = (
            other_table_customers * (1 + (1 - d) * (1 - gap) / gap)
            + (1 - d) * (1 - gap) / gap**2
        )
        variance = np.maximum(mean - other_table_customers**2 / customer_variance, 0)
        return np.clip(np.rint(1 + rng.normal(mean, np.sqrt(variance))), 1, customers)


def restaurant_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the restaurants' contribution to the log likelihood of each discount (rows) and strength (columns)."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        unique_lengths, counts = np.unique(lengths, return_counts=True)
        return (_log_gamma(starts[..., None] + unique_lengths) * counts).sum(
            axis=-1
        ) - len(lengths) * _log_gamma(starts)

    discounts = DISCOUNTS[:, None]
    new_table_term = tables.sum() * np.log(discounts) + sum_log_rising_factorials(
        STRENGTHS / discounts, tables
    )
    return new_table_term - sum_log_rising_factorials(STRENGTHS, customers)


def dish_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the dishes' contribution to each discount's log likelihood: the sum of ``log S(c, t)``, up to a constant.

    The few high-count dishes use the smaller of two approximations: the saddle point of
    ``((1 - gap ** d) / d) ** t / (1 - gap) ** c``, or, for very low table counts, the seating
    arrangements in which one table holds nearly all customers.
    """
    is_high_count = customers > TABULATED_CUSTOMERS
    width = TABULATED_CUSTOMERS + 1
    is_tabulated = (customers > 1) & ~is_high_count
    flat_indices, counts = np.unique(
        customers[is_tabulated] * width + tables[is_tabulated], return_counts=True
    )
    tabulated = np.array(
        [
            (log_stirling(discount).ravel()[flat_indices] * counts).sum()
            for discount in DISCOUNTS
        ]
    )

    d = DISCOUNTS[:, None]
    customers = customers[is_high_count]
    tables = tables[is_high_count]
    low = np.full((len(d), len(tables)), -600.0)
    high = 0
    for _ in range(40):
        gap = np.exp(mid := (low + high) / 2)
        exceeds_target = tables * d * (1 - gap) * gap ** (d - 1) > customers * (
            1 - gap**d
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    variance = customers * np.clip(
        1 + (1 - d) * (1 - gap) / gap - customers / tables, 0, customers
    )
    saddle_approx = (
        tables * np.log1p(-(gap**d))
        - customers * np.log1p(-gap)
        - np.log1p(2 * np.pi * variance) / 2
    )
    dominant_table_approx = (
        np.log(tables * d)
        - (1 + d) * np.log(customers - tables + 1)
        - _log_gamma(1 - d)
    )
    return tabulated + (
        np.minimum(saddle_approx, dominant_table_approx) - tables * np.log(d)
    ).sum(axis=1)


def log_stirling(
    discount: float, max_customers: int = TABULATED_CUSTOMERS
) -> np.ndarray:
    """Tabulate ``log S(c, t)``: customer ``c + 1`` either opens a table or joins one with weight ``c - discount * t``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        join_term = log_s[customers, tables] + np.log(customers - discount * tables)
        log_s[customers + 1, tables], log_s[customers + 1, customers + 1] = (
            np.logaddexp(log_s[customers, tables - 1], join_term),
            0,
        )
    return log_s


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(values)
