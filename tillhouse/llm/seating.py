"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

A seating arrangement is stored as table counts per restaurant and dish (Teh, "A Bayesian Interpretation of Interpolated
Kneser-Ney", 2006). In a restaurant with strength ``s`` and discount ``d``, a total of ``t`` tables has weight
``s (s + d) ... (s + (t - 1) d)``, which is the expectation of ``rate ** t`` for a gamma-distributed rate. Given that
rate, the restaurant's dishes are conditionally independent, so separate tasks can resample them in parallel.
"""

from math import lgamma, log

import numpy as np

from tillhouse.llm.batches import find_runs

STRENGTH_GRID = 2.0 ** np.arange(-2, 20.5, 0.5)

_MAX_EXACT_CUSTOMERS = 128


def sample_rates(
    tables: np.ndarray, strength: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's new-table rate given its table count."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    dish_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. A dish's rate is its restaurant's rate times its probability in the parent.

    A count of ``t`` has weight ``S(customers, t) * dish_rates ** t``, where ``S`` is the generalised Stirling number.
    Sampling is exact for up to 128 customers and uses the asymptotic distribution above that.
    """
    tables = np.ones(len(customers), np.int64)
    log_dish_rates = np.log(np.maximum(dish_rates, 1e-300))
    sizes = np.minimum(customers, _MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    stirling = log_stirling(_MAX_EXACT_CUSTOMERS, discount)
    for start, length in zip(*find_runs(sizes[order])):
        dishes = order[start : start + length]
        size = int(sizes[order[start]])
        if size > _MAX_EXACT_CUSTOMERS:
            tables[dishes] = _sample_large_table_counts(
                customers[dishes], log_dish_rates[dishes], discount, rng
            )
        elif size > 1:
            log_weights = (
                stirling[size, 1 : size + 1, None]
                + np.arange(size)[:, None] * log_dish_rates[dishes]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (cumulative < rng.random(length) * cumulative[-1]).sum(
                axis=0
            )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute log generalised Stirling numbers: ``[c, t]`` is the log total weight of ``c`` customers at ``t`` tables."""
    log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_weights[0, 0] = 0
    for n_customers in range(max_customers):
        log_weights[n_customers + 1, 1:] = log_weights[n_customers, :-1]
        tables = np.arange(1, n_customers + 1)
        existing_table_term = log_weights[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_weights[n_customers + 1, tables] = np.logaddexp(
            log_weights[n_customers + 1, tables], existing_table_term
        )
    return log_weights


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log-likelihood of each ``STRENGTH_GRID`` value given per-restaurant customer and table counts."""

    def sum_log_rising(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unique_lengths, counts = np.unique(lengths, return_counts=True)
        log_gamma = np.vectorize(lgamma, otypes=[float])
        return (
            log_gamma(starts[:, None] + unique_lengths) - log_gamma(starts)[:, None]
        ) @ counts

    return (
        sum_log_rising(STRENGTH_GRID / discount, tables)
        + tables.sum() * log(discount)
        - sum_log_rising(STRENGTH_GRID, customers)
    )


def sample_strength(log_likelihoods: np.ndarray, rng: np.random.Generator) -> float:
    """Sample a strength from the posterior over ``STRENGTH_GRID``, assuming a uniform prior."""
    return float(
        STRENGTH_GRID[(log_likelihoods + rng.gumbel(size=len(STRENGTH_GRID))).argmax()]
    )


def _sample_large_table_counts(
    customers: np.ndarray,
    log_dish_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample approximate table counts, modelling tables as a Poisson process whose sizes sum to ``customers``.

    Exponential tilting by ``z ** size``, where ``dish_rates * z * (1 - z) ** (discount - 1) == customers``, gives a
    normal approximation. If the rate is too low for that, one table absorbs the surplus and the number of other tables
    is Poisson. If it is so high that nearly all tables are singletons, the excess of customers over tables is Poisson.
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 600.0)
    for _ in range(40):
        logit = (low + high) / 2
        exceeds_target = log_dish_rates - np.logaddexp(0, -logit) + (
            1 - discount
        ) * np.logaddexp(0, logit) > np.log(customers)
        low = np.where(exceeds_target, low, logit)
        high = np.where(exceeds_target, logit, high)
    dish_rates = np.exp(log_dish_rates)
    one_minus_z = np.exp(-np.logaddexp(0, logit))
    mean = dish_rates * (1 - one_minus_z**discount) / discount
    variance = np.maximum(
        mean
        - customers * one_minus_z / (one_minus_z + (1 - one_minus_z) * (1 - discount)),
        0,
    )
    samples = np.select(
        [dish_rates * one_minus_z**discount < 1, mean > 0.95 * customers],
        [
            1 + rng.poisson(mean),
            customers - rng.poisson(np.maximum(customers - mean, 0)),
        ],
        rng.normal(mean, np.sqrt(variance)).round(),
    )
    return np.clip(samples, 1, customers)
