"""Blocked Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

All customers of a dish are reseated at once, as predictions depend only on the number of tables.
With discount d, the seatings of c customers at t tables have total weight S(c, t) * rate^t, where
S is the generalised Stirling number and `rate` is the weight of opening a table for the dish (Teh,
"A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

import numpy as np

MAX_EXACT_CUSTOMERS = 256


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) up to `max_customers`. Each customer opens a table or joins one of t."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, max_customers):
        t = np.arange(1, c + 1)
        log_join_weight = log_s[c, t] + np.log(c - discount * t)
        log_s[c + 1, t] = np.logaddexp(log_s[c, t - 1], log_join_weight)
        log_s[c + 1, c + 1] = 0.0
    return log_s


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a new table count for each dish; 0 for a dish without customers.

    Sampling is exact up to `MAX_EXACT_CUSTOMERS`. Above that it matches the mean and variance of
    the saddle-point approximation, so the cost stays bounded even with a billion customers.
    """
    tables = np.minimum(customers, 1)
    to_sample = np.flatnonzero(customers > 1)
    sizes = customers[to_sample]
    rates = np.maximum(rates[to_sample].astype(float), 1e-100)
    is_exact = sizes <= MAX_EXACT_CUSTOMERS
    stirling = log_stirling(MAX_EXACT_CUSTOMERS, discount)
    for size in np.flatnonzero(np.bincount(sizes[is_exact])):
        indices = np.flatnonzero(sizes == size)
        t = np.arange(1, size + 1)[:, None]
        log_weights = stirling[size, t] + t * np.log(rates[indices])
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[to_sample[indices]] = 1 + (
            cumulative < rng.random(len(indices)) * cumulative[-1]
        ).sum(axis=0)
    tables[to_sample[~is_exact]] = 1 + _sample_additional_tables(
        sizes[~is_exact] - 1, rates[~is_exact], discount, rng
    )
    return tables


def _sample_additional_tables(
    n_additional: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample how many of the `n_additional` customers after the first open a new table.

    The variance of this count is the derivative of its mean with respect to the log rate. The
    smaller of the two groups (opening or joining a table) is sampled, from a binomial when the
    variance is below its mean and from a negative binomial when it is above.
    """
    perturbed_rates = np.outer(np.exp([-0.01, 0, 0.01]), rates)
    lower, expected, upper = _expected_additional_tables(
        n_additional, perturbed_rates, discount
    )
    mean = np.maximum(np.minimum(expected, n_additional - expected), 1e-12)
    overdispersion = (upper - lower) / 0.02 / mean - 1
    trials = np.ceil(mean / np.clip(-overdispersion, 1e-3, 1)).astype(np.int64)
    scale = np.clip(overdispersion, 1e-3, n_additional)
    binomial = rng.binomial(trials, mean / trials)
    negative_binomial = rng.poisson(rng.gamma(mean / scale, scale))
    minority_count = np.minimum(
        np.where(overdispersion > 0, negative_binomial, binomial), n_additional
    )
    return np.where(
        2 * expected <= n_additional, minority_count, n_additional - minority_count
    )


def _expected_additional_tables(
    n_additional: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the mean of `_sample_additional_tables` by second-order saddle-point approximation.

    The generating function is (1 - z)^(d - 1) * exp(rate * (1 - (1 - z)^d) / d). Bisection finds
    the odds z / (1 - z) at which the expected number of customers equals `n_additional`.
    """
    low = np.log(n_additional / (1 - discount + rates))
    high = np.log(n_additional / (1 - discount))
    for _ in range(48):
        middle = (low + high) / 2
        odds = np.exp(middle)
        mean_first = (1 - discount) * odds
        mean_others = rates * odds * (1 + odds) ** -discount
        below_target = mean_first + mean_others < n_additional
        low = np.where(below_target, middle, low)
        high = np.where(below_target, high, middle)
    variance = mean_first * (1 + odds) + mean_others * (1 + mean_first)
    correction = (
        mean_first
        * mean_others
        * (1 + odds)
        * (2 * odds + mean_others - mean_first)
        / (2 * variance**2)
    )
    return correction - rates / discount * np.expm1(-discount * np.log1p(odds))
