"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np

_BISECTION_STEPS = 40


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return ``P(X <= failures)`` for ``X ~ Binomial(trials, rate)``."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_coeffs = np.concatenate(
        [[0], np.cumsum(np.log(trials - k[:-1]) - np.log(k[1:]))]
    )
    log_pmf = log_coeffs + k * math.log(rate) + (trials - k) * math.log1p(-rate)
    return float(np.exp(log_pmf).sum())


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        if binomial_cdf(failures, trials, middle) > alpha:
            low = middle
        else:
            high = middle
    return high


def min_trials_required(rate: float, alpha: float) -> int:
    """Return the zero-failure sample size for an upper bound of ``rate`` at level ``alpha``."""
    return math.ceil(math.log(alpha) / math.log1p(-rate))
