"""NumPy implementations of the distribution functions used for p-values, quantile weights and Dirichlet models."""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.numeric import Operand, as_column
from tapeloom.functions.vectors import map_vectors

_MAX_DEPTH = 2**17
_BERNOULLI = {
    14: 7 / 6,
    12: -691 / 2730,
    10: 5 / 66,
    8: -1 / 30,
    6: 1 / 42,
    4: -1 / 30,
    2: 1 / 6,
}


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function, evaluating it once per distinct value."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse_indices]


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`log_gamma` for positive values.

    Evaluates the asymptotic series at ``x + 6``, then applies the recurrence relation six times.
    """
    shifted, pair_product = x + 6, x * (x + 5)
    series = 0.0
    inverse_square = 1 / (shifted * shifted)
    for order, bernoulli in _BERNOULLI.items():
        series += bernoulli / order
        series *= inverse_square
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (2 * x + 5)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`digamma`, also using an asymptotic series and recurrence relation."""
    shifted = x + 6.0
    series = sum(bernoulli / shifted**order for order, bernoulli in _BERNOULLI.items())
    return (1 + 0.5 / shifted + series) / shifted + sum(
        1 / (x + step) ** 2 for step in range(6)
    )


def beta_cdf(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the regularised incomplete beta function.

    Evaluates the continued fraction in DLMF 8.17.22 by backward recurrence, reflecting ``x`` to the side of the mean
    where it converges quickly. The depth is doubled for values that have not yet converged.
    """
    x, a, b = (
        np.array(arg, dtype=float)
        for arg in np.broadcast_arrays(np.atleast_1d(x), a, b)
    )
    is_reflected = x > (a + 1) / (a + b + 2)
    x, a, b = (
        np.where(is_reflected, 1 - x, x),
        np.where(is_reflected, b, a),
        np.where(is_reflected, a, b),
    )
    with np.errstate(divide="ignore"):
        prefactor = np.exp(
            a * np.log(x)
            + b * np.log1p(-x)
            + log_gamma(a + b)
            - log_gamma(a + 1)
            - log_gamma(b)
        )
    fraction = np.ones(len(x))
    unconverged = np.flatnonzero(prefactor > 0)
    depth = 4
    while len(unconverged) and depth <= _MAX_DEPTH:
        estimate = _beta_continued_fraction(
            x[unconverged], a[unconverged], b[unconverged], depth
        )
        exceeds_tolerance = np.abs(estimate / fraction[unconverged] - 1) > 1e-13
        fraction[unconverged], unconverged, depth = (
            estimate,
            unconverged[exceeds_tolerance],
            2 * depth,
        )
    return np.where(is_reflected, 1 - prefactor / fraction, prefactor / fraction)


def _beta_continued_fraction(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int
) -> np.ndarray:
    value = np.ones(len(x))
    for m in range(depth, 0, -1):
        value = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / value
        value = (
            1
            - (a + m - 1)
            * (a + b + m - 1)
            * x
            / ((a + 2 * m - 2) * (a + 2 * m - 1))
            / value
        )
    return value


def f_tail(
    statistic: np.ndarray, between_dof: np.ndarray, within_dof: np.ndarray
) -> np.ndarray:
    """Return the upper-tail probability of the F distribution."""
    return beta_cdf(
        within_dof / (within_dof + between_dof * statistic),
        within_dof / 2,
        between_dof / 2,
    )


def chi_square_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the chi-square upper-tail probability, using a finite sum for integer ``dof``; 1 if ``dof`` is zero."""

    def tail_probability(half_statistic: float, degrees: int) -> float:
        if math.isnan(half_statistic):
            return math.nan
        if degrees == 0 or half_statistic <= 0:
            return 1.0
        orders = np.arange(degrees // 2) + degrees % 2 / 2
        terms = np.exp(
            orders * math.log(half_statistic) - half_statistic - log_gamma(orders + 1)
        )
        return min(
            1.0, terms.sum() + degrees % 2 * math.erfc(math.sqrt(half_statistic))
        )

    return np.array(
        [
            tail_probability(value / 2, int(degrees))
            for value, degrees in np.broadcast(statistic, dof)
        ]
    )


def normal_quantile(share: np.ndarray) -> np.ndarray:
    """Return the standard normal quantile, clipping probabilities so the result is finite at 0 and 1."""
    quantile = NormalDist().inv_cdf
    return np.array(
        [
            value if math.isnan(value) else quantile(value)
            for value in np.clip(share, 1e-7, 1 - 1e-7)
        ]
    )


def apply_to_columns(
    function: Callable[..., np.ndarray], *arguments: Operand
) -> Column:
    """Apply one of this module's functions to columns. Null inputs become NaN, and NaN results become null."""
    packed = F.array(*[as_column(argument).cast("double") for argument in arguments])
    return map_vectors(packed, lambda rows: function(*rows.T), "double")
