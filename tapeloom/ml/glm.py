"""Generalised linear models and robust regression, using Newton's method with one data pass per iteration.

MLlib fits one model per job and ties its penalty to standardised features. Here the penalty applies to the unscaled
coefficients, and any number of models on the same features can share each pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.ml.linear import least_squares, prediction, squared_error
from tapeloom.ml.passes import CachedMatrix, moments, vector_of
from tapeloom.operators.quantiles import column_quantiles
from tapeloom.operators.sampling import sample_rows

# The value, gradient and Hessian of each model's objective, or a loss and its first two derivatives per row and model.
Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]


def minimise(
    evaluate: Callable[[np.ndarray], Derivatives],
    initial: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise several convex objectives at once, one per row of ``initial``, using the damped Newton method."""
    params = initial.astype(float)
    best_value = np.full(len(initial), np.inf)
    step = np.zeros(initial.shape)
    for _ in range(max_iter):
        value, gradient, hessian = evaluate(params + step)
        improved = np.isfinite(value) & (
            value <= best_value + 1e-13 * np.abs(best_value)
        )
        params[improved] += step[improved]
        best_value[improved] = value[improved]
        step[improved] = -(
            np.linalg.pinv(hessian[improved], hermitian=True)
            @ gradient[improved, :, None]
        )[..., 0]
        step[~improved] /= 3
        if np.abs(step).max() < 1e-8:
            break
    return params + step


def fit_linear_models(
    matrix: CachedMatrix,
    loss: Callable[[np.ndarray, np.ndarray], Derivatives],
    initial: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise each model's total ``loss`` plus ``penalty`` times half the squared L2 norm of its slopes.

    ``initial`` has one row per model: the intercept followed by the slopes. The features are the leading columns of
    ``matrix``, and ``loss`` receives the remaining columns and the linear predictors.
    """
    n_params = initial.shape[1]
    penalties = np.r_[0.0, np.full(n_params - 1, penalty)]

    def evaluate(coefficients: np.ndarray) -> Derivatives:
        def aggregate_block(block: np.ndarray) -> np.ndarray:
            design = np.c_[np.ones(len(block)), block[:, : n_params - 1]]
            outer_products = (design[:, :, None] * design[:, None, :]).reshape(
                len(block), -1
            )
            with np.errstate(all="ignore"):
                value, derivative, curvature = loss(
                    block[:, n_params - 1 :], design @ coefficients.T
                )
                return np.c_[
                    value.sum(axis=0),
                    derivative.T @ design,
                    curvature.T @ outer_products,
                ]

        value, gradient, hessian = np.split(
            matrix.sum(aggregate_block), [1, n_params + 1], axis=1
        )
        return (
            value[:, 0] + coefficients**2 @ penalties / 2,
            gradient + coefficients * penalties,
            hessian.reshape(-1, n_params, n_params) + np.diag(penalties),
        )

    return minimise(evaluate, initial)


def log_loss(
    target: np.ndarray, margin: np.ndarray, weight: np.ndarray | float = 1.0
) -> Derivatives:
    """Return the logistic loss and its first two derivatives for a target in [0, 1]."""
    softplus = np.logaddexp(0, margin)
    prob = np.exp(margin - softplus)
    return (
        weight * (softplus - target * margin),
        weight * (prob - target),
        weight * prob * (1 - prob),
    )


def fit_tweedie(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    powers: Sequence[float],
    penalty: float = 1.0,
) -> np.ndarray | None:
    """Fit one log-link Tweedie regression per power (1 is Poisson, 2 is gamma). Return None if no target is positive.

    Each model minimises half the mean deviance plus ``penalty`` times half the squared L2 norm of its slopes.
    """
    power = np.array(powers, dtype=float)

    def loss(y: np.ndarray, margin: np.ndarray) -> Derivatives:
        def integrate_exp(rate: np.ndarray) -> np.ndarray:
            return np.where(rate == 0, margin, np.exp(rate * margin) / rate)

        expected = np.exp((2 - power) * margin)
        observed = y * np.exp((1 - power) * margin)
        value = integrate_exp(2 - power) - y * integrate_exp(1 - power)
        return (
            value,
            expected - observed,
            (2 - power) * expected - (1 - power) * observed,
        )

    target_mean = df.agg(F.avg(target)).first()[0]
    if not target_mean:
        return None
    with CachedMatrix(df, vector_of([*features, target])) as matrix:
        initial = np.tile(
            np.r_[np.log(target_mean), np.zeros(len(features))], (len(powers), 1)
        )
        return fit_linear_models(matrix, loss, initial, penalty * matrix.n_rows)


def fit_huber(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    threshold: float = 1.35,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit a Huber regression with a jointly estimated scale. The loss is linear beyond ``threshold`` times the scale."""
    penalties = np.r_[0.0, np.full(len(features), 2 * penalty), 0.0]

    def evaluate(batched_params: np.ndarray) -> Derivatives:
        params = batched_params[0]

        def aggregate_block(block: np.ndarray) -> np.ndarray:
            design = np.c_[np.ones(len(block)), block[:, :-1]]
            scale = params[-1]
            z = (block[:, -1] - design @ params[:-1]) / scale
            clipped = z.clip(-threshold, threshold)
            # Outliers have zero curvature. Giving them a small amount keeps the step finite when there are few inliers.
            weighted = (
                np.c_[design, z]
                * np.sqrt(np.where(z == clipped, 2, 1e-6 / (1 + np.abs(z))) / scale)[
                    :, None
                ]
            )
            value = scale * (1 + clipped * (2 * z - clipped)).sum()
            return np.r_[
                value,
                -2 * clipped @ design,
                (1 - clipped**2).sum(),
                (weighted.T @ weighted).ravel(),
            ]

        totals = (
            matrix.sum(aggregate_block)
            if params[-1] > 0
            else np.full(1 + len(params) + len(params) ** 2, np.inf)
        )
        value, gradient, hessian = np.split(totals, [1, len(params) + 1])
        hessian = hessian.reshape(1, len(params), -1) + np.diag(penalties)
        return (
            value + params**2 @ penalties / 2,
            (gradient + params * penalties)[None],
            hessian,
        )

    with CachedMatrix(df, vector_of([*features, target])) as matrix:
        stats = matrix.moments()
        ols_coefficients = least_squares(stats)
        scale = np.sqrt(squared_error(stats, ols_coefficients) / stats.count) / 2
        return (
            minimise(evaluate, np.r_[ols_coefficients, scale][None])[0, :-1]
            if scale > 0
            else ols_coefficients
        )


def fit_ransac(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    row_key: Sequence[str],
    n_trials: int = 100,
    seed: int = 0,
) -> np.ndarray:
    """Run RANSAC: fit random minimal subsets exactly, then refit on the largest inlier set.

    An inlier's absolute residual is at most the target's median absolute deviation. Inliers for all trials are
    counted in a single pass.
    """
    [median] = column_quantiles(df, [target], [0.5])[target]
    [threshold] = column_quantiles(
        df.select(F.abs(F.col(target) - median).alias("gap")), ["gap"], [0.5]
    )["gap"]
    subset_size = len(features) + 1
    sample_df = sample_rows(df, row_key, n_trials * subset_size, seed, df.count())
    samples = np.array(sample_df.select(F.lit(1.0), *features, target).collect())
    rng = np.random.default_rng(seed)
    subsets = [rng.permutation(samples)[:subset_size] for _ in range(n_trials)]
    candidates = np.array(
        [np.linalg.lstsq(subset[:, :-1], subset[:, -1])[0] for subset in subsets]
    )

    def count_inliers(block: np.ndarray) -> np.ndarray:
        return (
            np.abs(
                block[:, -1:] - block[:, :-1] @ candidates[:, 1:].T - candidates[:, 0]
            )
            <= threshold
        ).sum(axis=0)

    vector = vector_of([*features, target])
    with CachedMatrix(df, vector) as matrix:
        best_candidate = candidates[matrix.sum(count_inliers).argmax()]
    inlier_stats = moments(
        df.filter(
            F.abs(F.col(target) - prediction(features, best_candidate)) <= threshold
        ),
        vector,
    )
    return least_squares(inlier_stats) if inlier_stats else best_candidate
