"""Feature scoring and selection. Undefined scores are NaN, and those features are never selected."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.distributions import chi_square_tail, f_tail
from tapeloom.functions.numeric import integer_divide
from tapeloom.ml.linear import least_squares, squared_error
from tapeloom.ml.passes import Moments
from tapeloom.operators.quantiles import value_counts


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray | float) -> np.ndarray:
    return dividend / np.where(np.greater(divisor, 0), divisor, np.nan)


def anova(class_moments: Sequence[Moments]) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's one-way ANOVA F statistic across classes, and its p-value."""
    overall = reduce(add, class_moments)
    between_dof = len(class_moments) - 1
    within_dof = overall.count - len(class_moments)
    between_ss = sum(
        moments.count * (moments.mean - overall.mean) ** 2 for moments in class_moments
    )
    within_ss = sum(np.diag(moments.scatter) for moments in class_moments)
    statistic = _safe_divide(
        _safe_divide(between_ss, between_dof), _safe_divide(within_ss, within_dof)
    )
    return statistic, f_tail(statistic, max(between_dof, 1), max(within_dof, 1))


def regression_f(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the F statistic and p-value of each feature's correlation with the target (the last column)."""
    sum_squares = np.diag(moments.scatter)
    dof = moments.count - 2
    r_squared = _safe_divide(
        moments.scatter[:-1, -1] ** 2, sum_squares[:-1] * sum_squares[-1]
    )
    statistic = _safe_divide(dof * r_squared, (1 - r_squared) * (dof > 0))
    return statistic, f_tail(statistic, 1, max(dof, 1))


def chi_square(class_moments: Sequence[Moments]) -> tuple[np.ndarray, np.ndarray]:
    """Return the chi-square statistic and p-value of each non-negative column's per-class totals."""
    overall = reduce(add, class_moments)
    between_ss = sum(
        moments.count * (moments.mean - overall.mean) ** 2 for moments in class_moments
    )
    statistic = _safe_divide(between_ss, overall.mean * (overall.low >= 0))
    return statistic, chi_square_tail(statistic, len(class_moments) - 1)


def mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence,
    n_bins: int = 10,
) -> np.ndarray:
    """Return the mutual information, in nats, between each column and the label, using equal-frequency bins.

    ``classes`` lists the label's values. A continuous target must be binned first.
    """
    long_df = df.unpivot([label], list(columns), "column", "cell")
    class_counts = [
        F.count_if(F.col(label) == class_value).alias(f"n{i}")
        for i, class_value in enumerate(classes)
    ]
    binned = value_counts(long_df, "cell", ["column"], class_counts).groupBy(
        "column", integer_divide(n_bins * F.col("n_below"), "n_values")
    )
    joint = np.zeros((len(columns), n_bins, len(classes)))
    for column, bin_idx, *counts in binned.sum(
        *[f"n{i}" for i in range(len(classes))]
    ).collect():
        joint[columns.index(column), bin_idx] = counts
    joint /= joint[0].sum()
    lift = _safe_divide(
        joint, joint.sum(axis=1, keepdims=True) * joint.sum(axis=2, keepdims=True)
    )
    return (joint * np.log(np.where(joint > 0, lift, 1))).sum(axis=(1, 2))


def select_k_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores. Ties go to the later column."""
    ranks = np.argsort(np.argsort(np.nan_to_num(scores, nan=-np.inf), kind="stable"))
    return (ranks >= len(scores) - k) & ~np.isnan(scores)


def select_top_fraction(scores: np.ndarray, fraction: float) -> np.ndarray:
    """Return a mask of the highest-scoring ``fraction`` of columns."""
    return select_k_best(scores, int(len(scores) * fraction))


def select_above_threshold(
    scores: np.ndarray, threshold: float | None = None, inclusive: bool = False
) -> np.ndarray:
    """Return a mask of variances or importances above ``threshold`` (default: their mean), or at it if ``inclusive``."""
    cutoff = (
        min(np.nanmean(scores), np.nanmax(scores)) if threshold is None else threshold
    )
    return scores >= cutoff if inclusive else scores > cutoff


def select_significant(p_values: np.ndarray, alpha: float, method: str) -> np.ndarray:
    """Return a mask of the columns significant at ``alpha``, controlling the error rate given by ``method``.

    The options are ``per_test`` (no correction), ``family`` (Bonferroni) and ``discovery`` (Benjamini-Hochberg).
    """
    if method == "discovery":
        sorted_p = np.sort(p_values)
        significant_p = sorted_p[
            sorted_p <= alpha * np.arange(1, len(sorted_p) + 1) / len(sorted_p)
        ]
        return p_values <= significant_p.max(initial=-1)
    return p_values < alpha / {"per_test": 1, "family": len(p_values)}[method]


def standardised_slopes(
    moments: Moments, feature_indices: Sequence[int], penalty: float
) -> np.ndarray:
    """Return ridge coefficients for the last column regressed on the given features at unit population variance."""
    subset = moments.select([*feature_indices, -1])
    variances = np.diag(subset.covariance())[:-1]
    return least_squares(subset, penalty * variances)[1:] * np.sqrt(variances)


def recursive_feature_elimination(
    importance_fn: Callable[[list[int]], np.ndarray], n_features: int, n_keep: int
) -> np.ndarray:
    """Rank features by dropping the least important one and refitting until ``n_keep`` remain.

    Selected features have rank 1, the last one dropped has rank 2, and so on. ``importance_fn`` fits a model on the
    given feature indices and returns their importances. On a tie, the lower index is dropped.
    """
    remaining = list(range(n_features))
    ranking = np.ones(n_features, dtype=int)
    while len(remaining) > n_keep:
        importances = np.abs(importance_fn(remaining))
        drop_idx = int(
            np.argmax(
                importances
                <= importances.min() * (1 + 1e-10) + 1e-15 * importances.max()
            )
        )
        ranking[remaining[drop_idx]] = len(remaining) - n_keep + 1
        del remaining[drop_idx]
    return ranking


def cross_validate_feature_count(folds: Mapping[int, Moments], penalty: float) -> int:
    """Return the feature count with the lowest cross-validation error under recursive ridge elimination.

    Only the per-fold moments are used, so no further pass over the data is needed.
    """
    n_features = len(next(iter(folds.values())).mean) - 1
    errors = np.zeros(n_features)
    for test_fold, test in folds.items():
        train = reduce(
            add, (moments for fold, moments in folds.items() if fold != test_fold)
        )
        order = np.argsort(
            recursive_feature_elimination(
                lambda indices, moments=train: standardised_slopes(
                    moments, indices, penalty
                ),
                n_features,
                1,
            )
        )
        for k in range(1, n_features + 1):
            train_k, test_k = (
                moments.select([*order[:k], -1]) for moments in (train, test)
            )
            errors[k - 1] += squared_error(
                test_k,
                least_squares(train_k, penalty * np.diag(train_k.covariance())[:-1]),
            )
    return int(errors.argmin()) + 1
