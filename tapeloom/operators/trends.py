"""Per-series trend fitting. Values must be finite, and ``x`` must be unique within a series."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import correlation
from tapeloom.functions.numeric import square, total
from tapeloom.operators.series import SeriesSpec
from tapeloom.workspace import with_columns_no_pushdown

_SLOPES_PER_STEP = 1_000_000


def least_squares_trends(
    df: DataFrame, series: SeriesSpec, x: str, y: str
) -> DataFrame:
    """Fit an ordinary least-squares line to each series with at least three rows.

    Also returns the correlation, the slope's standard error and the leading coefficient of a quadratic fit
    (``curvature``). The last two are computed from residuals to avoid losing precision on a near-perfect fit.
    """
    xs, ys = F.col(x), F.col(y)
    centred = df.withColumns(
        {"dx": xs - F.avg(x).over(series.whole), "dy": ys - F.avg(y).over(series.whole)}
    )
    dx, dy = F.col("dx"), F.col("dy")

    def detrend(value: Column) -> Column:
        return (
            value
            - F.avg(value).over(series.whole)
            - F.regr_slope(value, dx).over(series.whole) * dx
        )

    residuals = {"y_rest": detrend(dy), "x2_rest": detrend(square(dx))}
    n = F.count("*")
    fits = (
        centred.withColumns(residuals)
        .groupBy(*series.by)
        .agg(
            n.alias("n_rows"),
            F.regr_slope(ys, xs).alias("slope"),
            F.regr_intercept(ys, xs).alias("intercept"),
            F.coalesce(correlation(xs, ys), F.lit(0.0)).alias("r_value"),
            F.sqrt(
                F.try_divide(F.sum(square("y_rest")), (n - 2) * F.sum(square(dx)))
            ).alias("slope_stderr"),
            F.try_divide(
                F.sum(F.col("y_rest") * F.col("x2_rest")), F.sum(square("x2_rest"))
            ).alias("curvature"),
        )
    )
    return fits.filter(F.col("n_rows") >= 3)


def polynomial_trends(
    df: DataFrame, series: SeriesSpec, x: str, y: str, degree: int
) -> DataFrame:
    """Fit a least-squares polynomial to each series with more than ``degree`` rows.

    ``coefficients`` are ordered by ascending power. ``x`` is first rescaled to [-1, 1] so that the normal equations
    built from its power sums are well conditioned.
    """
    x_min = F.min(x).over(series.whole)
    x_max = F.max(x).over(series.whole)
    powers = range(degree + 1)
    with_scale = df.withColumns(
        {"middle": (x_min + x_max) / 2, "half": (x_max - x_min) / 2}
    )
    x_scaled = F.try_divide(F.col(x) - F.col("middle"), "half")
    matrix_terms = [
        [F.pow(x_scaled, row + column) for column in powers]
        + [F.pow(x_scaled, row) * F.col(y)]
        for row in powers
    ]
    equations = [
        F.array(*map(F.sum, matrix_terms[row])).alias(f"row{row}") for row in powers
    ]
    system = with_scale.groupBy(*series.by, "middle", "half").agg(
        F.count("*").alias("n_rows"), *equations
    )
    system = system.filter(F.col("n_rows") > degree)

    def reduce_row(row: int, pivot: int) -> Column:
        current_row = F.col(f"row{row}")
        pivot_row = F.col(f"row{pivot}")
        return F.zip_with(
            current_row,
            pivot_row,
            lambda a, b: (
                b / pivot_row[pivot]
                if row == pivot
                else a - b * current_row[pivot] / pivot_row[pivot]
            ),
        )

    for pivot in powers:
        system = with_columns_no_pushdown(
            system, {f"row{row}": reduce_row(row, pivot) for row in powers}
        )

    def unscale_coefficient(power: int) -> Column:
        terms = {
            n: F.col(f"row{n}")[degree + 1] / F.pow("half", n)
            for n in range(power, degree + 1)
        }
        return total(
            term * math.comb(n, power) * F.pow(-F.col("middle"), n - power)
            for n, term in terms.items()
        )

    return system.select(
        *series.by, F.array(*map(unscale_coefficient, powers)).alias("coefficients")
    )


def median_slope_trends(df: DataFrame, series: SeriesSpec, x: str, y: str) -> DataFrame:
    """Fit exact Theil-Sen and Siegel lines, which are robust to outliers, to each series with at least two rows.

    Pairwise slopes are computed in memory by the task that holds the series, so row pairs are never shuffled.
    """

    def fit(xs: np.ndarray, ys: np.ndarray) -> dict[str, float] | None:
        if len(xs) < 2:
            return None
        theil_slope, siegel_slope = _median_slopes(xs, ys)
        return {
            "n_rows": len(xs),
            "theil_slope": theil_slope,
            "theil_intercept": np.median(ys) - theil_slope * np.median(xs),
            "siegel_slope": siegel_slope,
            "siegel_intercept": np.median(ys - siegel_slope * xs),
        }

    schema = "n_rows bigint, theil_slope double, theil_intercept double, siegel_slope double, siegel_intercept double"
    return series.apply(df, fit, [x, y], schema)


def _median_slopes(
    xs: np.ndarray, ys: np.ndarray, margin: float = 0.005
) -> tuple[float, float]:
    """Return the median pairwise slope (Theil-Sen) and the median of the per-row median slopes (Siegel).

    For a long series, only slopes between the ``0.5 - margin`` and ``0.5 + margin`` quantiles of a sample are kept as
    candidates. If the counts show that the true median is not among them, the search retries with a wider margin.
    """
    n = len(xs)

    def compute_slopes(row_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        other_indices = (row_indices + offsets) % n
        return (ys[other_indices] - ys[row_indices]) / (
            xs[other_indices] - xs[row_indices]
        )

    low, high = -np.inf, np.inf
    if n * n > _SLOPES_PER_STEP and margin < 0.5:
        row_indices, offsets = np.random.default_rng(0).integers(
            [[0], [1]], n, (2, _SLOPES_PER_STEP // 4)
        )
        low, high = np.quantile(
            compute_slopes(row_indices, offsets), [0.5 - margin, 0.5 + margin]
        )
    row_medians, candidates, n_below = [], [], 0
    for row_indices in np.array_split(
        np.arange(n)[:, None], 1 + n * n // _SLOPES_PER_STEP
    ):
        batch_slopes = compute_slopes(row_indices, np.arange(1, n))
        row_medians.append(np.median(batch_slopes, axis=1))
        unique_pair_slopes = batch_slopes[row_indices + np.arange(1, n) < n]
        candidates.append(
            unique_pair_slopes[
                (low <= unique_pair_slopes) & (unique_pair_slopes <= high)
            ]
        )
        n_below += np.count_nonzero(unique_pair_slopes < low)
    n_pairs = n * (n - 1) // 2
    candidates = np.concatenate(candidates)
    median_indices = [(n_pairs - 1) // 2 - n_below, n_pairs // 2 - n_below]
    if median_indices[0] < 0 or median_indices[1] >= len(candidates):
        return _median_slopes(xs, ys, 10 * margin)
    return np.partition(candidates, median_indices)[median_indices].mean(), np.median(
        np.concatenate(row_medians)
    )
