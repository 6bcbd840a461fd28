"""Interpolation of missing values in a series. ``x`` is an increasing coordinate, such as a row or day number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import square
from tapeloom.operators.series import SeriesSpec


def with_known_neighbours(
    df: DataFrame, series: SeriesSpec, value_col: str, *extra_cols: str
) -> DataFrame:
    """Add ``before`` and ``after`` structs holding the nearest non-null rows, or the current row if it is non-null."""
    knot = F.when(F.isnotnull(value_col), F.struct(value_col, *extra_cols))
    return df.withColumns(
        {"before": series.forward_fill(knot), "after": series.backward_fill(knot)}
    )


def rows_between_knots(
    knots: DataFrame, series: SeriesSpec, value_col: str, x: str
) -> DataFrame:
    """Generate a null-valued row per integer ``x`` between adjacent knots, with those as ``before`` and ``after``."""
    knot = F.struct(*[name for name in knots.columns if name not in series.by])
    segments = knots.select(
        *series.by, knot.alias("before"), series.shift(knot, -1).alias("after")
    )
    first = F.floor(F.col("before")[x]) + 1
    last = F.ceil(F.col("after")[x]) - 1
    gaps = segments.filter(first <= last).withColumn(
        x, F.explode(F.sequence(first, last))
    )
    return gaps.withColumn(value_col, F.lit(None).cast("double"))


def linear(value_col: str, x: str, hold_last: bool = True) -> Column:
    """Interpolate linearly between the known neighbours. Trailing nulls are forward-filled if ``hold_last`` is set."""
    before, after = F.col("before"), F.col("after")
    fraction = F.try_divide(F.col(x) - before[x], after[x] - before[x])
    interpolated = before[value_col] + (after[value_col] - before[value_col]) * fraction
    return F.coalesce(
        value_col, interpolated, *([before[value_col]] if hold_last else [])
    )


def nearest(value_col: str, x: str) -> Column:
    """Return the nearest known neighbour's value, preferring the earlier on ties; null outside the known range."""
    before, after = F.col("before"), F.col("after")
    is_past_midpoint = after[x] - F.col(x) < F.col(x) - before[x]
    return F.when(is_past_midpoint, after[value_col]).when(
        ~is_past_midpoint, before[value_col]
    )


def neighbour_value(value_col: str, x: str, side: str, max_distance: float) -> Column:
    """Return the value of the ``before`` or ``after`` neighbour if it is at most ``max_distance`` away."""
    return F.when(
        F.abs(F.col(x) - F.col(side)[x]) <= max_distance, F.col(side)[value_col]
    )


def hermite(value_col: str, x: str, derivative_col: str) -> Column:
    """Apply cubic Hermite interpolation using the known neighbours' derivatives; null outside the known range."""
    before, after = F.col("before"), F.col("after")
    dx = after[x] - before[x]
    dy = after[value_col] - before[value_col]
    t = F.try_divide(F.col(x) - before[x], dx)
    tangent_term = (
        dx
        * t
        * (1 - t)
        * ((1 - t) * before[derivative_col] - t * after[derivative_col])
    )
    return F.coalesce(
        value_col, before[value_col] + dy * square(t) * (3 - 2 * t) + tangent_term
    )


def piecewise_quadratic(value_col: str, x: str, derivative_col: str) -> Column:
    """Interpolate like :func:`hermite`, using two quadratics that join smoothly midway between the neighbours."""
    before, after = F.col("before"), F.col("after")

    def evaluate(near: Column, far: Column) -> Column:
        dx, offset = far[x] - near[x], F.col(x) - near[x]
        coef = (
            2 * F.try_divide(far[value_col] - near[value_col], dx)
            - (3 * near[derivative_col] + far[derivative_col]) / 2
        )
        return (
            near[value_col]
            + offset * near[derivative_col]
            + F.try_divide(square(offset) * coef, dx)
        )

    is_past_midpoint = after[x] - F.col(x) < F.col(x) - before[x]
    return F.coalesce(
        value_col,
        F.when(is_past_midpoint, evaluate(after, before)).otherwise(
            evaluate(before, after)
        ),
    )


def with_pchip_derivative(
    knots: DataFrame, series: SeriesSpec, value_col: str, x: str, output_col: str
) -> DataFrame:
    """Add PCHIP knot derivatives, which prevent :func:`hermite` from overshooting (Fritsch and Butland, 1984)."""
    segment = F.struct(
        series.diff(x).alias("h"), (series.diff(value_col) / series.diff(x)).alias("m")
    )
    lags = {"_far_left": 1, "_right": -1, "_far_right": -2}
    segments = knots.withColumn("_left", segment)
    segments = segments.withColumns(
        {key: series.shift("_left", lag) for key, lag in lags.items()}
    )
    left, right = F.col("_left"), F.col("_right")

    def estimate_endpoint_derivative(near: Column, far: Column) -> Column:
        estimate = ((2 * near.h + far.h) * near.m - near.h * far.m) / (near.h + far.h)
        overshoots = (F.signum(near.m) != F.signum(far.m)) & (
            F.abs(estimate) > 3 * F.abs(near.m)
        )
        clamped = F.when(F.signum(estimate) != F.signum(near.m), 0.0).when(
            overshoots, 3 * near.m
        )
        return F.coalesce(clamped, estimate, near.m)

    interior_derivative = (
        3
        * (left.h + right.h)
        / ((2 * right.h + left.h) / left.m + (right.h + 2 * left.h) / right.m)
    )
    derivative = (
        F.when(
            left.m.isNull(), estimate_endpoint_derivative(right, F.col("_far_right"))
        )
        .when(right.m.isNull(), estimate_endpoint_derivative(left, F.col("_far_left")))
        .when(left.m * right.m > 0, interior_derivative)
        .otherwise(0.0)
    )
    return segments.select(*knots.columns, derivative.alias(output_col))


def with_akima_derivative(
    knots: DataFrame, series: SeriesSpec, value_col: str, x: str, output_col: str
) -> DataFrame:
    """Add Akima (1970) knot derivatives, which keep an outlier's effect on :func:`hermite` local.

    Each derivative is a mean of the two adjacent slopes, weighted towards the side where the slope changes less. If
    both changes are negligible, it is the unweighted mean of the outer slopes. Slopes beyond the endpoints are
    extrapolated linearly, which requires at least three knots.
    """
    lags = {"_far_left": 1, "_right": -1, "_far_right": -2}
    slopes = knots.withColumn("_left", series.diff(value_col) / series.diff(x))
    slopes = slopes.withColumns(
        {key: series.shift("_left", lag) for key, lag in lags.items()}
    )
    for target_col, near_col, far_col in (
        ("_left", "_right", "_far_right"),
        ("_right", "_left", "_far_left"),
        ("_far_left", "_left", "_right"),
        ("_far_right", "_right", "_left"),
    ):
        slopes = slopes.withColumn(
            target_col, F.coalesce(target_col, 2 * F.col(near_col) - F.col(far_col))
        )
    left, right = F.col("_left"), F.col("_right")
    left_change = F.abs(left - F.col("_far_left"))
    right_change = F.abs(right - F.col("_far_right"))
    change = left_change + right_change
    weighted = F.when(
        change > 1e-9 * F.max(change).over(series.whole),
        left + (right - left) * left_change / change,
    )
    derivative = F.coalesce(weighted, (F.col("_far_left") + F.col("_far_right")) / 2)
    return slopes.select(*knots.columns, derivative.alias(output_col))


def with_spline_derivative(
    knots: DataFrame,
    by: list[str],
    value_col: str,
    x: str,
    output_col: str,
    degree: int = 3,
) -> DataFrame:
    """Return each knot with its derivative on the not-a-knot spline of ``degree`` 2 or 3.

    Requires more than ``degree`` knots. Evaluate the quadratic spline with :func:`piecewise_quadratic` and the cubic
    spline with :func:`hermite`.
    """
    derivative_fn = {2: _quadratic_derivatives, 3: _cubic_derivatives}[degree]

    def fit_spline(xs: np.ndarray, ys: np.ndarray) -> dict[str, np.ndarray] | None:
        return (
            {x: xs, value_col: ys, output_col: derivative_fn(xs, ys)}
            if len(xs) > degree
            else None
        )

    return SeriesSpec(by, [x]).apply(
        knots,
        fit_spline,
        [x, value_col],
        f"{x} double, {value_col} double, {output_col} double",
    )


def _quadratic_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute knot derivatives by solving for the quadratic coefficient at each interior knot.

    Each endpoint lies on its neighbour's parabola.
    """
    h = np.diff(x).astype(float)
    slope = np.diff(y) / h
    diagonal = 3 * (h[:-1] + h[1:])
    diagonal[0] += h[0]
    diagonal[-1] += h[-1]
    coefs = np.pad(
        _solve_tridiagonal(h[:-1], diagonal, h[1:], 4 * np.diff(slope)), 1, mode="edge"
    )
    return np.r_[
        slope - h * (3 * coefs[:-1] + coefs[1:]) / 4, slope[-1] + h[-1] * coefs[-1]
    ]


def _cubic_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve the tridiagonal system for the second derivatives at the interior knots, then integrate once.

    The second derivative is linear across the first two and the last two segments, which eliminates the end values.
    """
    h = np.diff(x).astype(float)
    slope = np.diff(y) / h
    lower = h[:-1].copy()
    diagonal = 2 * (h[:-1] + h[1:])
    upper = h[1:].copy()
    d2y = 6 * np.diff(slope)
    start_ratio = h[0] / h[1]
    end_ratio = h[-1] / h[-2]
    diagonal[0] += h[0] * (1 + start_ratio)
    upper[0] -= h[0] * start_ratio
    diagonal[-1] += h[-1] * (1 + end_ratio)
    lower[-1] -= h[-1] * end_ratio
    d2y = _solve_tridiagonal(lower, diagonal, upper, d2y)
    d2y = np.r_[
        d2y[0] + start_ratio * (d2y[0] - d2y[1]),
        d2y,
        d2y[-1] + end_ratio * (d2y[-1] - d2y[-2]),
    ]
    return np.r_[
        slope - h * (2 * d2y[:-1] + d2y[1:]) / 6,
        slope[-1] + h[-1] * (d2y[-2] + 2 * d2y[-1]) / 6,
    ]


def _solve_tridiagonal(
    lower: np.ndarray, diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a tridiagonal system with the Thomas algorithm. Modifies ``diagonal`` and ``rhs`` in place."""
    for row in range(1, len(rhs)):
        factor = lower[row] / diagonal[row - 1]
        diagonal[row] -= factor * upper[row - 1]
        rhs[row] -= factor * rhs[row - 1]
    rhs[-1] /= diagonal[-1]
    for row in reversed(range(len(rhs) - 1)):
        rhs[row] = (rhs[row] - upper[row] * rhs[row + 1]) / diagonal[row]
    return rhs
