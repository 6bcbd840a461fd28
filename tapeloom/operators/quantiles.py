"""Exact ranks and quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task. :func:`value_counts` instead counts equal
values before the shuffle and ranks them with a sliced running sum. The other functions are aggregates over its rows::

    value_counts(trades, "price", ["symbol"]).groupBy("symbol").agg(quantile(0.5), trimmed_mean(0.2))
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import has_variation, weighted_mean
from tapeloom.functions.distributions import beta_cdf, apply_to_columns
from tapeloom.functions.numeric import (
    Operand,
    as_column,
    finite,
    square,
    integer_divide,
)
from tapeloom.operators.joins import join_summary
from tapeloom.operators.ordering import RunningAggregate, with_running


def value_counts(
    df: DataFrame,
    value: Operand,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its counts and any ``extra_aggs``.

    ``n_equal`` counts the rows with that value, ``n_below`` those with a smaller one and ``n_values`` the whole
    group. ``dense_rank`` numbers the distinct values from 1.
    """
    value = as_column(value)
    grouped = df.filter(value.isNotNull()).groupBy(*by, value.alias("value"))
    running_sums = {
        "n_below": RunningAggregate(F.sum, "n_equal", "before"),
        "n_values": RunningAggregate(F.sum, "n_equal", "all"),
        "dense_rank": RunningAggregate(F.sum, F.lit(1)),
    }
    return with_running(
        grouped.agg(F.count("*").alias("n_equal"), *extra_aggs),
        by,
        ["value"],
        running_sums,
    )


def with_ranks(df: DataFrame, value: Operand, by: Sequence[str] = ()) -> DataFrame:
    """Add ``min_rank``, ``max_rank``, ``average_rank`` and ``dense_rank`` in ascending order, plus ``n_values``.

    Null values have no rank. Negate the value to rank in descending order; break ties with ``with_positions``.
    """
    n_below = F.col("n_below")
    n_equal = F.col("n_equal")
    ranks = value_counts(df, value, by).select(
        *by,
        F.col("value").alias("_ranked"),
        (n_below + 1).alias("min_rank"),
        (n_below + n_equal).alias("max_rank"),
        (n_below + (n_equal + 1) / 2).alias("average_rank"),
        "dense_rank",
        "n_values",
    )
    return join_summary(
        df.withColumn("_ranked", as_column(value)), ranks, [*by, "_ranked"], "left"
    ).drop("_ranked")


def value_at(position: Column) -> Column:
    """Return the value at a zero-based position in the sorted group."""
    return F.max(F.when(F.col("n_below") <= position, F.col("value")))


def _quantile_position(count: Column, share: float | Fraction) -> tuple[Column, Column]:
    """Split ``count * share`` into integer and fractional parts. Integer arithmetic makes 0.7 of 90 exactly 63."""
    ratio = Fraction(share).limit_denominator(100_000)
    scaled = count * ratio.numerator
    return (
        integer_divide(scaled, ratio.denominator),
        scaled % ratio.denominator / ratio.denominator,
    )


def _interpolated(position: Column, fraction: Column) -> Column:
    lower = value_at(position)
    interpolated = lower + (value_at(position + 1) - lower) * F.max(fraction)
    return F.when(F.max(fraction) == 0, lower).otherwise(interpolated)


def quantile(share: float, interpolation: str = "linear") -> Column:
    """Return the quantile at position ``share * (n - 1)``.

    ``interpolation`` is one of ``linear``, ``lower``, ``higher``, ``midpoint`` or ``nearest``.
    """
    lower_index, fraction = _quantile_position(F.col("n_values") - 1, share)
    match interpolation:
        case "linear":
            return _interpolated(lower_index, fraction)
        case "lower":
            return value_at(lower_index)
        case "higher":
            return value_at(lower_index + F.ceil(fraction))
        case "midpoint":
            return _interpolated(lower_index, F.ceil(fraction) / 2)
        case "nearest":
            return value_at(F.rint(lower_index + fraction))
    raise ValueError(f"unknown interpolation {interpolation!r}")


def mode() -> Column:
    """Return the most frequent value, choosing the smallest on ties."""
    return F.min(F.struct(-F.col("n_equal"), "value"))["value"]


def trimmed_mean(share: float) -> Column:
    """Return the mean after trimming ``floor(share * n)`` values from each tail."""
    n_below, n = F.col("n_below"), F.col("n_values")
    n_trimmed, _ = _quantile_position(n, share)
    n_retained = F.least(n_below + F.col("n_equal"), n - n_trimmed) - F.greatest(
        n_below, n_trimmed
    )
    return weighted_mean("value", F.when(n_retained > 0, n_retained))


def trimmed_mean_error(share: float) -> Column:
    """Return the standard error of :func:`trimmed_mean`, computed from the winsorised variance."""
    n_below, n = F.col("n_below"), F.col("n_values")
    n_trimmed, _ = _quantile_position(n, share)

    def winsorise(position: Column) -> Column:
        return (
            F.when(position <= n_trimmed, 0)
            .when(position >= n - n_trimmed, n)
            .otherwise(position)
        )

    weight = F.nullif(
        winsorise(n_below + F.col("n_equal")) - winsorise(n_below), F.lit(0)
    )
    variance = weighted_mean(square("value"), weight) - square(
        weighted_mean("value", weight)
    )
    variance = F.when(
        has_variation(F.when(weight > 0, F.col("value"))),
        F.greatest(variance, F.lit(0.0)),
    ).otherwise(0.0)
    return F.sqrt(F.try_divide(variance, F.max(n) - 1)) / (1 - 2 * share)


def ideal_fourths() -> Column:
    """Return the lower and upper quartiles at depth ``n / 4 + 5 / 12``; null with fewer than three values."""
    n = F.col("n_values")
    quartiles = [
        _interpolated(*_quantile_position(numerator, Fraction(1, 12)))
        for numerator in (3 * n - 7, 9 * n - 5)
    ]
    return F.when(F.max(n) > 2, F.array(*quartiles))


def geometric_mean() -> Column:
    """Return the geometric mean of positive values."""
    return F.exp(weighted_mean(F.log("value"), "n_equal"))


def harmonic_mean() -> Column:
    """Return the harmonic mean of positive values."""
    return 1 / weighted_mean(1 / F.col("value"), "n_equal")


def harrell_davis(share: float) -> Column:
    """Return the Harrell-Davis quantile, a beta-weighted mean of all values; null with fewer than two values."""

    def compute_weights(
        n_below: np.ndarray, n_equal: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        a, b = (n + 1) * share, (n + 1) * (1 - share)
        return beta_cdf((n_below + n_equal) / n, a, b) - beta_cdf(n_below / n, a, b)

    return F.when(
        F.max("n_values") > 1,
        F.sum(
            F.col("value")
            * apply_to_columns(compute_weights, "n_below", "n_equal", "n_values")
        ),
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact, linearly interpolated quantiles of each column's finite values. Columns with none are omitted."""
    unpivoted = df.unpivot([], list(columns), "column", "cell")
    counts = value_counts(unpivoted, finite("cell"), ["column"])
    return dict(
        counts.groupBy("column").agg(F.array(*map(quantile, probabilities))).collect()
    )
