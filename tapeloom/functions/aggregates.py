"""Aggregates missing from Spark, composed from built-ins to preserve partial aggregation before the shuffle.

Functions with an ``over`` argument act as window functions when it is set, and as group aggregates otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.numeric import Operand, as_column


def _apply_window(over: WindowSpec | None, *aggregates: Column) -> list[Column]:
    return [
        aggregate if over is None else aggregate.over(over) for aggregate in aggregates
    ]


def first_by(value: Operand, order_by: Sequence[Column | str]) -> Column:
    """Return the first non-null value in the given order."""
    value = as_column(value)
    return F.min_by(value, F.when(value.isNotNull(), _sort_key(order_by)))


def last_by(value: Operand, order_by: Sequence[Column | str]) -> Column:
    """Return the last non-null value in the given order."""
    value = as_column(value)
    return F.max_by(value, F.when(value.isNotNull(), _sort_key(order_by)))


def _sort_key(order_by: Sequence[Column | str]) -> Column:
    """Build the sort key. A single column is left unwrapped, since a struct buffer forces sort-based aggregation."""
    return as_column(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def sum_or_zero(value: Operand) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def product_or_one(value: Operand) -> Column:
    """Return the product, or 1 if there are no non-null values."""
    return F.coalesce(F.product(value), F.lit(1.0))


def weighted_mean(value: Operand, weight: Operand) -> Column:
    """Return the weighted mean of the non-null values."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def has_variation(value: Operand, over: WindowSpec | None = None) -> Column:
    """Check whether the values differ. Variance is unreliable here, as rounding error can leave it just above zero."""
    min_value, max_value = _apply_window(over, F.min(value), F.max(value))
    return min_value < max_value


def standard_error(value: Operand) -> Column:
    """Return the standard error of the mean, or null for fewer than two values."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))


def sample_skewness(
    value: Operand, over: WindowSpec | None = None, if_constant: float | None = 0.0
) -> Column:
    """Return the bias-corrected skewness, or null for fewer than three values."""
    count, skewness = _apply_window(over, F.count(value), F.skewness(value))
    n = count.cast("double")
    return F.when(
        n > 2,
        F.when(
            has_variation(value, over), skewness * F.sqrt(n * (n - 1)) / (n - 2)
        ).otherwise(if_constant),
    )


def sample_kurtosis(
    value: Operand, over: WindowSpec | None = None, if_constant: float | None = 0.0
) -> Column:
    """Return the bias-corrected excess kurtosis, or null for fewer than four values."""
    count, kurtosis = _apply_window(over, F.count(value), F.kurtosis(value))
    n = count.cast("double")
    corrected = ((n + 1) * kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(
        n > 3, F.when(has_variation(value, over), corrected).otherwise(if_constant)
    )


def correlation(x: Operand, y: Operand, over: WindowSpec | None = None) -> Column:
    """Compute the Pearson correlation of non-null pairs. Returns null instead of raising if either is constant."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    covariance, x_stddev, y_stddev = _apply_window(
        over, F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y)
    )
    return F.when(
        has_variation(x, over) & has_variation(y, over),
        F.try_divide(covariance, x_stddev * y_stddev),
    )


def ohlcv_aggregates(
    price: str, quantity: str, order_by: Sequence[str]
) -> list[Column]:
    """Return the open, high, low, close, volume and count aggregates for a group of trades."""
    return [
        first_by(price, order_by).alias("open_px"),
        F.max(price).alias("high_px"),
        F.min(price).alias("low_px"),
        last_by(price, order_by).alias("close_px"),
        F.sum(quantity).alias("volume"),
        F.count(price).alias("n_trades"),
    ]
