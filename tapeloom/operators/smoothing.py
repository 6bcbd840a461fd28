"""Filtering, numerical integration and spectral analysis of evenly spaced series."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_list_array
from tapeloom.functions.numeric import square, total
from tapeloom.operators.series import SeriesSpec


def weighted_sum(
    series: SeriesSpec,
    value_col: str,
    weights: Sequence[float],
    lookahead: int = 0,
    pad_value: float | None = None,
) -> Column:
    """Return a moving weighted sum ending ``lookahead`` rows ahead, weights oldest first; null if any input is null."""
    lags = range(len(weights) - 1 - lookahead, -1 - lookahead, -1)
    return total(
        series.shift(value_col, lag, pad_value) * float(weight)
        for lag, weight in zip(lags, weights)
    )


def weighted_moving_mean(
    series: SeriesSpec, value_col: str, weights: Sequence[float], lookahead: int = 0
) -> Column:
    """Return :func:`weighted_sum` with the weights normalised to sum to 1."""
    return weighted_sum(series, value_col, weights, lookahead) / float(sum(weights))


def every_nth(series: SeriesSpec, value: Column | str, step: int) -> Column:
    """Return the value on every ``step``-th row and null on all other rows."""
    return F.when(
        series.row_number() % step == 0,
        F.col(value) if isinstance(value, str) else value,
    )


def with_local_polynomial(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    window_size: int,
    degree: int,
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply a Savitzky-Golay filter. ``output_cols`` names the smoothed value, its first derivative per row, and so on.

    Each row evaluates a least-squares polynomial fitted to a centred window of ``window_size`` rows, which must be odd.
    Edge rows evaluate the first or last fitted polynomial at their offset from its centre.
    """
    if window_size % 2 == 0 or degree >= window_size:
        raise ValueError("the window must be odd and longer than the degree")
    half_window = window_size // 2
    pseudoinverse = np.linalg.pinv(
        np.vander(np.arange(-half_window, half_window + 1), degree + 1, increasing=True)
    )
    coeffs = F.array(
        *[
            weighted_sum(series, value_col, weights, half_window)
            for weights in pseudoinverse
        ]
    )
    with_coeffs = df.withColumns({"_row": series.row_number(), "_terms": coeffs})
    local_fit = F.when(F.col("_terms")[0].isNotNull(), F.struct("_row", "_terms"))
    first_fit, last_fit = (
        agg_func(local_fit, ignorenulls=True).over(series.whole)
        for agg_func in (F.first, F.last)
    )
    fitted = with_coeffs.withColumn(
        "_fit",
        F.coalesce(
            local_fit,
            F.when(F.col("_row") <= half_window, first_fit).otherwise(last_fit),
        ),
    )
    offset = F.col("_row") - F.col("_fit._row")

    def evaluate_derivative(order: int) -> Column:
        powers = range(order, degree + 1)
        return total(
            F.col("_fit._terms")[n]
            * math.perm(n, order)
            * F.pow(offset, float(n - order))
            for n in powers
        )

    return fitted.select(
        *df.columns,
        *[
            evaluate_derivative(order).alias(name)
            for order, name in enumerate(output_cols)
        ],
    )


def cumulative_trapezoid(series: SeriesSpec, x: str, y: str) -> Column:
    """Return the cumulative integral of ``y`` over ``x`` using the trapezoidal rule."""
    segment_area = F.coalesce(
        series.diff(x) * (F.col(y) + series.shift(y)) / 2, F.lit(0.0)
    )
    return series.cumulative(F.sum, segment_area)


def simpson_areas(df: DataFrame, series: SeriesSpec, x: str, y: str) -> DataFrame:
    """Compute the ``area`` under each series using the composite Simpson's rule for unevenly spaced points.

    With an even number of points, one end segment is left over and is integrated with the trapezoidal rule. The
    results of doing this at either end are averaged.
    """
    h1 = series.diff(x)
    h0 = series.shift(x) - series.shift(x, 2)
    y2 = F.col(y)
    y1 = series.shift(y)
    y0 = series.shift(y, 2)
    parabola_area = (
        (h0 + h1)
        / 6
        * ((2 - h1 / h0) * y0 + square(h0 + h1) / (h0 * h1) * y1 + (2 - h0 / h1) * y2)
    )
    row_num = series.row_number()
    n_rows = F.count("*").over(series.whole)
    edge_area = (
        ((row_num == 2).cast("int") + (row_num == n_rows).cast("int"))
        * h1
        * (y1 + y2)
        / 2
    )
    partial_area = F.when(
        n_rows % 2 == 0, (F.coalesce(parabola_area, F.lit(0.0)) + edge_area) / 2
    ).when(row_num % 2 == 1, parabola_area)
    areas_df = df.withColumn("area", F.coalesce(partial_area, F.lit(0.0)))
    return areas_df.groupBy(*series.by).agg(F.sum("area").alias("area"))


def ricker_weights(width: float) -> np.ndarray:
    """Return the Ricker wavelet, sampled at ten points per unit of width."""
    n_points = math.ceil(10 * width)
    u = (np.arange(n_points) - (n_points - 1) / 2) / width
    return (1 - u**2) * np.exp(-(u**2) / 2) * 2 / (math.sqrt(3 * width) * math.pi**0.25)


def spectra(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    wavelet_widths: Sequence[int],
    min_rows: int,
) -> DataFrame:
    """Compute FFT, DCT and Ricker wavelet coefficients at each index ``k`` for series with at least ``min_rows`` rows.

    Fourier coefficients above the Nyquist frequency are redundant by symmetry and are returned as null.
    """
    wavelets = {f"wavelet_{width}": ricker_weights(width) for width in wavelet_widths}
    responses = {
        name: weighted_sum(series, value_col, taps, (len(taps) - 1) // 2, 0.0)
        for name, taps in wavelets.items()
    }
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*series.order_by, value_col, *wavelets))
    ).alias("_rows")
    arrays_df = (
        df.withColumns(responses)
        .groupBy(*series.by)
        .agg(sorted_rows)
        .filter(F.size("_rows") >= min_rows)
    )
    values = F.col("_rows")[value_col]
    n = F.col("_n")
    k = F.col("k")
    arrays_df = DCT(inputCol="_vector", outputCol="_cosine").transform(
        arrays_df.withColumn("_vector", array_to_vector(values))
    )
    fft_coeffs = F.arrow_udf(
        _fourier_terms, "array<struct<fourier_real: double, fourier_imag: double>>"
    )(values)
    dct_coeffs = vector_to_array(F.col("_cosine"))
    arrays_df = arrays_df.withColumns(
        {"_fourier": fft_coeffs, "_cosine": dct_coeffs, "_n": F.size("_rows")}
    )
    exploded = arrays_df.select(
        *series.by,
        n,
        F.posexplode(F.arrays_zip("_rows", "_fourier", "_cosine")).alias("k", "_at"),
    )
    # Undo the orthonormal scaling applied by MLlib's DCT.
    unscaled_dct = F.col("_at._cosine") * F.sqrt(F.when(k == 0, 4.0).otherwise(2.0) * n)
    responses = [f"_at._rows.{name}" for name in wavelets]
    return exploded.select(
        *series.by, k, "_at._fourier.*", unscaled_dct.alias("cosine_term"), *responses
    )


def _fourier_terms(series: pa.Array) -> pa.Array:
    ffts = [np.fft.rfft(values.values.to_numpy()) for values in series]
    coeffs = np.concatenate(ffts)
    parent_indices = np.arange(len(ffts)).repeat([len(spectrum) for spectrum in ffts])
    coeff_structs = pa.StructArray.from_arrays(
        [coeffs.real, coeffs.imag], ["fourier_real", "fourier_imag"]
    )
    return to_list_array(parent_indices, coeff_structs, len(ffts))
