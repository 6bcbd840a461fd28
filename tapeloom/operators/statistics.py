"""Column profiling, histograms, kernel density estimation and significance tests."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import has_variation
from tapeloom.functions.distributions import chi_square_tail
from tapeloom.functions.numeric import finite, nan_to_null, square
from tapeloom.functions.vectors import count_below, map_vectors
from tapeloom.operators.joins import join_summary
from tapeloom.operators.quantiles import quantile, value_counts
from tapeloom.operators.reshape import distinct_levels
from tapeloom.operators.series import SeriesSpec
from tapeloom.workspace import materialize, create_local_dataframe

# Kernel name -> (support radius in bandwidths, kernel function of a distance within that radius). The Gaussian and
# exponential kernels have infinite support and are truncated where they fall below 2e-22 of their peak.
KERNELS = {
    "gaussian": (10, lambda u: F.exp(-square(u) / 2) / math.sqrt(2 * math.pi)),
    "exponential": (50, lambda u: F.exp(-u) / 2),
    "epanechnikov": (1, lambda u: 0.75 * (1 - square(u))),
    "cosine": (1, lambda u: math.pi / 4 * F.cos(math.pi / 2 * u)),
    "triangular": (1, lambda u: 1 - u),
    "flat": (1, lambda u: F.lit(0.5)),
}


def profile(
    df: DataFrame, columns: Sequence[str], label_col: str = "column"
) -> DataFrame:
    """Return one row per numeric column with missing and infinite counts, and exact statistics of its finite values."""
    unpivoted = df.unpivot([], list(columns), label_col, "cell")
    finite_value = finite("cell")
    moments = unpivoted.groupBy(label_col).agg(
        F.count_if(nan_to_null("cell").isNull()).alias("n_missing"),
        F.count_if(F.abs("cell") == math.inf).alias("n_infinite"),
        F.count(finite_value).alias("n_values"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_samp(finite_value).alias("std_value"),
    )
    quantile_levels = {
        "min_value": 0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "max_value": 1,
    }
    order_stats = value_counts(unpivoted, finite_value, [label_col]).groupBy(label_col)
    order_stats = order_stats.agg(
        F.count("*").alias("n_distinct"),
        *[quantile(q).alias(name) for name, q in quantile_levels.items()],
    )
    labels_df = create_local_dataframe(
        df.sparkSession, zip(columns), f"{label_col} string"
    )
    count_cols = ["n_missing", "n_infinite", "n_values", "n_distinct"]
    summary = (
        labels_df.join(moments, label_col, "left")
        .join(order_stats, label_col, "left")
        .fillna(0, count_cols)
    )
    return summary.select(
        label_col, *count_cols, "mean_value", "std_value", *quantile_levels
    )


def histogram(
    df: DataFrame, bins: dict[str, int], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute an equal-width histogram of finite rows, with the count, ``density`` and any ``aggregates`` per cell.

    Each column is replaced by its bin index. Bins include their lower edge, and the last bin also includes the
    maximum. Empty cells are included unless the input is empty.
    """
    n_rows, *ranges = df.agg(
        F.count("*"), *[F.array(F.min(name), F.max(name)) for name in bins]
    ).first()
    bin_indices, cell_volume = [], 1.0
    for (name, n_bins), (low, high) in zip(bins.items(), ranges, strict=True):
        if low == high:
            low, high = (low or 0) - 0.5, (high or 0) + 0.5
        width = (high - low) / n_bins
        bin_indices.append(
            count_below(low + np.arange(1, n_bins) * width, name, inclusive=True).alias(
                name
            )
        )
        cell_volume *= width
    bin_counts = df.groupBy(*bin_indices).agg(F.count("*").alias("n_rows"), *aggregates)
    grid_indices = product(*map(range, bins.values())) if n_rows else []
    grid = create_local_dataframe(
        df.sparkSession, grid_indices, ", ".join(f"{name} int" for name in bins)
    )
    cells = grid.join(bin_counts, list(bins), "left").fillna({"n_rows": 0})
    return cells.withColumn("density", F.col("n_rows") / n_rows / cell_volume)


def kernel_density(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    step: float,
    first: int,
    last: int,
    kernel: str = "gaussian",
) -> DataFrame:
    """Estimate each non-constant group's ``density`` at ``grid_no * step``, using Scott's rule for the ``bandwidth``.

    Each row is exploded only to the grid points within its kernel's support, and the sums are partially aggregated
    before the shuffle.
    """
    n = F.count(value_col)
    group_stats = df.groupBy(*by).agg(
        n.alias("n_values"),
        F.when(
            has_variation(value_col), F.stddev_samp(value_col) * F.pow(n, -0.2)
        ).alias("bandwidth"),
    )
    group_stats = group_stats.filter(F.col("bandwidth") > 0)
    radius, kernel_func = KERNELS[kernel]
    x = F.col(value_col)
    bandwidth = F.col("bandwidth")
    start = F.greatest(F.ceil((x - radius * bandwidth) / step), F.lit(first))
    stop = F.least(F.floor((x + radius * bandwidth) / step), F.lit(last))
    near_grid = join_summary(df, group_stats, by).filter(
        x.isNotNull() & (start <= stop)
    )
    exploded = near_grid.withColumn("grid_no", F.explode(F.sequence(start, stop)))
    weight = kernel_func(F.abs(F.col("grid_no") * step - x) / bandwidth)
    kernel_sums = exploded.groupBy(*by, "grid_no").agg(F.sum(weight).alias("density"))
    grid = group_stats.withColumn(
        "grid_no", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    density = F.coalesce("density", F.lit(0.0)) / (F.col("n_values") * bandwidth)
    return grid.join(kernel_sums, [*by, "grid_no"], "left").withColumn(
        "density", density
    )


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Build a contingency table and run Pearson's chi-square test of independence.

    The table includes empty cells and marginal totals; totals have a null key. ``row_share`` is the count divided by
    its row total. Yates' correction is applied when there is one degree of freedom.
    """
    observed = materialize(
        df.dropna(subset=[row, column])
        .groupBy(row, column)
        .agg(F.count("*").alias("n"))
    )
    levels = F.lit(distinct_levels(observed, column)).cast(
        f"array<{df.schema[column].dataType.simpleString()}>"
    )
    zero_counts = (
        observed.select(row)
        .distinct()
        .select(row, F.explode(levels).alias(column), F.lit(0).alias("n"))
    )
    table = materialize(
        observed.unionByName(zero_counts).cube(row, column).agg(F.sum("n").alias("n"))
    )
    row_totals = table.filter(F.isnull(column)).select(
        row, F.col("n").alias("_row_total")
    )
    column_totals = table.filter(F.isnull(row)).select(
        column, F.col("n").alias("_column_total")
    )
    grand_total, n_rows, n_columns = observed.agg(
        F.sum("n"), F.count_distinct(row), F.count_distinct(column)
    ).first()
    dof = max(n_rows - 1, 0) * max(n_columns - 1, 0)

    n, expected = F.col("n"), F.col("expected")
    is_cell = F.isnotnull(row) & F.isnotnull(column)
    cells = join_summary(
        join_summary(table, row_totals, [row]), column_totals, [column]
    ).select(
        row,
        column,
        "n",
        (n / F.col("_row_total")).alias("row_share"),
        F.when(
            is_cell,
            F.col("_row_total").cast("double") * F.col("_column_total") / grand_total,
        ).alias("expected"),
    )
    residual = n - expected - (0.5 if dof == 1 else 0.0) * F.signum(n - expected)
    statistic = cells.agg(F.sum(square(residual) / expected)).first()[0] if dof else 0.0
    test_result = {
        "dof": dof,
        "chi_square": statistic,
        "p_value": float(chi_square_tail(statistic, dof)[0]),
    }
    return cells.withColumns(
        {name: F.lit(value) for name, value in test_result.items()}
    )


def epps_singleton_test(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    is_second_sample: Column,
    min_sample_size: int = 25,
) -> DataFrame:
    """Run the Epps-Singleton test of whether the two samples in each series have the same distribution.

    The test compares the samples' empirical characteristic functions at two frequencies, after scaling values by the
    semi-interquartile range. ``statistic`` and ``p_value`` are null when the covariance matrix is singular.
    """
    quartiles = F.percentile(value_col, [0.25, 0.75]).over(series.whole)
    with_scale = df.withColumn("_unit", (quartiles[1] - quartiles[0]) / 2)
    scaled_value = F.col(value_col) / F.col("_unit")
    ecf_terms = {
        f"_wave{i}": func(t * scaled_value)
        for i, (func, t) in enumerate(product((F.cos, F.sin), (0.4, 0.8)))
    }
    n = F.count("*")
    sample_stats = (
        with_scale.filter(F.col("_unit") > 0)
        .withColumns(ecf_terms)
        .groupBy(*series.by, is_second_sample.alias("_second"))
    )
    sample_stats = sample_stats.agg(
        n.alias("_size"),
        F.array(
            *map(F.avg, ecf_terms),
            *[F.covar_pop(*sorted(pair)) / n for pair in product(ecf_terms, ecf_terms)],
        ).alias("_fit"),
    )
    is_second = F.col("_second")
    series_stats = (
        sample_stats.filter(F.col("_size") >= min_sample_size)
        .groupBy(*series.by)
        .agg(
            F.max(F.when(~is_second, F.col("_size"))).alias("n_first"),
            F.max(F.when(is_second, F.col("_size"))).alias("n_second"),
            F.flatten(F.collect_list("_fit")).alias("_fits"),
        )
    )
    results = (
        series_stats.dropna()
        .withColumn(
            "statistic", map_vectors("_fits", _squared_mahalanobis_of_means, "double")
        )
        .drop("_fits")
    )
    return results.withColumn(
        "p_value", F.exp(-F.col("statistic") / 2) * (1 + F.col("statistic") / 2)
    )


def _squared_mahalanobis_of_means(fits: np.ndarray) -> np.ndarray:
    """Return the squared Mahalanobis distance between two samples' mean vectors.

    Each row of ``fits`` holds four means followed by their flattened 4x4 covariance matrix, once for each sample.
    """
    sample_a, sample_b = np.split(fits, 2, axis=1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(sample_a[:, 4:] + sample_b[:, 4:]).reshape(-1, 4, 4)
    )
    eigenvalues[eigenvalues[:, 0] <= 1e-10 * eigenvalues[:, -1]] = np.nan
    return (
        np.einsum("nij,ni->nj", eigenvectors, sample_a[:, :4] - sample_b[:, :4]) ** 2
        / eigenvalues
    ).sum(axis=1)
