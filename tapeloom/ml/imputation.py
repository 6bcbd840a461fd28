"""Missing value imputation. Null, NaN and infinite values are all treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import all_finite, finite, total
from tapeloom.functions.vectors import map_vectors
from tapeloom.ml.linear import least_squares
from tapeloom.ml.neighbours import nearest_neighbours, with_peer_columns
from tapeloom.ml.passes import Moments, moments_by, vector_of
from tapeloom.operators.joins import stack
from tapeloom.operators.reshape import distinct_levels
from tapeloom.workspace import map_concurrently


def fill_values(
    df: DataFrame, values: Mapping[str, float], indicator_suffix: str | None = None
) -> DataFrame:
    """Fill missing values with a per-column constant, such as a fitted mean, optionally adding indicator columns."""
    indicators = (
        {name + indicator_suffix: finite(name).isNull() for name in values}
        if indicator_suffix
        else {}
    )
    return df.withColumns(
        indicators
        | {
            name: F.coalesce(finite(name), F.lit(value))
            for name, value in values.items()
        }
    )


def _observed_bitmask(columns: Sequence[str]) -> Column:
    """Encode a row's missingness pattern as a bitmask with one bit set per observed column."""
    return total(
        finite(name).isNotNull().cast("long") * 2**i for i, name in enumerate(columns)
    )


def _decode_bitmask(bitmask: int, n_columns: int) -> np.ndarray:
    return (bitmask >> np.arange(n_columns)) & 1 == 1


def impute_knn(
    df: DataFrame, id_col: str, target_col: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Impute missing ``target_col`` values with the mean over the ``k`` nearest complete rows (donors).

    Returns the imputed value as ``filled``, along with ``n_donors``, for each row whose target is missing.

    Distances use only the ``columns`` observed in the row, with one exact search per missingness pattern. Rows with
    no observed columns or no donors fall back to the global mean.
    """
    input_df = df.select(
        F.col(id_col).alias("id"), finite(target_col).alias(target_col), *columns
    )
    donors_df = input_df.filter(all_finite([target_col, *columns]))
    missing_df = input_df.filter(F.isnull(target_col)).withColumn(
        "pattern", _observed_bitmask(columns)
    )

    def find_neighbours(pattern: int) -> DataFrame:
        point = vector_of(
            np.array(columns)[_decode_bitmask(pattern, len(columns))].tolist()
        ).alias("point")
        queries_df = missing_df.filter(F.col("pattern") == pattern).select("id", point)
        return nearest_neighbours(donors_df.select("id", point), k, queries_df)

    patterns = [
        pattern for pattern in distinct_levels(missing_df, "pattern") if pattern
    ]
    neighbour_dfs = map_concurrently(df.sparkSession, find_neighbours, patterns)
    donor_value_dfs = [
        with_peer_columns(edges_df, donors_df, target_col) for edges_df in neighbour_dfs
    ]
    global_mean = input_df.agg(F.avg(target_col)).first()[0]
    grouped = stack([missing_df.select("id", target_col), *donor_value_dfs]).groupBy(
        F.col("id").alias(id_col)
    )
    return grouped.agg(
        F.count(target_col).cast("int").alias("n_donors"),
        F.coalesce(F.avg(target_col), F.lit(global_mean)).alias("filled"),
    )


def impute_by_regression(
    df: DataFrame, columns: Sequence[str], n_iter: int = 10, penalty: float = 1.0
) -> Column:
    """Return ``columns`` as an array, imputing missing values by iterative ridge regression of each on the others.

    Missing values are initialised to the column means, and each iteration processes the columns from most to least
    complete. A column with no observed values stays null.

    At every step, rows with the same missingness pattern are the same affine function of their observed values.
    A single pass to compute the moments of each pattern is therefore enough for all regressions in all iterations.
    """
    n_columns = len(columns)
    zero_filled = vector_of(F.coalesce(finite(name), F.lit(0.0)) for name in columns)
    matrices = _fit_imputation_matrices(
        moments_by(df, zero_filled, _observed_bitmask(columns)),
        n_columns,
        n_iter,
        penalty,
    )

    def impute_batch(rows: np.ndarray) -> np.ndarray:
        patterns = np.isfinite(rows) @ 2 ** np.arange(n_columns)
        imputed = np.nan_to_num(rows)
        for pattern in np.unique(patterns):
            imputed[patterns == pattern] = (
                imputed[patterns == pattern] @ matrices[pattern][1:]
                + matrices[pattern][0]
            )
        return imputed

    return map_vectors(vector_of(map(finite, columns)), impute_batch)


def _fit_imputation_matrices(
    pattern_moments: Mapping[int, Moments], n_columns: int, n_iter: int, penalty: float
) -> dict[int, np.ndarray]:
    """Fit one matrix per missingness pattern that maps ``[1, zero-filled row]`` to the imputed row."""
    observed = {
        pattern: _decode_bitmask(pattern, n_columns) for pattern in pattern_moments
    }
    n_observed = sum(
        (observed[pattern] * m.count for pattern, m in pattern_moments.items()),
        np.zeros(n_columns),
    )
    means = sum(m.mean * m.count for m in pattern_moments.values()) / np.maximum(
        n_observed, 1
    )
    matrices = {
        pattern: np.vstack([means * ~mask, np.diag(mask * 1.0)])
        for pattern, mask in observed.items()
    }

    def compute_imputed_moments(pattern: int) -> Moments:
        moments = pattern_moments[pattern]
        offset = matrices[pattern][0]
        linear = matrices[pattern][1:]
        mean = moments.mean @ linear + offset
        return Moments(
            moments.count, mean, linear.T @ moments.scatter @ linear, mean, mean
        )

    imputation_order = [
        column
        for column in np.argsort(-n_observed, kind="stable")
        if n_observed[column]
    ]
    for column in imputation_order * n_iter:
        predictors = [i for i in range(n_columns) if i != column]
        train_moments = reduce(
            add,
            (
                compute_imputed_moments(p)
                for p in pattern_moments
                if observed[p][column]
            ),
        )
        intercept, *coefficients = least_squares(
            train_moments.select([*predictors, column]), penalty
        )
        for pattern, affine in matrices.items():
            if not observed[pattern][column]:
                affine[:, column] = affine[:, predictors] @ coefficients
                affine[0, column] += intercept
    return {
        pattern: np.where(n_observed > 0, affine, np.nan)
        for pattern, affine in matrices.items()
    }
