"""Outlier scores for DataFrames with ``id`` and ``point`` columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_matrix
from tapeloom.functions.vectors import map_vectors
from tapeloom.ml.empty import count_training_rows
from tapeloom.ml.passes import (
    CachedMatrix,
    Moments,
    moments,
    squared_mahalanobis,
    fit_whitening,
)
from tapeloom.ml.space import SplitTree
from tapeloom.operators.ordering import with_positions
from tapeloom.operators.sampling import uniform
from tapeloom.workspace import materialize, repartition_by_keys

_EULER_GAMMA = 0.5772156649
_DISTANCE_BINS = 4_096


def _expected_depth(n_rows: int) -> float:
    """Return the average path length needed to isolate one of ``n_rows`` rows with random splits."""
    return (
        2 * (math.log(n_rows - 1) + _EULER_GAMMA - (n_rows - 1) / n_rows)
        if n_rows > 2
        else max(n_rows - 1.0, 0.0)
    )


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of random trees in which outliers are isolated after few splits (Liu, Ting and Zhou, 2008)."""

    trees: list[tuple[SplitTree, np.ndarray]]
    rows_per_tree: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        n_trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree in a separate task on its own random subsample. Only the sampled rows are shuffled."""
        n_rows = count_training_rows(points, at_least=3)
        sample_size = min(rows_per_tree, n_rows)
        pool_size = min(4 * n_trees * rows_per_tree, n_rows)
        candidates = points.filter(uniform(["id"], seed) <= pool_size / n_rows)
        candidates = candidates.select(
            "id", "point", F.explode(F.sequence(F.lit(1), F.lit(n_trees))).alias("tree")
        )
        sampled_df = candidates.withColumn("ticket", uniform(["id", "tree"], seed))
        sampled_df = sampled_df.filter(
            F.col("ticket") < (1.5 * sample_size + 100) / pool_size
        )

        def fit_tree(rows: pa.Table) -> pa.Table:
            tree_id = rows["tree"][0].as_py()
            tree_arrays = _build_isolation_tree(
                to_matrix(rows.sort_by("ticket")["point"][:sample_size]),
                np.random.default_rng([seed, tree_id]),
            )
            return pa.table(
                {
                    "tree": [tree_id],
                    **{name: [values] for name, values in tree_arrays.items()},
                }
            )

        schema = (
            "tree bigint, axes array<bigint>, cuts array<double>, lengths array<double>"
        )
        tree_rows = sorted(
            repartition_by_keys(sampled_df, "tree")
            .groupBy("tree")
            .applyInArrow(fit_tree, schema)
            .collect()
        )
        return cls(
            [
                (
                    SplitTree(np.array(row.axes), np.array(row.cuts)),
                    np.array(row.lengths),
                )
                for row in tree_rows
            ],
            sample_size,
        )

    def score(self, point_col: str) -> Column:
        """Return an anomaly score between 0 and 1. Points above 0.5 are easier to isolate than average."""

        def score_batch(points: np.ndarray) -> np.ndarray:
            mean_path_length = sum(
                path_lengths[tree.home(points)] for tree, path_lengths in self.trees
            ) / len(self.trees)
            return 2 ** (-mean_path_length / _expected_depth(self.rows_per_tree))

        return map_vectors(point_col, score_batch, "double")


def _build_isolation_tree(
    points: np.ndarray, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build one tree and its leaf path lengths. Thresholds below an early leaf are infinite, so all rows go left."""
    max_depth = math.ceil(math.log2(len(points)))
    axes = np.zeros(2**max_depth, dtype=int)
    thresholds = np.full(2**max_depth, np.inf)
    path_lengths = np.zeros(2**max_depth)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_axes = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_axes):
            path_lengths[(node << (max_depth - depth)) - 2**max_depth] = (
                depth + _expected_depth(len(node_points))
            )
            continue
        axis = axes[node] = splittable_axes[rng.integers(len(splittable_axes))]
        thresholds[node] = max(
            rng.uniform(low[axis], high[axis]), np.nextafter(low[axis], np.inf)
        )
        goes_right = node_points[:, axis] >= thresholds[node]
        stack += [
            (2 * node, depth + 1, node_points[~goes_right]),
            (2 * node + 1, depth + 1, node_points[goes_right]),
        ]
    return {"axes": axes, "cuts": thresholds, "lengths": path_lengths}


def mahalanobis_column(point_col: str, stats: Moments | None) -> Column | None:
    """Return the squared Mahalanobis distance under the mean and population covariance of ``stats``.

    Returns None if ``stats`` is None or the covariance is singular.
    """
    whitening_fit = fit_whitening(stats.covariance()) if stats else None
    if whitening_fit is None:
        return None
    return map_vectors(
        point_col,
        lambda rows: squared_mahalanobis(rows, stats.mean, whitening_fit[0]),
        "double",
    )


def robust_distances(
    points: DataFrame,
    support_size: int,
    target_median: float,
    cutoff: float,
    max_steps: int = 50,
) -> DataFrame:
    """Return ``in_support`` and ``squared_distance`` for each ``id`` under an outlier-robust covariance estimate.

    The support locally minimises the covariance determinant (Rousseeuw and Van Driessen, 1999). The resulting distances
    are rescaled to ``target_median``, and the rows then below ``cutoff`` give the final mean and covariance. Distances
    are null if a covariance is singular.
    """
    with CachedMatrix(points, "point") as matrix:
        n_rows, raw_distance = matrix.n_rows, mahalanobis_column(
            "point", _run_concentration_steps(matrix, support_size, max_steps)
        )

    def rank_by_distance(df: DataFrame, distance: Column) -> DataFrame:
        return with_positions(df.withColumn("raw", distance), ["raw", "id"])

    in_next_support = F.col("position") < support_size
    ranked_df = rank_by_distance(
        points.select("id", "point"),
        F.lit(0.0) if raw_distance is None else raw_distance,
    )
    for _ in range(max_steps):
        flagged_df = ranked_df.select(
            "id", "point", in_next_support.alias("in_support")
        )
        raw_distance = mahalanobis_column(
            "point", moments(flagged_df.filter("in_support"), "point")
        )
        if raw_distance is None:
            return flagged_df.select(
                "id", "in_support", F.lit(None).cast("double").alias("squared_distance")
            )
        ranked_df = rank_by_distance(flagged_df, raw_distance)
        middle_distances = F.when(
            F.col("position").isin((n_rows - 1) // 2, n_rows // 2), F.col("raw")
        )
        n_dropped, raw_median = ranked_df.agg(
            F.count_if(F.col("in_support") & ~in_next_support), F.avg(middle_distances)
        ).first()
        if n_dropped <= 0.005 * support_size:
            break
    reweighted_distance = mahalanobis_column(
        "point",
        moments(
            ranked_df.filter(F.col("raw") * target_median < cutoff * raw_median),
            "point",
        ),
    )
    return materialize(
        ranked_df.select(
            "id",
            "in_support",
            F.lit(reweighted_distance).cast("double").alias("squared_distance"),
        )
    )


def _run_concentration_steps(
    matrix: CachedMatrix, support_size: int, max_steps: int
) -> Moments:
    """Refit on the closest rows until the determinant converges, using one pass per step and no sorting.

    Each pass sums the rows' cross-products into narrow distance bins; the closest bins approximate the closest rows.
    """
    stats, log_det = matrix.moments(), math.inf
    for _ in range(max_steps):
        whitening_fit = fit_whitening(stats.covariance())
        if whitening_fit is None or whitening_fit[1] > log_det - 1e-4:
            break
        whitening, log_det = whitening_fit

        def sum_products_by_bin(
            points: np.ndarray,
            mean: np.ndarray = stats.mean,
            whitening: np.ndarray = whitening,
        ) -> np.ndarray:
            sq_dists = squared_mahalanobis(points, mean, whitening)
            bins = np.nan_to_num(
                (_DISTANCE_BINS - 1) * sq_dists / (sq_dists + len(mean)),
                nan=_DISTANCE_BINS - 1,
            )
            bins, terms = bins.astype(int), np.c_[np.ones(len(points)), points - mean].T
            return np.array(
                [
                    [np.bincount(bins, x * y, _DISTANCE_BINS) for y in terms]
                    for x in terms
                ]
            )

        bin_sums = matrix.sum(sum_products_by_bin)
        counts = bin_sums[0, 0]
        support_sums = bin_sums @ (
            (support_size - counts.cumsum() + counts) / np.maximum(counts, 1)
        ).clip(0, 1)
        mean_delta = support_sums[0, 1:] / support_size
        scatter = support_sums[1:, 1:] - support_size * np.outer(mean_delta, mean_delta)
        stats = Moments(
            support_size, stats.mean + mean_delta, scatter, stats.low, stats.high
        )
    return stats
