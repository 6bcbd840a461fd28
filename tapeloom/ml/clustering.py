"""K-means, hierarchical, Gaussian mixture and mean shift clustering on a ``point`` vector column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.vectors import literal_array, map_vectors
from tapeloom.ml.empty import count_training_rows
from tapeloom.ml.passes import CachedMatrix, Moments, moments_by, squared_mahalanobis
from tapeloom.ml.space import DISTANCES_PER_STEP, BoxIndex, squared_distances
from tapeloom.workspace import (
    collect_bounded,
    write_small_table,
    create_local_dataframe,
    spread,
)

MAX_SEEDS = 200_000


@dataclass(frozen=True)
class Codebook:
    """Cluster centres, indexed from 0, for assigning rows to their nearest centre."""

    centres: np.ndarray

    SCHEMA = "cluster int, centre array<double>"

    @classmethod
    def fit(
        cls, points: DataFrame, k: int, seed: int = 0, rough: bool = False
    ) -> Codebook:
        """Fit k-means, returning fewer than ``k`` centres if there are fewer distinct points.

        Use ``rough`` for a fast fit when the centres only need to partition the data.
        """
        params = (
            {"initMode": "random", "maxIter": 5}
            if rough
            else {"maxIter": 300, "tol": 5e-4}
        )
        features = spread(
            points.select(array_to_vector("point").alias("features")),
            count_training_rows(points),
        )
        # The block solver, which MLlib may select automatically, fails with fewer than k distinct initial centres.
        model = KMeans(k=k, seed=seed, solver="row", **params).fit(features)
        return cls(np.array(model.clusterCenters()))

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, breaking ties by lowest index."""
        batches = np.array_split(
            points, 1 + len(points) * len(self.centres) // DISTANCES_PER_STEP
        )
        return np.concatenate(
            [
                squared_distances(batch, self.centres).round(10).argmin(axis=1)
                for batch in batches
            ]
        )

    def column(self, point_col: str) -> Column:
        """Return a column with the index of the nearest centre."""
        return map_vectors(
            point_col, lambda points: self.nearest(points).astype(np.int32), "int"
        )

    def distance(self, point_col: str) -> Column:
        """Return a column with the distance to the nearest centre."""
        return map_vectors(
            point_col,
            lambda points: np.linalg.norm(
                points - self.centres[self.nearest(points)], axis=1
            ),
            "double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres as a new Parquet table."""
        write_small_table(
            create_local_dataframe(
                spark, enumerate(self.centres.tolist()), self.SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebook:
        """Load a codebook written by :meth:`save`."""
        return cls(
            np.array(
                [
                    centre
                    for _, centre in sorted(
                        spark.read.schema(cls.SCHEMA).parquet(path).collect()
                    )
                ]
            )
        )


def ward_levels(
    centres: np.ndarray, sizes: np.ndarray, cluster_counts: Sequence[int]
) -> dict[int, np.ndarray]:
    """Cluster a small set of weighted centres with Ward linkage and return their labels for each cluster count.

    Zero-weight centres are assigned to cluster 0.
    """
    centres, sizes, active = (
        centres.astype(float),
        sizes.astype(float),
        np.flatnonzero(sizes > 0).tolist(),
    )
    labels = np.where(sizes > 0, np.arange(len(sizes)), min(active, default=0))
    labels_by_count = {}
    for n_clusters in sorted(cluster_counts, reverse=True):
        while len(active) > n_clusters:
            weights = sizes[active]
            cost = squared_distances(centres[active], centres[active]) / (
                1 / weights + 1 / weights[:, None]
            )
            cost[np.tril_indices(len(active))] = np.inf
            pair = [
                active[index] for index in np.unravel_index(cost.argmin(), cost.shape)
            ]
            centres[pair[0]], sizes[pair[0]] = (
                np.average(centres[pair], axis=0, weights=sizes[pair]),
                sizes[pair].sum(),
            )
            labels[labels == pair[1]] = pair[0]
            active.remove(pair[1])
        labels_by_count[n_clusters] = np.unique(labels, return_inverse=True)[1]
    return labels_by_count


def with_segments(
    points: DataFrame, cluster_counts: Sequence[int], n_microclusters: int = 128
) -> DataFrame:
    """Add nested ``segment_<n>`` columns by aggregating rows into micro-clusters and merging them with Ward linkage."""
    assigned = points.withColumn(
        "_patch", Codebook.fit(points, n_microclusters, rough=True).column("point")
    )
    microclusters = moments_by(assigned, "point", "_patch")
    centres, sizes = (
        np.array([getattr(stats, attr) for stats in microclusters.values()])
        for attr in ("mean", "count")
    )
    segments = {}
    for n_clusters, labels in sorted(
        ward_levels(centres, sizes, cluster_counts).items()
    ):
        segment_lookup = np.zeros(max(microclusters) + 1, dtype=np.int32)
        segment_lookup[list(microclusters)] = labels
        segments[f"segment_{n_clusters}"] = F.get(
            literal_array(segment_lookup, "int"), "_patch"
        )
    return assigned.withColumns(segments).drop("_patch")


def cluster_features(moments: Moments, n_clusters: int) -> np.ndarray:
    """Cluster the standardised features with Ward linkage and return each feature's cluster label."""
    eigvals, eigvecs = np.linalg.eigh(moments.correlation())
    return ward_levels(
        eigvecs * np.sqrt(eigvals.clip(0)), np.ones(len(eigvals)), [n_clusters]
    )[n_clusters]


@dataclass(frozen=True)
class GaussianMixture:
    """A Gaussian mixture model with full covariance matrices."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    SCHEMA = "cluster int, weight double, mean array<double>, covariance array<array<double>>"

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        k: int,
        reg_covar: float = 1e-6,
        tolerance: float = 1e-4,
        max_iter: int = 100,
    ) -> GaussianMixture:
        """Run expectation-maximisation from k-means centres until mean log-likelihood gains less than ``tolerance``.

        Unlike MLlib's implementation, this adds ``reg_covar`` to every variance and works in log space. A component
        that collapses onto duplicate points therefore doesn't break the fit, and extreme outliers keep a finite
        log density.
        """
        centres = Codebook.fit(points, k).centres
        n_dims = centres.shape[1]
        with CachedMatrix(points, "point") as matrix:
            variance = matrix.moments().covariance().trace() / (n_dims * k) + reg_covar
            model = cls(
                np.full(k, 1 / k),
                np.resize(centres, (k, n_dims)),
                np.tile(variance * np.eye(n_dims), (k, 1, 1)),
            )
            prev_log_likelihood = -math.inf
            for _ in range(max_iter):
                sums = matrix.sum(model._expected_sums)
                model, log_likelihood = (
                    model._refitted(sums[1:], reg_covar),
                    sums[0] / matrix.n_rows,
                )
                if log_likelihood - prev_log_likelihood < tolerance:
                    break
                prev_log_likelihood = log_likelihood
        return model

    def _expected_sums(self, points: np.ndarray) -> np.ndarray:
        scores = self.score(points)
        sums = [scores[:, :1].sum(axis=0)]
        for mean, responsibility in zip(self.means, scores[:, 1:].T, strict=True):
            augmented = np.c_[np.ones(len(points)), points - mean]
            sums.append(((augmented.T * responsibility) @ augmented).ravel())
        return np.concatenate(sums)

    def _refitted(self, sums: np.ndarray, reg_covar: float) -> GaussianMixture:
        k, n_dims = self.means.shape
        sums = sums.reshape(k, n_dims + 1, n_dims + 1)
        sizes = sums[:, 0, 0] + 1e-12
        shifts = sums[:, 0, 1:] / sizes[:, None]
        covariances = (
            sums[:, 1:, 1:] / sizes[:, None, None]
            - shifts[:, :, None] * shifts[:, None, :]
        )
        return GaussianMixture(
            sizes / sizes.sum(),
            self.means + shifts,
            covariances + reg_covar * np.eye(n_dims),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's log density followed by its component responsibilities."""
        log_joint = []
        for weight, mean, covariance in zip(
            self.weights, self.means, self.covariances, strict=True
        ):
            eigvals, eigvecs = np.linalg.eigh(covariance)
            eigvals = eigvals.clip(1e-15 * eigvals[-1])
            distance_sq = squared_mahalanobis(points, mean, eigvecs / np.sqrt(eigvals))
            log_joint.append(
                math.log(weight) - (distance_sq + np.log(2 * np.pi * eigvals).sum()) / 2
            )
        max_log_joint = np.max(log_joint, axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        return np.c_[
            max_log_joint + np.log(scaled_joint.sum(axis=0)),
            (scaled_joint / scaled_joint.sum(axis=0)).T,
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the components as a new Parquet table."""
        columns = (
            range(len(self.weights)),
            self.weights.tolist(),
            self.means.tolist(),
            self.covariances.tolist(),
        )
        write_small_table(
            create_local_dataframe(spark, zip(*columns, strict=True), self.SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GaussianMixture:
        """Load a model written by :meth:`save`."""
        _, *columns = zip(
            *sorted(spark.read.schema(cls.SCHEMA).parquet(path).collect()), strict=True
        )
        return cls(*map(np.array, columns))


def find_modes(
    points: DataFrame, bandwidth: float, max_iter: int = 300
) -> tuple[Codebook, np.ndarray]:
    """Run mean shift with a flat kernel and return the modes and their point counts, highest count first.

    Seeds start at the occupied nodes of a grid with spacing ``bandwidth``, so their number depends on the extent of
    the data, not its row count. Each iteration shifts every unconverged seed to the mean of its neighbouring points.
    """
    nodes = points.select(
        F.transform("point", lambda x: F.rint(x / bandwidth) * bandwidth)
    ).distinct()
    seeds = np.array(
        sorted(
            node
            for (node,) in collect_bounded(
                nodes, MAX_SEEDS, "seeds; widen the bandwidth"
            )
        )
    )
    counts = np.zeros(len(seeds), dtype=np.int64)
    active = np.arange(len(seeds))
    if not len(seeds):
        return Codebook(seeds), counts
    with CachedMatrix(points, "point") as matrix:
        for _ in range(max_iter):
            positions, inverse = np.unique(seeds[active], axis=0, return_inverse=True)
            sums = matrix.sum(
                lambda block, centres=positions: _sum_within_radius(
                    centres, block, bandwidth
                )
            )[inverse]
            shifted = np.where(
                sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), seeds[active]
            )
            unconverged = (
                np.linalg.norm(shifted - seeds[active], axis=1) >= 1e-3 * bandwidth
            )
            seeds[active], counts[active] = shifted, sums[:, 0]
            active = active[unconverged]
            if not len(active):
                break
    candidates = np.lexsort([*seeds.T[::-1], counts])[::-1]
    selected = []
    while len(candidates):
        selected.append(candidates[0])
        candidates = candidates[
            np.square(seeds[candidates] - seeds[candidates[0]]).sum(axis=1)
            > bandwidth**2
        ]
    return Codebook(seeds[selected]), counts[selected]


def _sum_within_radius(
    centres: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """Return the count and coordinate sums of the points within ``radius`` of each centre."""
    terms = np.r_[np.ones((1, len(points))), points.T]
    sums = np.zeros((len(terms), len(centres)))
    for centre_idx, point_idx, _ in BoxIndex(points).pairs_within(
        centres, np.full(len(centres), radius**2)
    ):
        sums += [
            np.bincount(centre_idx, term[point_idx], len(centres)) for term in terms
        ]
    return sums.T
