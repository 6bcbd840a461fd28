"""Peer search, clustering and outlier detection on company snapshots."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import finite, is_finite
from tapeloom.functions.vectors import arg_max, map_vectors
from tapeloom.ml import neighbour_models
from tapeloom.ml.cluster_metrics import label_agreement, label_separation
from tapeloom.ml.clustering import GaussianMixture, find_modes
from tapeloom.ml.density import cluster_by_density
from tapeloom.ml.empty import count_training_rows, empty_if_unfittable
from tapeloom.ml.neighbours import assign_regions, nearest_neighbours
from tapeloom.ml.outliers import IsolationForest, robust_distances
from tapeloom.ml.peer_search import totals_within
from tapeloom.ml.spectral import spectral_clusters
from tapeloom.operators.quantiles import column_quantiles
from tapeloom.plans.snapshots import (
    FACTORS,
    STYLE_FACTORS,
    load_factor_points,
    split_train_test,
    load_snapshots,
)
from tapeloom.workspace import new_scratch_path, create_local_dataframe, spread

# Median and 97.5th percentile of the chi-square distribution with six degrees of freedom, one per factor.
CHI_SQUARE_MEDIAN = 5.3481
CHI_SQUARE_CUTOFF = 14.4494


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's five exact nearest neighbours and flag mutual pairs."""
    edges = nearest_neighbours(load_factor_points(spark, data_dir), k=5)
    return neighbour_models.with_mutual_flag(edges).withColumnRenamed(
        "id", "snapshot_id"
    )


def neighbour_style_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test snapshot's style and next return from its five nearest labelled historical neighbours."""
    train, test = split_train_test(load_factor_points(spark, data_dir))
    labelled = train.filter(F.isnotnull("style") & is_finite("next_return"))
    votes = neighbour_models.vote_and_average(
        nearest_neighbours(labelled, 5, test), labelled, "style", "next_return"
    )
    predictions = test.select("id").join(votes, "id", "left")
    predictions = predictions.select(
        "id", "style", F.col("votes").cast("int"), "next_return"
    )
    return predictions.toDF(
        "snapshot_id", "predicted_style", "n_votes", "predicted_return"
    )


def factor_crowding(
    spark: SparkSession, data_dir: str, radius: float = 1.0
) -> DataFrame:
    """Summarise other companies within ``radius`` of each snapshot in its month: count, mean return and modal style."""
    points = load_factor_points(spark, data_dir, FACTORS)
    points = points.select(
        "id",
        "point",
        "as_of",
        "symbol",
        "style",
        finite("next_return").alias("next_return"),
    )
    style_totals = totals_within(
        points.toDF("id", "point", "group", "owner", "label", "value"), radius
    )
    top_style = F.min(
        F.when(
            F.isnotnull("label"), F.struct((-F.col("n_peers")).alias("lead"), "label")
        )
    )
    peer_stats = style_totals.groupBy("id").agg(
        F.sum("n_peers").alias("n_peers"),
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("peer_return"),
        top_style["label"].alias("peer_style"),
        (-top_style["lead"]).alias("n_votes"),
    )
    peer_stats = (
        points.select("id")
        .join(peer_stats, "id", "left")
        .fillna({"n_peers": 0, "n_votes": 0})
    )
    return peer_stats.withColumnRenamed("id", "snapshot_id")


def _infer_styles_from_graph(
    points: DataFrame, infer_labels: Callable[..., DataFrame], output_col: str
) -> DataFrame:
    seed_labels = points.select("id", F.col("style").alias("label")).dropna()
    styles = infer_labels(
        nearest_neighbours(points, k=6), seed_labels, regions=assign_regions(points)
    )
    return (
        points.select("id")
        .join(styles, "id", "left")
        .toDF("snapshot_id", output_col, "confidence")
    )


def style_label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run label spreading on the 6-nearest-neighbour graph to fill missing styles and reveal suspect labels."""
    return _infer_styles_from_graph(
        load_factor_points(spark, data_dir),
        neighbour_models.spread_labels,
        "spread_style",
    )


def style_label_propagation(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6
) -> DataFrame:
    """Run label propagation on the 6-nearest-neighbour graph to fill missing styles, keeping known labels fixed."""
    infer_labels = partial(neighbour_models.propagate_labels, tolerance=tolerance)
    return _infer_styles_from_graph(
        load_factor_points(spark, data_dir), infer_labels, "filled_style"
    )


@empty_if_unfittable("snapshot_id bigint, cluster int")
def spectral_peer_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 5
) -> DataFrame:
    """Run spectral clustering on the 10-nearest-neighbour graph."""
    points = load_factor_points(spark, data_dir)
    clusters = spectral_clusters(points, nearest_neighbours(points, k=10), n_clusters)
    return clusters.withColumnRenamed("id", "snapshot_id")


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group snapshots into density-based clusters of arbitrary shape. Noise points are labelled -1."""
    clusters = cluster_by_density(
        load_factor_points(spark, data_dir),
        len(STYLE_FACTORS),
        radius=0.5,
        min_points=5,
    )
    return clusters.withColumnRenamed("id", "snapshot_id")


@empty_if_unfittable(
    "snapshot_id bigint, cluster int, memberships array<double>, log_density double"
)
def factor_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None, n_clusters: int = 5
) -> DataFrame:
    """Fit a Gaussian mixture, save its parameters to ``<output>/mixture`` and return soft cluster memberships."""
    points = load_factor_points(spark, data_dir)
    mixture = GaussianMixture.fit(points, n_clusters)
    mixture.save(spark, f"{output or new_scratch_path(spark, 'mixture')}/mixture")
    memberships = F.slice("scores", 2, n_clusters)
    return points.withColumn("scores", map_vectors("point", mixture.score)).select(
        "snapshot_id",
        arg_max(memberships).alias("cluster"),
        memberships.alias("memberships"),
        F.col("scores")[0].alias("log_density"),
    )


def mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modes of the style factor distribution and count the snapshots nearest to each."""
    points = load_factor_points(spark, data_dir)
    modes, strengths = find_modes(points, bandwidth=2.0)
    sizes = dict(points.groupBy(modes.column("point")).count().collect())
    rows = [
        (i, *centre, int(strengths[i]), sizes.get(i, 0))
        for i, centre in enumerate(modes.centres.tolist())
    ]
    schema = "cluster int, mode_value double, mode_growth double, mode_quality double, strength bigint, n_points bigint"
    return create_local_dataframe(spark, rows, schema)


def local_outlier_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score snapshots by local outlier factor (LOF) over their 20 nearest neighbours and flag outliers."""
    lof_scores = neighbour_models.local_outlier_factor(
        nearest_neighbours(load_factor_points(spark, data_dir), k=20)
    )
    flagged = lof_scores.select("id", -F.col("factor"), F.col("factor") > 1.5)
    return flagged.toDF("snapshot_id", "negative_factor", "is_outlier")


@empty_if_unfittable("snapshot_id bigint, score double, is_outlier boolean")
def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score snapshots with an isolation forest over all six factors and flag outliers."""
    points = spread(load_factor_points(spark, data_dir, FACTORS))
    scored = points.select(
        "snapshot_id", IsolationForest.fit(points).score("point").alias("score")
    )
    return scored.withColumn("is_outlier", F.col("score") > 0.5)


@empty_if_unfittable(
    "snapshot_id bigint, in_support boolean, squared_distance double, is_outlier boolean"
)
def robust_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 10% of snapshots by Mahalanobis distance, using robust location and covariance estimates."""
    points = load_factor_points(spark, data_dir, FACTORS)
    support_size = math.ceil(
        (count_training_rows(points, at_least=50) + len(FACTORS) + 1) / 2
    )
    distances = robust_distances(
        points, support_size, CHI_SQUARE_MEDIAN, CHI_SQUARE_CUTOFF
    )
    [threshold] = column_quantiles(distances, ["squared_distance"], [0.9]).get(
        "squared_distance", [None]
    )
    return distances.withColumnRenamed("id", "snapshot_id").withColumn(
        "is_outlier", F.col("squared_distance") > threshold
    )


def style_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly clustering agreement metrics between style and credit rating labels."""
    return label_agreement(
        load_snapshots(spark, data_dir).dropna(subset=["style", "rating"]),
        "as_of",
        "style",
        "rating",
    )


def style_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cluster separation metrics for style labels in style factor space."""
    points = (
        load_factor_points(spark, data_dir)
        .select("id", "point", "as_of", "style")
        .dropna()
    )
    scores = label_separation(
        points.toDF("id", "point", "group", "label"), len(STYLE_FACTORS)
    )
    return scores.withColumnRenamed("group", "as_of")
