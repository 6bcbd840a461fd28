"""Clustering metrics for label agreement and cluster separation, computed per group for groups of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.batches import rebatch, to_matrix
from tapeloom.functions.distributions import log_gamma
from tapeloom.functions.numeric import safe_divide, square, total
from tapeloom.functions.vectors import distance, squared_distance
from tapeloom.ml.space import squared_distances
from tapeloom.operators.joins import join_summary, with_group_aggregates
from tapeloom.workspace import materialize, repartition_by_keys


def label_agreement(
    df: DataFrame,
    group_col: str,
    true_col: str,
    pred_col: str,
    adjust_information: bool = False,
) -> DataFrame:
    """Compute information-theoretic and pair-counting metrics for two non-null label columns.

    Only the contingency counts are shuffled. ``adjust_information`` adds the adjusted mutual information.
    ``v_measure`` is equivalent to the normalised mutual information.
    """
    counts = df.groupBy(group_col, true_col, pred_col).agg(
        F.count("*").cast("double").alias("joint")
    )
    margins = {
        "n": [group_col],
        "in_truth": [group_col, true_col],
        "in_found": [group_col, pred_col],
    }
    counts = counts.withColumns(
        {
            name: F.sum("joint").over(Window.partitionBy(*key))
            for name, key in margins.items()
        }
    )
    joint, n, n_true, n_pred = map(F.col, ("joint", *margins))
    group_stats = counts.groupBy(group_col).agg(
        F.sum(joint).cast("long").alias("n_rows"),
        F.greatest(
            F.sum(joint / n * F.log(joint * n / (n_true * n_pred))), F.lit(0.0)
        ).alias("mutual_info"),
        F.sum(joint / n * F.log(n / n_true)).alias("truth_entropy"),
        F.sum(joint / n * F.log(n / n_pred)).alias("found_entropy"),
        *[
            F.sum(joint * (F.col(name) - 1)).alias(f"{name}_pairs")
            for name in ("joint", *margins)
        ],
        F.collect_set(F.struct(true_col, n_true))["in_truth"].alias("truth_sizes"),
        F.collect_set(F.struct(pred_col, n_pred))["in_found"].alias("found_sizes"),
    )
    joint_pairs, all_pairs, true_pairs, pred_pairs = (
        F.col(f"{name}_pairs") for name in ("joint", *margins)
    )
    expected_pairs = true_pairs * safe_divide(pred_pairs, all_pairs)
    homogeneity, completeness = (
        safe_divide("mutual_info", entropy, 1.0)
        for entropy in ("truth_entropy", "found_entropy")
    )
    scores = {
        "homogeneity": homogeneity,
        "completeness": completeness,
        "v_measure": safe_divide(
            2 * homogeneity * completeness, homogeneity + completeness
        ),
        "adjusted_rand": safe_divide(
            joint_pairs - expected_pairs,
            (true_pairs + pred_pairs) / 2 - expected_pairs,
            1.0,
        ),
        "fowlkes_mallows": safe_divide(joint_pairs, F.sqrt(true_pairs * pred_pairs)),
    }
    if adjust_information:
        expected_mi = F.arrow_udf(_expected_mutual_information, "double")(
            "truth_sizes", "found_sizes"
        )
        mean_entropy = (F.col("truth_entropy") + F.col("found_entropy")) / 2
        scores["adjusted_mutual_info"] = safe_divide(
            F.col("mutual_info") - expected_mi, mean_entropy - expected_mi, 1.0
        )
    return group_stats.select(
        group_col,
        "n_rows",
        "mutual_info",
        *[score.alias(name) for name, score in scores.items()],
    )


def _expected_mutual_information(
    truth_sizes: pa.Array, found_sizes: pa.Array
) -> pa.Array:
    """Compute the expected mutual information of random labellings with these sizes (hypergeometric model)."""

    def pair_term(a: float, b: float, n: float) -> float:
        mean = a * b / n
        span = 12 * np.sqrt(a * b / n) + 30
        overlaps = np.arange(
            max(0, a + b - n, np.floor(mean - span)),
            min(a, b, np.ceil(mean + span)) + 1,
        )
        log_w = -sum(
            log_gamma(cell + 1)
            for cell in (overlaps, a - overlaps, b - overlaps, n - a - b + overlaps)
        )
        return np.average(
            overlaps / n * np.log(np.maximum(overlaps, 1) / mean),
            weights=np.exp(log_w - log_w.max()),
        )

    margins = zip(truth_sizes.to_pylist(), found_sizes.to_pylist(), strict=True)
    return pa.array(
        [
            sum(pair_term(a, b, sum(rows)) for a in rows for b in columns)
            for rows, columns in margins
        ]
    )


def label_separation(
    points: DataFrame, n_dims: int, points_per_task: int = 20_000
) -> DataFrame:
    """Compute the Calinski-Harabasz, Davies-Bouldin and silhouette scores for each ``group``.

    Rows must have ``id``, ``label`` and ``point``. A group of n points is scored only if it has 2 to n - 1 labels.
    """
    n, k = F.col("n_points"), F.col("n_labels")
    stats = materialize(
        _compare_labels(_describe_labels(points, n_dims), n_dims).filter(
            k.between(2, n - 1)
        )
    )
    scores = stats.groupBy("group", n, k).agg(
        safe_divide(F.sum("between") * (n - k), F.sum("within") * (k - 1), 1.0).alias(
            "calinski_harabasz"
        ),
        F.avg("overlap").alias("davies_bouldin"),
    )
    enriched = join_summary(
        points,
        stats.withColumn("shards", F.ceil(n / points_per_task)),
        ["group", "label"],
    )
    return scores.drop("n_labels").join(_mean_silhouettes(enriched, n_dims), "group")


def _describe_labels(points: DataFrame, n_dims: int) -> DataFrame:
    """Compute each label's ``size``, ``centre``, sum of squares (``within``) and mean centre distance (``spread``)."""
    keys = ["group", "label"]
    coords = [F.col("point")[axis] for axis in range(n_dims)]
    # Clamping the mean to [min, max] makes it exact for identical points, whose spread must be exactly zero.
    centre = F.array(
        *[F.least(F.greatest(F.avg(x), F.min(x)), F.max(x)) for x in coords]
    )
    with_centres = with_group_aggregates(points, keys, {"centre": centre})
    distance_sq = squared_distance("point", "centre", n_dims)
    return with_centres.groupBy(*keys).agg(
        F.any_value("centre").alias("centre"),
        F.count("*").alias("size"),
        F.sum(distance_sq).alias("within"),
        F.avg(F.sqrt(distance_sq)).alias("spread"),
    )


def _compare_labels(label_stats: DataFrame, n_dims: int) -> DataFrame:
    """Add each label's between-cluster sum of squares (``between``) and maximum Davies-Bouldin ratio (``overlap``)."""
    window = Window.partitionBy("group")
    size = F.col("size")
    n_points = F.sum(size).over(window)
    coords = [F.col("centre")[axis] for axis in range(n_dims)]
    enriched = label_stats.withColumns(
        {
            "n_points": n_points,
            "n_labels": F.count("*").over(window),
            "between": size
            * total(
                square(x - F.sum(size * x).over(window) / n_points) for x in coords
            ),
            "rivals": F.collect_list(F.struct("centre", "spread")).over(window),
        }
    )

    def similarity(other: Column) -> Column:
        return safe_divide(
            F.col("spread") + other.spread, distance("centre", other.centre)
        )

    return enriched.withColumn(
        "overlap", F.array_max(F.transform("rivals", similarity))
    ).drop("rivals")


def _mean_silhouettes(
    points: DataFrame, n_dims: int, max_exact_size: int = 300
) -> DataFrame:
    """Compute each group's mean silhouette score without evaluating all pairwise distances.

    A label with more than ``max_exact_size`` points is aggregated into a bounded number of grid cells, fine near its
    centre and coarser further out. Distances are then computed from each point to those cells.
    """
    coords = [F.col("point")[axis] for axis in range(n_dims)]
    bins = [
        F.rint(3 * F.asinh(safe_divide(x - F.col("centre")[axis], "spread")))
        for axis, x in enumerate(coords)
    ]
    cell = F.when(F.col("size") <= max_exact_size, F.col("point")).otherwise(
        F.array(*bins)
    )
    cells = points.groupBy("group", "label", "shards", cell).agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.avg, coords)).alias("mean"),
        total(map(F.var_pop, coords)).alias("blur"),
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    summaries = cells.select("group", shard_ids, "label", "n_rows", "mean", "blur")
    summaries = summaries.withColumnsRenamed(
        {"group": "summarised", "label": "cell_label"}
    )
    sharded = points.select(
        "group", F.pmod(F.xxhash64("id"), "shards").alias("shard"), "label", "point"
    )

    def score_shard(shard: pa.Table, summary: pa.Table) -> pa.Table:
        subtotal = sum(
            _sum_of_silhouettes(batch, summary)
            for batch in rebatch(shard.to_batches(), 1_000)
        )
        return pa.table(
            {"group": summary["summarised"][:1], "total": [subtotal], "n": [len(shard)]}
        )

    schema = (
        f"{points.select('group').schema.toNullable().toDDL()}, total double, n bigint"
    )
    grouped = repartition_by_keys(sharded, "group", "shard").groupBy("group", "shard")
    grouped = grouped.cogroup(
        repartition_by_keys(summaries, "summarised", "shard").groupBy(
            "summarised", "shard"
        )
    )
    return (
        grouped.applyInArrow(score_shard, schema)
        .groupBy("group")
        .agg((F.sum("total") / F.sum("n")).alias("silhouette"))
    )


def _sum_of_silhouettes(points: pa.Table, cells: pa.Table) -> float:
    labels, cell_codes = np.unique(cells["cell_label"].to_numpy(), return_inverse=True)
    is_own_label = np.searchsorted(labels, points["label"].to_numpy())[
        :, None
    ] == np.arange(len(labels))
    weights = (cell_codes[:, None] == np.arange(len(labels))) * cells[
        "n_rows"
    ].to_numpy()[:, None].astype(float)
    sizes = weights.sum(axis=0)
    means = to_matrix(cells["mean"])

    # A cell's variance perpendicular to the point-to-cell direction increases the mean distance to its points.
    perp_var = cells["blur"].to_numpy() * (1 - 1 / means.shape[1])
    dist_sums = (
        np.sqrt(
            (
                squared_distances(to_matrix(points["point"]), means).round(11)
                + perp_var
            ).clip(0)
        )
        @ weights
    )
    n_peers = is_own_label @ sizes - 1
    intra_dist = dist_sums[is_own_label] / np.maximum(n_peers, 1)
    inter_dist = np.where(is_own_label, np.inf, dist_sums / sizes).min(axis=1)
    is_defined = (n_peers > 0) & (np.maximum(intra_dist, inter_dist) > 0)
    return (
        (inter_dist - intra_dist)[is_defined]
        / np.maximum(intra_dist, inter_dist)[is_defined]
    ).sum()
