"""Decomposition, feature selection and clustering of the companies' sixteen risk exposures."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions import vectors
from tapeloom.ml import decomposition, selection
from tapeloom.ml.clustering import Codebook, cluster_features, with_segments
from tapeloom.ml.empty import count_training_rows, empty_if_unfittable
from tapeloom.ml.linear import bayesian_ridge
from tapeloom.ml.neighbours import approximate_neighbours
from tapeloom.ml.passes import CachedMatrix, moments, moments_by
from tapeloom.ml.peer_search import closest_of_others
from tapeloom.ml.projections import gaussian_features, random_projection
from tapeloom.operators.cleaning import nans_to_nulls
from tapeloom.operators.joins import stack
from tapeloom.operators.sampling import random_sort_key
from tapeloom.plans.snapshots import (
    FACTORS,
    N_EXPOSURES,
    STYLE_FACTORS,
    load_exposure_points,
    split_train_test,
)
from tapeloom.sources.text_files import read_sparse_rows, write_sparse_rows
from tapeloom.workspace import (
    map_concurrently,
    write_small_table,
    new_scratch_path,
    create_local_dataframe,
    spread,
)


def exposure_vector_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute norms, softmax, binarized values and degree-2 polynomial terms for each exposure vector."""
    return spread(load_exposure_points(spark, data_dir)).select(
        "snapshot_id",
        vectors.norm("point", 1).alias("l1_norm"),
        vectors.norm("point", 2).alias("l2_norm"),
        vectors.log_sum_exp("point").alias("log_sum_exp"),
        vectors.normalize("point").alias("unit_vector"),
        vectors.softmax("point").alias("softmax"),
        vectors.binarize("point").alias("is_positive"),
        vectors.monomials("point", N_EXPOSURES).alias("products"),
    )


def sparse_text_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labelled exposures to ``<output>/rows`` as sparse text, read them back and return control totals."""
    path = f"{output or new_scratch_path(spark, 'sparse')}/rows"
    labelled = load_exposure_points(spark, data_dir).filter(
        F.col("beat_index").isin(0, 1)
    )
    write_sparse_rows(spread(labelled), path, "beat_index", "point")
    long_df = read_sparse_rows(spark, path, N_EXPOSURES).select(
        "label", F.posexplode("features").alias("place", "value")
    )
    return long_df.groupBy(
        F.col("label").cast("int").alias("label"),
        (F.col("place") + 1).alias("feature_no"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value") != 0).alias("n_nonzero"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("value_sum"),
    )


def random_feature_maps(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Map exposures to an 8-dimensional random projection and to 100 features that approximate a Gaussian kernel."""
    return spread(load_exposure_points(spark, data_dir)).select(
        "snapshot_id",
        random_projection("point", N_EXPOSURES, 8, seed).alias("projected"),
        gaussian_features("point", N_EXPOSURES, 100, gamma=0.02, seed=seed + 1).alias(
            "kernel_features"
        ),
    )


def exposure_components(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 3
) -> DataFrame:
    """Project exposures onto the top PCA and SVD components, and save the components to ``<output>/directions``."""
    points = load_exposure_points(spark, data_dir)
    stats = moments(points, "point")
    if stats is None or stats.count <= count:
        fields = ", ".join(
            f"{name} array<double>"
            for name in ("scores", "whitened", "variance_shares", "raw_scores")
        )
        return create_local_dataframe(spark, [], f"snapshot_id bigint, {fields}")
    variances, principal = decomposition.principal_directions(stats, count)
    principal = decomposition.oriented(points, "point", principal, stats.mean)
    singular = decomposition.oriented(
        points, "point", decomposition.singular_directions(stats, count)[1]
    )
    rows = [
        (stats.mean.tolist(), variances.tolist(), principal.tolist(), singular.tolist())
    ]
    schema = "mean array<double>, variances array<double>, principal array<array<double>>, singular array<array<double>>"
    write_small_table(
        create_local_dataframe(spark, rows, schema),
        f"{output or new_scratch_path(spark, 'components')}/directions",
    )

    whitening = vectors.literal_array(
        1 / np.sqrt(np.where(variances > 0, variances, np.inf))
    )
    return points.withColumn(
        "scores", vectors.project("point", principal, stats.mean)
    ).select(
        "snapshot_id",
        "scores",
        F.zip_with("scores", whitening, lambda score, scale: score * scale).alias(
            "whitened"
        ),
        vectors.literal_array(
            variances / (stats.covariance(ddof=1).trace() or 1)
        ).alias("variance_shares"),
        vectors.project("point", singular).alias("raw_scores"),
    )


def exposure_factor_analysis(
    spark: SparkSession, data_dir: str, n_factors: int = 4
) -> DataFrame:
    """Run factor analysis and return each exposure's variance, factor loadings and noise variance."""
    stats = moments(load_exposure_points(spark, data_dir), "point")
    rows = []
    if stats:
        columns = (
            np.diag(stats.covariance()),
            *decomposition.factor_analysis(stats, n_factors),
        )
        rows = zip(
            range(1, N_EXPOSURES + 1),
            *(column.tolist() for column in columns),
            strict=True,
        )
    return create_local_dataframe(
        spark,
        rows,
        "exposure_no int, variance double, loadings array<double>, noise_variance double",
    )


@empty_if_unfittable("snapshot_id bigint, sources array<double>")
def independent_risk_sources(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 4
) -> DataFrame:
    """Run independent component analysis (ICA) and return each snapshot's zero-mean, unit-variance ``sources``.

    The mean and the unmixing matrix are saved to ``<output>/unmixing``.
    """
    points = load_exposure_points(spark, data_dir)
    with CachedMatrix(points, "point") as matrix:
        mean, unmixing = decomposition.independent_directions(matrix, count)
    unmixing_df = create_local_dataframe(
        spark,
        [(mean.tolist(), unmixing.tolist())],
        "mean array<double>, directions array<array<double>>",
    )
    write_small_table(
        unmixing_df, f"{output or new_scratch_path(spark, 'sources')}/unmixing"
    )
    return points.select(
        "snapshot_id", vectors.project("point", unmixing, mean).alias("sources")
    )


def canonical_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run canonical correlation analysis (CCA) between the factors and the exposures."""
    stats = moments(
        load_exposure_points(spark, data_dir, FACTORS),
        F.concat(F.array(*FACTORS), "point"),
    )
    results = (
        np.transpose(decomposition.canonical_links(stats, len(FACTORS))).tolist()
        if stats
        else []
    )
    rows = [(component, *result) for component, result in enumerate(results, 1)]
    return create_local_dataframe(
        spark,
        rows,
        "component int, canonical_correlation double, shared_strength double",
    )


def shrunk_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical exposure covariance and its fixed (0.1), Ledoit-Wolf and OAS shrinkage estimates."""
    points = load_exposure_points(spark, data_dir)
    stats, rows = moments(points, "point"), []
    if stats:
        ledoit_wolf = decomposition.ledoit_wolf_strength(points, "point", stats)
        shrinkages = [0, 0.1, ledoit_wolf, decomposition.gaussian_strength(stats)]
        estimates = np.dstack(
            [
                decomposition.shrink(stats.covariance(), shrinkage)
                for shrinkage in shrinkages
            ]
        )
        rows = [
            (i + 1, j + 1, *estimates[i, j].tolist())
            for i, j in product(range(N_EXPOSURES), repeat=2)
        ]
    return create_local_dataframe(
        spark,
        rows,
        "row_no int, col_no int, plain double, shrunk double, ledoit_wolf double, oas double",
    )


def recursive_factor_elimination(
    spark: SparkSession, data_dir: str, n_selected: int = 8
) -> DataFrame:
    """Rank exposures by recursive feature elimination (RFE), using a ridge model of the next return."""
    stats = moments(
        load_exposure_points(spark, data_dir, ["next_return"]),
        F.array_append("point", F.col("next_return")),
    )

    def fit_slopes(columns: list[int]) -> np.ndarray:
        return (
            selection.standardised_slopes(stats, columns, penalty=1.0)
            if stats
            else np.zeros(len(columns))
        )

    ranking = selection.recursive_feature_elimination(
        fit_slopes, N_EXPOSURES, n_selected
    ).tolist()
    selected = [column for column, rank in enumerate(ranking) if rank == 1]
    final_slopes = dict(zip(selected, fit_slopes(selected).tolist(), strict=True))
    rows = [
        (column + 1, rank, final_slopes.get(column))
        for column, rank in enumerate(ranking)
    ]
    return create_local_dataframe(
        spark, rows, "exposure_no int, ranking int, slope double"
    )


def relevant_exposures(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Select the exposures that predict the next return, in a single pass and without a fixed feature count.

    ``is_kept`` comes from recursive feature elimination with cross-validation grouped by company. ``slope`` comes
    from a Bayesian regression that shrinks the coefficients of irrelevant exposures to zero.
    """
    fold = F.pmod(random_sort_key(["symbol"], seed=0), F.lit(n_folds))
    features_and_target = F.array_append("point", F.col("next_return"))
    fold_stats = moments_by(
        load_exposure_points(spark, data_dir, ["next_return"]),
        features_and_target,
        fold,
    )
    rows = []
    if len(fold_stats) > 1:
        stats = reduce(add, fold_stats.values())
        n_selected = selection.cross_validate_feature_count(fold_stats, penalty=1.0)
        ranking = selection.recursive_feature_elimination(
            lambda columns: selection.standardised_slopes(stats, columns, 1.0),
            N_EXPOSURES,
            n_selected,
        )
        slopes = bayesian_ridge(stats, per_feature=True)[1:]
        rows = zip(
            range(1, N_EXPOSURES + 1),
            (ranking == 1).tolist(),
            slopes.tolist(),
            strict=True,
        )
    return create_local_dataframe(
        spark, rows, "exposure_no int, is_kept boolean, slope double"
    )


def exposure_shortlists(
    spark: SparkSession, data_dir: str, fraction: float = 0.25
) -> DataFrame:
    """Run a monthly F-test of each exposure against the next return and shortlist the top ``fraction``.

    This shows whether feature selection is stable across months. An undefined test is null and not shortlisted.
    """
    features_and_target = F.array_append("point", F.col("next_return"))
    rows = []
    for month, stats in moments_by(
        load_exposure_points(spark, data_dir, ["next_return"]),
        features_and_target,
        "as_of",
    ).items():
        scores, p_values = selection.regression_f(stats)
        results = zip(
            scores.tolist(),
            p_values.tolist(),
            selection.select_top_fraction(scores, fraction).tolist(),
            strict=True,
        )
        rows += [
            (month, exposure_no, *result)
            for exposure_no, result in enumerate(results, 1)
        ]
    schema = "as_of date, exposure_no int, regression_f double, p_value double, is_shortlisted boolean"
    return nans_to_nulls(create_local_dataframe(spark, rows, schema))


def exposure_clusters(
    spark: SparkSession, data_dir: str, n_groups: int = 4
) -> DataFrame:
    """Cluster correlated exposures into groups that a simpler risk model could merge."""
    stats = moments(load_exposure_points(spark, data_dir), "point")
    groups = cluster_features(stats, n_groups).tolist() if stats else []
    return create_local_dataframe(
        spark, enumerate(groups, 1), "exposure_no int, group_no int"
    )


@empty_if_unfittable(
    ", ".join(["snapshot_id bigint", *(f"{name} double" for name in STYLE_FACTORS)])
)
def factors_from_exposures(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Predict test-set style factors from exposures, using partial least squares fitted on the training set."""
    train, _ = split_train_test(load_exposure_points(spark, data_dir, STYLE_FACTORS))
    count_training_rows(train, at_least=n_components + 1)
    stats = moments(train, F.concat("point", F.array(*STYLE_FACTORS)))
    models = zip(
        STYLE_FACTORS,
        decomposition.partial_least_squares(stats, N_EXPOSURES, n_components),
        strict=True,
    )
    predictions = [
        (vectors.dot("point", coefs[1:]) + float(coefs[0])).alias(name)
        for name, coefs in models
    ]
    return split_train_test(load_exposure_points(spark, data_dir))[1].select(
        "snapshot_id", *predictions
    )


def approx_exposure_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's ten approximate nearest neighbours in exposure space, with high recall."""
    return approximate_neighbours(
        load_exposure_points(spark, data_dir), k=10
    ).withColumnRenamed("id", "snapshot_id")


@empty_if_unfittable("snapshot_id bigint, cluster int, distance double")
def exposure_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None, n_clusters: int = 8
) -> DataFrame:
    """Cluster exposure vectors with k-means and save the centroids to ``<output>/codebook`` for assigning new rows."""
    points = load_exposure_points(spark, data_dir)
    codebook = Codebook.fit(points, n_clusters)
    codebook.save(spark, f"{output or new_scratch_path(spark, 'kmeans')}/codebook")
    return points.select(
        "snapshot_id",
        codebook.column("point").alias("cluster"),
        codebook.distance("point").alias("distance"),
    )


@empty_if_unfittable("snapshot_id bigint, segment_2 int, segment_4 int, segment_8 int")
def hierarchical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster snapshots hierarchically into two, four and eight nested risk segments."""
    points = load_exposure_points(spark, data_dir).select("snapshot_id", "point")
    return with_segments(points, [2, 4, 8]).drop("point")


@empty_if_unfittable("snapshot_id bigint, role string, peer_id bigint, distance double")
def exposure_hedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's best ``hedge`` and closest ``substitute`` among other companies in the same month.

    A hedge has opposite exposures, so its distance is 1 plus the cosine similarity. Substitutes use Manhattan distance.
    """
    points = load_exposure_points(spark, data_dir).filter(
        F.exists("point", lambda x: x != 0)
    )
    points = points.select("id", "point", "as_of", "symbol").toDF(
        "id", "point", "group", "owner"
    )
    negated_points = points.withColumn("point", F.transform("point", lambda x: -x))
    searches = {
        "hedge": (negated_points, "cosine"),
        "substitute": (points, "manhattan"),
    }
    results = map_concurrently(
        spark, lambda search: closest_of_others(points, *search), searches.values()
    )
    peers = stack(dict(zip(searches, results, strict=True)), "role")
    return peers.select(F.col("id").alias("snapshot_id"), "role", "peer_id", "distance")
