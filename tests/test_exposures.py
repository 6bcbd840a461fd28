"""Test exposure reports and decompositions against dense linear algebra reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from tapeloom.ml.clustering import Codebook
from tapeloom.plans import exposures
from tapeloom.plans.snapshots import FACTORS
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    column,
    to_sorted_pandas,
    load_snapshot_rows,
    write_tables,
)


def load_exposure_matrix(data_dir, finite_cols=()):
    rows = load_snapshot_rows(data_dir, finite_cols, exposures=True)
    return rows, np.stack(rows.exposures)


def demean_by_group(x, groups):
    return x - pd.DataFrame(x).groupby(np.asarray(groups)).transform("mean").to_numpy()


def test_exposure_vector_math(spark, data):
    rows, x = load_exposure_matrix(data)
    l2_norm, (i, j) = np.linalg.norm(x, axis=1), np.triu_indices(16)
    expected = rows[["snapshot_id"]].assign(
        l1_norm=np.abs(x).sum(axis=1),
        l2_norm=l2_norm,
        log_sum_exp=np.log(np.exp(x).sum(axis=1)),
        unit_vector=list(x / np.where(l2_norm > 0, l2_norm, 1)[:, None]),
        softmax=list(np.exp(x) / np.exp(x).sum(axis=1, keepdims=True)),
        is_positive=list((x > 0).astype(int)),
        products=list(x[:, i] * x[:, j]),
    )
    assert_same_rows(exposures.exposure_vector_math(spark, data), expected)


def test_sparse_text_round_trip(spark, data):
    rows, x = load_exposure_matrix(data)
    expected = [
        (
            label,
            i,
            len(values),
            np.count_nonzero(values),
            values.min(),
            values.max(),
            values.sum(),
        )
        for label in (0, 1)
        for i, values in enumerate(x[rows.beat_index == label].T, 1)
    ]
    assert_same_rows(exposures.sparse_text_round_trip(spark, data), expected)


def test_random_feature_maps(spark, small):
    actual, (_, x) = to_sorted_pandas(exposures.random_feature_maps(spark, small))[
        :400
    ], load_exposure_matrix(small)
    distances = pairwise_distances(x[:400])
    features = np.stack(actual.kernel_features)
    distortion = (
        pairwise_distances(np.stack(actual.projected))[distances > 0]
        / distances[distances > 0]
    )
    assert 0.3 < (distortion**2).mean() < 2.5
    assert np.abs(features @ features.T - np.exp(-0.02 * distances**2)).mean() < 0.2


def test_exposure_components(spark, data):
    rows, x = load_exposure_matrix(data)

    def compute_top_components(matrix):
        u, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
        scores = (u * singular_values)[:, :3]
        return scores * np.sign(
            scores[np.abs(scores).argmax(axis=0), range(3)]
        ), singular_values**2 / (len(x) - 1)

    scores, variances = compute_top_components(x - x.mean(axis=0))
    expected = rows[["snapshot_id"]].assign(
        scores=list(scores),
        whitened=list(scores / np.sqrt(variances[:3])),
        variance_shares=[variances[:3] / variances.sum()] * len(x),
        raw_scores=list(compute_top_components(x)[0]),
    )
    assert_same_rows(exposures.exposure_components(spark, data), expected)


def test_exposure_factor_analysis(spark, small):
    actual = to_sorted_pandas(exposures.exposure_factor_analysis(spark, small))
    covariance = np.cov(load_exposure_matrix(small)[1].T, bias=True)
    common_cov = np.stack(actual.loadings) @ np.stack(actual.loadings).T
    off_diagonal = ~np.eye(16, dtype=bool)
    np.testing.assert_allclose(actual.variance, np.diag(covariance))
    np.testing.assert_allclose(
        np.diag(common_cov) + actual.noise_variance, actual.variance, rtol=1e-3
    )
    assert actual.noise_variance.min() >= 0
    assert ((covariance - common_cov)[off_diagonal] ** 2).sum() <= 0.2 * (
        covariance[off_diagonal] ** 2
    ).sum()


def test_independent_risk_sources_are_whitened(spark, data):
    sources = np.stack(
        to_sorted_pandas(exposures.independent_risk_sources(spark, data)).sources
    )
    np.testing.assert_allclose(sources.T @ sources / len(sources), np.eye(4), atol=1e-9)


def test_canonical_correlations(spark, data):
    rows, y = load_exposure_matrix(data, FACTORS)
    x = rows[FACTORS].to_numpy()
    correlations = np.linalg.svdvals(
        np.linalg.qr(x - x.mean(axis=0))[0].T @ np.linalg.qr(y - y.mean(axis=0))[0]
    )
    expected = list(
        zip(range(1, 7), correlations, np.linalg.svdvals(np.corrcoef(x.T, y.T)[:6, 6:]))
    )
    assert_same_rows(exposures.canonical_correlations(spark, data), expected)


def test_shrunk_covariance(spark, data):
    _, x = load_exposure_matrix(data)
    n, cov = len(x), np.cov(x.T, bias=True)
    mu = np.trace(cov) / 16
    alpha = (cov**2).mean()
    moment4 = (((x - x.mean(axis=0)) ** 2).sum(axis=1) ** 2).mean()
    shrinkages = [
        0,
        0.1,
        (moment4 - (cov**2).sum()) / n / ((cov - mu * np.eye(16)) ** 2).sum(),
        (alpha + mu**2) / (n + 1) / (alpha - mu**2 / 16),
    ]
    expected = [
        (i + 1, j + 1, *((1 - w) * cov[i, j] + w * mu * (i == j) for w in shrinkages))
        for i, j in np.ndindex(16, 16)
    ]
    assert_same_rows(exposures.shrunk_covariance(spark, data), expected)


def test_recursive_factor_elimination(spark, data):
    rows, x = load_exposure_matrix(data, ["next_return"])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    active = list(range(16))
    expected = []
    for ranking in range(9, 0, -1):
        coefs = np.linalg.solve(
            z[:, active].T @ z[:, active] + np.eye(len(active)),
            z[:, active].T @ rows.next_return,
        )
        if ranking > 1:
            expected.append((active.pop(np.abs(coefs).argmin()) + 1, ranking, None))
    expected += [(i + 1, 1, coef) for i, coef in zip(active, coefs)]
    assert_same_rows(exposures.recursive_factor_elimination(spark, data), expected)


def test_approx_exposure_peers_have_high_recall(spark, data):
    rows, x = load_exposure_matrix(data)
    actual = to_sorted_pandas(
        exposures.approx_exposure_peers(spark, data), "snapshot_id", "peer_rank"
    )
    query_idx, peer_idx = (
        np.searchsorted(rows.snapshot_id, actual[name])
        for name in ("snapshot_id", "peer_id")
    )
    distances = pairwise_distances(x) + np.diag(np.full(len(x), np.inf))
    np.testing.assert_allclose(
        actual.distance, distances[query_idx, peer_idx], atol=1e-12
    )
    assert not actual.duplicated(["snapshot_id", "peer_id"]).any()
    assert (actual.peer_rank == actual.groupby("snapshot_id").cumcount() + 1).all()
    assert actual.equals(actual.sort_values(["snapshot_id", "distance", "peer_id"]))
    assert (
        actual.distance <= np.sort(distances, axis=1)[query_idx, 9] + 1e-9
    ).sum() >= 0.9 * 10 * len(x)


def test_exposure_kmeans(spark, data, tmp_path):
    actual, (_, x) = to_sorted_pandas(
        exposures.exposure_kmeans(spark, data, str(tmp_path))
    ), load_exposure_matrix(data)
    centroids = pd.DataFrame(x).groupby(actual.cluster).mean().to_numpy()
    assert sorted(set(actual.cluster)) == list(range(8))
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(demean_by_group(x, actual.cluster), axis=1),
        atol=0.01,
    )
    assert (
        pairwise_distances(x, centroids).argmin(axis=1) == actual.cluster
    ).mean() >= 0.99
    assert (actual.distance**2).sum() <= 0.6 * len(x) * x.var(axis=0).sum()
    assert (
        Codebook.load(spark, str(tmp_path / "codebook")).nearest(x) == actual.cluster
    ).all()


def test_hierarchical_segments_are_nested_and_reduce_inertia(spark, data):
    actual, (_, x) = to_sorted_pandas(
        exposures.hierarchical_segments(spark, data)
    ), load_exposure_matrix(data)
    assert [sorted(set(actual[f"segment_{n}"])) for n in (2, 4, 8)] == [
        list(range(n)) for n in (2, 4, 8)
    ]
    assert len(actual[["segment_2", "segment_4", "segment_8"]].drop_duplicates()) == 8
    assert len(actual[["segment_2", "segment_4"]].drop_duplicates()) == 4
    errors = [
        (demean_by_group(x, actual[f"segment_{n}"]) ** 2).sum()
        / len(x)
        / x.var(axis=0).sum()
        for n in (2, 4, 8)
    ]
    assert errors == sorted(errors, reverse=True)
    assert errors[-1] <= 0.65


@pytest.mark.parametrize(("n_rows", "n_distinct"), [(1, 1), (3, 3), (30, 1), (30, 3)])
def test_fewer_distinct_points_than_clusters(table, n_rows, n_distinct):
    points_df = table(
        [([float(i % n_distinct)] * 16,) for i in range(n_rows)], "point array<double>"
    )
    assert len(Codebook.fit(points_df, 8).centres) == n_distinct


def test_recovers_coefficients_clusters_and_factors_from_synthetic_exposures(
    spark, tmp_path
):
    rng = np.random.default_rng(16)
    latent_factors = rng.normal(size=(600, 4))
    x = latent_factors.repeat(4, axis=1) + 0.3 * rng.normal(size=(600, 16))
    returns = x[:, 2] - x[:, 9] + 0.1 * rng.normal(size=600)
    rows = [
        (
            i,
            f"S{i % 50}",
            date(2019 + i % 2, 1, 31),
            *latent_factors[i],
            None,
            None,
            x[i],
            None,
            None,
            returns[i],
        )
        for i in range(600)
    ]
    data = write_tables(
        tmp_path,
        factor_snapshots=[
            *rows,
            (600, "ODD", date(2019, 1, 31), *[0.0] * 6, [np.nan] * 16),
        ],
    )
    relevant = to_sorted_pandas(exposures.relevant_exposures(spark, data))
    np.testing.assert_allclose(relevant.slope, np.eye(16)[2] - np.eye(16)[9], atol=0.05)
    assert relevant.is_kept[[2, 9]].all()
    assert list(
        to_sorted_pandas(exposures.exposure_clusters(spark, data)).group_no
    ) == list(np.arange(16) // 4)
    predicted_factors = to_sorted_pandas(exposures.factors_from_exposures(spark, data))[
        FACTORS[:3]
    ]
    assert np.std(predicted_factors.to_numpy() - latent_factors[1::2, :3]) < 0.2


def test_hedges_and_substitutes_have_high_recall_and_exact_distances(spark, data):
    rows = load_snapshot_rows(data, exposures=True)
    vectors = np.stack(rows.exposures)
    months = rows.as_of.to_numpy()
    symbols = rows.symbol.to_numpy()
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_candidate = (months[:, None] == months) & (symbols[:, None] != symbols)
    dists = {
        "hedge": 1 + normed @ normed.T,
        "substitute": np.array([abs(vectors - v).sum(axis=1) for v in vectors]),
    }
    actual = to_sorted_pandas(exposures.exposure_hedges(spark, data))
    for role, role_dists in dists.items():
        role_dists, matches = (
            np.where(is_candidate, role_dists, np.inf),
            actual[actual.role == role],
        )
        query_idx, peer_idx = (
            np.searchsorted(rows.snapshot_id, ids)
            for ids in (matches.snapshot_id, matches.peer_id)
        )
        assert list(query_idx) == list(np.flatnonzero(is_candidate.any(axis=1)))
        np.testing.assert_allclose(
            matches.distance, role_dists[query_idx, peer_idx], atol=1e-10
        )
        assert (
            matches.distance <= role_dists[query_idx].min(axis=1) + 1e-9
        ).mean() >= 0.95


def test_shortlists_top_quartile_of_exposures_by_correlation_per_month(spark, small):
    expected = []
    for month, rows in load_exposure_matrix(small, ["next_return"])[0].groupby("as_of"):
        r_squared = (
            np.corrcoef(np.stack(rows.exposures).T, rows.next_return)[-1, :-1] ** 2
        )
        f_scores = (len(rows) - 2) * r_squared / (1 - r_squared)
        expected += [
            (month, i, score, score >= np.sort(f_scores)[-4])
            for i, score in enumerate(f_scores, 1)
        ]
    assert_same_rows(
        exposures.exposure_shortlists(spark, small).drop("p_value"), expected, rtol=1e-6
    )


def test_shortlist_is_empty_for_month_with_single_snapshot(spark, tiny, tmp_path):
    snapshots = (
        load_exposure_matrix(tiny, ["next_return"])[0]
        .dropna()
        .head(1)
        .to_dict("records")
    )
    actual = exposures.exposure_shortlists(
        spark, write_tables(tmp_path, factor_snapshots=snapshots)
    ).collect()
    assert [(row.regression_f, row.p_value, row.is_shortlisted) for row in actual] == [
        (None, None, False)
    ] * 16
