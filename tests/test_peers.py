"""Test nearest neighbours, clustering and outlier detection against brute-force reference implementations."""

from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.ml import neighbour_models, spectral
from tapeloom.ml.cluster_metrics import label_agreement
from tapeloom.ml.clustering import GaussianMixture
from tapeloom.ml.density import cluster_by_density
from tapeloom.ml.neighbours import (
    EDGE_SCHEMA,
    assign_regions,
    nearest_neighbours,
    neighbours_within,
)
from tapeloom.ml.spectral import spectral_clusters
from tapeloom.plans import peers
from tapeloom.plans.snapshots import FACTORS, STYLE_FACTORS
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    column,
    to_sorted_pandas,
    count_shuffled_rows,
    load_snapshot_rows,
)

POINT_SCHEMA = "id bigint, point array<double>"


def load_style_points(data):
    rows = load_snapshot_rows(data, STYLE_FACTORS)
    return rows, rows[STYLE_FACTORS].to_numpy()


def nearest(distances, k):
    return np.argsort((distances**2).round(9), axis=1, kind="stable")[:, :k]


def reference_dbscan(points, radius=0.5, min_points=5):
    within_radius = (pairwise_distances(points) ** 2).round(9) <= radius**2
    is_core = within_radius.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster, queue = labels.max() + 1, [start]
            for point in queue:
                reachable = np.flatnonzero(within_radius[point] & (labels < 0))
                labels[reachable] = cluster
                queue.extend(reachable[is_core[reachable]])
    return labels, is_core


@pytest.mark.parametrize("n_stored", [3, 600])
def test_knn_is_exact_with_ties_duplicates_and_distant_queries(table, n_stored):
    rng = np.random.default_rng(11)
    stored = np.r_[
        rng.integers(0, 6, (400, 3)) / 10, np.zeros((199, 3)), [[1e6, 0, 0]]
    ][-n_stored:]
    queries = np.r_[rng.integers(0, 12, (200, 3)) / 20, rng.normal(50, 1, (300, 3))]
    edges = nearest_neighbours(
        table(enumerate(stored.tolist()), POINT_SCHEMA),
        7,
        table(enumerate(queries.tolist()), POINT_SCHEMA),
        10,
    )
    distances = pairwise_distances(queries, stored)
    expected = [
        (i, rank, int(j), distances[i, j])
        for i, row in enumerate(nearest(distances, 7))
        for rank, j in enumerate(row, 1)
    ]
    assert_same_rows(edges, expected)


def test_single_point_has_no_neighbours(table):
    assert nearest_neighbours(table([(1, [0.0])], POINT_SCHEMA), 3).isEmpty()


def test_style_label_spreading(spark, data):
    rows, points = load_style_points(data)
    neighbours = nearest(
        pairwise_distances(points) + np.diag(np.full(len(points), np.inf)), 6
    )
    scale = (
        np.maximum(np.bincount(neighbours.ravel(), minlength=len(points)), 1)[:, None]
        ** -0.5
    )
    one_hot = pd.get_dummies(rows["style"], dtype=float)
    scores = one_hot.to_numpy()
    for _ in range(30):
        scores = 0.8 * one_hot.to_numpy() + 0.2 * scale * (scale * scores)[
            neighbours
        ].sum(axis=1)
    scores = pd.DataFrame(scores, columns=one_hot.columns)[scores.any(axis=1)]
    expected = rows[["snapshot_id"]].assign(
        spread_style=scores.idxmax(axis=1),
        confidence=scores.max(axis=1) / scores.sum(axis=1),
    )
    assert_same_rows(peers.style_label_spreading(spark, data), expected)


def test_propagation_preserves_known_labels_and_voting_supports_distance_weights(table):
    edges = table(
        [
            (1, 1, 2, 1.0),
            (2, 1, 1, 1.0),
            (3, 1, 2, 1.0),
            (3, 2, 1, 4.0),
            (3, 3, 4, 4.0),
        ],
        EDGE_SCHEMA,
    )
    labelled = table(
        [(1, "a", 0.0), (2, "b", 3.0), (4, "a", 0.0)],
        "id bigint, label string, y double",
    )
    assert column(neighbour_models.propagate_labels(edges, labelled), "label") == [
        "a",
        "b",
        "a",
        "a",
    ]
    predictions = neighbour_models.vote_and_average(
        edges.where("id = 3"), labelled, "label", "y", by_distance=True
    )
    assert_same_rows(predictions, [(3, "b", 2.0, 1.0)])


def test_density_clusters(spark, data):
    rows, points = load_style_points(data)
    labels, is_core = reference_dbscan(points)
    assert_same_rows(
        peers.density_clusters(spark, data),
        rows[["snapshot_id"]].assign(cluster=labels, is_core=is_core),
    )


def test_density_clusters_connect_points_exactly_one_radius_apart(table):
    points = np.random.default_rng(12).integers(0, 100, (500, 2)) / 10
    labels, is_core = reference_dbscan(points)
    actual = cluster_by_density(
        table(enumerate(points.tolist()), POINT_SCHEMA), 2, radius=0.5, min_points=5
    )
    assert labels.max() > 5
    assert_same_rows(
        actual, pd.DataFrame({"id": range(500), "cluster": labels, "is_core": is_core})
    )


def test_mode_clusters(spark, data):
    _, points = load_style_points(data)
    modes, distinct_modes = [], []
    for centre in np.unique(np.rint(points / 2) * 2, axis=0):
        for _ in range(300):
            neighbours = points[np.linalg.norm(points - centre, axis=1) <= 2]
            previous_centre = centre
            centre = neighbours.mean(axis=0)
            if np.linalg.norm(centre - previous_centre) < 0.002:
                break
        modes.append((len(neighbours), *centre))
    for mode in sorted(modes, reverse=True):
        if all(
            np.linalg.norm(np.subtract(mode, other)[1:]) > 2 for other in distinct_modes
        ):
            distinct_modes.append(mode)
    sizes = Counter(
        pairwise_distances(points, np.array(distinct_modes)[:, 1:]).argmin(axis=1)
    )
    assert_same_rows(
        peers.mode_clusters(spark, data),
        [(i, *mode[1:], mode[0], sizes[i]) for i, mode in enumerate(distinct_modes)],
    )


def test_spectral_clusters_recover_styles(spark, small):
    contingency = pd.crosstab(
        to_sorted_pandas(peers.spectral_peer_clusters(spark, small)).cluster,
        load_style_points(small)[0]["style"],
    )
    assert len(contingency) == 5
    assert contingency.max(axis=1).sum() >= 0.85 * contingency.sum().sum()


def test_gaussian_mixture_fits_better_than_single_gaussian(spark, data, tmp_path):
    actual, (_, points) = to_sorted_pandas(
        peers.factor_mixture(spark, data, str(tmp_path))
    ), load_style_points(data)
    model = GaussianMixture.load(spark, str(tmp_path / "mixture"))

    def gaussian_logpdf(mean, covariance):
        squared_distances = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        return -(squared_distances + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2

    log_joint = np.log(model.weights) + np.transpose(
        list(map(gaussian_logpdf, model.means, model.covariances))
    )
    np.testing.assert_allclose(
        actual.log_density, np.logaddexp.reduce(log_joint, axis=1), atol=1e-6
    )
    np.testing.assert_allclose(
        np.stack(actual.memberships),
        np.exp(log_joint - actual.log_density.to_numpy()[:, None]),
        atol=1e-6,
    )
    assert (actual.cluster == log_joint.argmax(axis=1)).all()
    assert (
        actual.log_density.mean()
        >= gaussian_logpdf(points.mean(axis=0), np.cov(points.T, bias=True)).mean()
        + 0.5
    )


def test_isolation_forest_flags_extreme_rows_and_is_deterministic(spark, small):
    actual = to_sorted_pandas(peers.isolation_outliers(spark, small))
    x = load_snapshot_rows(small, FACTORS)[FACTORS]
    farthest = ((x - x.median()) ** 2).sum(axis=1).nlargest(len(x) // 100).index
    assert actual.is_outlier[farthest].mean() >= 0.8 > 0.2 > actual.is_outlier.mean()
    assert actual.score.groupby([x[name] for name in FACTORS]).nunique().max() == 1
    assert_same_rows(peers.isolation_outliers(spark, small), actual, atol=0, rtol=0)


def test_robust_distance_outliers(spark, data):
    actual = to_sorted_pandas(peers.robust_distance_outliers(spark, data))
    x = load_snapshot_rows(data, FACTORS)[FACTORS].to_numpy()

    def squared_mahalanobis(support_mask):
        centred = x - x[support_mask].mean(axis=0)
        return (
            centred @ np.linalg.inv(np.cov(x[support_mask].T, bias=True)) * centred
        ).sum(axis=1)

    support_size = -(-(len(x) + 7) // 2)
    raw_distances = squared_mahalanobis(actual.in_support)
    assert actual.in_support.sum() == support_size
    assert actual.in_support[np.argsort(raw_distances)[:support_size]].mean() >= 0.99
    np.testing.assert_allclose(
        actual.squared_distance,
        squared_mahalanobis(
            raw_distances * 5.3481 / np.median(raw_distances) < 14.4494
        ),
        rtol=1e-6,
    )
    assert (
        actual.is_outlier
        == (actual.squared_distance > actual.squared_distance.quantile(0.9))
    ).all()


def entropy(*labellings):
    probabilities = np.array(list(Counter(zip(*labellings)).values())) / len(
        labellings[0]
    )
    return -probabilities @ np.log(probabilities)


def test_style_rating_agreement(spark, data):
    expected = []
    for day, rows in (
        load_snapshot_rows(data).dropna(subset=["style", "rating"]).groupby("as_of")
    ):
        a, b = rows["style"].to_numpy(), rows.rating.to_numpy()
        mutual_info = entropy(a) + entropy(b) - entropy(a, b)
        same_a, same_b = (
            (labels[:, None] == labels)[np.triu_indices(len(a), 1)] for labels in (a, b)
        )
        observed = (same_a & same_b).mean()
        chance = same_a.mean() * same_b.mean()
        info_scores = [
            mutual_info,
            mutual_info / entropy(a),
            mutual_info / entropy(b),
            2 * mutual_info / (entropy(a) + entropy(b)),
        ]
        pair_scores = [
            (observed - chance) / ((same_a.mean() + same_b.mean()) / 2 - chance),
            observed / np.sqrt(chance),
        ]
        expected.append((day, len(a), *info_scores, *pair_scores))
    assert_same_rows(peers.style_rating_agreement(spark, data), expected)


def test_adjusted_mutual_info_and_trivial_labellings(table):
    a, b = "xxxyyz", "ppqqqq"
    rows = [
        *((0, *pair) for pair in zip(a, b)),
        (1, "x", "p"),
        (1, "x", "p"),
        (2, "x", "p"),
        (2, "y", "q"),
    ]
    actual = label_agreement(
        table(rows, "id int, a string, b string"),
        "id",
        "a",
        "b",
        adjust_information=True,
    )
    mutual_info = [
        entropy(a) + entropy(b) - entropy(a, permuted) for permuted in permutations(b)
    ]
    adjusted = (mutual_info[0] - np.mean(mutual_info)) / (
        (entropy(a) + entropy(b)) / 2 - np.mean(mutual_info)
    )
    assert column(actual, "adjusted_mutual_info")[0] == pytest.approx(adjusted)
    assert (
        column(actual, "adjusted_rand")[1:] == column(actual, "v_measure")[1:] == [1, 1]
    )
    assert column(actual, "fowlkes_mallows")[1:] == [1, 0]


@pytest.mark.parametrize("folder", ["damaged", "medium"])
def test_style_separation(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = []
    for day, rows in load_style_points(data)[0].dropna(subset="style").groupby("as_of"):
        points = rows[STYLE_FACTORS].to_numpy()
        one_hot = pd.get_dummies(rows["style"]).to_numpy()
        sizes, (n, k) = one_hot.sum(axis=0), one_hot.shape
        centroids = one_hot.T @ points / sizes[:, None]
        distance_sums = pairwise_distances(points) @ one_hot
        distances = np.linalg.norm(points - one_hot @ centroids, axis=1)
        between_ss = sizes @ ((centroids - points.mean(axis=0)) ** 2).sum(axis=1)
        scatter = distances @ one_hot / sizes
        similarity = (scatter + scatter[:, None]) / np.where(
            pairwise_distances(centroids) > 1e-12, pairwise_distances(centroids), np.inf
        )
        intra = distance_sums[one_hot] / np.maximum(one_hot @ sizes - 1, 1)
        inter = np.where(one_hot, np.inf, distance_sums / sizes).min(axis=1)
        silhouette = (
            (inter - intra)
            / np.maximum(intra, inter).clip(1e-300)
            * (one_hot @ sizes > 1)
        ).mean()
        expected.append(
            (
                day,
                n,
                between_ss / (k - 1) / (distances @ distances / (n - k)),
                similarity.max(axis=1).mean(),
                silhouette,
            )
        )
    actual = peers.style_separation(spark, data).toArrow()
    assert_same_rows(actual.drop("silhouette"), [row[:-1] for row in expected])
    assert_same_rows(actual, expected, atol=0.005)


def test_style_propagation_preserves_known_labels_and_fills_missing(spark, small):
    actual = to_sorted_pandas(peers.style_label_propagation(spark, small))
    known_styles = load_style_points(small)[0]["style"].dropna()
    assert (actual.filled_style[known_styles.index] == known_styles).all()
    assert actual.filled_style.notna().mean() > 0.99


def test_salting_hub_nodes_preserves_scores(table, monkeypatch):
    edges = table(
        [(i, 1, peer, 1.0) for i in range(30) for peer in {0, (i + 1) % 30} - {i}],
        EDGE_SCHEMA,
    )
    labelled = table([(0, "a"), (1, "b"), (9, "b")], "id bigint, label string")
    unsalted = neighbour_models.spread_labels(edges, labelled, steps=3)
    monkeypatch.setattr(neighbour_models, "FOLLOWERS_PER_LANE", 4)
    assert_same_rows(neighbour_models.spread_labels(edges, labelled, steps=3), unsalted)


def test_neighbours_within_radius(table):
    points = np.random.default_rng(17).integers(-8, 8, (80, 2)) / 4
    df = table(enumerate(points.tolist()), POINT_SCHEMA)
    distances = pairwise_distances(points)
    expected = [
        (i, j, distances[i, j]) for i, j in np.argwhere(distances <= 0.5).tolist()
    ]
    assert_same_rows(neighbours_within(df, df, 2, 0.5), expected)


@pytest.mark.parametrize(
    ("labels", "edges_per_task"),
    [
        ({0: "a"}, 1000),
        ({0: "a", 98: "b"}, 1000),
        ({i: "abc"[i * i % 7 % 3] for i in range(0, 100, 2)}, 100),
    ],
    ids=["one end", "both ends", "split over tasks"],
)
def test_propagation_along_line_converges_to_closed_form(table, labels, edges_per_task):
    edge_rows = [
        (i, peer)
        for i in range(100)
        for peer in sorted(range(100), key=lambda peer: abs(peer - i))[1:7]
    ]
    classes = sorted(set(labels.values()))
    system = np.eye(100)
    for i, peer in edge_rows:
        system[i, peer] -= (i not in labels) / 6
    scores = np.linalg.solve(
        system, [[labels.get(i) == name for name in classes] for i in range(100)]
    )
    edges = table(edge_rows, "id bigint, peer_id bigint")
    labelled = table(labels.items(), "id bigint, label string")
    actual = to_sorted_pandas(
        neighbour_models.propagate_labels(edges, labelled, 1e-5, edges_per_task)
    )
    np.testing.assert_allclose(actual.confidence, scores.max(axis=1), atol=1e-4)
    np.testing.assert_allclose(
        scores[range(100), [*map(classes.index, actual.label)]],
        scores.max(axis=1),
        atol=1e-4,
    )


@pytest.mark.parametrize("shape", ["lines", "bridged rings"])
def test_spectral_clusters_use_connectivity_not_distance(table, shape):
    if shape == "lines":
        groups = [
            [[0.05 * step, 0.6 * line] for step in range(2000)] for line in range(5)
        ]
        bridges = []
    else:
        unit_circle = np.exp(2j * np.pi * np.arange(400) / 400)
        groups = [
            np.c_[radius * unit_circle.real, radius * unit_circle.imag].tolist()
            for radius in (1, 1.3)
        ]
        bridges = [(0, 1, 400, 0.3)]
    points = table(list(enumerate(sum(groups, []))), POINT_SCHEMA)
    edges = nearest_neighbours(points, 10).union(table(bridges, EDGE_SCHEMA))
    actual = np.reshape(
        column(spectral_clusters(points, edges, len(groups)), "cluster"),
        (len(groups), -1),
    )
    assert (actual == actual[:, :1]).all() and len(set(actual[:, 0])) == len(groups)


def test_regions_preserve_locality_and_stay_bounded_with_duplicate_points(table):
    rows = [(i, [float(i if i < 400 else -1)]) for i in range(1200)]
    regions = to_sorted_pandas(assign_regions(table(rows, POINT_SCHEMA), 100)).region
    assert len(regions) == 1200 and regions.value_counts().max() <= 250
    assert (regions[:400].diff() != 0).sum() <= 16


def test_propagation_iterates_only_over_points_with_cross_region_dependencies(
    table, monkeypatch
):
    edge_rows = [
        (i, peer) for i in range(61) for peer in (i - 1, i + 1) if 0 <= peer <= 60
    ]
    labelled = table(
        [(i, "ab"[i // 5 % 2]) for i in range(0, 61, 5)], "id bigint, label string"
    )
    regions = table([(i, int(i > 32)) for i in range(61)], "id bigint, region bigint")
    original_connected_components = neighbour_models.connected_components
    seen_nodes = set()

    def spy_connected_components(edges):
        seen_nodes.update(row.node for row in edges.collect())
        return original_connected_components(edges)

    monkeypatch.setattr(
        neighbour_models, "connected_components", spy_connected_components
    )
    actual = neighbour_models.propagate_labels(
        table(edge_rows, "id bigint, peer_id bigint"), labelled, regions=regions
    )
    assert_same_rows(
        actual,
        [(i, "ab"[(i + 2) // 5 % 2], max(i % 5, 5 - i % 5) / 5) for i in range(61)],
    )
    assert seen_nodes == {31, 32, 33, 34}


def test_intra_region_step_shuffles_one_row_per_point_and_no_edges(table):
    edge_rows = [
        (i, peer) for i in range(60) for peer in range(60) if i // 10 == peer // 10
    ]
    regions = table([(i, i // 10) for i in range(60)], "id bigint, region bigint")
    with neighbour_models.resident_links(
        table(edge_rows, "id bigint, peer_id bigint"), regions
    ) as partitioned_edges:
        degrees = neighbour_models.sum_over_peers(partitioned_edges, {"n": F.lit(1)})
        edges_with_degrees = partitioned_edges.join(
            degrees.hint("shuffle_hash"), neighbour_models.PEER_KEY, "left"
        )
        walks = neighbour_models.sum_over_peers(edges_with_degrees, {"n": F.col("n")})
        assert count_shuffled_rows(walks) == [60, 60]
        assert column(walks, "n", "peer_id") == [100] * 60


def test_clustering_large_graph_with_hubs_avoids_per_iteration_edge_shuffle(
    table, monkeypatch
):
    points = table([(i, [float(i)]) for i in range(60)], POINT_SCHEMA)
    edge_rows = [
        (i, 1, i // 30 * 30 + peer, 1.0)
        for i in range(60)
        for peer in {0, (i + 1) % 30} - {i % 30}
    ]
    monkeypatch.setattr(spectral, "EDGES_PER_TASK", 10)
    monkeypatch.setattr(
        spectral, "_moved", lambda *_: pytest.fail("the links were shuffled")
    )
    monkeypatch.setattr(neighbour_models, "FOLLOWERS_PER_LANE", 8)
    actual = column(
        spectral_clusters(
            points, table([*edge_rows, (29, 2, 31, 1.0)], EDGE_SCHEMA), 2
        ),
        "cluster",
    )
    assert actual == [actual[0]] * 30 + [1 - actual[0]] * 30
