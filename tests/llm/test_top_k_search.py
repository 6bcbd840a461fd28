import numpy as np
import pytest

from tapeloom.llm import queries
from tapeloom.llm.cover_tree import BASE, CoverTree, find_top_k_candidates
from tapeloom.llm.top_k_search import top_inner_products
from tests.llm.corpora import run_reference_sql, with_conflicting_columns, write_corpus
from tests.support import pairwise_distances, assert_same_rows

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def collect_leaf_points(tree, node):
    children = range(*tree.child_offsets[node : node + 2])
    return [
        point for child in children for point in collect_leaf_points(tree, child)
    ] or [tree.centres[node]]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(5).integers(-6, 7, size=(400, 3))
    tree = CoverTree.build(points)
    assert sorted(collect_leaf_points(tree, 0)) == list(range(400))
    for node in np.flatnonzero(tree.radii > 0):
        children = tree.descend(np.array([node]))
        assert tree.centres[children[0]] == tree.centres[node]
        assert (
            pairwise_distances(
                points[tree.centres[[node]]], points[collect_leaf_points(tree, node)]
            ).max()
            == tree.radii[node]
        )
        min_separation = pairwise_distances(points[tree.centres[children]])[
            np.triu_indices(len(children), 1)
        ].min()
        assert (
            min_separation > tree.radii[children].max()
            and min_separation >= tree.radii[node] / BASE
        )


def test_prunes_most_pairs_for_low_dimensional_data():
    rng = np.random.default_rng(6)
    query_vectors, data_vectors = (
        rng.integers(-1000, 1000, size=(size, 3)) for size in (200, 3000)
    )
    candidates = list(
        find_top_k_candidates(
            CoverTree.build(query_vectors), CoverTree.build(data_vectors), 3
        )
    )
    assert (
        sum(
            len(query_indices) * len(data_indices)
            for query_indices, data_indices in candidates
        )
        < 0.02 * 200 * 3000
    )
    for query_indices, data_indices in candidates:
        assert set(
            np.argsort(-query_vectors[query_indices] @ data_vectors.T, axis=1)[
                :, :3
            ].ravel()
        ) <= set(data_indices)


@pytest.mark.parametrize(
    ("dimension", "largest", "block_rows"), [(2, 2, 4096), (3, 3, 23), (40, 10**8, 100)]
)
def test_top_inner_products_matches_brute_force(table, dimension, largest, block_rows):
    rng = np.random.default_rng(7)
    ids = rng.permutation(300) - 50
    vectors = rng.integers(-largest, largest + 1, size=(300, dimension))
    vectors[::3], vectors[1] = vectors[0], 0
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = []
    for query_id, query in rows[:60]:
        top_k = sorted(
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    result_df = top_inner_products(
        table(rows[:60], INTEGER_VECTOR_SCHEMA),
        table(rows, INTEGER_VECTOR_SCHEMA),
        5,
        block_rows=block_rows,
    )
    assert_same_rows(result_df, expected)


def test_handles_edge_case_and_duplicate_rows(table):
    data_vectors = [(1, [2, 0]), (1, [9, 9]), (2, [1, 1]), (2, [1, 1]), (3, [-1, 0])]
    data_vectors += [
        (4, None),
        (5, [7, None]),
        (6, [7, 7, 7]),
        (None, [8, 8]),
        (7, []),
        (8, []),
    ]
    query_vectors = [
        (1, [2, 0]),
        (1, [2, 0]),
        (4, None),
        (5, [7, None]),
        (None, [1, 1]),
        (6, [7, 7, 7]),
        (7, []),
    ]
    query_vectors, data_vectors = (
        with_conflicting_columns(
            table(rows, INTEGER_VECTOR_SCHEMA), "rank", "query_id", "vector"
        )
        for rows in (query_vectors, data_vectors)
    )
    assert_same_rows(
        top_inner_products(query_vectors, data_vectors, 5),
        [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, -2), (7, 1, 8, 0)],
    )
    self_match_df = top_inner_products(
        query_vectors.filter("vec_id = 1"), data_vectors, 1, exclude_own_id=False
    )
    assert_same_rows(self_match_df, [(1, 1, 1, 18)])


def test_int64_score_overflow_raises(table):
    vectors_df = table([(1, [2**40]), (2, [2**40])], INTEGER_VECTOR_SCHEMA)
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_best_inner_products_matches_reference_sql(spark, small, tmp_path):
    edge_cases = [
        (0, [0.5, -0.001]),
        (1, [float("nan"), 1.0]),
        (2, [1.0, 1.0]),
        (50, [float("inf"), 1.0]),
        (100, None),
    ]
    for data_dir in (small, write_corpus(tmp_path, embeddings=edge_cases)):
        assert_same_rows(
            queries.best_inner_products(spark, data_dir),
            run_reference_sql(data_dir, "best_inner_products"),
        )


def test_empty_queries_or_data_return_no_rows(table):
    empty_df = table([], INTEGER_VECTOR_SCHEMA)
    single_row_df = table([(1, [1])], INTEGER_VECTOR_SCHEMA)
    assert not top_inner_products(empty_df, single_row_df, 5).collect()
    assert not top_inner_products(single_row_df, empty_df, 5).collect()
