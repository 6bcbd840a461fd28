import numpy as np
import pyarrow as pa
import pytest

from tapeloom.llm import queries
from tapeloom.llm.embedding_dedup import find_near_duplicate_vectors, quantise
from tests.llm.corpora import (
    VECTOR_SCHEMA,
    run_reference_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def generate_clustered_vectors(n_rows=600, dimension=24):
    """Generate clusters with internal cosine similarities on both sides of 0.93. A third of rows share one vector."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, dimension))
    vectors = centroids[rng.integers(12, size=n_rows)] + rng.normal(
        scale=0.3, size=(n_rows, dimension)
    )
    vectors[::3] = vectors[0]
    return [
        (int(vec_id), vector.tolist(), int(vec_id % 2))
        for vec_id, vector in zip(rng.permutation(n_rows), vectors)
    ]


@pytest.mark.parametrize("block_rows", [37, 4096])
def test_links_and_components_match_brute_force(table, tmp_path, block_rows):
    rows = generate_clustered_vectors()
    expected = run_reference_sql(
        write_corpus(tmp_path, embeddings=rows), "embedding_duplicates"
    )
    assert 24 < sum(expected["kept"].to_pylist()) < 300
    assert_same_rows(
        find_near_duplicate_vectors(table(rows, VECTOR_SCHEMA), block_rows=block_rows),
        expected,
    )


def test_report_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.embedding_duplicates(spark, small),
        run_reference_sql(small, "embedding_duplicates"),
    )


def test_quantisation_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(2).standard_cauchy(size=(300, 16))
    quantised = quantise(pa.array(vectors.tolist())).to_pylist()
    dequantised = np.array(
        [np.frombuffer(row["codes"], np.int8) * row["scale"] for row in quantised]
    )
    errors = np.array([row["error"] for row in quantised])
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    np.testing.assert_allclose(
        np.linalg.norm(normed - dequantised, axis=1), errors, atol=1e-12
    )
    assert (
        np.abs(normed @ normed.T - dequantised @ dequantised.T)
        <= errors[:, None] + np.outer(1 + errors, errors)
    ).all()


def test_pairs_near_threshold_are_compared_at_full_precision(table):
    def make_unit_vector(cosine):
        return [cosine, float(np.sqrt(1 - cosine**2))]

    rows = [
        (1, [1e200, 0.0], 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (3, [1e-200, 0.0], 2),
        (4, make_unit_vector(0.93 - 1e-12), 2),
    ]
    actual = find_near_duplicate_vectors(
        table(rows, VECTOR_SCHEMA.replace("float", "double"))
    )
    assert_same_rows(
        actual, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    )


def test_invalid_rows_are_unmatched_and_duplicate_rows_match(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    expected_unmatched = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 1.0], 1), (30, [1.0, 1.0], 1), (31, [2.0, 2.0], 1)]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(table(rows, VECTOR_SCHEMA), "vector", "n_links")
    )
    assert_same_rows(
        actual,
        [*expected_unmatched, (30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)],
    )


def test_compares_all_vectors_without_label_column(table):
    actual = find_near_duplicate_vectors(
        table([(1, [1.0], 1), (2, [3.0], None)], VECTOR_SCHEMA), label_column=None
    )
    assert_same_rows(actual, [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input_returns_no_rows(table):
    assert not find_near_duplicate_vectors(table([], VECTOR_SCHEMA)).collect()
