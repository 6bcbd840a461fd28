"""Test the block-wise LDA topic model fit against MLlib, using synthetic documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tapeloom.functions.distributions import digamma, trigamma
from tapeloom.ml.lda import _DocumentBatch, _infer_topic_mixtures, fit_lda
from tapeloom.ml.text import TopicModel
from tapeloom.workspace import materialize


def assert_same_model(actual, expected, vectors):
    np.testing.assert_allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-9
    )
    np.testing.assert_allclose(
        actual.estimatedDocConcentration(),
        expected.estimatedDocConcentration(),
        rtol=1e-9,
    )
    mixtures = [
        [row.topicDistribution for row in model.transform(vectors).collect()]
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*mixtures, rtol=1e-9)


def test_topic_model_matches_mllib_without_running_mllib_iterations(table, monkeypatch):
    rng = np.random.default_rng(3)
    max_iters = []
    original_fit = LDA._fit
    docs = [rng.integers(0, 30, rng.integers(1, 60)) + 20 * (i % 3) for i in range(200)]
    docs_df = table(
        [(i, " ".join(f"w{word}" for word in doc)) for i, doc in enumerate(docs)],
        "id int, text string",
    )
    monkeypatch.setattr(
        LDA,
        "_fit",
        lambda lda, df: max_iters.append(lda.getMaxIter()) or original_fit(lda, df),
    )
    topic_model = TopicModel.fit(docs_df, n_themes=3, steps=5, seed=4)
    assert sum(max_iters) == 0
    expected = LDA(k=3, maxIter=5, subsamplingRate=1.0, learningOffset=1.0, seed=4).fit(
        topic_model.vectors
    )
    assert_same_model(topic_model.model, expected, topic_model.vectors)


def test_fit_lda_matches_mllib_with_empty_mini_batches_and_partitions(spark):
    rows = [(Vectors.sparse(4, {i: 2.0, 3: 1.0}),) for i in range(3)]
    vectors = materialize(spark.createDataFrame(rows, ["features"]).repartition(4))
    estimator = LDA(k=2, maxIter=8, subsamplingRate=0.2, topicConcentration=0.3, seed=1)
    assert_same_model(fit_lda(estimator, vectors), estimator.fit(vectors), vectors)


def test_document_batch_deduplicates_and_limits_block_size_without_affecting_inference():
    rng = np.random.default_rng(5)
    docs = [
        rng.choice(90, size, replace=False) for size in [80, *rng.integers(1, 20, 39)]
    ]
    records = [
        {"row": i, "words": doc, "counts": 1.0 + doc % 3} for i, doc in enumerate(docs)
    ]
    sample = pa.Table.from_pylist(records + records[:5])
    per_document, small_blocks, single_block = (
        _DocumentBatch(sample, max_entries) for max_entries in (1, 50, 10_000)
    )
    assert sorted(small_blocks.n_draws) == [1] * 35 + [2] * 5
    assert all(
        counts.size <= 50 or len(rows) == 1
        for rows, _, counts in small_blocks.blocks(np.arange(40))
    )
    model = rng.random((90, 3)), np.full(3, 0.2), np.ones(3)
    for batch in (small_blocks, single_block):
        np.testing.assert_allclose(
            _infer_topic_mixtures(batch, *model),
            _infer_topic_mixtures(per_document, *model),
            rtol=1e-10,
        )


def test_digamma_and_trigamma_at_known_points():
    x = np.array([0.5, 1.0, 101.0])
    k = np.arange(1, 101)
    assert digamma(x) + np.euler_gamma == pytest.approx(
        [-2 * math.log(2), 0, sum(1 / k)], abs=1e-12
    )
    assert trigamma(x) - math.pi**2 / 6 == pytest.approx(
        [math.pi**2 / 3, 0, -sum(1 / k**2)], abs=1e-12
    )
