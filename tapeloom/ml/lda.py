"""Distributed latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

MLlib runs inference one document at a time and repeats it for duplicates in a minibatch. Here each task deduplicates
the sampled documents and runs vectorised inference on blocks of them. Random numbers come from the same generators as
in MLlib, in the same order, so a given seed produces the same model as ``LDA.fit``, up to floating-point error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.batches import rebatch
from tapeloom.functions.distributions import digamma, trigamma
from tapeloom.ml.empty import count_training_rows
from tapeloom.ml.passes import BLOCK_ROWS

BLOCK_WEIGHTS = 2**18
_MAX_PADDING = 4_000
_CONVERGENCE_TOLERANCE = 1e-3
_GAMMA_SHAPE = 100.0


def fit_lda(settings: LDA, vectors_df: DataFrame) -> LocalLDAModel:
    """Fit an LDA model equivalent to ``settings.fit`` with the online optimizer.

    ``vectors_df`` must be materialized and contain non-empty sparse count vectors.
    """
    spark = vectors_df.sparkSession
    fraction = settings.getSubsamplingRate()
    n_documents = count_training_rows(vectors_df)
    n_partitions = vectors_df.rdd.getNumPartitions()
    scale = n_documents / np.ceil(fraction * n_documents)
    sparse = F.unwrap_udt(settings.getFeaturesCol())
    docs_df = vectors_df.select(
        F.monotonically_increasing_id(), sparse["indices"], sparse["values"]
    )
    docs_df = docs_df.toDF("row", "words", "counts")

    initial_model = settings.fit(vectors_df.limit(1), {settings.maxIter: 0})
    weights = initial_model.topicsMatrix().toArray().T
    doc_prior = initial_model.estimatedDocConcentration().toArray()
    topic_prior = (
        settings.getTopicConcentration()
        if settings.isSet("topicConcentration")
        else 1 / len(doc_prior)
    )
    seed_rng = spark._jvm.java.util.Random(settings.getSeed())
    n_updates = 0
    # Skip the first random number, which MLlib used to initialise the weights.
    seed_rng.nextLong()
    for _ in range(settings.getMaxIter()):
        minibatch_df = _sample_minibatch(docs_df, fraction, seed_rng.nextLong())
        if minibatch_df.isEmpty():
            continue
        n_updates += 1
        learning_rate = (
            settings.getLearningOffset() + n_updates
        ) ** -settings.getLearningDecay()
        initial_mixtures = _initial_topic_mixtures(
            spark, seed_rng.nextLong(), n_partitions, len(doc_prior)
        )
        expected_counts, mean_log_theta = _compute_sufficient_statistics(
            minibatch_df,
            np.exp(_dirichlet_expectation(weights)),
            doc_prior,
            initial_mixtures,
        )
        weights = (1 - learning_rate) * weights + learning_rate * (
            scale * expected_counts + topic_prior
        )
        if settings.getOptimizeDocConcentration():
            doc_prior = _update_prior(doc_prior, mean_log_theta, learning_rate)
    return _as_model(spark, settings, weights, doc_prior, topic_prior)


def _sample_minibatch(docs_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample with replacement using MLlib's RDD sampler. ``DataFrame.sample`` picks different rows at low fractions."""
    spark = docs_df.sparkSession
    sampled_rdd = docs_df._jdf.queryExecution().toRdd().sample(True, fraction, seed)
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            sampled_rdd, docs_df._jdf.schema(), False
        ),
        spark,
    )


def _initial_topic_mixtures(
    spark: SparkSession, seed: int, n_partitions: int, n_topics: int
) -> np.ndarray:
    """Draw one near-uniform initial topic mixture per partition, shared by all of its documents."""
    distributions = spark._jvm.breeze.stats.distributions
    twister_cls = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    gamma_cls = distributions.Gamma
    basis_cls = distributions.RandBasis
    generators = (
        gamma_cls(_GAMMA_SHAPE, 1 / _GAMMA_SHAPE, basis_cls(twister_cls(seed + i)))
        for i in range(n_partitions)
    )
    return np.array(
        [[generator.draw() for _ in range(n_topics)] for generator in generators]
    )


def _compute_sufficient_statistics(
    minibatch_df: DataFrame,
    topic_word_weights: np.ndarray,
    doc_prior: np.ndarray,
    initial_mixtures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the expected topic-word counts and the mean log topic proportions (theta) in a single pass.

    Partial sums are aggregated by word on the executors, so the driver collects only one model-sized result.
    """
    n_topics, vocab_size = topic_word_weights.shape
    topic_cols = [f"theme{i}" for i in range(n_topics)]
    weights_bc = minibatch_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(topic_word_weights.T)
    )
    # Two extra slots after the vocabulary hold the summed log topic proportions and the sampled document count.
    shape = (n_topics, vocab_size + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        for table in rebatch(batches, BLOCK_ROWS):
            docs = _DocumentBatch(table, BLOCK_WEIGHTS // n_topics)
            log_theta = _dirichlet_expectation(
                _infer_topic_mixtures(
                    docs, weights_bc.value, doc_prior, initial_mixture
                )
            )
            for doc_indices, words, counts in docs.blocks(np.arange(len(log_theta))):
                theta = np.exp(log_theta[doc_indices])
                ratios = _count_ratios(
                    weights_bc.value.take(words, axis=0), counts, theta
                )
                for topic_sums, doc_weights in zip(
                    sums, theta.T * docs.n_draws[doc_indices], strict=True
                ):
                    np.add.at(
                        topic_sums,
                        words.ravel(),
                        (ratios * doc_weights[:, None]).ravel(),
                    )
            sums[:, -2] += docs.n_draws @ log_theta
            sums[:, -1] += docs.n_draws.sum()
        slots = np.flatnonzero(sums.any(axis=0))
        yield from pa.table(
            [slots, *sums[:, slots]], names=["slot", *topic_cols]
        ).to_batches(BLOCK_ROWS)

    partial_sums_df = minibatch_df.mapInArrow(
        aggregate_partition,
        ", ".join(["slot bigint", *(f"{name} double" for name in topic_cols)]),
    )
    slots, *columns = partial_sums_df.groupBy("slot").sum(*topic_cols).toArrow().columns
    weights_bc.destroy()
    totals = np.zeros(shape)
    totals[:, slots.to_numpy()] = [column.to_numpy() for column in columns]
    return totals[:, :vocab_size] * topic_word_weights, totals[:, -2] / totals[:, -1]


class _DocumentBatch:
    """Deduplicated documents, indexed by descending length. ``n_draws`` counts how often each was sampled."""

    def __init__(self, table: pa.Table, max_entries: int):
        _, first_indices, n_draws = np.unique(
            table["row"].to_numpy(), return_index=True, return_counts=True
        )
        words = table["words"].combine_chunks()
        counts = table["counts"].combine_chunks()
        lengths = words.value_lengths().to_numpy().astype(np.intp)
        order = np.argsort(-lengths[first_indices], kind="stable")
        self.n_draws = n_draws[order]
        self._max_entries = max_entries
        self._offsets = (lengths.cumsum() - lengths)[first_indices[order]]
        self._lengths = lengths[first_indices[order]]
        self._words = words.flatten().to_numpy().astype(np.intp)
        self._counts = counts.flatten().to_numpy()

    def blocks(
        self, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split ascending ``doc_indices`` into blocks, yielding each with its padded word and count matrices.

        Padding entries have a count of zero. Each block holds as many documents as fit in ``max_entries`` with
        limited padding, and always at least one.
        """
        while len(doc_indices):
            positions = np.arange(self._lengths[doc_indices[0]])
            padding = (
                len(positions)
                - self._lengths[
                    doc_indices[: max(self._max_entries // len(positions), 1)]
                ]
            )
            block, doc_indices = np.split(
                doc_indices, [np.searchsorted(padding.cumsum(), _MAX_PADDING)]
            )
            is_valid = positions < self._lengths[block, None]
            flat_indices = self._offsets[block, None] + positions * is_valid
            yield block, self._words.take(flat_indices), self._counts.take(
                flat_indices
            ) * is_valid


def _infer_topic_mixtures(
    docs: _DocumentBatch,
    word_topic_weights: np.ndarray,
    doc_prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Infer the Dirichlet parameters (gamma) of each document's topic mixture. Documents converge independently.

    A few documents need hundreds of iterations, so a block stops once half of its documents have converged. The
    unconverged documents from all blocks are then regrouped into new blocks.
    """
    gamma = np.tile(initial_mixture, (len(docs.n_draws), 1))
    unconverged = np.ones(len(docs.n_draws), dtype=bool)
    uniform_weights = np.full(len(doc_prior), 1 / len(doc_prior))
    while unconverged.any():
        for doc_indices, words, counts in docs.blocks(np.flatnonzero(unconverged)):
            # Matrix multiplication is faster when each topic's words are contiguous in memory.
            word_weights = np.ascontiguousarray(
                word_topic_weights.take(words, axis=0).mT
            ).mT
            block_gamma = gamma[doc_indices]
            is_active = unconverged[doc_indices]
            while 2 * np.count_nonzero(is_active) > len(doc_indices):
                # The per-document normalising constant cancels out, so theta can stay unnormalised here.
                theta = np.exp(_digamma(block_gamma))
                new_gamma = (
                    theta
                    * (
                        _count_ratios(word_weights, counts, theta)[:, None]
                        @ word_weights
                    )[:, 0]
                    + doc_prior
                )
                exceeds_tolerance = (
                    np.abs(new_gamma - block_gamma) @ uniform_weights
                    > _CONVERGENCE_TOLERANCE
                )
                np.copyto(block_gamma, new_gamma, where=is_active[:, None])
                is_active &= exceeds_tolerance
            gamma[doc_indices], unconverged[doc_indices] = block_gamma, is_active
    return gamma


def _count_ratios(
    word_weights: np.ndarray, counts: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its likelihood under the document's topic proportions ``theta``."""
    return counts / ((word_weights @ theta[:, :, None])[:, :, 0] + 1e-100)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Reproduce MLlib's digamma, which is up to 3e-9 too low due to a flipped sign in its series for x >= 49."""
    shifted = np.maximum(x, x - np.floor(x) + 49)
    return digamma(x) - 1 / 60 / np.square(shifted * shifted)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``E[log X]`` for ``X ~ Dirichlet(alpha)``, with the components along the last axis."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _update_prior(
    doc_prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step to fit the prior to ``mean_log_theta``, provided the result stays positive."""
    gradient = mean_log_theta - _dirichlet_expectation(doc_prior)
    hessian_diag = -trigamma(doc_prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / trigamma(doc_prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = doc_prior - learning_rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else doc_prior


def _as_model(
    spark: SparkSession,
    settings: LDA,
    weights: np.ndarray,
    doc_prior: np.ndarray,
    topic_prior: float,
) -> LocalLDAModel:
    """Wrap the fitted parameters in an MLlib model, built in the JVM because PySpark has no such constructor."""
    package = spark._jvm.org.apache.spark
    model_args = (
        DenseMatrix(*weights.T.shape, weights.ravel()),
        DenseVector(doc_prior),
        topic_prior,
        _GAMMA_SHAPE,
    )
    mllib_model = callJavaFunc(
        spark.sparkContext, package.mllib.clustering.LocalLDAModel, *model_args
    )
    java_model = package.ml.clustering.LocalLDAModel(
        settings.uid, weights.shape[1], mllib_model, spark._jsparkSession
    )
    model = settings._copyValues(LocalLDAModel(java_model))
    model._transfer_params_to_java()
    return model
