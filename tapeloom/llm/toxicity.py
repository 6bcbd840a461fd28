"""Toxic passage detection using the maximum-scoring segments of a text's token log-odds.

Toxic words score high and all others slightly below zero, so one linear scan finds every cluster of toxic words
regardless of document length. An extreme-value distribution gives each passage a p-value: the probability that clean
text of the same length contains a passage scoring at least as high. The passages' surprisals (negative log p-values)
are summed into a document-level evidence score, which a logistic regression converts to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.columns import (
    map_texts,
    temp_column_name,
    text_or_empty,
    expand_struct,
)
from tapeloom.llm.lexicon import (
    Lexicon,
    TermCounts,
    replace_punctuation,
    split_normalized_words,
)
from tapeloom.llm.minhash import build_shingle_sets
from tapeloom.llm.scratch import Store, scratch_tables
from tapeloom.llm.segments import ExtremeValueDistribution, find_maximal_segments
from tapeloom.llm.tasks import lengths_to_offsets
from tapeloom.llm.words import word_bounds
from tapeloom.workspace import spread

_N_FOLDS = 4
_NEWTON_STEPS = 50

# A passage is reported if its p-value, relative to clean text of the same length, is below this threshold.
PASSAGE_P_VALUE = 0.01

_PASSAGE_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its score distribution on clean text, and a logistic regression on log(1 + evidence)."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        max_examples: int = 30_000,
        max_terms: int = 20_000,
        prior_count: float = 2.0,
        min_log_odds: float = 2.0,
        min_z: float = 4.5,
    ) -> ToxicityModel:
        """Fit the model on the documents of at most ``max_examples`` labelled ids, sampled by hash.

        The lexicon has at most ``max_terms`` entries; see :meth:`TermCounts.lexicon` for how they are selected. The
        score distribution and the logistic regression are fitted on out-of-fold scores.

        Labels other than 0 and 1, null ids and ids without a document are ignored. An id with both labels is treated as
        toxic. Exact and near-duplicates count as one example. With no examples, every text scores below 0.5.
        """
        texts = docs.select(
            F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        labels = labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")
        )
        with scratch_tables(docs.sparkSession) as store:
            examples = store(_prepare_examples(texts, labels, max_examples, store))
            counts = TermCounts.gather(examples, _N_FOLDS, max_terms, store)
            folds = np.arange(_N_FOLDS)
            # Build one lexicon per held-out fold, followed by one trained on all folds.
            lexicons = [
                counts.lexicon(folds != fold, prior_count, min_log_odds, min_z)
                for fold in (*folds, -1)
            ]

            is_toxic, lengths, hits = _score_out_of_fold(
                examples, lexicons, lambda scores: np.count_nonzero(scores > 0)
            )
            miss_rates = [
                (lengths - hits)[mask].sum() / max(lengths[mask].sum(), 1)
                for mask in (is_toxic, ~is_toxic)
            ]
            background = float(
                np.clip(
                    np.log(max(miss_rates[0], 1e-3) / max(miss_rates[1], 1e-3)),
                    None,
                    -1e-3,
                )
            )
            lexicons = [lexicon._replace(background=background) for lexicon in lexicons]

            _, lengths, max_scores = _score_out_of_fold(
                examples.filter("toxic = 0"), lexicons, _max_segment_score
            )
            model = cls(lexicons[-1], ExtremeValueDistribution.fit(max_scores, lengths))

            is_toxic, _, evidence = _score_out_of_fold(
                examples, lexicons, lambda scores: model._surprises(scores)[1].sum()
            )
            intercept, slope = _fit_logistic_regression(np.log1p(evidence), is_toxic)
            return replace(model, intercept=intercept, slope=slope)

    def transform(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and significant ``passages``.

        Existing columns with these names are replaced. Passages are code point ranges, end exclusive. The score
        depends only on the text, so identical texts score the same. Null or empty text gets the minimum score, like any
        text without a toxic word.
        """
        return expand_struct(spread(docs), self._verdict(text_column))

    def keep_clean(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic, leaving the others unchanged."""
        name = temp_column_name()
        return (
            spread(docs)
            .withColumn(name, self._verdict(text_column))
            .filter(F.col(name)["predicted"] == 0)
            .drop(name)
        )

    def _verdict(self, text_column: str) -> Column:
        return map_texts(
            self._judge,
            f"score double, predicted int, passages {_PASSAGE_SCHEMA}",
            text_column,
        )

    def _surprises(self, scores: np.ndarray) -> tuple[list, np.ndarray]:
        segments = find_maximal_segments(scores)
        return segments, self.law.surprise(
            np.array([segment.score for segment in segments]), max(len(scores), 1)
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        preprocessed = replace_punctuation(texts)
        words = split_normalized_words(preprocessed)
        scores = self.lexicon.token_scores(words)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for row in np.unique(
            np.searchsorted(words.offsets, np.flatnonzero(scores > 0), side="right") - 1
        ).tolist():
            segments, surprisals = self._surprises(
                scores[words.offsets[row] : words.offsets[row + 1]]
            )
            evidence[row], p_values = surprisals.sum(), np.exp(-surprisals)
            if p_values.min() < PASSAGE_P_VALUE:
                starts, ends = _word_code_points(preprocessed[row])
                passages[row] = [
                    (
                        starts[segment.start],
                        ends[segment.stop - 1],
                        segment.score,
                        p_value,
                    )
                    for segment, p_value in zip(segments, p_values, strict=True)
                    if p_value < PASSAGE_P_VALUE
                ]
        probabilities = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        columns = [
            probabilities,
            (probabilities >= 0.5).astype(np.int32),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "predicted", "passages"])


def _prepare_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Return sampled, deduplicated training examples with columns ``text``, ``toxic`` and ``fold``.

    Near-duplicates would make all their rare words look toxic. They almost always share their minimum or maximum
    shingle hash, so examples are deduplicated on each of these hashes within each label.
    """

    def min_max_shingle_hashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, 5)
        padded = np.append(shingles.view(np.int64), 0)
        has_shingles = np.diff(offsets) > 0
        min_max = [
            padded[indices] * has_shingles
            for indices in (offsets[:-1], offsets[1:] - 1)
        ]
        return pa.StructArray.from_arrays(min_max, ["lowest", "highest"])

    valid_labels = (
        labels.filter("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = texts.join(F.broadcast(sample), "id").repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "id"
    )
    texts = texts.groupBy("id", "toxic").agg(F.min("text").alias("text"))
    texts = store(
        expand_struct(
            texts,
            map_texts(min_max_shingle_hashes, "lowest long, highest long", "text"),
        )
    )
    deduped = texts.drop("text")
    for hash_column in ("lowest", "highest"):
        deduped = deduped.groupBy(hash_column, "toxic").agg(
            F.min(F.struct(*deduped.columns)).alias("first")
        )
        deduped = deduped.select("first.*")
    texts = texts.join(F.broadcast(deduped.select("id")), "id")
    return texts.select(
        "text", "toxic", F.pmod("lowest", F.lit(_N_FOLDS)).alias("fold")
    )


def _score_out_of_fold(
    examples: DataFrame,
    lexicons: Sequence[Lexicon],
    statistic: Callable[[np.ndarray], float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each example's label, token count and ``statistic`` of its out-of-fold token scores."""

    def score_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        lengths = np.zeros(len(texts), np.int64)
        values = np.zeros(len(texts))
        preprocessed = replace_punctuation(texts)
        for fold in np.unique(folds):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            words = split_normalized_words(preprocessed.take(rows))
            scores = lexicons[fold].token_scores(words)
            lengths[rows] = np.diff(words.offsets)
            values[rows] = [
                statistic(scores[start:stop])
                for start, stop in pairwise(words.offsets.tolist())
            ]
        return pa.StructArray.from_arrays([lengths, values], ["length", "value"])

    scored = expand_struct(
        examples,
        map_texts(score_batch, "length long, value double", "text", F.col("fold")),
    )
    results = scored.select("toxic", "length", "value").toArrow()
    results = results.sort_by([(name, "ascending") for name in results.column_names])
    return (
        results["toxic"].to_numpy() == 1,
        results["length"].to_numpy(),
        results["value"].to_numpy(),
    )


def _max_segment_score(scores: np.ndarray) -> float:
    return max(
        (segment.score for segment in find_maximal_segments(scores)), default=0.0
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    values: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with a small L2 penalty and return its intercept and non-negative slope.

    One synthetic clean example with zero evidence is added so that an untrained model flags nothing as toxic.
    """
    design = np.column_stack([np.ones(len(values) + 1), np.append(values, 0)])
    targets = np.append(is_toxic, False)
    weights = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max() / 2)
    if weights[1] < 0:
        return float(np.log((targets.sum() + 1) / ((~targets).sum() + 1))), 0.0
    return float(weights[0]), float(weights[1])


def _word_code_points(text: pa.StringScalar) -> tuple[np.ndarray, np.ndarray]:
    utf8_bytes = np.frombuffer(text.as_buffer(), np.uint8)
    starts, stops = word_bounds(utf8_bytes)
    code_points = lengths_to_offsets(utf8_bytes & 0xC0 != 0x80)
    return code_points[starts], code_points[stops]
