"""Document scoring with an n-gram language model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
Mixture weights are bucketed by the longest context seen in training and the log2 bin of its count. They are fitted by
expectation-maximisation on leave-one-out counts: each training document is removed from the counts in turn and
predicted from the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.columns import text_or_empty
from tapeloom.llm.ngram_counts import TokenBlock, CorpusSize, CountedCorpus
from tapeloom.llm.scratch import materialize_session_table, scratch_tables
from tapeloom.llm.tasks import lengths_to_offsets

MAX_ORDER = 4

# Maximum number of log2 bins for counts and probabilities.
_OCTAVES = 64

_MAX_CELLS = 5_000_000
_MAX_EM_STEPS = 1000
_EM_TOLERANCE = 1e-7


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Train a model of the given ``order`` on documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Other input columns are
    ignored. The result has one row per input row, with these columns:

    - the ID, ``held_out``, ``n_tokens``, and ``n_known`` (the number of tokens in the training vocabulary);
    - ``train_tokens``: the total number of training tokens, N;
    - ``base_score``: the add-one unigram log10 probability, using (count + 1) / (N + V + 1) for vocabulary size V;
    - ``score``: the model's log10 probability. All out-of-vocabulary words share one extra token.

    Null text is treated as empty, so only its end token is scored. A null ``held_out`` is treated as false. IDs may be
    null or duplicated, and rows are not deduplicated. With no training data, both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        (~held_out.eqNullSafe(True)).alias("trains"),
        text_or_empty(text_column).alias("text"),
    )
    with scratch_tables(docs.sparkSession) as store:
        corpus = CountedCorpus.build(texts, order, tokens_per_bucket, store)
        return materialize_session_table(
            _score_corpus(corpus, fit_weights(corpus)).withColumnRenamed(
                "id", id_column
            )
        )


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights: one column per bucket, with row 0 for the uniform component and row n for order n.

    A single pass aggregates the held-out tokens into cells by bucket and the log2 bin of each estimate. The cost of an
    EM iteration is therefore bounded by the grid size rather than the corpus size.
    """
    size = corpus.size
    sum_columns = [f"sum_{n}" for n in range(corpus.order + 1)]

    def aggregate_cells(block: TokenBlock, totals: list[np.ndarray]) -> pa.Table:
        estimates, cells, _ = _compute_token_estimates(
            block, totals, size, without_own=True
        )
        for estimate in estimates[1:]:
            log2_bin = np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
            cells = cells * _OCTAVES + np.minimum(log2_bin, _OCTAVES - 1)
        encoded = pa.array(cells).dictionary_encode()
        train_mask = block.trains.repeat(block.lengths)
        sums = [
            np.bincount(encoded.indices, values * train_mask)
            for values in (1.0, *estimates)
        ]
        return pa.table(
            [encoded.dictionary, *sums], ["cell", "tokens", *sum_columns]
        ).filter(sums[0] > 0)

    partial_sums = corpus.map_blocks(
        aggregate_cells,
        ", ".join(
            ["cell long", *(f"{name} double" for name in ("tokens", *sum_columns))]
        ),
    )
    cells = (
        partial_sums.groupBy("cell")
        .sum("tokens", *sum_columns)
        .orderBy("cell")
        .limit(_MAX_CELLS + 1)
        .toArrow()
    )
    if len(cells) > _MAX_CELLS:
        raise ValueError(
            f"expected at most {_MAX_CELLS:,} cells of held-out counts; use a lower order"
        )
    cell_ids, token_counts, *sums = (column.to_numpy() for column in cells.columns)
    return expectation_maximisation(
        cell_ids // _OCTAVES**corpus.order, np.array(sums) / token_counts, token_counts
    )


def expectation_maximisation(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM from per-cell ``token_counts`` and one row of ``estimates`` per component.

    Each component available to a bucket gets a pseudocount of one, so a sparse bucket never gives it zero weight.
    """
    n_components = len(estimates)
    usable = (
        np.arange(n_components)[:, None]
        <= np.arange(n_components * _OCTAVES) // _OCTAVES
    )
    weights = usable / usable.sum(axis=0)
    log_likelihood = -np.inf
    for _ in range(_MAX_EM_STEPS):
        joint_probs = weights[:, buckets] * estimates
        mixture_probs = joint_probs.sum(axis=0)
        expected_counts = usable + np.array(
            [
                np.bincount(buckets, row, usable.shape[1])
                for row in joint_probs * token_counts / mixture_probs
            ]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = token_counts @ np.log(mixture_probs)
        if log_likelihood - prev_log_likelihood <= _EM_TOLERANCE * token_counts.sum():
            break
    return weights


def _compute_token_estimates(
    block: TokenBlock, totals: list[np.ndarray], size: CorpusSize, without_own: bool
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the component estimates, weight bucket and unigram count for each token in a block."""
    counts = [
        block.token_counts(n, values, without_own)
        for n, values in enumerate(totals, start=1)
    ]
    n_tokens = (size.n_tokens - block.lengths * (block.trains & without_own)).repeat(
        block.lengths
    )
    context_counts = [
        n_tokens,
        *(
            block.previous(lower_order, size.n_documents - without_own)
            for lower_order in counts[:-1]
        ),
    ]
    estimates = [np.full(len(n_tokens), 1 / (size.n_distinct + 1))]
    buckets = np.zeros(len(n_tokens), dtype=np.int64)
    for n, (count, context_count) in enumerate(
        zip(counts, context_counts, strict=True), start=1
    ):
        estimates.append(count / np.maximum(context_count, 1))
        np.copyto(
            buckets,
            n * _OCTAVES + (np.frexp(context_count)[1] if n > 1 else 0),
            where=context_count > 0,
        )
    return estimates, buckets, counts[0]


def _score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    size = corpus.size

    def score_block(block: TokenBlock, totals: list[np.ndarray]) -> pa.Table:
        estimates, buckets, unigrams = _compute_token_estimates(
            block, totals, size, without_own=False
        )
        mixture_probs = sum(
            row[buckets] * estimate
            for row, estimate in zip(weights, estimates, strict=True)
        )
        add_one_probs = (unigrams + 1) / (size.n_tokens + size.n_distinct + 1)
        starts = lengths_to_offsets(block.lengths)[:-1]
        return pa.table(
            {
                "id": block.ids,
                "held_out": ~block.trains,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(unigrams > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), size.n_tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
                "score": np.add.reduceat(np.log10(mixture_probs), starts),
            }
        )

    count_fields = "n_tokens long, n_known long, train_tokens long"
    return corpus.map_blocks(
        score_block,
        f"id long, held_out boolean, {count_fields}, base_score double, score double",
    )
