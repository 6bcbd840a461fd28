import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.language_model import (
    expectation_maximisation,
    fit_weights,
    score_documents,
)
from tapeloom.llm.ngram_counts import CountedCorpus
from tapeloom.llm.scratch import scratch_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, to_sorted_pandas

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, aside boolean"


def extract_token_ngrams(text, order):
    """Return the n-grams of length 1 to `order` that end at each token."""
    tokens = (
        ["<start> "] * order
        + [word.encode().lower() for word in words_of(text)]
        + ["<end> "]
    )
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(order)]
        for i in range(order, len(tokens))
    ]


def count(texts, order):
    ngram_counts = Counter(
        ngram
        for text in texts
        for ngrams in extract_token_ngrams(text, order)
        for ngram in ngrams
    )
    context_counts = Counter()
    for ngram, frequency in ngram_counts.items():
        context_counts[ngram[:-1]] += frequency
    return ngram_counts, context_counts


def compute_bucket_and_estimates(ngrams, ngram_counts, context_counts, vocab_size):
    seen_counts = [
        context_counts[ngram[:-1]] for ngram in ngrams if context_counts[ngram[:-1]]
    ]
    bucket = 64 * len(seen_counts) + (
        seen_counts[-1].bit_length() if len(seen_counts) > 1 else 0
    )
    return bucket, [
        1 / (vocab_size + 1),
        *(ngram_counts[ngram] / (context_counts[ngram[:-1]] or 1) for ngram in ngrams),
    ]


def generate_markov_text(rng, n_words):
    """Generate synthetic text from a noisy second-order Markov chain."""
    words = [rng.randrange(12), rng.randrange(12)]
    while len(words) < n_words:
        words.append(
            (words[-1] + 5 * words[-2]) % 12
            if rng.random() < 0.7
            else rng.randrange(300)
        )
    return " ".join(f"W{word}" for word in words)


def fit_corpus_weights(spark, table, rows, order):
    texts_df = table(
        [(doc_id, text or "", not held_out) for doc_id, text, held_out in rows],
        "id long, text string, trains boolean",
    )
    with scratch_tables(spark) as materialize:
        return fit_weights(CountedCorpus.build(texts_df, order, 500, materialize))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_implementation(spark, table, order):
    rng = random.Random(8)
    texts = (
        [generate_markov_text(rng, rng.randrange(2, 90)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["w1 W1 É é"] * 30
    )
    rows = [(doc_id, text, doc_id % 4 == 0) for doc_id, text in enumerate(texts)] + [
        (None, "w1 w2", None),
        (1, texts[1], False),
    ]
    weights = fit_corpus_weights(spark, table, rows, order)
    ngram_counts, context_counts = count(
        [text for _, text, held_out in rows if not held_out], order
    )
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    expected = []
    for doc_id, text, held_out in rows:
        unigram_counts = [
            ngram_counts[ngrams[0]] for ngrams in extract_token_ngrams(text, order)
        ]
        token_estimates = [
            compute_bucket_and_estimates(
                ngrams, ngram_counts, context_counts, vocab_size
            )
            for ngrams in extract_token_ngrams(text, order)
        ]
        base_score = sum(
            math.log10((frequency + 1) / (n_tokens + vocab_size + 1))
            for frequency in unigram_counts
        )
        score = sum(
            math.log10(weights[:, bucket] @ estimates)
            for bucket, estimates in token_estimates
        )
        expected.append(
            (
                doc_id,
                bool(held_out),
                len(unigram_counts),
                np.count_nonzero(unigram_counts),
                n_tokens,
                base_score,
                score,
            )
        )
    docs_df = with_conflicting_columns(
        table(rows, LABELLED_SCHEMA), "held_out", "trains"
    )
    assert_same_rows(
        score_documents(docs_df, F.col("aside"), order, tokens_per_bucket=100),
        expected,
        rtol=1e-7,
    )


def test_fitted_weights_match_leave_one_out_log_likelihood(spark, table):
    rng = random.Random(9)
    texts = [generate_markov_text(rng, 60) for _ in range(50)]
    vocab_size, held_out = sum(len(ngram) == 1 for ngram in count(texts, 3)[0]), []
    for i, text in enumerate(texts):
        train_counts = count(texts[:i] + texts[i + 1 :], 3)
        held_out += [
            compute_bucket_and_estimates(ngrams, *train_counts, vocab_size)
            for ngrams in extract_token_ngrams(text, 3)
        ]
    buckets, estimates = (np.array(values).T for values in zip(*held_out))
    exact_weights = expectation_maximisation(buckets, estimates, np.ones(len(buckets)))
    fitted_weights = fit_corpus_weights(
        spark, table, [(doc_id, text, False) for doc_id, text in enumerate(texts)], 3
    )
    expected, actual = (
        np.log((weights[:, buckets] * estimates).sum(axis=0)).mean()
        for weights in (exact_weights, fitted_weights)
    )
    assert (
        actual == pytest.approx(expected, abs=1e-3)
        and actual > np.log(estimates.mean(axis=0)).mean() + 0.1
    )
    np.testing.assert_allclose(fitted_weights.sum(axis=0), 1)
    assert not fitted_weights[
        3, : 3 * 64
    ].any(), "an unseen context must get no weight, or probabilities would not sum to 1"


def test_expectation_maximisation_recovers_known_weights():
    estimates = np.array([[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0.0, 0.0]])
    weights = expectation_maximisation(
        np.full(4, 64), estimates, 1e7 * np.array([0.2, 0.8]) @ estimates
    )
    np.testing.assert_allclose(weights[:, 64], [0.2, 0.8], atol=1e-3)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    scores = to_sorted_pandas(queries.language_model_scores(spark, small))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum()
        > 0.9 * scores.base_score[scores.held_out].sum()
    )


def test_long_text_is_scored_without_truncation(table):
    result = score_documents(
        table([(1, generate_text(random.Random(10), 900_000))], TEXT_SCHEMA),
        F.lit(False),
    ).first()
    assert (
        result.n_tokens == result.n_known == result.train_tokens == 900_001
        and math.isfinite(result.score)
    )


def test_handles_empty_training_set_and_empty_input(table):
    assert_same_rows(
        score_documents(table([(1, "a b")], TEXT_SCHEMA), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert not score_documents(table([], TEXT_SCHEMA), F.lit(False)).collect()
