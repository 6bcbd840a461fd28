"""Log-odds of words in toxic versus clean text, with a Dirichlet prior (Monroe et al., 2008)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.scratch import Store
from tapeloom.llm.tasks import pack, run_bounds, iter_text_batches, unpack
from tapeloom.llm.words import Words, split_words

# A word with no exact match falls back to its longest prefix in the lexicon, which covers inflected forms.
STEM_LENGTHS = (3, 4, 5, 7)
WHOLE_WORD = 0
MAX_WORD_LENGTH = 64

# Non-ASCII quotation marks, dashes and other punctuation.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿·。、，！？"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    (string.punctuation + string.ascii_uppercase).encode(),
    (" " * len(string.punctuation) + string.ascii_lowercase).encode(),
)


class Lexicon(NamedTuple):
    """Terms and their log-odds, keyed by stem length, with a default log-odds for unmatched words."""

    entries: dict[int, tuple[pa.Array, np.ndarray]]
    background: float = 0.0

    def token_scores(self, words: Words) -> np.ndarray:
        """Return the log-odds of each word."""
        scores = np.full(len(words.vocabulary), self.background)
        for length in (*STEM_LENGTHS, WHOLE_WORD):
            terms, log_odds = self.entries[length]
            if len(terms):
                lookup_keys = (
                    pc.utf8_slice_codeunits(words.vocabulary, 0, length)
                    if length
                    else words.vocabulary
                )
                indices = pc.index_in(lookup_keys, terms).fill_null(-1).to_numpy()
                scores = np.where(indices >= 0, log_odds[indices], scores)
        return scores[words.codes]


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace ASCII punctuation with spaces and lowercase A-Z, preserving byte offsets."""
    data, offsets = unpack(texts, np.uint8)
    return pack(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
        offsets,
    ).view(pa.string())


def split_normalized_words(cleaned_texts: pa.Array) -> Words:
    """Split :func:`replace_punctuation` output into fully lowercased words, trimming surrounding punctuation."""
    words = split_words(cleaned_texts)
    return words._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    )


class TermCounts(NamedTuple):
    """Per-term and total word counts, indexed by ``[..., fold, is_toxic]``.

    Each word is counted once per document, so repetitive text does not inflate the counts.
    """

    terms: pa.Array
    stem_lengths: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def gather(
        cls, examples: DataFrame, n_folds: int, max_terms: int, store: Store
    ) -> TermCounts:
        """Collect the ``max_terms`` terms most associated with toxicity in ``text``, ``fold`` and ``toxic`` rows."""
        count_columns = [f"cell_{cell}" for cell in range(2 * n_folds)]

        def count_document_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches):
                words = split_normalized_words(replace_punctuation(batch["text"]))
                doc_indices = np.arange(len(batch)).repeat(np.diff(words.offsets))
                word_doc_keys = np.sort(
                    words.codes.astype(np.int64) * len(batch) + doc_indices
                )
                codes, doc_indices = np.divmod(
                    word_doc_keys[run_bounds(word_doc_keys)[:-1]], len(batch)
                )
                cell_ids = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
                    doc_indices
                ]
                vocab_size = len(words.vocabulary)
                counts = [
                    np.bincount(codes[cell_ids == cell], minlength=vocab_size)
                    for cell in range(len(count_columns))
                ]
                yield pa.record_batch(
                    [words.vocabulary, *counts], ["word", *count_columns]
                )

        sums = [F.sum(name).alias(name) for name in count_columns]
        partial_counts = examples.mapInArrow(
            count_document_frequencies,
            ", ".join(["word string", *(f"{name} long" for name in count_columns)]),
        )
        words = store(
            partial_counts.filter(F.length("word").between(1, MAX_WORD_LENGTH))
            .groupBy("word")
            .agg(*sums)
        )
        totals = np.array([total or 0 for total in words.agg(*sums).first()]).reshape(
            n_folds, 2
        )

        length = F.col("stem_length")
        toxic_rate = float(totals[:, 1].sum() / max(totals.sum(), 1))
        stems = words.withColumn(
            "stem_length", F.explode(F.lit([WHOLE_WORD, *STEM_LENGTHS]))
        )
        term = (
            F.when(length == WHOLE_WORD, F.col("word"))
            .otherwise(F.left("word", length))
            .alias("term")
        )
        terms = (
            stems.filter(F.length("word") >= length).groupBy(term, length).agg(*sums)
        )
        toxic_count = sum(map(F.col, count_columns[1::2]))
        total_count = sum(map(F.col, count_columns))
        residual = (toxic_count - toxic_rate * total_count) / F.sqrt(total_count)
        top_terms = (
            terms.filter(residual > 0)
            .orderBy(residual.desc(), "term", length)
            .limit(max_terms)
            .toArrow()
        )
        counts = np.stack(
            [top_terms[name].to_numpy() for name in count_columns], axis=1
        ).reshape(len(top_terms), n_folds, 2)
        return cls(
            top_terms["term"].combine_chunks(),
            top_terms["stem_length"].to_numpy(),
            counts,
            totals,
        )

    def lexicon(
        self, folds: np.ndarray, prior_count: float, min_log_odds: float, min_z: float
    ) -> Lexicon:
        """Build a lexicon of terms that meet the log-odds and significance thresholds in the given folds.

        The prior adds ``prior_count`` pseudocounts per term, split by the overall class proportions. ``min_z`` applies
        to the square root of the likelihood-ratio statistic, which stays reliable for zero counts. A stem is scored
        only on words that would fall back to it, so it is dropped once its toxic words have their own entries.
        """
        counts = self.counts[:, folds].sum(axis=1)
        totals = self.totals[folds].sum(axis=0) + 1
        class_priors, entries = totals / totals.sum(), {}
        selected = np.zeros(len(counts), dtype=bool)
        for length in (WHOLE_WORD, *reversed(STEM_LENGTHS)):
            rows = np.flatnonzero(self.stem_lengths == length)
            terms = self.terms.take(rows)
            if length:
                stems = pc.utf8_slice_codeunits(self.terms.filter(selected), 0, length)
                indices = pc.index_in(stems, terms).fill_null(-1).to_numpy()
                np.subtract.at(
                    counts, rows[indices[indices >= 0]], counts[selected][indices >= 0]
                )
            observed = counts[rows]
            log_odds = np.diff(
                np.log((observed + prior_count * class_priors) / totals), axis=1
            )[:, 0]
            expected = np.maximum(observed.sum(axis=1, keepdims=True), 1) * class_priors
            deviance = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
                axis=1
            )
            selected[rows] = (log_odds >= min_log_odds) & (deviance >= min_z**2)
            entries[length] = terms.filter(selected[rows]), log_odds[selected[rows]]
        return Lexicon(entries)
