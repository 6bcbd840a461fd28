"""Corpus-wide n-gram counts, joined back to each token without hot keys or broadcasts.

Texts are tokenised once into *blocks* of a few megabytes. For each order, n-gram counts are pre-aggregated per block
and hash-partitioned into buckets. Each bucket sums them and returns only the totals to each block, in the original key
order. Even the most frequent word therefore costs one entry per block. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm import tasks
from tapeloom.llm.scratch import Store
from tapeloom.llm.words import extend_hashes, hash_strings, split_words
from tapeloom.operators.joins import stack
from tapeloom.workspace import (
    repartition_round_robin_by_key,
    repartition_by_keys,
    spread,
)

# Words never contain whitespace, so neither sentinel can be a real word.
_START, _END = hash_strings(pa.array([" start", " end"]))

_BLOCK_SCHEMA = "ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, codes binary"


class TokenBlock(NamedTuple):
    """A batch of tokenised documents: IDs, training flags (``trains``), lengths in tokens, and token hashes."""

    ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, row_index: int) -> TokenBlock:
        ids, train_mask, lengths = (
            rows[name][row_index].values for name in ("ids", "trains", "lengths")
        )
        byte_planes = np.frombuffer(
            rows["codes"][row_index].as_buffer(), np.uint8
        ).reshape(4, -1)
        codes = np.stack(list(byte_planes), axis=1).view("<i4").ravel()
        tokens = np.frombuffer(rows["vocabulary"][row_index].as_py(), np.uint64)[codes]
        return cls(ids, np.asarray(train_mask), lengths.to_numpy(), tokens)

    def previous(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[tasks.lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def sorted_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams, sorted by hash."""
        keys = self.tokens
        for _ in range(1, n):
            keys = extend_hashes(self.previous(keys, _START), self.tokens)
        positions = tasks.argsort_hashes(keys)
        return positions, keys[positions]

    def token_counts(self, n: int, totals: np.ndarray, without_own: bool) -> np.ndarray:
        """Return the training count of the n-gram ending at each token, optionally excluding its own document."""
        positions, keys = self.sorted_ngrams(n)
        sorted_counts = totals.astype(np.float64).repeat(
            np.diff(tasks.run_bounds(keys))
        )
        if without_own:
            doc_indices = np.arange(len(self.lengths), dtype=np.int32).repeat(
                self.lengths
            )[positions]
            run_lengths = np.diff(tasks.run_bounds(keys, doc_indices))
            sorted_counts -= run_lengths.repeat(run_lengths) * self.trains[doc_indices]
        counts = np.empty(len(positions))
        counts[positions] = sorted_counts
        return counts


class CorpusSize(NamedTuple):
    """Document, token and distinct token counts of the training set."""

    n_documents: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class CountedCorpus:
    """Tokenised blocks with the training counts of their n-grams, for every order up to ``order``."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    size: CorpusSize

    @classmethod
    def build(
        cls, texts: DataFrame, order: int, tokens_per_bucket: int, store: Store
    ) -> CountedCorpus:
        """Tokenise rows of ``id``, ``text`` and ``trains``, and count n-grams where ``trains`` is true."""
        blocks = spread(texts).mapInArrow(_tokenise, _BLOCK_SCHEMA)
        blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        documents = blocks.select(F.inline(F.arrays_zip("trains", "lengths")))
        stats = documents.agg(
            F.sum("lengths"),
            F.count_if("trains"),
            F.sum(F.when(F.col("trains"), F.col("lengths"))),
        )
        total_tokens, n_documents, n_tokens = (value or 0 for value in stats.first())

        n_buckets = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            total_tokens // tokens_per_bucket,
        )
        # Materialize one order at a time, highest first, to minimise peak disk usage.
        ngram_totals = stack(
            [
                store(
                    _aggregate_ngram_counts(
                        blocks, n, n_buckets, _count_dtype(n_tokens)
                    )
                )
                for n in range(order, 0, -1)
            ]
        )
        n_distinct = ngram_totals.filter("n = 1").agg(F.sum("n_new")).first()[0] or 0
        return cls(
            blocks, ngram_totals, order, CorpusSize(n_documents, n_tokens, n_distinct)
        )

    def map_blocks(
        self, function: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``function`` to each block and its per-order totals, as used by :meth:`TokenBlock.token_counts`."""
        orders = range(1, self.order + 1)
        dtype = _count_dtype(self.size.n_tokens)

        def apply_to_block(block: pa.Table, ngram_totals: pa.Table) -> pa.Table:
            by_order = (
                ngram_totals.filter(pc.equal(ngram_totals["n"], n)).sort_by("bucket")
                for n in orders
            )
            return function(
                TokenBlock.from_row(block, 0),
                [tasks.unpack(rows["totals"], dtype)[0] for rows in by_order],
            )

        blocks, ngram_totals = (
            repartition_by_keys(df, "block").groupBy("block")
            for df in (self.blocks, self.answers)
        )
        return blocks.cogroup(ngram_totals).applyInArrow(apply_to_block, schema)


def _count_dtype(n_tokens: int) -> np.dtype:
    return np.min_scalar_type(n_tokens)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tasks.iter_text_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary)).astype(
            "<i4"
        )
        per_document = {
            "ids": batch["id"],
            "trains": batch["trains"],
            "lengths": np.diff(words.offsets) + 1,
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(batch)], values)
                    for name, values in per_document.items()
                },
                "vocabulary": [
                    np.append(hash_strings(words.vocabulary), _END).tobytes()
                ],
                # Byte-shuffle the codes to roughly halve their compressed size.
                "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
            }
        )


def _aggregate_ngram_counts(
    blocks: DataFrame, n: int, n_buckets: int, dtype: np.dtype
) -> DataFrame:
    """Compute each block's n-gram ``totals`` by bucket. ``n_new`` sums to the number of distinct training n-grams."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                block = TokenBlock.from_row(batch, row_index)
                positions, keys = block.sorted_ngrams(n)
                starts = tasks.run_bounds(keys)[:-1]
                counts = np.add.reduceat(
                    block.trains.repeat(block.lengths)[positions], starts, dtype=dtype
                )
                buckets = tasks.hash_buckets(keys[starts], n_buckets)
                bounds = tasks.run_bounds(buckets)
                yield pa.record_batch(
                    {
                        "block": np.full(len(bounds) - 1, block_id),
                        "bucket": buckets[bounds[:-1]].astype(np.int32),
                        "keys": tasks.pack(keys[starts], bounds),
                        "counts": tasks.pack(counts, bounds),
                    }
                )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys, offsets = tasks.unpack(partial_counts["keys"], np.uint64)
        sort_indices = tasks.argsort_hashes(keys)
        bounds = tasks.run_bounds(keys[sort_indices])
        sums = np.add.reduceat(
            tasks.unpack(partial_counts["counts"], dtype)[0][sort_indices],
            bounds[:-1],
            dtype=dtype,
        )
        totals = np.empty(len(keys), dtype)
        n_distinct = np.zeros(len(partial_counts), np.int64)
        totals[sort_indices], n_distinct[0] = sums.repeat(
            np.diff(bounds)
        ), np.count_nonzero(sums)
        columns = [
            partial_counts["block"],
            partial_counts["bucket"],
            tasks.pack(totals, offsets),
            n_distinct,
        ]
        return pa.table(columns, ["block", "bucket", "totals", "n_new"])

    partial_counts = repartition_round_robin_by_key(
        blocks.mapInArrow(
            compute_partial_counts, "block long, bucket int, keys binary, counts binary"
        ),
        "bucket",
    )
    ngram_totals = partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "block long, bucket int, totals binary, n_new long"
    )
    return ngram_totals.withColumn("n", F.lit(n))
