"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed to minimise the sum
of N(g)^2. This keeps a sequence available for every piece size, so nearly all sequences end up completely full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import expand_ranges
from tapeloom.llm.columns import text_or_empty
from tapeloom.llm.scratch import materialize_session_table
from tapeloom.llm.tasks import (
    iter_group_slices,
    lengths_to_offsets,
    pack,
    iter_text_batches,
)
from tapeloom.llm.token_ids import Encoder
from tapeloom.workspace import repartition_by_keys, spread

SEQUENCE_TOKENS = 4096


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text, append ``end_id``, and split documents longer than ``capacity`` into pieces of that size.

    Returns one row per piece: the document ID, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and the packed ``ids``. Other columns are ignored. Null or empty text yields one piece containing only
    ``end_id``. Each input row is a separate document, even if its ID is null or duplicated.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            ids, offsets = encoder(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            doc_indices, pieces = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
            )
            lengths = np.minimum(doc_lengths[doc_indices] - pieces * capacity, capacity)
            packed_ids = pack(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            columns = [
                batch["id"].take(doc_indices),
                pieces.astype(np.int32),
                pieces * capacity,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    pieces = spread(texts).mapInArrow(
        encode_and_split, "id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, replacing those columns if present.

    Rows are hashed into shards of about ``shard_pieces`` rows, so all shards have a similar length distribution, and
    streamed through one packer per shard. Pieces are contiguous within a sequence. The job fails if a length is null
    or outside the range 1 to ``capacity``.

    Long pieces are packed first so that short ones can fill the gaps. Within each log2 length bin, rows are ordered by
    hash because long runs of equal lengths make the algorithm open unnecessary sequences.
    """
    # Nest the input columns in a struct to avoid name collisions. The packers only need the lengths.
    row = F.struct("*").alias("row")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = pieces.drop("sequence_id", "offset").select(
        row, row_id, "length", F.xxhash64("*").alias("tie_break")
    )
    indexed = materialize_session_table(indexed)
    n_shards = max(1, math.ceil(indexed.count() / shard_pieces))

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), shard_batches in groupby(
            iter_group_slices(batches, ["shard"]), key=lambda item: item[0]
        ):
            packer = SumOfSquaresPacker(capacity)
            for _, batch in shard_batches:
                sequence_ids, offsets = np.array(
                    [*map(packer.place, batch["length"].to_pylist())]
                ).T
                columns = [batch["serial"], sequence_ids * n_shards + shard, offsets]
                yield pa.record_batch(columns, ["serial", "sequence_id", "offset"])

    sharded = repartition_by_keys(
        indexed.drop("row").withColumn("shard", F.pmod(F.xxhash64("serial"), n_shards)),
        "shard",
    )
    sorted_pieces = sharded.sortWithinPartitions(
        "shard", F.ceil(F.log2(F.col("length") / capacity)).desc(), "tie_break"
    )
    assignments = sorted_pieces.mapInArrow(
        assign_sequences, "serial long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, packed ``ids``, and ``pieces`` sorted by offset."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", id_column, "piece", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )


class SumOfSquaresPacker:
    """Online bin packer for one shard. Open sequences are indexed by gap (remaining capacity)."""

    def __init__(self, capacity: int) -> None:
        self._capacity, self._n_sequences = capacity, 0
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares from removing or adding a sequence at each gap size. Empty and full
        # sequences are not counted.
        self._leaving = np.full(capacity + 1, np.inf)
        self._entering = np.ones(capacity + 1)
        self._leaving[capacity] = self._entering[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence ID and offset. Ties are broken by the smallest gap."""
        if length is None or not 1 <= length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens can't go in a sequence of {self._capacity}"
            )
        new_gap = int((self._leaving[length:] + self._entering[:-length]).argmin())
        gap = new_gap + length
        if gap == self._capacity:
            sequence_id, self._n_sequences = self._n_sequences, self._n_sequences + 1
        else:
            sequence_id = self._open[gap].pop()
            self._recount(gap)
        if new_gap:
            self._open[new_gap].append(sequence_id)
            self._recount(new_gap)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap], self._entering[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count
