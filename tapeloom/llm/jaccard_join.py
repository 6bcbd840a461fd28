"""A self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

1. Deduplicate texts with identical shingle sets into one node and compute its MinHash signature.
2. Bucket nodes that match in an LSH band, and send only their signatures to the bucket's tiles.
3. Compare each pair's signatures incrementally, pruning it once its chance of meeting the threshold is below tolerance.
4. Send a node's shingles only to tiles where it still has candidate pairs, and verify those pairs exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm import tiles as tiling
from tapeloom.llm.columns import temp_column_name, text_key, text_or_empty
from tapeloom.llm.minhash import SIGNATURE_TYPE, MinHashScheme, build_shingle_sets
from tapeloom.llm.scratch import materialize_session_table, scratch_tables
from tapeloom.llm.tasks import (
    group_bounds,
    argsort_hashes,
    pack,
    run_bounds,
    iter_text_batches,
    unpack,
)
from tapeloom.operators.joins import join_summary
from tapeloom.workspace import broadcast_if_small, spread

_SKETCH_COLUMNS = ["digest", "n_shingles", "signature"]
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and not normalized; shingles are compared by 64-bit hash. Pairs below the
    threshold are never linked, and the false negative rate exactly at it is on the order of ``tolerance``. Buckets are
    split into blocks of about ``block_rows`` texts or ``block_shingles`` shingles, which limits task size without
    affecting results.

    A text with fewer than ``n`` words forms one shingle. A row with a null id, null text or no words is never linked.
    Rows that share an id are separate documents, and identical rows are treated as duplicates of each other.
    """

    n: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    id_column: str = "doc_id"
    text_column: str = "text"
    block_rows: int = 512
    block_shingles: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row with its id, ``class_id``, ``n_links`` and ``kept``. Other columns are ignored.

        ``class_id`` is the smallest id in the row's connected component, ``n_links`` counts the other rows directly
        linked, and ``kept`` is true if the id equals ``class_id``. A row with a null id has a null class and is kept.
        """
        classified = self._classify(docs).withColumn(
            "kept", F.col("id").eqNullSafe(F.col("class_id"))
        )
        return classified.select(
            F.col("id").alias(self.id_column), "class_id", "n_links", "kept"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`classes` keeps, with all their columns, deduplicated on id and text."""
        duplicates = self._classify(docs).filter(F.col("id") != F.col("class_id"))
        key = temp_column_name()
        dup_id = temp_column_name()
        dup_key = temp_column_name()
        duplicates = broadcast_if_small(
            duplicates.select(
                F.col("id").alias(dup_id), F.col("text_key").alias(dup_key)
            )
        )
        is_duplicate = (F.col(self.id_column) == F.col(dup_id)) & (
            F.col(key) == F.col(dup_key)
        )
        canonical_docs = docs.withColumn(key, text_key(self.text_column)).join(
            duplicates, is_duplicate, "left_anti"
        )
        return canonical_docs.dropDuplicates([self.id_column, key]).drop(key)

    def _classify(self, docs: DataFrame) -> DataFrame:
        scheme = MinHashScheme(self.threshold, self.tolerance)
        has_id = F.col(self.id_column).isNotNull()
        texts = docs.select(
            F.col(self.id_column).cast("long").alias("id"),
            text_key(self.text_column).alias("text_key"),
            text_or_empty(F.when(has_id, F.col(self.text_column))).alias("text"),
        )
        with scratch_tables(docs.sparkSession) as materialize:
            sketches = materialize(self._sketch(texts, scheme))
            nodes = materialize(
                tiling.deduplicate_to_nodes(
                    sketches.filter("n_shingles > 0"), _SKETCH_COLUMNS
                )
            )
            candidates = materialize(self._screen(nodes, scheme))
            candidate_nodes = materialize(
                nodes.join(candidates.select("node").distinct(), "node", "left_semi")
            )
            summaries = materialize(
                self._verify(
                    candidates, self._with_shingles(candidate_nodes, texts), scheme
                )
            )
            components = tiling.with_connected_components(
                sketches, nodes, ["digest"], summaries
            )
            return materialize_session_table(
                components.select("id", "text_key", "class_id", "n_links")
            )

    def _sketch(self, texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches):
                shingles, offsets = build_shingle_sets(batch["text"], self.n)
                sizes = np.diff(offsets)
                signatures = np.zeros((len(batch), scheme.n_values), SIGNATURE_TYPE)
                signatures[sizes > 0] = scheme.signatures(shingles, np.unique(offsets))
                packed = pack(signatures, np.arange(len(batch) + 1) * scheme.n_values)
                columns = [
                    batch["id"],
                    batch["text_key"],
                    _hash_shingle_sets(shingles, offsets),
                    sizes,
                    packed,
                ]
                yield pa.record_batch(columns, ["id", "text_key", *_SKETCH_COLUMNS])

        schema = (
            "id long, text_key long, digest binary, n_shingles long, signature binary"
        )
        return spread(texts).mapInArrow(compute_sketches, schema)

    def _screen(self, nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
        """Return the tile assignments of nodes that still have a candidate pair in that tile after pruning."""

        def filter_candidates(tiles: pa.Table) -> pa.Table:
            return tiling.filter_paired_rows(
                tiles.select([*tiling.ASSIGNMENT_COLUMNS, "band"]),
                _find_candidate_pairs(tiles, scheme),
            )

        band_bytes = scheme.band_width * SIGNATURE_TYPE.itemsize
        banded = nodes.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(scheme.n_bands - 1)))
        )
        band_values = F.substr(
            "signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)
        )
        # Encode the band in the bucket id so that buckets from different bands cannot collide.
        bucket_id = F.pmod(
            F.xxhash64(band_values), 2**62 // scheme.n_bands
        ) * scheme.n_bands + F.col("band")
        entries = banded.select(bucket_id.alias("group"), "node", "n_shingles")

        n_blocks = F.ceil(
            F.greatest(
                F.count("*") / self.block_rows,
                F.sum("n_shingles") / self.block_shingles,
            )
        )
        buckets = entries.groupBy("group").agg(
            F.count("*").alias("size"), n_blocks.alias("n_blocks")
        )
        shared_buckets = buckets.filter("size > 1").select(
            "group", F.least("n_blocks", "size").alias("n_blocks")
        )
        members = join_summary(
            entries.drop("n_shingles"), shared_buckets, ["group"]
        ).join(nodes.select("node", "signature"), "node")
        assignments = tiling.assign_to_tiles(members).withColumn(
            "band", F.col("group") % scheme.n_bands
        )
        return tiling.map_tiles(
            assignments, filter_candidates, f"{tiling.ASSIGNMENT_SCHEMA}, band long"
        )

    def _with_shingles(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Add ``shingles`` to the given nodes. Recomputing them is cheaper than storing them for every node."""

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches):
                shingle_sets = build_shingle_sets(batch["text"], self.n)
                digest_matches = pc.equal(
                    _hash_shingle_sets(*shingle_sets), batch["digest"]
                )
                yield pa.record_batch(
                    {"node": batch["node"], "shingles": pack(*shingle_sets)}
                ).filter(digest_matches)

        lookup = broadcast_if_small(
            nodes.select(F.col("first_id").alias("id"), "node", "digest")
        )
        shingles = (
            texts.drop("text_key")
            .join(lookup, "id")
            .mapInArrow(compute_shingles, "node long, shingles binary")
        )
        return nodes.select("node", "copies", "signature").join(
            shingles.dropDuplicates(["node"]), "node"
        )

    def _verify(
        self, assignments: DataFrame, nodes: DataFrame, scheme: MinHashScheme
    ) -> DataFrame:
        def verify_candidates(tiles: pa.Table) -> pa.Table:
            return tiling.summarise_links(
                tiles, _find_verified_pairs(tiles, scheme, self.threshold)
            )

        return tiling.map_tiles(
            assignments.join(nodes, "node"), verify_candidates, tiling.SUMMARY_SCHEMA
        )


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _find_candidate_pairs(
    tiles: pa.Table, scheme: MinHashScheme
) -> Iterator[tiling.Pairs]:
    """Yield the pairs that pass pruning, skipping any already handled by an earlier band."""
    signatures = unpack(tiles["signature"], SIGNATURE_TYPE)[0].reshape(len(tiles), -1)
    bands = tiles["band"].to_numpy()
    for left, right in tiling.iter_tile_pairs(tiles):
        is_first_match = scheme.first_agree_in(signatures, left, right, bands[left])
        yield scheme.prune(signatures, left[is_first_match], right[is_first_match])


def _find_verified_pairs(
    tiles: pa.Table, scheme: MinHashScheme, threshold: float
) -> Iterator[tiling.Pairs]:
    shingles, offsets = unpack(tiles["shingles"], np.uint64)
    sizes = np.diff(offsets)
    bounds = group_bounds(tiles, tiling.TILE_KEYS)
    cached_tile, bits = None, None
    for left, right in _find_candidate_pairs(tiles, scheme):
        overlap = np.empty(len(left), np.int64)
        tile_indices = np.searchsorted(bounds, left, side="right") - 1
        for start, stop in pairwise(run_bounds(tile_indices).tolist()):
            tile = tile_indices[start]
            if tile != cached_tile:
                cached_tile = tile
                bits = _build_shingle_bitsets(
                    shingles, offsets[bounds[tile] : bounds[tile + 1] + 1]
                )
            overlap[start:stop] = _count_common_bits(
                bits, left[start:stop] - bounds[tile], right[start:stop] - bounds[tile]
            )
        is_match = overlap / (sizes[left] + sizes[right] - overlap) >= threshold
        yield left[is_match], right[is_match]


def _build_shingle_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode consecutive shingle sets as bitsets, with one bit per shingle that appears in at least two sets."""
    shingles = shingles[offsets[0] : offsets[-1]]
    order = argsort_hashes(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    rows = np.arange(len(offsets) - 1).repeat(np.diff(offsets))[
        order[(doc_freqs > 1).repeat(doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    positions = np.arange(len(doc_freqs), dtype=np.uint64).repeat(doc_freqs)
    bits = np.zeros((len(offsets) - 1, len(doc_freqs) // 64 + 1), dtype=np.uint64)
    np.add.at(
        bits.reshape(-1),
        rows * bits.shape[1] + (positions // 64).view(np.int64),
        np.uint64(1) << positions % 64,
    )
    return bits


def _count_common_bits(
    bits: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    batch_size = max(1, _CELLS_PER_BATCH // bits.shape[1])
    batches = [
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ]
    return np.concatenate(
        [
            np.bitwise_count(bits[left[batch]] & bits[right[batch]]).sum(axis=1)
            for batch in batches
        ]
    )
