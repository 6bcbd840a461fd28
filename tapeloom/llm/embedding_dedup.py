"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with error bounds.

A unit vector ``u`` is quantized to ``scale * codes`` with a known L2 ``error``. By Cauchy-Schwarz, the dot product of
two quantized vectors is within ``error_u + (1 + error_u) * error_v`` of the true cosine similarity. Only the codes are
replicated to every tile. A full vector is sent only to tiles where that bound cannot rule out one of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_matrix
from tapeloom.llm import tiles as tiling
from tapeloom.llm.columns import is_finite_vector, expand_struct
from tapeloom.llm.scratch import materialize_session_table, scratch_tables
from tapeloom.llm.tasks import (
    group_bounds,
    lengths_to_offsets,
    reduce_over_runs,
    pack,
    unpack,
)
from tapeloom.operators.joins import with_group_aggregates

_QUANTIZED_COLUMNS = ["codes", "scale", "error"]
_MAX_QUANTIZED_VALUE = 127
_ROWS_PER_MATMUL = 256
_COMPONENTS_PER_BATCH = 1 << 20

# Tolerance for double-precision rounding error in the bounds and cosine similarities.
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_rows: int = 4096,
) -> DataFrame:
    """Link vectors that share a label and have a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows directly linked), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own). Other columns are ignored.
    Without a ``label_column``, all vectors are compared.

    A row is never linked if its id, label or vector is null, or if the vector is empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked to each other. A row with a null id has a null
    component and is kept. Identical rows are treated as duplicates of each other and get the same result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    label = F.col(label_column) if label_column else F.lit(0)
    is_valid = (
        F.col(id_column).isNotNull()
        & label.isNotNull()
        & is_finite_vector(vector_column)
    )
    vector = F.when(
        is_valid & F.exists(vector_column, lambda x: x != 0), F.col(vector_column)
    )
    df = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        label.alias("label"),
        vector.alias("vector"),
    )

    def filter_candidates(tiles: pa.Table) -> pa.Table:
        candidate_pairs = (
            pairs
            for tile in _iter_tiles(tiles)
            for pairs in _find_candidate_pairs(*tile, threshold)
        )
        return tiling.filter_paired_rows(
            tiles.select(tiling.ASSIGNMENT_COLUMNS), candidate_pairs
        )

    def verify_candidates(tiles: pa.Table) -> pa.Table:
        links = (
            pairs
            for tile in _iter_tiles(tiles)
            for pairs in _find_verified_pairs(*tile, threshold)
        )
        return tiling.summarise_links(tiles, links)

    with scratch_tables(vectors.sparkSession) as materialize:
        nodes = tiling.deduplicate_to_nodes(
            df.filter(F.col("vector").isNotNull()), ["label", "vector"]
        )
        nodes = expand_struct(
            nodes,
            F.arrow_udf(quantise, "codes binary, scale double, error double")("vector"),
        )
        nodes = materialize(nodes.withColumn("dimension", F.size("vector")))

        aggs = {"group": F.min("node"), "n_blocks": F.ceil(F.count("*") / block_rows)}
        members = with_group_aggregates(nodes, ["label", "dimension"], aggs).select(
            "node", *aggs, *_QUANTIZED_COLUMNS
        )
        candidates = tiling.map_tiles(
            tiling.assign_to_tiles(members), filter_candidates, tiling.ASSIGNMENT_SCHEMA
        )
        candidate_vectors = candidates.join(
            nodes.select("node", "copies", "vector", *_QUANTIZED_COLUMNS), "node"
        )
        summaries = materialize(
            tiling.map_tiles(
                candidate_vectors, verify_candidates, tiling.SUMMARY_SCHEMA
            )
        )

        components = tiling.with_connected_components(
            df, nodes, ["label", "vector"], summaries
        )
        result = components.select(
            "id", "n_links", "class_id", F.col("id").eqNullSafe(F.col("class_id"))
        )
        return materialize_session_table(
            result.toDF(id_column, "n_links", "component_id", "kept")
        )


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalize and quantize finite, non-zero vectors, returning their int8 ``codes``, ``scale`` and ``error``."""
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    values = vectors.flatten().to_numpy().astype(np.float64)
    values = (
        values
        / reduce_over_runs(np.maximum, np.abs(values), offsets)
        * _MAX_QUANTIZED_VALUE
    )
    codes = np.rint(values)
    scale = 1 / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    error = scale * np.sqrt(np.add.reduceat((values - codes) ** 2, offsets[:-1]))
    return pa.StructArray.from_arrays(
        [pack(codes.astype(np.int8), offsets), scale, error], _QUANTIZED_COLUMNS
    )


def _iter_tiles(tiles: pa.Table) -> Iterator[tuple[pa.Table, int]]:
    for start, stop in pairwise(group_bounds(tiles, tiling.TILE_KEYS).tolist()):
        yield tiles[start:stop], start


def _find_candidate_pairs(
    tile: pa.Table, row_offset: int, threshold: float
) -> Iterator[tiling.Pairs]:
    """Yield the pairs in a tile whose cosine similarity upper bound, computed from the codes, meets the threshold."""
    codes = unpack(tile["codes"], np.int8)[0].reshape(len(tile), -1)
    # BLAS has no integer matmul, but floats represent integer sums exactly as long as they fit in the mantissa.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24 else np.float64
    )
    scale = tile["scale"].to_numpy()
    error = tile["error"].to_numpy()
    starts, stops = tiling.comparison_ranges(tile)
    for batch_start in range(0, np.count_nonzero(starts < stops), _ROWS_PER_MATMUL):
        row_slice = slice(batch_start, batch_start + _ROWS_PER_MATMUL)
        col_slice = slice(starts[batch_start], None)
        upper_bound = (codes[row_slice] @ codes[col_slice].T) * np.outer(
            scale[row_slice], scale[col_slice]
        )
        upper_bound += np.outer(1 + error[row_slice], error[col_slice])
        left, right = np.nonzero(
            upper_bound >= threshold - _ROUNDING_TOLERANCE - error[row_slice, None]
        )
        left = left + row_slice.start
        right = right + col_slice.start
        in_range = right >= starts[left]
        yield left[in_range] + row_offset, right[in_range] + row_offset


def _find_verified_pairs(
    tile: pa.Table, row_offset: int, threshold: float
) -> Iterator[tiling.Pairs]:
    vectors = to_matrix(tile["vector"]).astype(np.float64)
    # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
    for left_indices, right_indices in _find_candidate_pairs(tile, 0, threshold):
        for start in range(0, len(left_indices), batch_size):
            left = left_indices[start : start + batch_size]
            right = right_indices[start : start + batch_size]
            cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
                sq_norms[left] * sq_norms[right]
            )
            yield left[cosines >= threshold] + row_offset, right[
                cosines >= threshold
            ] + row_offset
