"""Exact top-k inner product search using cover trees over query and data blocks.

Each block is indexed once. Each pair of query tree and data tree (a tile) is then searched in a single task, which
emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.columns import is_finite_vector
from tapeloom.llm.cover_tree import CoverTree, find_top_k_candidates
from tapeloom.workspace import repartition_by_keys

_TILE_KEYS = ["dimension", "query_block", "data_block"]
_MATCH_COLUMNS = ["query_id", "query_key", "id", "score"]

# Names and dtypes of the arrays serialized for each indexed block. Block rows are sorted by id.
_TREE_ARRAYS = {
    "ids": np.int64,
    "keys": np.int64,
    "points": np.int64,
    "centres": np.int64,
    "radii": np.float64,
    "child_offsets": np.int64,
}


def to_integers(vector: Column | str, scale: float) -> Column:
    """Quantize each component as ``floor(scale * x)`` in double precision. Return null unless all are finite."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches by integer inner product as ``query_id``, ``rank``, the id and ``score``.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns all of them. With
    ``exclude_own_id``, rows that share the query's id are excluded from its results. Other columns are ignored.

    Rows with a null id, vector or component are dropped, and only vectors of the same dimension are compared.
    Duplicate data rows are separate candidates, duplicate queries are deduplicated, and queries with the same id but
    different vectors are ranked separately. The job fails if a score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, data = (
        _filter_valid_rows(df, id_column, vector_column) for df in (queries, data)
    )
    n_query_blocks, n_data_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, data)
    )
    query_trees = _build_cover_trees(queries, n_query_blocks, max_copies=1).toDF(
        "dimension", "query_block", "query_tree"
    )
    data_trees = _build_cover_trees(data, n_data_blocks, max_copies=k).toDF(
        "dimension", "data_block", "data_tree"
    )
    query_trees = query_trees.withColumn(
        "data_block", _explode_block_ids(n_data_blocks)
    )
    data_trees = data_trees.withColumn(
        "query_block", _explode_block_ids(n_query_blocks)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_tree, data_tree in zip(
                batch["query_tree"], batch["data_tree"], strict=True
            ):
                yield _search_tile(query_tree, data_tree, k, exclude_own_id)

    tiles = repartition_by_keys(query_trees, *_TILE_KEYS).join(
        repartition_by_keys(data_trees, *_TILE_KEYS).hint("merge"), _TILE_KEYS
    )
    matches = tiles.mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).filter(f"rank <= {k}")


def _filter_valid_rows(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    if df.schema[vector_column].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_column} must hold integers; see to_integers")
    df = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def _build_cover_trees(df: DataFrame, n_blocks: int, max_copies: int) -> DataFrame:
    """Build one cover tree per dimension and block, capping duplicates at the ``max_copies`` a result can contain."""

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("key", "ascending")])
        block = block.take(
            np.arange(len(block)).repeat(np.minimum(block["count"], max_copies))
        )
        shape = len(block), block["dimension"][0].as_py()
        points = block["vector"].combine_chunks().flatten().to_numpy().reshape(shape)
        arrays = [
            block["id"].to_numpy(),
            block["key"].to_numpy(),
            *CoverTree.build(points),
        ]
        buffers = [
            [array.astype(dtype).tobytes()]
            for array, dtype in zip(arrays, _TREE_ARRAYS.values(), strict=True)
        ]
        tree = pa.StructArray.from_arrays(buffers, list(_TREE_ARRAYS))
        return block.select(["dimension", "block"])[:1].append_column("tree", tree)

    key_columns = {"key": F.xxhash64("vector"), "dimension": F.size("vector")}
    distinct = df.groupBy("id", "vector").count().withColumns(key_columns)
    blocks = repartition_by_keys(
        distinct.withColumn("block", F.pmod(F.xxhash64("id", "key"), n_blocks)),
        "dimension",
        "block",
    )
    fields = ", ".join(f"{name}: binary" for name in _TREE_ARRAYS)
    return blocks.groupBy("dimension", "block").applyInArrow(
        build_tree, f"dimension int, block long, tree struct<{fields}>"
    )


def _unpack_tree(packed: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    ids, keys, points, *nodes = (
        np.frombuffer(packed[name].as_py(), dtype)
        for name, dtype in _TREE_ARRAYS.items()
    )
    return (
        ids,
        keys,
        CoverTree(points.reshape(len(ids), len(points) // len(ids)), *nodes),
    )


def _search_tile(
    packed_query_tree: pa.StructScalar,
    packed_data_tree: pa.StructScalar,
    k: int,
    exclude_own_id: bool,
) -> pa.RecordBatch:
    query_ids, query_keys, query_tree = _unpack_tree(packed_query_tree)
    ids, _, data_tree = _unpack_tree(packed_data_tree)
    # Over-fetch so that k rows remain after self-matches are excluded.
    fetch_k = k + exclude_own_id * int(np.unique_counts(ids).counts.max())
    matches = []
    for query_idx, data_idx in find_top_k_candidates(query_tree, data_tree, fetch_k):
        data_idx = np.sort(data_idx)
        left = query_tree.points[query_idx]
        right = data_tree.points[data_idx].T
        if (
            np.abs(left.astype(np.float64) @ right.astype(np.float64)).max()
            >= 0.999 * 2**63
        ):
            raise OverflowError(
                "an inner product does not fit 64 bits; scale the vectors down"
            )
        scores = left @ right
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :fetch_k]
        is_eligible = (ids[data_idx[top_idx]] != query_ids[query_idx, None]) | (
            not exclude_own_id
        )
        rows, ranks = np.nonzero(is_eligible & (is_eligible.cumsum(axis=1) <= k))
        cols = top_idx[rows, ranks]
        matches.append(
            [
                query_ids[query_idx[rows]],
                query_keys[query_idx[rows]],
                ids[data_idx[cols]],
                scores[rows, cols],
            ]
        )
    return pa.record_batch(list(np.concatenate(matches, axis=1)), _MATCH_COLUMNS)
