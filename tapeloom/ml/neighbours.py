"""Nearest-neighbour joins between DataFrames with ``id`` and ``point`` columns.

The space is partitioned into balanced cells, fitted on a sample. Each query first searches its own cell to bound its
search radius, then probes only the other cells that could contain a closer neighbour. Duplicate points are queried once
and indexed at most ``k + 1`` times, so even a third of all rows sharing one location adds no cost.

The result is an edge table: ``id``, ``peer_rank`` (1-based), ``peer_id`` and ``distance``. Ties go to the lower id. The
exact search treats squared distances equal to nine decimals as ties, so floating-point error can't change the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import rebatch, to_list_array, to_matrix
from tapeloom.functions.vectors import literal_array, map_vectors, squared_distance
from tapeloom.ml.clustering import Codebook
from tapeloom.ml.space import (
    BoxIndex,
    FlatIndex,
    SplitTree,
    squared_distances,
    pad_radius,
)
from tapeloom.operators.joins import join_summary
from tapeloom.operators.ordering import top_rows
from tapeloom.operators.sampling import sample_rows
from tapeloom.workspace import (
    materialize,
    repartition_by_keys,
    get_shuffle_partitions,
    create_local_dataframe,
)

TIE_DECIMALS = 9
EDGE_SCHEMA = "id bigint, peer_rank int, peer_id bigint, distance double"

_MAX_TREE_DEPTH = 15
_SAMPLE_PER_CELL = 32
_MAX_CENTROIDS = 16_384
_RECALL_PROBES = 200
_PROBES_PER_STEP = 2_048
_SEARCH_RESULT_SCHEMA = "point array<double>, reach double, visits array<int>, peers array<struct<key double, id bigint, gap double>>"


def nearest_neighbours(
    points: DataFrame,
    k: int,
    queries: DataFrame | None = None,
    points_per_cell: int = 100_000,
) -> DataFrame:
    """Find the exact ``k`` nearest ``points`` for each query. Without queries, self-join and exclude self-matches."""
    return _search(
        points, k, queries, partial(_KDTreeCells.fit, points_per_cell=points_per_cell)
    )


def approximate_neighbours(
    points: DataFrame, k: int, queries: DataFrame | None = None, recall: float = 0.96
) -> DataFrame:
    """Approximate :func:`nearest_neighbours` for high-dimensional data at a target ``recall``. Distances are exact."""
    return _search(points, k, queries, partial(_KMeansCells.fit, recall=recall))


def neighbours_within(
    points: DataFrame, queries: DataFrame, n_dims: int, radius: float
) -> DataFrame:
    """Return unranked edges from each query to every point within ``radius``, for low-dimensional data.

    The join is on adjacent grid cells, so its cost scales with the output size. In dense regions the output itself is
    quadratic; prefer :func:`nearest_neighbours` there.
    """
    cell = F.transform("point", lambda x: F.floor(x / radius))
    offsets = literal_array(list(product((-1, 0, 1), repeat=n_dims)), "array<int>")
    adjacent_cell = F.explode(
        F.transform(
            offsets,
            lambda offset: F.zip_with(cell, offset, lambda coord, delta: coord + delta),
        )
    )
    indexed = points.select(
        cell.alias("cell"), F.col("id").alias("peer_id"), F.col("point").alias("peer")
    )
    pairs = queries.select("id", "point", adjacent_cell.alias("cell")).join(
        indexed, "cell"
    )
    edges = pairs.select(
        "id",
        "peer_id",
        F.sqrt(squared_distance("point", "peer", n_dims)).alias("distance"),
    )
    return edges.filter(F.col("distance") <= radius)


def assign_regions(points: DataFrame, points_per_region: int = 50_000) -> DataFrame:
    """Assign each ``id`` to a spatial ``region`` that also contains most of its neighbours.

    Regions come from median splits of a sample and hold up to about ``points_per_region`` points. A region that is
    oversized because of duplicate points is split further by id.
    """
    points = points.select("id", "point")
    n_points = points.count()
    if not n_points:
        return points.select("id", F.lit(0).cast("long").alias("region"))
    n_cells = max(
        n_points / points_per_region,
        min(4 * get_shuffle_partitions(points.sparkSession), n_points / 500),
        1,
    )
    depth = min(math.ceil(math.log2(n_cells)), _MAX_TREE_DEPTH)
    sample = sample_rows(
        points, ["id"], _SAMPLE_PER_CELL * 2**depth, 0, n_points
    ).toArrow()
    tree = SplitTree.by_medians(to_matrix(sample["point"]), depth)
    cells = materialize(
        points.select("id", map_vectors("point", tree.home, "bigint").alias("cell"))
    )
    salt_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * points_per_region)).alias("n_pieces")
    )
    region = F.col("cell") + F.pmod(F.xxhash64("id"), "n_pieces") * 2**depth
    return materialize(
        join_summary(cells, F.broadcast(salt_counts), ["cell"]).select(
            "id", region.alias("region")
        )
    )


def with_peer_columns(edges: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``nodes`` onto each edge, matching the edge's ``peer_id`` to the node's ``id``."""
    return join_summary(
        edges, nodes.select(F.col("id").alias("peer_id"), *columns), ["peer_id"]
    )


def _sample(points: DataFrame, sample_size: int, n_rows: int) -> np.ndarray:
    sampled_points = (
        sample_rows(points, ["point"], sample_size, 0, n_rows)
        .select("point")
        .toArrow()["point"]
    )
    return to_matrix(sampled_points)


@dataclass(frozen=True)
class _KDTreeCells:
    """Cells of a k-d tree. ``landmarks`` are indexed points that bound the search radius of queries in empty cells."""

    tree: SplitTree
    landmarks: np.ndarray
    index = BoxIndex

    @classmethod
    def fit(
        cls,
        indexed: _CountedFrame,
        queries: _CountedFrame,
        k: int,
        points_per_cell: int,
    ) -> _KDTreeCells:
        parallelism = indexed.frame.sparkSession.sparkContext.defaultParallelism
        n_points = max(indexed.n_rows, queries.n_rows)
        n_cells = max(
            n_points / points_per_cell, min(2 * parallelism, n_points / 500), 1
        )
        depth = min(math.ceil(math.log2(n_cells)), _MAX_TREE_DEPTH)
        sample_size = max(_SAMPLE_PER_CELL * 2**depth, k)
        samples = [
            _sample(side.frame, sample_size, side.n_rows)
            for side in dict.fromkeys([indexed, queries])
        ]
        return cls(
            SplitTree.by_medians(np.vstack(samples), depth), samples[0][: max(4_096, k)]
        )

    @staticmethod
    def sort_key(sq_dists: np.ndarray) -> np.ndarray:
        return sq_dists.round(TIE_DECIMALS)

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.tree.home(points)

    def to_visit(
        self, points: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if np.isinf(radii).any():
            radii = np.minimum(radii, BoxIndex(self.landmarks).reach_of(points, k))
        return self.tree.within(points, radii)


@dataclass(frozen=True)
class _KMeansCells:
    """Cells defined by k-means centroids. Each query probes its ``n_visits`` nearest cells."""

    codebook: Codebook
    n_visits: int
    index = FlatIndex
    sort_key = np.sqrt

    @classmethod
    def fit(
        cls, indexed: _CountedFrame, queries: _CountedFrame, k: int, recall: float
    ) -> _KMeansCells:
        """Fit the centroids and tune ``n_visits`` to ``recall`` using the exact neighbours of a sample of queries."""
        codebook = Codebook.fit(
            indexed.frame,
            min(max(math.isqrt(indexed.n_rows) // 3, 2), _MAX_CENTROIDS),
            rough=True,
        )
        query_sample = _sample(queries.frame, _RECALL_PROBES, queries.n_rows)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, 20_000):
                points = to_matrix(batch["point"])
                query_idx, peer_idx, sq_dists = FlatIndex(points).candidates(
                    query_sample, np.full(len(query_sample), np.inf), k
                )
                yield pa.record_batch(
                    {
                        "probe": query_idx,
                        "cell": codebook.nearest(points[peer_idx]),
                        "squared": sq_dists,
                    }
                )

        candidates = indexed.frame.mapInArrow(
            search_batches, "probe bigint, cell bigint, squared double"
        )
        query_idx, cell_ids = np.array(
            top_rows(candidates, ["probe"], ["squared", "cell"], k)
            .select("probe", "cell")
            .collect()
        ).T
        cell_ranks = (
            squared_distances(query_sample, codebook.centres)
            .argsort(axis=1)
            .argsort(axis=1)[query_idx, cell_ids]
        )
        return cls(codebook, int(np.quantile(cell_ranks, recall, method="higher")) + 1)

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.codebook.nearest(points)

    def to_visit(
        self, points: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nearest = squared_distances(points, self.codebook.centres).argpartition(
            self.n_visits - 1, axis=1
        )
        return (
            np.arange(len(points)).repeat(self.n_visits),
            nearest[:, : self.n_visits].ravel(),
        )


class _CountedFrame:
    """A materialized DataFrame with its row count."""

    def __init__(self, df: DataFrame):
        self.frame = materialize(df)
        self.n_rows = self.frame.count()


def _search(
    points: DataFrame, k: int, queries: DataFrame | None, fit_cells: Callable
) -> DataFrame:
    """Search once per distinct query point, then join the results back to all query rows."""
    is_self_join = queries is None
    n_neighbours = k + is_self_join
    indexed = _CountedFrame(
        top_rows(
            points.select("id", "point"), ["point"], ["id"], n_neighbours, "copy_no"
        )
    )
    query_points = (
        indexed
        if is_self_join
        else _CountedFrame(
            queries.select("point", F.lit(1).alias("copy_no")).distinct()
        )
    )
    if not (indexed.n_rows and query_points.n_rows):
        return create_local_dataframe(points.sparkSession, [], EDGE_SCHEMA)
    cells = fit_cells(indexed, query_points, n_neighbours)
    peers_by_point = _peers_of_sites(
        query_points.frame.filter(F.col("copy_no") == 1),
        indexed.frame,
        cells,
        n_neighbours,
    )

    queries_with_peers = join_summary(
        (points if is_self_join else queries).select("id", "point"),
        peers_by_point,
        ["point"],
    )
    peers = (
        F.filter("peers", lambda peer: peer.id != F.col("id"))
        if is_self_join
        else F.col("peers")
    )
    return queries_with_peers.select(
        "id", F.posexplode(F.slice(peers, 1, k)).alias("place", "peer")
    ).select(
        "id",
        (F.col("place") + 1).alias("peer_rank"),
        F.col("peer.id").alias("peer_id"),
        F.col("peer.gap").alias("distance"),
    )


def _peers_of_sites(
    query_points: DataFrame,
    indexed: DataFrame,
    cells: _KDTreeCells | _KMeansCells,
    k: int,
) -> DataFrame:
    """Return each query ``point`` with its sorted top ``k`` ``peers``, merged across all the cells it probes."""
    home_cell = map_vectors(
        "point", lambda rows: cells.home(rows).astype(np.int32), "int"
    ).alias("cell")

    def search_cells(queries: DataFrame, is_home_cell: bool) -> DataFrame:
        def search_group(cell_queries: pa.Table, members: pa.Table) -> pa.Table:
            return _search_cell(cell_queries, members, cells, k, is_home_cell)

        members = repartition_by_keys(
            indexed.select(home_cell, "id", F.col("point").alias("member")), "cell"
        ).groupBy("cell")
        return (
            repartition_by_keys(queries, "cell")
            .groupBy("cell")
            .cogroup(members)
            .applyInArrow(search_group, _SEARCH_RESULT_SCHEMA)
        )

    home_results = materialize(
        search_cells(
            query_points.select(home_cell, "point", F.lit(math.inf).alias("reach")),
            is_home_cell=True,
        )
    )
    other_results = search_cells(
        home_results.select(F.explode("visits").alias("cell"), "point", "reach"),
        is_home_cell=False,
    )
    needs_merge = F.size("visits") > 0
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("peers"))), 1, k).alias(
        "peers"
    )
    merged = (
        home_results.filter(needs_merge)
        .union(other_results.filter(F.size("peers") > 0))
        .groupBy("point")
        .agg(top_k)
    )
    return home_results.filter(~needs_merge).select("point", "peers").union(merged)


def _search_cell(
    queries: pa.Table,
    members: pa.Table,
    cells: _KDTreeCells | _KMeansCells,
    k: int,
    is_home_cell: bool,
) -> pa.Table:
    """Return each query's ``k`` nearest cell members within its search radius, along with the updated radius.

    When searching the queries' own cell (``is_home_cell``), also return the cells to probe next.
    """
    if not len(queries):
        return pa.table({})
    index = cells.index(to_matrix(members["member"])) if len(members) else None
    member_ids = members["id"].to_numpy()
    cell_id = queries["cell"][0].as_py()
    empty, results = np.zeros(0, dtype=int), []
    for batch in rebatch(queries.to_batches(), _PROBES_PER_STEP):
        points = to_matrix(batch["point"])
        radii = batch["reach"].to_numpy().copy()
        query_idx, peer_idx, sq_dists = (
            index.candidates(points, radii, k) if index else (empty, empty, np.zeros(0))
        )

        keys = cells.sort_key(sq_dists)
        ids = member_ids[peer_idx]
        order = np.lexsort((ids, keys, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < k]
        kth_nearest = order[ranks == k - 1]
        peers = pa.StructArray.from_arrays(
            [keys[top_k], ids[top_k], np.sqrt(sq_dists[top_k])], ["key", "id", "gap"]
        )
        radii[query_idx[kth_nearest]] = pad_radius(sq_dists[kth_nearest])

        probe_queries, probe_cells = (
            cells.to_visit(points, radii, k) if is_home_cell else (empty, empty)
        )
        probe_idx = np.flatnonzero(probe_cells != cell_id)
        probe_idx = probe_idx[np.argsort(probe_queries[probe_idx])]
        batch_result = {
            "point": batch["point"].cast(pa.list_(pa.float64())),
            "reach": radii,
            "visits": to_list_array(
                probe_queries[probe_idx],
                probe_cells[probe_idx].astype(np.int32),
                len(points),
            ),
            "peers": to_list_array(query_idx[top_k], peers, len(points)),
        }
        results.append(pa.table(batch_result))
    return pa.concat_tables(results)
