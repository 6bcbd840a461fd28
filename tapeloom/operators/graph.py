"""Algorithms for undirected graphs stored as (``node``, ``other``) edge lists. Node IDs can be any orderable type."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import rebatch
from tapeloom.operators.joins import join_summary, with_group_aggregates
from tapeloom.workspace import materialize, materialize_in_loop

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_TASK = 200_000


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    forward_edge = F.struct("node", "other")
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    attribute_cols = [name for name in edges.columns if name not in ("node", "other")]
    return edges.select(F.inline(F.array(forward_edge, reverse_edge)), *attribute_cols)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``. Use a self-loop to include an isolated node.

    Large-star and small-star operations (Kiveris et al., 2014) contract any path in a logarithmic number of
    iterations. They need only a minimum per node, so they tolerate skew from high-degree nodes. Before each iteration,
    every task also contracts its own edges locally. Leaves are then pruned so the graph keeps shrinking, and inherit
    their parent's component at the end.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batch in rebatch(batches, edges_per_task):
            yield from _local_stars(edge_batch).to_batches()

    active_edges = edges.select("node", "other")
    leaf_layers = []
    schema = active_edges.schema.toNullable()
    while True:
        flagged = materialize_in_loop(
            _with_leaf_flag(
                active_edges.mapInArrow(contract_partition, schema).distinct()
            )
        )
        leaf_layers.append(flagged.filter("is_leaf").select("node", "other"))
        inner_edges = flagged.filter(~F.col("is_leaf")).select("node", "other")
        n_inner = inner_edges.count()
        if not n_inner:
            break
        active_edges = (
            inner_edges.coalesce(1)
            if n_inner <= edges_per_task
            else _small_star(_large_star(inner_edges))
        )

    assignments = leaf_layers.pop()
    for layer in reversed(leaf_layers):
        with_roots = join_summary(
            layer, assignments.toDF("other", "root"), ["other"], "left"
        )
        assignments = materialize_in_loop(
            assignments.union(with_roots.select("node", F.coalesce("root", "other")))
        )
    self_loops = symmetrise_edges(edges).select("node", F.col("node").alias("other"))
    return (
        self_loops.union(assignments)
        .groupBy("node")
        .agg(F.min("other").alias("component"))
    )


def _with_leaf_flag(edges: DataFrame) -> DataFrame:
    """Flag edges whose higher-ID node has degree 1. Edges point from the higher ID to the lower."""
    return join_summary(
        edges,
        symmetrise_edges(edges)
        .groupBy("node")
        .agg((F.count("*") == 1).alias("is_leaf")),
        ["node"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        symmetrise_edges(edges), ["node"], {"lowest": F.min(F.least("node", "other"))}
    )
    return (
        adjacency.filter(F.col("other") > F.col("node"))
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to their minimum. Edges point from the higher ID to the lower."""
    adjacency = with_group_aggregates(edges, ["node"], {"lowest": F.min("other")})
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return adjacency.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, for an in-memory graph with zero-based indices."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _local_stars(edges: pa.Table) -> pa.Table:
    """Contract a batch of edges into stars, connecting each node to the minimum node of its local component."""
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["other"].chunks).unique().sort()
    )
    root = local_connected_components(
        len(nodes),
        *(pc.index_in(edges[col], nodes).to_numpy() for col in ("node", "other")),
    )
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"node": nodes.take(leaves), "other": nodes.take(root[leaves])})


def hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the shortest-path distance in ``hops`` to each ``node`` from its component's single ``source``.

    ``edges`` must list each edge in both directions, and ``sources`` must map every node to its source. Leaves are
    repeatedly pruned and chains contracted into single weighted edges, using a number of joins logarithmic in chain
    length. Only the remaining graph of branching nodes is traversed one edge at a time.
    """
    source_nodes = materialize(
        sources.filter(F.col("node") == F.col("source")).select("node")
    )
    active_edges = edges.filter("node != other").select(
        "node", "other", F.lit(1).alias("length")
    )
    active_edges = materialize_in_loop(active_edges.distinct())
    pruned_layers = []
    while True:
        node_stats = active_edges.groupBy("node").agg(
            F.count("*"), F.min("other"), F.max("other")
        )
        node_stats = node_stats.toDF("node", "degree", "low", "high")
        chain_nodes = materialize_in_loop(
            node_stats.filter("degree <= 2").join(source_nodes, "node", "left_anti")
        )
        if chain_nodes.isEmpty():
            break
        paths = _contract_chains(active_edges, chain_nodes)
        pruned_layers.append(paths.join(chain_nodes, "node", "left_semi"))
        shortcuts = paths.join(chain_nodes, "node", "left_anti").filter("node != other")
        active_edges = materialize_in_loop(
            shortcuts.groupBy("node", "other").agg(F.min("length").alias("length"))
        )

    def relax_edges(known_distances: DataFrame, weighted_edges: DataFrame) -> DataFrame:
        candidate_paths = join_summary(
            weighted_edges, known_distances.toDF("other", "hops"), ["other"]
        )
        return candidate_paths.groupBy("node").agg(
            F.min(F.col("hops") + F.col("length")).alias("hops")
        )

    distances = frontier = source_nodes.withColumn("hops", F.lit(0))
    while not frontier.isEmpty():
        candidates = distances.join(
            relax_edges(frontier, active_edges).toDF("node", "offer"), "node", "full"
        )
        is_shorter = F.isnull("hops") | (F.col("offer") < F.col("hops"))
        state = candidates.select(
            "node", F.least("hops", "offer").alias("hops"), is_shorter.alias("is_new")
        )
        state = materialize_in_loop(state)
        distances = state.drop("is_new")
        frontier = state.filter("is_new").drop("is_new")
    for layer in reversed(pruned_layers):
        distances = materialize_in_loop(distances.union(relax_edges(distances, layer)))
    return distances


def _contract_chains(edges: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Extend each edge through degree-2 nodes to the end of its chain by pointer jumping, doubling its reach per join.

    Paths that end in a leaf are dropped. ``via`` is the first hop of a path, and ``exit`` is the next hop after its
    current endpoint.
    """
    joined = join_summary(
        edges, chain_nodes.withColumnRenamed("node", "other"), ["other"], "left"
    )
    next_hop = F.when(F.col("low") == F.col("node"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = joined.filter(~F.col("degree").eqNullSafe(1))
    paths = joined.select(
        "node", F.col("other").alias("via"), "other", next_hop.alias("exit"), "length"
    )
    paths = materialize_in_loop(paths)
    while not (pending := paths.filter(F.isnotnull("exit"))).isEmpty():
        extended = pending.join(
            paths.toDF("other", "exit", "far", "far_exit", "far_length"),
            ["other", "exit"],
        )
        extended = extended.select(
            "node", "via", "far", "far_exit", F.col("length") + F.col("far_length")
        )
        paths = materialize_in_loop(paths.filter(F.isnull("exit")).union(extended))
    return paths.select("node", "other", "length")


def laplacian(edges: DataFrame) -> DataFrame:
    """Return the non-zero and diagonal entries of the unnormalised and symmetric normalised Laplacian matrices.

    ``weight`` must be positive or null, and is summed over both directions. Self-loops and null-weight edges add
    their nodes to the graph but contribute no weight.
    """
    node = F.col("node")
    other = F.col("other")
    weight = F.col("weight")
    totals = (
        symmetrise_edges(edges)
        .groupBy("node", "other")
        .agg(F.sum(F.when(node != other, weight)).alias("weight"))
    )
    degrees = totals.groupBy("node").agg(
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("degree")
    )
    adjacency = join_summary(totals.filter(weight > 0), degrees, ["node"])
    adjacency = join_summary(
        adjacency, degrees.toDF("other", "other_degree"), ["other"]
    )
    off_diagonal = adjacency.select(
        node, other, -weight, -weight / (F.sqrt("degree") * F.sqrt("other_degree"))
    )
    diagonal = degrees.select(node, node, "degree", F.signum("degree"))
    return off_diagonal.union(diagonal).toDF("node", "other", "laplacian", "normalised")
