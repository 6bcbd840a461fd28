"""Spectral clustering of a neighbour graph (Ng, Jordan and Weiss, 2001), computing eigenvectors from its edge list.

Subspace iteration takes one join per step and converges slowly on elongated clusters. It therefore uses multilevel
initialisation (Barnard and Simon, 1994): the graph is coarsened by merging only adjacent nodes, along their strongest
edges, until it can be solved in one task. Nothing larger than a k-by-k matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import safe_divide, square, total
from tapeloom.ml.clustering import Codebook
from tapeloom.ml.neighbour_models import (
    PEER_KEY,
    PEER_PARTITION_KEY,
    resident_links,
    sum_over_peers,
)
from tapeloom.ml.neighbours import assign_regions
from tapeloom.operators.graph import (
    EDGES_PER_TASK,
    symmetrise_edges,
    connected_components,
    local_connected_components,
)
from tapeloom.operators.joins import join_summary
from tapeloom.workspace import materialize, materialize_in_loop, repartition_by_keys

_STEPS_PER_CHECK = 4

# Components with less than this fraction of the total edge weight rank below any good cut of the remaining graph.
_SMALL_COMPONENT_THRESHOLD = 0.005


def spectral_clusters(
    points: DataFrame,
    edges: DataFrame,
    n_clusters: int,
    tolerance: float = 2e-3,
    max_coarse_nodes: int = 1_500,
) -> DataFrame:
    """Assign each point a ``cluster`` using a normalised cut of the graph of (``id``, ``peer_id``) edges.

    Iteration stops when the mean of the leading eigenvalues improves by less than ``tolerance``. A graph too large
    for one task is first partitioned by spatial region, so that each step shuffles points rather than edges.
    """
    self_loops = points.select(F.col("id").alias("node"), F.col("id").alias("other"))
    links = symmetrise_edges(edges.select("id", "peer_id").toDF("node", "other")).union(
        self_loops
    )
    links = materialize_in_loop(
        links.groupBy("node", "other").agg(F.count("*").cast("double").alias("weight"))
    )
    axes = [f"axis{i}" for i in range(n_clusters)]
    initial = _initial_embedding(links, axes, max_coarse_nodes)
    if links.count() <= EDGES_PER_TASK:
        embedding = _run_subspace_iteration(
            partial(_moved, links), initial, axes, tolerance
        )
    else:
        with resident_links(
            links.toDF("id", "peer_id", "weight"), assign_regions(points)
        ) as partitioned:
            initial = (
                partitioned.select(*PEER_KEY)
                .distinct()
                .toDF(*PEER_PARTITION_KEY, "node")
                .join(initial, "node")
            )
            embedding = _run_subspace_iteration(
                partial(_average_neighbours_by_region, partitioned),
                initial,
                axes,
                tolerance,
            )
    norm = F.sqrt(total(map(square, axes)))
    normalised = embedding.select(
        "node", F.array(*[safe_divide(axis, norm) for axis in axes])
    ).toDF("id", "point")
    return normalised.select(
        "id", Codebook.fit(normalised, n_clusters).column("point").alias("cluster")
    )


def _degrees(links: DataFrame) -> DataFrame:
    is_linked = F.bool_or(F.col("node") != F.col("other")).alias("is_linked")
    return links.groupBy("node").agg(F.sum("weight").alias("degree"), is_linked)


def _initial_embedding(
    links: DataFrame, axes: list[str], max_coarse_nodes: int
) -> DataFrame:
    """Embed nodes using the leading eigenvectors of a coarsened graph. Each level at least halves the linked nodes."""
    degrees = materialize(_degrees(links))
    if degrees.filter("is_linked").count() <= max_coarse_nodes:
        # An isolated node's eigenvalue increases with its degree, so only the largest can be among the leading ones.
        isolated = (
            degrees.filter(~F.col("is_linked"))
            .orderBy(F.desc("degree"), "node")
            .limit(len(axes))
        )
        subgraph = links.join(
            degrees.filter("is_linked").union(isolated), "node", "left_semi"
        )
        schema = ", ".join(["node long", *(f"{axis} double" for axis in axes)])
        embedding = subgraph.groupBy(F.lit(True)).applyInArrow(
            lambda graph: _eigenvectors(graph, axes), schema
        )
        return degrees.select("node").join(embedding, "node", "left").fillna(0.0)

    neighbours = join_summary(
        links.filter("node != other"),
        degrees.select("node", "degree").toDF("other", "degree"),
        ["other"],
    )
    tie_break = F.xxhash64(F.least("node", "other"), F.greatest("node", "other"))
    affinity = F.struct(F.col("weight") / F.col("degree"), tie_break)
    strongest_links = neighbours.groupBy("node").agg(
        F.max_by("other", affinity).alias("other")
    )
    components = connected_components(
        materialize_in_loop(strongest_links.union(degrees.select("node", "node")))
    )
    components = materialize_in_loop(components)
    merged = join_summary(
        join_summary(links, components, ["node"]),
        components.toDF("other", "other_component"),
        ["other"],
    )
    merged = materialize_in_loop(
        merged.groupBy("component", "other_component")
        .sum("weight")
        .toDF(*links.columns)
    )
    coarse_embedding = _initial_embedding(
        merged, axes, max_coarse_nodes
    ).withColumnRenamed("node", "component")
    return join_summary(components, coarse_embedding, ["component"]).drop("component")


def _eigenvectors(links: pa.Table, axes: list[str]) -> pa.Table:
    nodes, (src, dst) = np.unique(
        [links["node"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    weights = np.zeros((len(nodes), len(nodes)))
    weights[src, dst] = links["weight"].to_numpy()
    degrees = weights.sum(axis=1)
    components = local_connected_components(len(nodes), src, dst)
    weight_share = np.bincount(components, degrees)[components] / degrees.sum()
    # Every connected component has eigenvalue 1. A small perturbation proportional to its size breaks the ties.
    scale = np.sqrt(
        (
            np.where(weight_share < _SMALL_COMPONENT_THRESHOLD, 0.5, 1.0)
            + 1e-9 * weight_share
        )
        / degrees
    )
    embedding = (
        np.linalg.eigh(weights * np.outer(scale, scale))[1][:, -len(axes) :]
        / np.sqrt(degrees)[:, None]
    )
    embedding = np.pad(embedding, [(0, 0), (0, len(axes) - embedding.shape[1])])
    return pa.table([nodes.astype(np.int64), *embedding.T], ["node", *axes])


def _moved(links: DataFrame, placed: DataFrame, axes: list[str]) -> DataFrame:
    """Return each node's embedding and ``degree`` after ``_STEPS_PER_CHECK`` steps of weighted neighbour averaging."""
    means = [
        (F.sum(F.col("weight") * F.col(axis)) / F.sum("weight")).alias(axis)
        for axis in axes
    ]
    for _ in range(_STEPS_PER_CHECK):
        neighbours = join_summary(
            links,
            placed.select("node", *axes).withColumnRenamed("node", "other"),
            ["other"],
        )
        placed = neighbours.groupBy("node").agg(F.sum("weight").alias("degree"), *means)
    return placed.withColumn("is_copy", F.lit(False))


def _average_neighbours_by_region(
    links: DataFrame, placed: DataFrame, axes: list[str]
) -> DataFrame:
    """Average neighbour embeddings as in :func:`_moved`, over edges partitioned by region.

    A high-degree node has one row per ``peer_lane``, and all but the first are flagged with ``is_copy``.
    """
    terms = {"degree": F.col("weight")} | {
        axis: F.col("weight") * F.col(axis) for axis in axes
    }
    placed = repartition_by_keys(
        placed.withColumnRenamed("node", "peer_id"), *PEER_PARTITION_KEY
    )
    for _ in range(_STEPS_PER_CHECK):
        sums = sum_over_peers(
            links.join(placed.select(*PEER_KEY, *axes).hint("shuffle_hash"), PEER_KEY),
            terms,
        )
        placed = sums.withColumns(
            {axis: F.col(axis) / F.col("degree") for axis in axes}
        )
    return placed.withColumnRenamed("peer_id", "node").withColumn(
        "is_copy", F.col("peer_lane") > 0
    )


def _run_subspace_iteration(
    move: Callable[..., DataFrame], placed: DataFrame, axes: list[str], tolerance: float
) -> DataFrame:
    """Alternate neighbour averaging and degree-weighted orthonormalisation until the embedding converges."""
    inner_products = F.array(
        *[
            F.sum(F.col("degree") * F.col(left) * F.col(right))
            for left in axes
            for right in axes
        ]
    )
    mean_eigenvalue = -np.inf
    while True:
        placed = materialize_in_loop(move(placed, axes))
        gram = placed.filter("not is_copy").agg(inner_products).first()[0]
        gram = np.nan_to_num(np.array(gram, dtype=float)).reshape(len(axes), -1)
        eigvals, eigvecs = np.linalg.eigh(gram)
        eigvals = eigvals.clip(0)
        weights = eigvecs * np.divide(
            1, np.sqrt(eigvals), out=np.zeros(len(axes)), where=eigvals > 1e-12
        )
        basis = [
            total(F.col(axis) * weight for axis, weight in zip(axes, column))
            for column in weights.T.tolist()
        ]
        placed = placed.withColumns(dict(zip(axes, basis, strict=True)))
        previous_mean = mean_eigenvalue
        mean_eigenvalue = np.mean(eigvals ** (0.5 / _STEPS_PER_CHECK))
        if mean_eigenvalue - previous_mean < tolerance:
            return placed.filter("not is_copy")
