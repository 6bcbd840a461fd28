"""Models built from joins and aggregations over the edge tables of :mod:`tapeloom.ml.neighbours`."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import weighted_mean
from tapeloom.functions.batches import to_arrow, to_matrix
from tapeloom.functions.text import ordinal_encode
from tapeloom.functions.vectors import arg_max, distance, vector_sum
from tapeloom.ml.multiclass import MAX_CLASSES
from tapeloom.ml.neighbours import with_peer_columns
from tapeloom.ml.passes import vector_of
from tapeloom.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    local_connected_components,
)
from tapeloom.operators.joins import join_summary, stack, with_group_aggregates
from tapeloom.operators.reshape import distinct_levels
from tapeloom.workspace import (
    cached,
    materialize,
    materialize_in_loop,
    session_setting,
    repartition_by_keys,
)

FOLLOWERS_PER_LANE = 20_000
_STEPS_PER_CHECKPOINT = 5

# The partition key of the edges, and the join key used to attach each peer's values to them.
PEER_PARTITION_KEY = ["peer_region", "peer_lane"]
PEER_KEY = [*PEER_PARTITION_KEY, "peer_id"]

# By default, Spark reshuffles both sides of a join unless they are partitioned by all of the join keys.
_CO_PARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Scores converge slowly along chains, so each task needs a much tighter tolerance than the global one.
_LOCAL_PRECISION = 1e-5
_SWEEPS_PER_CHECK = 16


def with_mutual_flag(edges: DataFrame) -> DataFrame:
    """Add an ``is_mutual`` column that is true when the reverse edge also exists."""
    pair_window = Window.partitionBy(
        F.least("id", "peer_id"), F.greatest("id", "peer_id")
    )
    return edges.withColumn("is_mutual", F.count("*").over(pair_window) == 2)


def vote_and_average(
    edges: DataFrame,
    train_df: DataFrame,
    label: str,
    target: str,
    by_distance: bool = False,
) -> DataFrame:
    """Return the neighbours' most frequent ``label``, its ``votes`` and their mean ``target`` for each ``id``.

    Ties go to the lowest label. ``by_distance`` weights neighbours by inverse distance; if any are at distance zero,
    only those count.
    """
    min_distance = F.min("distance").over(Window.partitionBy("id"))
    inverse_distance = F.when(
        min_distance == 0, (F.col("distance") == 0).cast("double")
    ).otherwise(1 / F.col("distance"))
    weight = inverse_distance if by_distance else F.lit(1)
    weighted_edges = with_peer_columns(edges, train_df, label, target).withColumn(
        "votes", weight
    )
    label_votes = weighted_edges.repartition("id").groupBy("id", label)
    label_votes = label_votes.agg(
        weighted_mean(target, "votes").alias(target), F.sum("votes").alias("votes")
    )
    top_label = F.min(F.struct(-F.col("votes"), label))[label]
    return label_votes.groupBy("id").agg(
        top_label.alias(label),
        weighted_mean(target, "votes").alias(target),
        F.max("votes").alias("votes"),
    )


def local_outlier_factor(edges: DataFrame) -> DataFrame:
    """Return each point's outlier ``factor``: its neighbours' mean density over its own (Breunig et al., 2000)."""
    edges = materialize(edges.select("id", "peer_id", "distance"))
    k_distances = edges.groupBy("id").agg(F.max("distance").alias("radius"))
    density = 1 / (F.avg(F.greatest("distance", "radius")) + 1e-10)
    densities = (
        with_peer_columns(edges, k_distances, "radius")
        .groupBy("id")
        .agg(density.alias("density"))
    )
    peer_densities = (
        with_peer_columns(edges, densities, "density")
        .groupBy("id")
        .agg(F.avg("density").alias("around"))
    )
    return peer_densities.join(densities, "id").select(
        "id", (F.col("around") / F.col("density")).alias("factor")
    )


def spread_labels(
    edges: DataFrame,
    known: DataFrame,
    alpha: float = 0.2,
    steps: int = 30,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Run label spreading (Zhou et al., 2004), seeded with the ``id`` and ``label`` columns of ``known``.

    Each step combines ``1 - alpha`` of a point's seed label with ``alpha`` of its peers' scores, normalised by the
    in-degrees of both endpoints. Returns the top ``label`` and its share of the total score for every point that a
    label reaches. ``regions`` affects only shuffle volume, not the scores; see :func:`resident_links`.
    """
    edges = materialize(edges.select("id", "peer_id"))
    degrees = edges.groupBy(F.col("peer_id").alias("id")).agg(
        F.count("*").cast("double").alias("degree")
    )
    edges_with_degrees = join_summary(
        with_peer_columns(edges, degrees, "degree"),
        degrees.toDF("id", "own_degree"),
        ["id"],
        "left",
    )
    weight = alpha / F.sqrt(F.col("degree") * F.coalesce("own_degree", F.lit(1.0)))
    return _propagate_labels(
        edges_with_degrees.select("id", "peer_id", weight.alias("weight")),
        known,
        1 - alpha,
        steps,
        regions,
    )


def propagate_labels(
    edges: DataFrame,
    known: DataFrame,
    tolerance: float = 1e-6,
    edges_per_task: int = EDGES_PER_TASK,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`spread_labels`, but known labels are clamped and every other point averages its peers' scores.

    This is the harmonic solution (Zhu and Ghahramani, 2002). Iteration stops once no new point is reached and all
    scores change by less than ``tolerance``. Connected components of unlabelled points are co-located, up to about
    ``edges_per_task`` edges. In each pass, a task solves for its own points using the other tasks' previous scores, so
    long chains converge in few passes.

    ``regions`` maps every ``id`` to a ``region`` small enough for one task. If given, points that depend on no
    unlabelled point outside their region are solved once up front and excluded from the iteration.
    """
    classes = distinct_levels(known, "label", MAX_CLASSES)
    if not classes:
        return known.select(
            "id", "label", F.lit(None).cast("double").alias("confidence")
        )
    fixed_scores = materialize(
        known.select(
            "id", vector_of(F.col("label") == name for name in classes).alias("scores")
        )
    )
    links = materialize(
        edges.select("id", "peer_id").join(fixed_scores, "id", "left_anti")
    )

    def solve_group(messages: pa.Table) -> pa.Table:
        return _propagate_until_converged(
            messages, len(classes), tolerance * _LOCAL_PRECISION
        )

    def solve_enclosed(messages: pa.Table) -> pa.Table:
        enclosed = messages.filter(_is_enclosed(messages))
        return solve_group(enclosed) if len(enclosed) else pa.table({})

    if regions is not None:
        links = materialize(join_summary(links, regions, ["id"]))
        messages = repartition_by_keys(
            join_summary(
                links, fixed_scores.toDF("peer_id", "scores"), ["peer_id"], "left"
            ),
            "region",
        )
        enclosed_scores = materialize_in_loop(
            messages.groupBy("region").applyInArrow(
                solve_enclosed, fixed_scores.schema.toNullable()
            )
        )
        fixed_scores = fixed_scores.union(enclosed_scores)
        links = materialize_in_loop(links.join(enclosed_scores, "id", "left_anti"))
    boundary_scores = materialize_in_loop(
        fixed_scores.join(
            links.select(F.col("peer_id").alias("id")).distinct(), "id", "left_semi"
        )
    )
    unlabelled_edges = (
        links.select("id", "peer_id")
        .toDF("node", "id")
        .join(boundary_scores, "id", "left_anti")
    )
    links = links.join(
        connected_components(unlabelled_edges.toDF("node", "other")).toDF("id", "part"),
        "id",
        "left",
    )
    links = links.withColumn("part", F.coalesce("part", "id"))
    links = materialize(
        with_group_aggregates(
            links, ["part"], {"n_pieces": F.ceil(F.count("*") / edges_per_task)}
        )
    )
    n_tasks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        links.count() // edges_per_task,
    )
    task_id = F.pmod(
        F.xxhash64(
            "part",
            F.pmod(F.xxhash64("id" if regions is None else "region"), "n_pieces"),
        ),
        n_tasks,
    )
    links = links.select("id", "peer_id", task_id.alias("task"))

    inferred_scores = fixed_scores.limit(0)
    max_delta = math.inf
    while max_delta >= tolerance:
        messages = join_summary(
            links,
            boundary_scores.union(inferred_scores).toDF("peer_id", "scores"),
            ["peer_id"],
            "left",
        )
        new_scores = (
            repartition_by_keys(messages, "task")
            .groupBy("task")
            .applyInArrow(solve_group, fixed_scores.schema.toNullable())
        )
        prev_scores = inferred_scores
        inferred_scores = materialize_in_loop(new_scores)
        delta = F.coalesce(
            distance("scores", "before", order=1) / vector_sum("scores"), F.lit(1.0)
        )
        max_delta = (
            inferred_scores.join(prev_scores.toDF("id", "before"), "id", "left")
            .agg(F.max(delta))
            .first()[0]
            or 0.0
        )
    return _best_labels(fixed_scores.union(inferred_scores), F.col("scores"), classes)


def _is_enclosed(messages: pa.Table) -> np.ndarray:
    """Return, for each edge, whether every path from its ``id`` stays in this group until it reaches known scores."""
    node_ids, node_idx = np.unique(messages["id"].to_numpy(), return_inverse=True)
    peer_ids = messages["peer_id"].to_numpy()
    is_internal = np.isin(peer_ids, node_ids)
    receivers = node_idx[is_internal]
    senders = np.searchsorted(node_ids, peer_ids[is_internal])
    has_external_dep = np.zeros(len(node_ids), dtype=bool)
    frontier = node_idx[~is_internal & messages["scores"].is_null().to_numpy()]
    while len(frontier):
        has_external_dep[frontier] = True
        frontier = receivers[has_external_dep[senders] & ~has_external_dep[receivers]]
    return ~has_external_dep[node_idx]


def _propagate_until_converged(
    messages: pa.Table, n_classes: int, precision: float
) -> pa.Table:
    """Average peer scores within a group of points until convergence. Points that no label reaches are omitted."""
    ids = messages["id"].to_numpy()
    peer_ids = messages["peer_id"].to_numpy()
    node_ids, first_rows, node_idx, n_peers = np.unique(
        ids, return_index=True, return_inverse=True, return_counts=True
    )
    peer_scores = to_matrix(messages["scores"].fill_null([0.0] * n_classes)).T
    is_internal = np.isin(peer_ids, node_ids)
    receivers, senders = node_idx[is_internal], np.searchsorted(
        node_ids, peer_ids[is_internal]
    )
    external_sums = np.array(
        [np.bincount(node_idx, row * ~is_internal) for row in peer_scores]
    )
    scores = np.zeros_like(external_sums)
    scores[:, senders] = peer_scores[:, is_internal]
    components, active_nodes = local_connected_components(
        len(node_ids), receivers, senders
    ), np.arange(len(node_ids))
    # Most connected components converge long before the slowest one, so drop them from the active set as they do.
    while len(active_nodes):
        current, external, degrees = (
            scores.take(active_nodes, 1),
            external_sums.take(active_nodes, 1),
            n_peers[active_nodes],
        )
        for _ in range(_SWEEPS_PER_CHECK):
            internal = [
                np.bincount(receivers, row[senders], len(active_nodes))
                for row in current
            ]
            previous, current = current, (external + internal) / degrees
        scores[:, active_nodes] = current
        is_active = np.isin(
            components, components[np.abs(current - previous).max(axis=0) > precision]
        )
        new_idx = is_active.cumsum() - 1
        is_active_edge = is_active[receivers]
        receivers, senders = (
            new_idx[receivers[is_active_edge]],
            new_idx[senders[is_active_edge]],
        )
        components, active_nodes = components[is_active], active_nodes[is_active]
    return pa.table(
        {"id": messages["id"].take(first_rows), "scores": to_arrow(scores.T)}
    ).filter(scores.any(axis=0))


def _best_labels(scores: DataFrame, vector: Column, classes: list) -> DataFrame:
    top_label = F.get(F.lit(classes), arg_max(vector))
    return scores.select(
        "id",
        top_label.alias("label"),
        (F.array_max(vector) / vector_sum(vector)).alias("confidence"),
    )


@contextmanager
def resident_links(links: DataFrame, regions: DataFrame | None) -> Iterator[DataFrame]:
    """Partition and cache materialized ``id``/``peer_id`` edges for repeated joins on ``PEER_KEY``.

    Edges are partitioned by the ``region`` that ``regions`` assigns to their peer. When neighbours share a region,
    :func:`sum_over_peers` completes most sums before the shuffle, which then moves one row per point instead of one per
    edge. To limit skew, a peer with a very high in-degree is salted: its values are replicated to several salt buckets
    (``peer_lane``), each holding a share of its incoming edges.
    """
    salt_counts = (
        links.groupBy("peer_id")
        .agg(F.ceil(F.count("*") / FOLLOWERS_PER_LANE))
        .toDF("id", "lanes")
    )
    partition_lookup = (
        salt_counts.withColumn("region", F.col("id"))
        if regions is None
        else regions.join(salt_counts, "id", "full")
    )
    partition_lookup = materialize(
        partition_lookup.select(
            "id", F.coalesce("region", "id").alias("region"), "lanes"
        )
    )
    salted_edges = join_summary(
        links,
        partition_lookup.toDF("peer_id", "peer_region", "peer_lanes"),
        ["peer_id"],
    )
    salted_edges = join_summary(salted_edges, partition_lookup, ["id"], "left").select(
        *links.columns,
        "peer_region",
        F.pmod(F.xxhash64("id"), "peer_lanes").alias("peer_lane"),
        F.coalesce("region", "id").alias("region"),
        F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1)).alias(
            "lane"
        ),
    )
    salted_edges = repartition_by_keys(materialize(salted_edges), *PEER_PARTITION_KEY)
    with session_setting(links.sparkSession, _CO_PARTITION_CONF, "false"), cached(
        salted_edges
    ):
        # The planner only sees a cached table's partitioning once the cache is populated.
        salted_edges.count()
        yield salted_edges


def sum_over_peers(messages: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Sum ``terms`` over each point's :func:`resident_links`, with one row per salt bucket, keyed by ``PEER_KEY``."""
    node_key = ["region", "lane", "id"]
    partial_sums = messages.groupBy(*PEER_PARTITION_KEY, *node_key).agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    partial_sums = partial_sums.select(*node_key, *terms).toDF(*PEER_KEY, *terms)
    return (
        repartition_by_keys(partial_sums, *PEER_PARTITION_KEY)
        .groupBy(*PEER_KEY)
        .agg(*[F.sum(name).alias(name) for name in terms])
    )


def _propagate_labels(
    edges: DataFrame,
    known: DataFrame,
    seed_weight: float,
    steps: int,
    regions: DataFrame | None,
) -> DataFrame:
    """Iterate ``scores = seed_weight * seed label + weighted sum of peer scores``, with one shuffle per step.

    Seed labels are injected through self-loops.
    """
    classes = distinct_levels(known, "label", MAX_CLASSES)
    if not classes:
        return known.select(
            "id", "label", F.lit(None).cast("double").alias("confidence")
        )
    seed_edges = known.select(
        "id",
        F.col("id").alias("peer_id"),
        ordinal_encode("label", classes).alias("given"),
    )
    score_cols = [f"score{i}" for i in range(len(classes))]

    def aggregate_scores(df: DataFrame, expr_template: str) -> DataFrame:
        return sum_over_peers(
            df,
            {
                name: F.expr(expr_template.format(no=i))
                for i, name in enumerate(score_cols)
            },
        )

    with resident_links(materialize(stack([edges, seed_edges])), regions) as links:
        scores = aggregate_scores(
            links.filter(F.isnotnull("given")), "double(given <=> {no})"
        )
        for step in range(1, steps + 1):
            messages = links.join(scores.hint("shuffle_hash"), PEER_KEY, "left")
            scores = aggregate_scores(
                messages,
                f"coalesce(weight * score{{no}}, {seed_weight!r}D * double(given <=> {{no}}))",
            )
            if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
                scores = repartition_by_keys(materialize(scores), *PEER_PARTITION_KEY)
        scores = materialize(scores)
    vector = F.array(*score_cols)
    scored_nodes = scores.filter((F.col("peer_lane") == 0) & (F.array_max(vector) > 0))
    return _best_labels(
        scored_nodes.withColumnRenamed("peer_id", "id"), vector, classes
    )
