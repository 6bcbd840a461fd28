"""Exact DBSCAN for low-dimensional data, without enumerating all pairs of neighbouring points.

A dense cluster has quadratically many such pairs. On a grid fine enough that all points in a cell are neighbours
(Gunawan, 2013), only cells need to be linked, and their number does not grow with the row count.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import all_of, floor, square, total
from tapeloom.functions.vectors import literal_array, squared_distance
from tapeloom.ml.neighbours import TIE_DECIMALS, nearest_neighbours, with_peer_columns
from tapeloom.operators.graph import connected_components
from tapeloom.operators.joins import join_summary, tile_for_join, with_group_aggregates
from tapeloom.operators.ordering import with_codes
from tapeloom.workspace import materialize


def cluster_by_density(
    points: DataFrame, n_dims: int, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on ``point`` vectors of length ``n_dims`` and return ``id``, ``cluster`` and ``is_core``.

    A core point has at least ``min_points`` points within ``radius``, including itself. Connected core points form
    clusters, numbered from 0 in order of their lowest core id. Other points are assigned to the lowest-numbered
    cluster with a core point within ``radius``, or labelled as noise (-1).
    """
    cell_size = radius / math.sqrt(n_dims)
    radius_sq = radius**2 + 0.5 * 10**-TIE_DECIMALS
    cell = F.array(*[floor(F.col("point")[axis] / cell_size) for axis in range(n_dims)])
    binned = points.select("id", "point", cell.alias("cell"))
    binned = materialize(
        with_group_aggregates(
            binned, ["cell"], {"is_crowded": F.count("*") >= min_points}
        )
    )

    # Outside dense cells, a k-NN search identifies the core points. For non-core points it finds every neighbour.
    neighbours = nearest_neighbours(
        binned, min_points, binned.filter(~F.col("is_crowded"))
    )
    neighbours = materialize(neighbours.filter(square("distance") <= radius_sq))
    sparse_cores = neighbours.filter(F.col("peer_rank") == min_points).select(
        "id", F.lit(True).alias("is_core")
    )
    flagged = binned.join(sparse_cores, "id", "left").withColumn(
        "is_core", F.coalesce("is_core", "is_crowded")
    )
    cores = materialize(flagged.filter("is_core").select("id", "point", "cell"))

    cells = with_codes(
        materialize(_cell_components(cores, n_dims, cell_size, radius_sq)),
        ["component"],
        "cluster",
    )
    core_labels = join_summary(cores, cells, ["cell"]).select("id", "cluster")
    border_labels = with_peer_columns(neighbours, core_labels, "cluster").select(
        "id", "cluster"
    )
    labels = (
        core_labels.union(border_labels)
        .groupBy("id")
        .agg(F.min("cluster").alias("cluster"))
    )
    return (
        flagged.join(labels, "id", "left")
        .select("id", "cluster", "is_core")
        .fillna({"cluster": -1})
    )


def _cell_components(
    cores: DataFrame, n_dims: int, cell_size: float, radius_sq: float
) -> DataFrame:
    """Map each ``cell`` containing core points to its connected ``component``, identified by its lowest core id.

    Adjacent cells are first compared using only their most central points, which is enough to connect dense regions.
    Only cells that remain in different components, along sparse boundaries, are then compared point by point, in
    tiles of bounded size.
    """
    axes = range(n_dims)
    centre_dist_sq = total(
        square(F.col("point")[axis] / cell_size - F.col("cell")[axis] - 0.5)
        for axis in axes
    )
    cells = cores.groupBy("cell").agg(
        F.min("id").alias("node"),
        F.min_by("point", centre_dist_sq).alias("middle"),
        F.array(*[F.min(F.col("point")[axis]) for axis in axes]).alias("low"),
        F.array(*[F.max(F.col("point")[axis]) for axis in axes]).alias("high"),
    )
    cells = materialize(cells)
    other_cells = cells.toDF(
        "other_cell", "other", "other_middle", "other_low", "other_high"
    )
    pairs = cells.withColumn(
        "other_cell", F.explode(_forward_neighbour_cells(n_dims))
    ).join(other_cells, "other_cell")
    pairs = pairs.filter(_squared_box_distance("low", "high", n_dims) <= radius_sq)
    pairs = materialize(
        pairs.withColumn(
            "is_linked", squared_distance("middle", "other_middle", n_dims) <= radius_sq
        )
    )
    initial_edges = (
        pairs.filter("is_linked")
        .select("node", "other")
        .union(cells.select("node", "node"))
    )
    coarse = materialize(connected_components(initial_edges))

    unresolved = (
        pairs.filter(~F.col("is_linked"))
        .join(coarse, "node")
        .join(coarse.toDF("other", "other_part"), "other")
    )
    unresolved = unresolved.filter(F.col("component") != F.col("other_part"))
    unique_cores = cores.select("cell", "point").distinct()
    left = unresolved.join(unique_cores, "cell").filter(
        _squared_box_distance("point", "point", n_dims) <= radius_sq
    )
    left = materialize(left.select("component", "other_part", "other_cell", "point"))
    left, right, join_keys = tile_for_join(
        left, unique_cores.toDF("other_cell", "far_point"), ["other_cell"]
    )
    same_tile = all_of(F.col(key) == F.col(f"far_{key}") for key in join_keys)
    is_neighbour = same_tile & (
        squared_distance("point", "far_point", n_dims) <= radius_sq
    )
    matched = left.join(
        right.withColumnsRenamed({key: f"far_{key}" for key in join_keys}),
        is_neighbour,
        "left_semi",
    )
    extra_edges = materialize(
        matched.select("component", "other_part").distinct().toDF("node", "other")
    )
    merged = join_summary(
        coarse,
        connected_components(extra_edges).toDF("component", "merged"),
        ["component"],
        "left",
    )
    return cells.join(merged, "node").select(
        "cell", F.coalesce("merged", "component").alias("component")
    )


def _forward_neighbour_cells(n_dims: int) -> Column:
    """Return the cells that may contain neighbours of this cell's points, listing each pair in one direction only."""
    max_offset = math.isqrt(n_dims) + 1
    offsets = [
        offset
        for offset in product(range(-max_offset, max_offset + 1), repeat=n_dims)
        if offset > (0,) * n_dims
        and sum(max(abs(delta) - 1, 0) ** 2 for delta in offset) <= n_dims
    ]
    offset_array = literal_array(offsets, "array<int>")
    return F.transform(
        offset_array,
        lambda offset: F.zip_with("cell", offset, lambda coord, delta: coord + delta),
    )


def _squared_box_distance(low: str, high: str, n_dims: int) -> Column:
    """Return the squared distance from the box [``low``, ``high``] to the other cell's bounding box."""
    gaps = (
        f"greatest({low}[{axis}] - other_high[{axis}], other_low[{axis}] - {high}[{axis}], 0D)"
        for axis in range(n_dims)
    )
    return total(square(F.expr(gap)) for gap in gaps)
