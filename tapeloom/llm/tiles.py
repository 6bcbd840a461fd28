"""Tiled similarity self-joins that aggregate matching pairs within size-bounded tiles instead of emitting them.

Identical rows are first deduplicated into one *node*. Each group of candidate nodes is split into blocks, and each
pair of blocks is compared in one *tile*. A tile emits one row per linked node, with the number of rows it links to in
that tile and the root of its local connected component. A group of a million near-duplicates therefore produces many
tasks but few output rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import expand_ranges
from tapeloom.llm.tasks import (
    bounded_slices,
    group_bounds,
    reduce_over_runs,
    rebatch_by_group,
)
from tapeloom.operators.graph import connected_components
from tapeloom.operators.joins import join_summary, with_group_aggregates
from tapeloom.workspace import repartition_by_keys

TILE_KEYS = ["group", "low_block", "high_block"]
ASSIGNMENT_COLUMNS = [*TILE_KEYS, "block", "node"]
ASSIGNMENT_SCHEMA = "group long, low_block long, high_block long, block long, node long"
SUMMARY_SCHEMA = "node long, other long, n_links long"

PAIRS_PER_BATCH = 1 << 17

Pairs = tuple[np.ndarray, np.ndarray]


def deduplicate_to_nodes(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Return one ``node`` per distinct content, with its row count (``copies``) and minimum id (``first_id``).

    Node ids are nondeterministic, so materialize the result to keep them stable.
    """
    nodes = df.groupBy(*content_columns).agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def assign_to_tiles(members: DataFrame) -> DataFrame:
    """Hash each ``node`` into one of its group's ``n_blocks`` and replicate its row to every tile of that block."""
    block = F.pmod(F.xxhash64("node"), "n_blocks")
    other_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    assignments = members.withColumn("block", block).withColumn("partner", other_block)
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return assignments.withColumns(tile_columns).drop("partner", "n_blocks")


def map_tiles(
    assignments: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete tiles. Within each tile, rows of the low block come first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, TILE_KEYS):
            yield from func(tiles).to_batches()

    return (
        repartition_by_keys(assignments, *TILE_KEYS)
        .sortWithinPartitions(*ASSIGNMENT_COLUMNS)
        .mapInArrow(process_partition, schema)
    )


def comparison_ranges(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of subsequent rows to compare with each row. ``tiles`` must contain complete tiles."""
    bounds = group_bounds(tiles, TILE_KEYS)
    row_indices = np.arange(len(tiles))
    low, high, block = (
        tiles[name].to_numpy() for name in ("low_block", "high_block", "block")
    )
    stops = bounds[1:].repeat(np.diff(bounds))
    high_start = reduce_over_runs(
        np.minimum, np.where(block == high, row_indices, stops), bounds
    )
    return (
        np.select([low == high, block == low], [row_indices + 1, high_start], stops),
        stops,
    )


def iter_tile_pairs(tiles: pa.Table) -> Iterator[Pairs]:
    """Yield the candidate row index pairs of complete tiles, in order and in size-bounded batches."""
    starts, stops = comparison_ranges(tiles)
    for chunk in bounded_slices(stops - starts, PAIRS_PER_BATCH):
        left, right = expand_ranges(starts[chunk], stops[chunk])
        yield left + chunk.start, right


def filter_paired_rows(tiles: pa.Table, pairs: Iterable[Pairs]) -> pa.Table:
    """Return the rows that appear in at least one pair."""
    is_paired = np.zeros(len(tiles), dtype=bool)
    for left, right in pairs:
        is_paired[left] = is_paired[right] = True
    return tiles.filter(is_paired)


def summarise_links(tiles: pa.Table, links: Iterable[Pairs]) -> pa.Table:
    """Return each linked ``node`` with its neighbours' total row count (``n_links``) and component root (``other``)."""
    copies = tiles["copies"].to_numpy()
    root = np.arange(len(tiles))
    n_links = np.zeros(len(tiles), dtype=np.int64)
    for left, right in links:
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
    return pa.table(
        {"node": tiles["node"], "other": tiles["node"].take(root), "n_links": n_links}
    ).filter(n_links > 0)


def with_connected_components(
    df: DataFrame,
    nodes: DataFrame,
    content_columns: Sequence[str],
    summaries: DataFrame,
) -> DataFrame:
    """Add ``n_links`` and ``class_id``, the minimum ``id`` in the row's connected component, to every row.

    A row whose content has no node forms a singleton component.
    """
    components = connected_components(summaries).join(
        nodes.select("node", "first_id"), "node"
    )
    class_ids = with_group_aggregates(
        components, ["component"], {"class_id": F.min("first_id")}
    )
    degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.join(
        class_ids.select("node", "class_id").join(degrees, "node"), "node", "left"
    )
    content_stats = node_stats.select(
        *content_columns,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "first_id").alias("class_id"),
    )
    joined = join_summary(
        df, content_stats.filter("n_links > 0"), content_columns, "left"
    )
    return joined.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "id"),
        }
    )
