"""Test connected components and hop counts against a reference breadth-first search."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.operators.graph import symmetrise_edges, connected_components, hop_counts
from tapeloom.plans.listings import ownership_groups
from tapeloom.sources.store import list_folder
from tapeloom.workspace import get_checkpoint_root
from tests.support import assert_same_rows, read


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src] |= {dst} - {src}
        adjacency[dst] |= {src} - {dst}
    return adjacency


def compute_hop_distances(start, adjacency):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def test_ownership_groups(spark, data):
    links = read(data, "ownership_links").dropna(subset="held_symbol")
    adjacency = build_adjacency(zip(links.holder_symbol, links.held_symbol))
    expected = []
    for node in adjacency:
        group = compute_hop_distances(node, adjacency)
        hub = min(group, key=lambda member: (-len(adjacency[member]), member))
        expected.append(
            (
                node,
                len(adjacency[node]),
                min(group),
                len(group),
                hub,
                compute_hop_distances(hub, adjacency)[node],
            )
        )
    assert_same_rows(ownership_groups(spark, data), expected)


def test_ownership_groups_is_empty_without_links(spark, empty):
    assert ownership_groups(spark, empty).isEmpty()


@pytest.mark.parametrize("edges_per_task", [3, 10_000])
def test_connected_components_separates_long_path_star_and_isolated_node(
    table, edges_per_task
):
    path = np.random.default_rng(4).permutation(400).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (1000, 1000),
    ]
    actual = connected_components(
        table(edges, "node bigint, other bigint").repartition(8), edges_per_task
    )
    assert_same_rows(
        actual,
        [
            *((n, 0) for n in path),
            *((n, 500) for n in [*range(500, 700), 999]),
            (1000, 1000),
        ],
    )


@pytest.mark.parametrize("n_links", [70, 150])
def test_hop_counts_match_bfs_on_random_graphs(table, n_links):
    edges = [
        (a, b)
        for a, b in np.random.default_rng(5).integers(70, size=(n_links, 2)).tolist()
        if a != b
    ]
    edges_df = symmetrise_edges(table(edges, "node bigint, other bigint"))
    sources_df = connected_components(edges_df).toDF("node", "source")
    sources = {row.source for row in sources_df.collect()}
    expected = [
        row
        for source in sources
        for row in compute_hop_distances(source, build_adjacency(edges)).items()
    ]
    assert_same_rows(hop_counts(edges_df, sources_df), expected)


def test_hop_counts_needs_few_joins_on_long_cycle_with_branches(spark, table):
    edges = [(n, (n + 1) % 30_000) for n in range(30_000)] + [
        (n, -n) for n in range(1, 30_000, 3)
    ]
    edges_df = symmetrise_edges(table(edges, "node bigint, other bigint"))
    sources_df = edges_df.select(
        "node", F.lit(0).cast("long").alias("source")
    ).distinct()
    n_checkpoints_before = len(list_folder(spark, get_checkpoint_root(spark)))
    assert_same_rows(
        hop_counts(edges_df, sources_df),
        list(compute_hop_distances(0, build_adjacency(edges)).items()),
    )
    assert (
        len(list_folder(spark, get_checkpoint_root(spark))) - n_checkpoints_before < 40
    )
