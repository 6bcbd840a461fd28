"""Cover trees (Beygelzimer et al., 2006) and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tapeloom.functions.batches import expand_ranges

# The covering radius shrinks by this factor from one level to the next.
BASE = 1.3

_GROUPS_PER_BATCH = 128

# Tolerance for floating-point error in the bounds, relative to the largest possible score.
_ROUNDING_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """Array-backed cover tree. Node ``i`` is centred at ``points[centres[i]]``, with descendants within ``radii[i]``.

    Its children are nodes ``child_offsets[i]`` to ``child_offsets[i + 1]`` (exclusive), and the first shares its
    centre. They cover its points at the next power of :data:`BASE` below its radius and are separated by more than
    that distance. Node 0 is the root, and every point is the centre of exactly one leaf.
    """

    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree breadth-first over the rows of a non-empty matrix."""
        points_f64 = points.astype(np.float64)
        centres, radii, child_offsets = [], [], [1]
        queue = deque(
            [(0, np.arange(len(points_f64)), _distances(points_f64, points_f64[0]))]
        )
        while queue:
            centre, members, distances = queue.popleft()
            children = (
                _split_node(points_f64, centre, members, distances)
                if len(members) > 1
                else []
            )
            centres.append(centre)
            radii.append(distances.max())
            child_offsets.append(child_offsets[-1] + len(children))
            queue.extend(children)
        return cls(points, np.array(centres), np.array(radii), np.array(child_offsets))

    def widths(self) -> np.ndarray:
        """Return each node's radius, using -1 for leaves so that even zero-radius internal nodes rank above them."""
        return np.where(np.diff(self.child_offsets) > 0, self.radii, -1.0)

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Replace each internal node in ``nodes`` with its children, keeping the leaves."""
        starts = self.child_offsets[nodes]
        stops = self.child_offsets[nodes + 1]
        return np.concatenate([nodes[starts == stops], expand_ranges(starts, stops)[1]])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _split_node(
    points: np.ndarray, centre: int, members: np.ndarray, distances: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Split a node by farthest-first traversal until all points are covered, assigning each to its nearest centre."""
    radius = distances.max()
    if not radius:
        return [
            (member, members[i : i + 1], distances[:1])
            for i, member in enumerate(members.tolist())
        ]
    cover_radius = BASE ** math.floor(math.log(radius, BASE))
    cover_radius = cover_radius if cover_radius < radius else cover_radius / BASE
    member_points, centres, distances = points[members], [centre], distances.copy()
    assignments = np.zeros(len(members), dtype=np.int64)
    while distances[farthest := distances.argmax()] > cover_radius:
        new_distances = _distances(member_points, member_points[farthest])
        assignments[new_distances < distances] = len(centres)
        np.minimum(distances, new_distances, out=distances)
        centres.append(members[farthest])
    clusters = np.split(
        np.argsort(assignments, kind="stable"), np.bincount(assignments).cumsum()[:-1]
    )
    return [
        (child, members[cluster], distances[cluster])
        for child, cluster in zip(centres, clusters, strict=True)
    ]


def find_top_k_candidates(
    queries: CoverTree, data: CoverTree, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with candidate data indices that contain each query's top ``k``, including ties.

    Traverses both trees together, always expanding the side with the larger radius. A data node is pruned for a whole
    query group once the two covering radii show that none of its points can reach the group's lowest k-th score.
    """
    query_centres, data_centres = (
        tree.points[tree.centres].astype(np.float64) for tree in (queries, data)
    )
    query_norm_bounds = np.linalg.norm(query_centres, axis=1) + queries.radii
    data_norms = np.linalg.norm(data_centres, axis=1)
    query_widths = queries.widths()
    data_widths = data.widths()
    tolerance = _ROUNDING_TOLERANCE * query_norm_bounds * data_norms.max()

    root = np.zeros(1, dtype=np.int64)
    stack = [(root, root)]
    while stack:
        groups, nodes = stack.pop()
        scores = query_centres[groups] @ data_centres[nodes].T
        query_margin = np.outer(queries.radii[groups], data_norms[nodes])
        # Node centres are distinct points, so this is a lower bound on the k-th score of every query in a group.
        kth_lower_bound = (
            np.partition(scores - query_margin, -k, axis=1)[:, -k]
            if len(nodes) >= k
            else -np.inf
        )
        upper_bound = (
            scores
            + query_margin
            + np.outer(query_norm_bounds[groups], data.radii[nodes])
        )
        is_candidate = upper_bound >= (kth_lower_bound - tolerance[groups])[:, None]

        max_data_width = np.where(is_candidate, data_widths[nodes], -1.0).max(axis=1)
        expand_query = query_widths[groups] > max_data_width
        expand_data = ~expand_query & (max_data_width >= 0)
        is_done = ~expand_query & ~expand_data
        for row in np.flatnonzero(expand_query):
            children, candidates = (
                queries.descend(groups[row : row + 1]),
                nodes[is_candidate[row]],
            )
            starts = range(0, len(children), _GROUPS_PER_BATCH)
            stack.extend(
                (children[start : start + _GROUPS_PER_BATCH], candidates)
                for start in starts
            )
        if expand_data.any():
            stack.append(
                (
                    groups[expand_data],
                    data.descend(nodes[is_candidate[expand_data].any(axis=0)]),
                )
            )
        if is_done.any():
            yield queries.centres[groups[is_done]], data.centres[
                nodes[is_candidate[is_done].any(axis=0)]
            ]
