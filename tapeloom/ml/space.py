"""Spatial partitioning and indexing, used to assign points to tasks and prune comparisons within each task.

``probes`` are query points, and ``radius_sq`` is a squared search radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tapeloom.functions.batches import expand_ranges

DISTANCES_PER_STEP = 4_000_000
_DISTANCES_IN_CACHE = 100_000
_POINTS_PER_BOX = 256
_POINTS_PER_LEAF = 16
_LEAVES_PER_STEP = 20_000

# Point pairs as parallel arrays: probe index, point index and squared distance.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SplitTree:
    """A complete k-d tree stored in arrays. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def by_medians(cls, points: np.ndarray, depth: int) -> SplitTree:
        """Build a tree of the given ``depth`` by splitting each node at the median of its widest axis."""
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.full(2**depth, -np.inf)
        coords_by_node = {1: points.T}
        for node in range(1, 2**depth):
            coords = coords_by_node.pop(node)
            if coords.size:
                axes[node] = (coords.max(axis=1) - coords.min(axis=1)).argmax()
                values = np.sort(coords[axes[node]])
                cuts[node] = max(
                    values[len(values) // 2], np.nextafter(values[0], np.inf)
                )
            is_right = coords[axes[node]] >= cuts[node]
            coords_by_node[2 * node], coords_by_node[2 * node + 1] = coords.compress(
                ~is_right, 1
            ), coords.compress(is_right, 1)
        return cls(axes, cuts)

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return len(self.cuts).bit_length() - 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.cuts)

    def within(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point and leaf indices for every leaf within a point's search radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        offsets_sq = np.zeros(points.shape)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offset = points[rows, axes] - self.cuts[nodes]
            near_child = 2 * nodes + (offset >= 0)
            far_offsets_sq = offsets_sq.copy()
            far_offsets_sq[np.arange(len(rows)), axes] = offset**2
            crosses_split = far_offsets_sq.sum(axis=1) <= radius_sq[rows]
            rows = np.r_[rows, rows[crosses_split]]
            nodes = np.r_[near_child, near_child[crosses_split] ^ 1]
            offsets_sq = np.vstack([offsets_sq, far_offsets_sq[crosses_split]])
        return rows, nodes - len(self.cuts)


class BoxIndex:
    """A k-d tree index over one task's points, for exact neighbour search in low dimensions."""

    def __init__(self, points: np.ndarray):
        self.tree = SplitTree.by_medians(
            points, max((len(points) // _POINTS_PER_LEAF).bit_length() - 1, 0)
        )
        leaves = self.tree.home(points)
        self.order = np.argsort(leaves, kind="stable")
        self.columns = points[self.order].T.copy()
        self.bounds = np.searchsorted(
            leaves[self.order], np.arange(len(self.tree.cuts) + 1)
        )

    def _squared(
        self, probes: np.ndarray, probe_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        return sum(
            (x[probe_idx] - y[point_idx]) ** 2
            for x, y in zip(probes.T, self.columns, strict=True)
        )

    def pairs_within(
        self, probes: np.ndarray, radius_sq: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield all pairs within each probe's search radius, in bounded batches."""
        probe_rows, leaves = self.tree.within(probes, radius_sq)
        for start in range(0, len(probe_rows), _LEAVES_PER_STEP):
            batch = leaves[start : start + _LEAVES_PER_STEP]
            probe_idx, point_idx = expand_ranges(
                self.bounds[batch], self.bounds[batch + 1]
            )
            probe_idx = probe_rows[start + probe_idx]
            dist_sq = self._squared(probes, probe_idx, point_idx)
            is_within = dist_sq <= radius_sq[probe_idx]
            yield probe_idx[is_within], self.order[point_idx[is_within]], dist_sq[
                is_within
            ]

    def reach_of(self, probes: np.ndarray, k: int) -> np.ndarray:
        """Return a squared radius guaranteed to contain ``k`` points, using those stored around each probe's leaf."""
        if len(self.order) < k:
            return np.full(len(probes), np.inf)
        width = min(len(self.order), 4 * k + _POINTS_PER_LEAF)
        start = (
            self.bounds[self.tree.home(probes)] + (_POINTS_PER_LEAF - width) // 2
        ).clip(0, len(self.order) - width)
        dist_sq = self._squared(
            probes, np.arange(len(probes))[:, None], start[:, None] + np.arange(width)
        )
        return pad_radius(np.partition(dist_sq, k - 1, axis=1)[:, k - 1])

    def candidates(self, probes: np.ndarray, radius_sq: np.ndarray, k: int) -> Pairs:
        """Return candidate pairs that include each probe's ``k`` nearest neighbours within its search radius."""
        batches = self.pairs_within(
            probes, np.minimum(radius_sq, self.reach_of(probes, k))
        )
        return tuple(np.concatenate(arrays) for arrays in zip(*batches, strict=True))


class FlatIndex:
    """Brute-force matrix-product search over one task's points, for high dimensions where a tree cannot prune."""

    def __init__(self, points: np.ndarray):
        self.points = points

    def candidates(self, probes: np.ndarray, radius_sq: np.ndarray, k: int) -> Pairs:
        """Return candidate pairs that include each probe's ``k`` nearest neighbours within its search radius."""
        pairs = []
        for batch in np.array_split(
            np.arange(len(probes)),
            1 + len(probes) * len(self.points) // DISTANCES_PER_STEP,
        ):
            approx_dist_sq = squared_distances(probes[batch], self.points)
            cutoff = radius_sq[batch]
            if len(self.points) >= k:
                cutoff = np.minimum(
                    cutoff,
                    pad_radius(np.partition(approx_dist_sq, k - 1, axis=1)[:, k - 1]),
                )
            probe_idx, point_idx = np.nonzero(approx_dist_sq <= cutoff[:, None])
            pairs.append([batch[probe_idx], point_idx])
        probe_idx, point_idx = np.hstack(pairs)
        return (
            probe_idx,
            point_idx,
            np.square(probes[probe_idx] - self.points[point_idx]).sum(axis=1),
        )


def _approx_squared_distances(
    probes: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each probe batch's slice, scores that increase with distance, and error bounds on score differences."""
    origin = points[len(points) // 2]
    scale = max(np.abs(coords - origin).max() for coords in (probes, points)) or 1.0
    x, y = (
        ((coords - origin) / scale).astype(np.float32) for coords in (probes, points)
    )
    x_norm_sq, y_norm_sq = (np.einsum("ij,ij->i", coords, coords) for coords in (x, y))
    error_bounds = 1e-6 * (points.shape[1] + 2) * (x_norm_sq + y_norm_sq.max()) + 1e-30
    left = np.c_[x, np.ones_like(x_norm_sq)]
    right = np.c_[-y, y_norm_sq / 2].T.copy()
    return (
        (batch, left[batch] @ right, error_bounds[batch])
        for batch in _batch_slices(len(probes), len(points))
    )


def _approx_manhattan_distances(
    probes: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, int]]:
    """Yield each probe batch's slice, Manhattan distance scores, and an error bound on score differences.

    Coordinates are quantised to 16-bit integers and scored using ``|a - b| = 2 max(a, b) - a - b``. Clipping a probe
    to the points' bounding box reduces all of its distances by the same amount.
    """
    low = points.min(axis=0)
    high = points.max(axis=0)
    n_dims = points.shape[1]
    scale = (high - low).max() / (2**14 // n_dims) or 1.0
    x, y = (
        np.rint((coords.clip(low, high) - low) / scale).astype(np.int16).T.copy()
        for coords in (probes, points)
    )
    half_sums = y.sum(axis=0, dtype=np.float32) / 2
    for batch in _batch_slices(len(probes), len(points)):
        sums, maxima = np.zeros((2, len(probes[batch]), len(points)), dtype=np.int16)
        for probe_coords, point_coords in zip(x[:, batch], y, strict=True):
            maxima[:] = probe_coords[:, None]
            sums += np.maximum(maxima, point_coords, out=maxima)
        yield batch, sums - half_sums, n_dims + 1


def closest_pairs(
    probes: np.ndarray,
    probe_groups: np.ndarray,
    points: np.ndarray,
    point_groups: np.ndarray,
    power: int,
) -> Iterator[Pairs]:
    """Yield each probe's nearest point in a different group, by ``sum(|a - b| ** power)`` with ``power`` 1 or 2.

    Candidates are selected at low precision, then ranked by exact distance. Ties go to the lower point index.
    """
    shares_group = np.isin(probe_groups, point_groups)
    for batch, scores, error in {
        1: _approx_manhattan_distances,
        2: _approx_squared_distances,
    }[power](probes, points):
        masked = np.flatnonzero(shares_group[batch])
        scores[masked] = np.where(
            probe_groups[batch][masked, None] == point_groups, np.inf, scores[masked]
        )
        cutoff = np.minimum(scores.min(axis=1) + error, np.finfo(np.float32).max)
        probe_idx, point_idx = np.divmod(
            np.flatnonzero(scores <= cutoff[:, None]), len(points)
        )
        distances = (np.abs(probes[batch][probe_idx] - points[point_idx]) ** power).sum(
            axis=1
        )
        nearest = np.lexsort((distances, probe_idx))[np.diff(probe_idx, prepend=-1) > 0]
        yield batch.start + probe_idx[nearest], point_idx[nearest], distances[nearest]


def blocks_within(
    probes: np.ndarray, points: np.ndarray, radius_sq: float, decimals: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of probe indices, point indices and a mask of the pairs within the search radius.

    Squared distances are rounded to ``decimals``, and each matching pair appears in exactly one block. The points are
    split recursively, pruning probes too far from each bounding box. Distances are approximated by a matrix product
    and recomputed exactly for pairs near the threshold.
    """
    margin = 2 * 10.0**-decimals + 1e-12 * radius_sq
    stack = [(np.arange(len(probes)), np.arange(len(points)))]
    while stack:
        probe_idx, point_idx = stack.pop()
        x, y = probes[probe_idx], points[point_idx]
        low, high = y.min(axis=0), y.max(axis=0)
        box_offsets = x - x.clip(low, high)
        probe_idx = probe_idx[
            np.einsum("ij,ij->i", box_offsets, box_offsets) <= radius_sq + margin
        ]
        if not len(probe_idx):
            continue
        if len(point_idx) > _POINTS_PER_BOX:
            sorted_idx = point_idx[
                np.argsort(y[:, (high - low).argmax()], kind="stable")
            ]
            stack += [(probe_idx, half) for half in np.array_split(sorted_idx, 2)]
            continue
        x, y = probes[probe_idx] - low, y - low
        x_norm_sq, y_norm_sq = (
            np.einsum("ij,ij->i", coords, coords) for coords in (x, y)
        )
        error_bound = margin + 1e-13 * (x_norm_sq.max() + y_norm_sq.max())
        left = np.c_[x, x_norm_sq, np.ones(len(x))]
        right = np.c_[-2 * y, np.ones(len(y)), y_norm_sq].T.copy()
        for batch in _batch_slices(len(probe_idx), len(point_idx)):
            approx_dist_sq = left[batch] @ right
            is_within = approx_dist_sq < radius_sq - error_bound
            i, j = np.divmod(
                np.flatnonzero(is_within == (approx_dist_sq > radius_sq + error_bound)),
                len(point_idx),
            )
            exact_dist_sq = sum(
                np.square(probes[probe_idx[batch][i]] - points[point_idx[j]]).T
            )
            is_within[i, j] = exact_dist_sq.round(decimals) <= radius_sq
            has_match = is_within.any(axis=1)
            yield probe_idx[batch][has_match], point_idx, is_within[has_match]


def _batch_slices(n_probes: int, n_points: int) -> Iterator[slice]:
    batch_size = 1 + _DISTANCES_IN_CACHE // n_points
    return (
        slice(start, start + batch_size) for start in range(0, n_probes, batch_size)
    )


def squared_distances(probes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, after centring on the points' median."""
    origin = np.median(points, axis=0)
    probes, points = probes - origin, points - origin
    return (
        np.square(probes).sum(axis=1)[:, None]
        + np.square(points).sum(axis=1)
        - 2 * probes @ points.T
    )


def pad_radius(radius_sq: np.ndarray) -> np.ndarray:
    """Pad a squared radius to include every distance that ties with it after rounding."""
    return radius_sq + np.abs(radius_sq) * 1e-12 + 2e-9
