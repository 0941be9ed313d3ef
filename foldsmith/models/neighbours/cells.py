"""Spatial partitioning with a k-d tree, and nearest-neighbour search within a single task.

Distances and radii are squared unless noted. A query's *search radius* is an upper bound on its neighbour distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldsmith.models.arrays import group_indices_by_value

# Distances equal to this many decimals are ties, so floating-point noise never determines neighbour order.
DISTANCE_DECIMALS = 9

_TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS
_RELATIVE_ERROR = 1e-12
_LEAF_POINTS = 512
_MAX_MATRIX_ELEMENTS = 1 << 16
_PAIRS_PER_BATCH = 1 << 19
_LEAF = -1

# Parallel arrays of query indices, point indices and distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class CellTree(NamedTuple):
    """A k-d tree (Bentley, 1975) stored as arrays indexed by node. A node's children are ``left`` and ``left + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaves(self) -> list[int]:
        """Return the ids of the leaf nodes."""
        return np.flatnonzero(self.axis == _LEAF).tolist()

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point falls into according to the splits."""
        nodes = np.zeros(len(points), np.intp)
        while len(active := np.flatnonzero(self.axis[nodes] != _LEAF)):
            parents = nodes[active]
            nodes[active] = self.left[parents] + (
                points[active, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points within radius of its box. ``radii`` may shrink between yields."""
        coordinates = np.ascontiguousarray(points.T)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            node_coords = coordinates.take(indices, axis=1)
            offsets = node_coords - node_coords.clip(
                self.low[node, :, None], self.high[node, :, None]
            )
            indices = indices[np.einsum("ij,ij->j", offsets, offsets) <= radii[indices]]
            if len(indices) and self.axis[node] == _LEAF:
                yield node, indices
            elif len(indices):
                stack += [(self.left[node], indices), (self.left[node] + 1, indices)]

    def closest(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose box is closest to each point. Outside the boxes this can differ from :meth:`home`."""

        def distances_to_boxes(
            coords: np.ndarray, nodes: np.ndarray | int
        ) -> np.ndarray:
            return np.square(
                coords - coords.clip(self.low[nodes], self.high[nodes])
            ).sum(axis=1)

        leaves = self.home(points)
        best_distances = distances_to_boxes(points, leaves)
        outside = np.flatnonzero(best_distances > 0)
        points = points[outside]
        best_distances = best_distances[outside]
        for leaf, indices in self.near(points, best_distances):
            distances = distances_to_boxes(points[indices], leaf)
            is_closer = distances < best_distances[indices]
            leaves[outside[indices[is_closer]]], best_distances[indices[is_closer]] = (
                leaf,
                distances[is_closer],
            )
        return leaves

    def gaps(self, points: np.ndarray, node: int) -> np.ndarray:
        """Return the distance from each point to a node's bounding box."""
        return np.square(points - points.clip(self.low[node], self.high[node])).sum(
            axis=1
        )

    def depths(self, points: np.ndarray, node: int) -> np.ndarray:
        """Return each point's signed distance (not squared) to the boundary of a node's box, negative if outside."""
        margins = np.minimum(points - self.low[node], self.high[node] - points).min(
            axis=1
        )
        return np.where(margins >= 0, margins, -np.sqrt(self.gaps(points, node)))

    def widened(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> CellTree:
        """Return a copy with new bounding boxes for the given leaves and internal nodes refitted to their children."""
        tree = self._replace(low=self.low.copy(), high=self.high.copy())
        tree.low[leaves], tree.high[leaves] = low, high
        for node in np.flatnonzero(tree.axis != _LEAF)[::-1]:
            children = slice(tree.left[node], tree.left[node] + 2)
            tree.low[node] = tree.low[children].min(axis=0)
            tree.high[node] = tree.high[children].max(axis=0)
        return tree

    def gapless(self) -> CellTree:
        """Return a copy whose boxes extend to the split planes, so each contains every point assigned to its node."""
        tree = self._replace(
            low=np.full_like(self.low, -np.inf), high=np.full_like(self.high, np.inf)
        )
        for node in np.flatnonzero(tree.axis != _LEAF):
            left = tree.left[node]
            tree.low[left : left + 2], tree.high[left : left + 2] = (
                tree.low[node],
                tree.high[node],
            )
            tree.high[left, tree.axis[node]] = tree.low[left + 1, tree.axis[node]] = (
                tree.cut[node]
            )
        return tree


def build_kd_tree(
    points: np.ndarray, max_leaf_size: int, least: int
) -> tuple[CellTree, dict[int, np.ndarray]]:
    """Build a k-d tree, splitting nodes larger than ``max_leaf_size`` if both sides keep ``least`` or more points.

    Returns the tree and the indices of each leaf's points.
    """
    groups = [np.arange(len(points))]
    nodes = []
    leaves = {}
    for node, indices in enumerate(groups):
        coordinates = _gather_coordinates(points, indices)
        axis, split = (
            _find_median_split(coordinates, least)
            if len(indices) > max_leaf_size
            else (_LEAF, 0.0)
        )
        nodes.append(
            (axis, split, len(groups), coordinates.min(axis=1), coordinates.max(axis=1))
        )
        if axis == _LEAF:
            leaves[node] = indices
        else:
            groups += [
                indices[coordinates[axis] <= split],
                indices[coordinates[axis] > split],
            ]
        groups[node] = coordinates = None
    return CellTree(*map(np.array, zip(*nodes))), leaves


def _gather_coordinates(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the selected points with one row per axis, transposing in blocks to avoid a second full copy."""
    coordinates = np.empty((points.shape[1], len(indices)))
    step = max(1, _MAX_MATRIX_ELEMENTS // points.shape[1])
    for start in range(0, len(indices), step):
        coordinates[:, start : start + step] = points.take(
            indices[start : start + step], axis=0
        ).T
    return coordinates


def _find_median_split(coordinates: np.ndarray, least: int) -> tuple[int, float]:
    """Find the most balanced median split on the highest-variance axis that allows one. Equal values stay together."""
    size = coordinates.shape[1]
    step = max(1, _MAX_MATRIX_ELEMENTS // size)
    variances = [
        coordinates[start : start + step].var(axis=1)
        for start in range(0, len(coordinates), step)
    ]
    for axis in np.argsort(-np.concatenate(variances)):
        values = coordinates[axis]
        median = np.partition(values, size // 2)[size // 2]
        left_counts = {
            split: np.count_nonzero(values <= split)
            for split in (median, np.nextafter(median, -np.inf))
        }
        smaller_size, split = max(
            (min(count, size - count), split) for split, count in left_counts.items()
        )
        if smaller_size >= least:
            return axis, split
    return _LEAF, 0.0


def _estimate_distances(
    points: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
):
    """Yield chunks of query indices with their distances to all points, via a matrix product, and error bounds."""
    centre = points.mean(axis=0)
    points = points - centre
    norms = np.einsum("ij,ij->i", points, points)
    factors = np.vstack([-2 * points.T, norms, np.ones(len(points))])
    step = max(1, _MAX_MATRIX_ELEMENTS // len(points))
    for start in range(0, len(query_indices), step):
        chunk = query_indices[start : start + step]
        centred_queries = queries[chunk] - centre
        query_norms = np.einsum("ij,ij->i", centred_queries, centred_queries)
        distances = (
            np.column_stack([centred_queries, np.ones(len(chunk)), query_norms])
            @ factors
        )
        yield chunk, distances, _RELATIVE_ERROR * (query_norms + norms.max())


class PointIndex:
    """In-memory k-nearest-neighbour index over one task's training points, which must be sorted by id."""

    def __init__(self, points: np.ndarray, k: int):
        self._points, self._k = points, k
        max_leaf_size = max(_LEAF_POINTS, 4 * k)
        self._tree, self._leaves = build_kd_tree(points, max_leaf_size, k)
        for leaf, indices in self._leaves.items():
            if len(indices) > max_leaf_size:
                # An unsplittable leaf is full of duplicates, and only the first k of each can be neighbours.
                vector_ids = np.unique(points[indices], axis=0, return_inverse=True)[
                    1
                ].ravel()
                order = np.argsort(vector_ids, kind="stable")
                self._leaves[leaf] = indices[
                    order[positions_within_runs(vector_ids[order]) < k]
                ]

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Return cheap, conservative search radii: the distance to the ``k``-th nearest point in the closest leaf."""
        radii = np.full(len(queries), np.inf)
        if len(self._points) >= self._k:
            for leaf, indices in group_indices_by_value(self._tree.closest(queries)):
                for chunk, distances, error in _estimate_distances(
                    self._points[self._leaves[leaf]], queries, indices
                ):
                    radii[chunk] = (
                        np.partition(distances, self._k - 1)[:, self._k - 1]
                        + 2 * error
                        + _TIE_MARGIN
                    )
        return radii

    def nearest(self, queries: np.ndarray, radii: np.ndarray) -> Iterator[Pairs]:
        """Yield up to ``k`` nearest points within each query's search radius, in bounded batches of nearby queries.

        Within a batch, pairs are ordered by query index.
        """
        leaf_order = np.argsort(self._tree.home(queries))
        step = max(1, _PAIRS_PER_BATCH // max(self._k, 2 * queries.shape[1]))
        for start in range(0, len(leaf_order), step):
            batch = np.sort(leaf_order[start : start + step])
            query, point, distance = self._search(queries[batch], radii[batch])
            yield batch[query], point, distance

    def _search(self, queries: np.ndarray, radii: np.ndarray) -> Pairs:
        is_unbounded = np.isinf(radii)
        radii[is_unbounded] = self.reach(queries[is_unbounded])
        candidates = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        num_unsorted = 0
        for leaf, query_indices in self._tree.near(queries, radii):
            point_indices = self._leaves[leaf]
            for chunk, distances, error in _estimate_distances(
                self._points[point_indices], queries, query_indices
            ):
                matches = np.flatnonzero(distances <= (radii[chunk] + error)[:, None])
                query = chunk[matches // len(point_indices)]
                point = point_indices[matches % len(point_indices)]
                offsets = queries.take(query, axis=0) - self._points.take(point, axis=0)
                candidates.append((query, point, sum(np.square(offsets).T)))
                num_unsorted += len(matches)
                if num_unsorted > 4 * self._k * len(queries):
                    candidates = [self._keep_nearest(candidates, radii)]
                    num_unsorted = 0
        return self._keep_nearest(candidates, radii)

    def _keep_nearest(self, candidates: list[tuple], radii: np.ndarray) -> Pairs:
        """Keep the ``k`` nearest pairs per query, and tighten ``radii`` in place for queries with that many."""
        query, point, distance = map(np.concatenate, zip(*candidates))
        counts = np.bincount(query, minlength=len(radii))
        queries_with_k = np.flatnonzero(counts >= self._k)
        # Sorting integers is much faster than ranking pairs. Each key packs a query index and the leading bits of a
        # distance, which bound the k-th distance tightly enough to leave only near ties for the exact ranking below.
        keys = np.sort(query << 32 | distance.view(np.int64) >> 31)
        leading_bits = (
            keys[(counts.cumsum() - counts)[queries_with_k] + self._k - 1] & 0xFFFFFFFF
        )
        radii[queries_with_k] = np.fmin(
            radii[queries_with_k], ((leading_bits + 1) << 31).view(float) + _TIE_MARGIN
        )

        selected = np.flatnonzero(distance <= radii[query])
        selected = selected[np.argsort(query[selected], kind="stable")]
        exceeds_k = np.bincount(query[selected])[query[selected]] > self._k
        ties = selected[exceeds_k]
        selected[exceeds_k] = ties[
            np.lexsort(
                (point[ties], distance[ties].round(DISTANCE_DECIMALS), query[ties])
            )
        ]
        selected = selected[positions_within_runs(query[selected]) < self._k]
        return query[selected], point[selected], distance[selected]


def add_tie_margin(distances: np.ndarray) -> np.ndarray:
    """Pad distances into search radii that include every tied point, regardless of rounding error."""
    return distances * (1 + _RELATIVE_ERROR) + _TIE_MARGIN


def positions_within_runs(sorted_indices: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be ascending."""
    counts = np.bincount(sorted_indices)
    return np.arange(len(sorted_indices)) - np.repeat(counts.cumsum() - counts, counts)


def estimate_search_radius(sample: np.ndarray, sample_fraction: float, k: int) -> float:
    """Estimate the distance to the ``k``-th neighbour in a cell from the spacing of its sampled points."""
    if len(sample) < 2:
        return np.inf
    spacing = np.median(PointIndex(sample, 2).reach(sample))
    return float(spacing * (k * sample_fraction) ** (2 / sample.shape[1]))
