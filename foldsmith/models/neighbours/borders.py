"""Halo regions: which outside rows are replicated to a cell, and which search results that makes final.

A cell's *halo* width is a squared distance: the cell receives every training row within it. The sample is only used
to size the halos. If a halo is too narrow for a query, the query goes on to probe other cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np

from foldsmith.models.neighbours.cells import CellTree, PointIndex

# Sentinel halo width for a cell that is split across tasks and so cannot produce final results.
NO_HALO = -1.0

# Halos are sized to cover this expected fraction of a cell's queries.
_TARGET_COVERAGE = 0.95
_SPACING_RANK = 12
_PROBES_PER_CELL = 64
_SAFETY_MARGIN = 1e-9


def compute_halo_widths(
    tree: CellTree,
    points_by_leaf: Mapping[int, np.ndarray],
    sample: np.ndarray,
    sampled_k: float,
    max_halo_points: float,
) -> np.ndarray:
    """Compute each leaf's squared halo width from its distinct sampled points.

    ``sampled_k`` is the expected number of sampled points within a query's k-th neighbour distance. Each halo is
    capped at ``max_halo_points`` sampled points, which bounds the size of a sparse cell next to dense ones.
    """
    gapless_tree = tree.gapless()
    halos = np.zeros(len(tree.axis))
    step = math.ceil(len(sample) / (_PROBES_PER_CELL * len(points_by_leaf)))
    subsample = np.ascontiguousarray(sample[::step])
    limit = int(max_halo_points / step)
    assigned_leaves = tree.home(subsample)
    for leaf, points in points_by_leaf.items():
        if len(points_by_leaf) == 1 or len(points) == 1:
            continue
        rank = min(_SPACING_RANK, len(points) - 1)
        scale = (sampled_k / rank) ** (
            1 / max(np.count_nonzero(np.ptp(points, axis=0)), 1)
        )
        required_widths = np.sqrt(
            PointIndex(points, rank + 1).reach(points)
        ) * scale - gapless_tree.depths(points, leaf)
        halos[leaf] = np.fmax(np.quantile(required_widths, _TARGET_COVERAGE), 0) ** 2
        distances = gapless_tree.gaps(subsample, leaf)[assigned_leaves != leaf]
        if len(distances) > limit:
            halos[leaf] = min(
                halos[leaf],
                np.nextafter(np.partition(distances, limit)[limit], NO_HALO),
            )
    return halos


def find_points_in_halos(
    tree: CellTree, halos: np.ndarray, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the points inside it or its halo."""
    gapless_tree = tree.gapless()
    leaves = tree.leaves()
    assigned_leaves = tree.home(points)
    widths = np.sqrt(halos[leaves].clip(0))[:, None] * (1 + _SAFETY_MARGIN)
    padded_tree = gapless_tree.widened(
        leaves, gapless_tree.low[leaves] - widths, gapless_tree.high[leaves] + widths
    )
    for leaf, indices in padded_tree.near(points, np.zeros(len(points))):
        yield leaf, indices[
            (assigned_leaves[indices] == leaf)
            | (gapless_tree.gaps(points[indices], leaf) <= halos[leaf])
        ]


def is_covered(
    tree: CellTree,
    leaf: int,
    halo: float,
    queries: np.ndarray,
    squared_radii: np.ndarray,
) -> np.ndarray:
    """Return whether the leaf and its halo contain every training row within each query's search radius.

    The root's bounding box must contain all training rows. For a query outside that box, the squared distance to
    the box is subtracted from the squared radius.
    """
    if halo < 0:
        return np.zeros(len(queries), bool)
    projections = queries.clip(tree.low[0], tree.high[0])
    radii = np.sqrt((squared_radii - tree.gaps(queries, 0)).clip(0))
    return radii * (1 + _SAFETY_MARGIN) < tree.gapless().depths(
        projections, leaf
    ) + math.sqrt(halo) * (1 - _SAFETY_MARGIN)
