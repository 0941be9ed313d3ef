"""Executor-side neighbour search: assigning rows to cells, routing queries, searching tiles and merging results."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.models.arrays import (
    FoldMasks,
    column,
    to_list_array,
    to_matrix,
    group_indices_by_value,
)
from foldsmith.models.neighbours.borders import (
    NO_HALO,
    is_covered,
    find_points_in_halos,
)
from foldsmith.models.neighbours.cells import (
    DISTANCE_DECIMALS,
    CellTree,
    Pairs,
    PointIndex,
    positions_within_runs,
    add_tie_margin,
)

# A probe has one search radius per fold; this sentinel marks folds in which the row is not held out.
NOT_QUERIED = -1.0

_QUERY_COLUMNS = ["cohort", "row_id", "label", "vector"]
PROBE_SCHEMA = "cohort bigint, row_id bigint, label int, vector array<double>, reach array<double>, cell int"
NEIGHBOUR_KEY = ("model_id", "row_id", "label")
NEIGHBOUR_ARRAY_COLUMNS = ("neighbour_ids", "neighbour_labels", "squared_distances")
NEIGHBOUR_SCHEMA = (
    "model_id bigint, row_id bigint, label int, "
    "neighbour_ids array<bigint>, neighbour_labels array<int>, squared_distances array<double>"
)

# Maps each point to a leaf of the tree.
Locator = Callable[[CellTree, np.ndarray], np.ndarray]


class CohortIndex(NamedTuple):
    """Spatial index for one cohort. Tree node ``i`` has the global cell id ``first_cell + i``."""

    first_cell: int
    tree: CellTree
    borders: np.ndarray


@dataclass(frozen=True)
class SpatialIndex:
    """Spatial index over all cohorts, with the partitioning and search operations that tasks run on it."""

    spaces: dict[int, CohortIndex]
    roles: FoldMasks
    width: int
    k: int

    def with_true_boxes(self, cell_stats: pa.Table) -> SpatialIndex:
        """The same cells with boxes around all their training rows instead of the sampled ones."""
        low = to_matrix(cell_stats["low"], self.width)
        high = to_matrix(cell_stats["high"], self.width)
        indexes = {}
        for cohort, rows in group_indices_by_value(column(cell_stats, "cohort")):
            index = self.spaces[cohort]
            leaves = column(cell_stats, "cell")[rows] - index.first_cell
            indexes[cohort] = index._replace(
                tree=index.tree.widened(leaves, low[rows], high[rows])
            )
        return replace(self, spaces=indexes)

    def without_borders(self, cells: Collection[int]) -> SpatialIndex:
        """Return a copy in which the given cells receive no halo rows and produce no final results."""
        indexes = {}
        for cohort, index in self.spaces.items():
            is_selected = np.isin(
                index.first_cell + np.arange(len(index.borders)), list(cells)
            )
            indexes[cohort] = index._replace(
                borders=np.where(is_selected, NO_HALO, index.borders)
            )
        return replace(self, spaces=indexes)

    def place(
        self, batches: Iterator[pa.RecordBatch], locate: Locator = CellTree.home
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``cell`` column. Queries whose cohort has no training rows have no neighbours and are dropped."""
        for batch in batches:
            points = to_matrix(batch["vector"], self.width)
            cells = np.full(len(batch), -1, np.int32)
            for cohort, rows in group_indices_by_value(column(batch, "cohort")):
                if index := self.spaces.get(cohort):
                    cells[rows] = index.first_cell + locate(index.tree, points[rows])
            yield batch.append_column("cell", pa.array(cells)).filter(cells >= 0)

    def copy_over_borders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each assigned training row for its own cell and for every cell whose halo contains it."""
        for batch in batches:
            points = to_matrix(batch["vector"], self.width)
            payload = batch.drop_columns("cell")
            for cohort, rows in group_indices_by_value(column(batch, "cohort")):
                first_cell, tree, halos = self.spaces[cohort]
                for leaf, indices in find_points_in_halos(tree, halos, points[rows]):
                    cells = pa.array(np.full(len(indices), first_cell + leaf, np.int32))
                    yield payload.take(rows[indices]).append_column("cell", cells)

    def settle(
        self, training: pa.Table, queries: pa.Table, arrays: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Search the queries' closest cell, yielding final results and then probes for the unresolved queries."""
        cohort, k = queries["cohort"][0].as_py(), self.k
        first_cell, tree, halos = self.spaces[cohort]
        points = to_matrix(queries["vector"], self.width)
        leaf = queries["cell"][0].as_py() - first_cell
        radii = self._unbounded_reach(queries)
        for fold, query_rows, train_rows, point_index in self._folds(training, radii):
            for query, point, distances in point_index.nearest(
                points[query_rows], radii[query_rows, fold]
            ):
                has_k = np.bincount(query)[query] == k
                query, point, distances = (
                    values[has_k].reshape(-1, k) for values in (query, point, distances)
                )
                rows = query_rows[query[:, 0]]
                radii[rows, fold] = add_tie_margin(distances.max(axis=1))
                is_final = is_covered(
                    tree, leaf, halos[leaf], points[rows], radii[rows, fold]
                )
                rows, point, distances = (
                    rows[is_final],
                    point[is_final],
                    distances[is_final],
                )
                radii[rows, fold] = NOT_QUERIED
                order = np.lexsort((point, distances.round(DISTANCE_DECIMALS)))
                point, distances = (
                    np.take_along_axis(values, order, axis=1).ravel()
                    for values in (point, distances)
                )
                pairs = (np.repeat(rows, k), train_rows[point], distances)
                yield _build_neighbour_batch(
                    self.roles.model_id(cohort, fold), training, queries, pairs
                ).select([*NEIGHBOUR_KEY, *arrays])
        for leaf, indices in tree.near(points, radii.max(axis=1)):
            yield from _build_probe_batches(
                queries, radii, indices, np.full(len(indices), first_cell + leaf)
            )

    def place_with_borders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Like :meth:`place`, but also replicate each row to the cells within its own cell's estimated halo width."""
        for batch in self.place(batches):
            points = to_matrix(batch["vector"], self.width)
            cells = column(batch, "cell")
            assignments = [(np.arange(len(batch)), cells)]
            for cohort, rows in group_indices_by_value(column(batch, "cohort")):
                first_cell, tree, halos = self.spaces[cohort]
                for leaf, indices in tree.near(
                    points[rows], halos[cells[rows] - first_cell]
                ):
                    halo_rows = rows[indices][cells[rows[indices]] != first_cell + leaf]
                    assignments.append(
                        (
                            halo_rows,
                            np.full(len(halo_rows), first_cell + leaf, np.int32),
                        )
                    )
            rows, cells = map(np.concatenate, zip(*assignments))
            yield batch.drop_columns("cell").take(rows).append_column(
                "cell", pa.array(cells)
            )

    def answer(self, training: pa.Table, probes: pa.Table) -> Iterator[pa.RecordBatch]:
        """Run :meth:`search` and yield final, sorted neighbours for queries that probe only this tile."""
        for candidates in filter(len, self.search(training, probes)):
            yield from merge_neighbours(
                pa.Table.from_batches([candidates]), self.k
            ).to_batches()

    def search(self, training: pa.Table, probes: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the nearest training rows within the search radius for each probe and fold in one tile."""
        points = to_matrix(probes["vector"], self.width)
        radii = to_matrix(probes["reach"], len(self.roles.trains))
        for fold, query_rows, train_rows, point_index in self._folds(training, radii):
            model_id = self.roles.model_id(probes["cohort"][0].as_py(), fold)
            for query, point, distances in point_index.nearest(
                points[query_rows], radii[query_rows, fold]
            ):
                yield _build_neighbour_batch(
                    model_id,
                    training,
                    probes,
                    (query_rows[query], train_rows[point], distances),
                )

    def _unbounded_reach(self, queries: pa.Table) -> np.ndarray:
        return np.where(
            self.roles.holds_out.T[column(queries, "block_no").astype(np.intp)],
            np.inf,
            NOT_QUERIED,
        )

    def _folds(
        self, training: pa.Table, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, PointIndex]]:
        """Yield ``(fold, query_rows, train_rows, point_index)`` for each fold with both queries and training rows."""
        if not len(training):
            return
        points = to_matrix(training["vector"], self.width)
        blocks = column(training, "block_no").astype(np.intp)
        for fold, train_mask in enumerate(self.roles.trains):
            query_rows = np.flatnonzero(radii[:, fold] != NOT_QUERIED)
            train_rows = np.flatnonzero(train_mask[blocks])
            if len(query_rows) and len(train_rows):
                yield fold, query_rows, train_rows, PointIndex(
                    points[train_rows], self.k
                )


def _build_neighbour_batch(
    model_id: int, training: pa.Table, queries: pa.Table, pairs: Pairs
) -> pa.RecordBatch:
    query_rows, train_rows, distances = pairs
    starts = np.flatnonzero(np.diff(query_rows, prepend=-1))
    counts = np.diff(starts, append=len(query_rows))
    return pa.record_batch(
        {
            "model_id": np.full(len(starts), model_id),
            "row_id": column(queries, "row_id")[query_rows[starts]],
            "label": column(queries, "label")[query_rows[starts]],
            "neighbour_ids": to_list_array(
                column(training, "row_id")[train_rows], counts
            ),
            "neighbour_labels": to_list_array(
                column(training, "label")[train_rows], counts
            ),
            "squared_distances": to_list_array(distances, counts),
        }
    )


def _build_probe_batches(
    queries: pa.Table, radii: np.ndarray, indices: np.ndarray, cells: np.ndarray
) -> list[pa.RecordBatch]:
    radius_lists = to_list_array(
        radii[indices].ravel(), np.full(len(indices), radii.shape[1])
    )
    probes = queries.select(_QUERY_COLUMNS).take(indices)
    return (
        probes.append_column("reach", radius_lists)
        .append_column("cell", pa.array(cells, pa.int32()))
        .to_batches()
    )


def merge_neighbours(candidates: pa.Table, k: int) -> pa.Table:
    """Merge per-tile candidates into the ``k`` nearest neighbours of each query, nearest first."""
    candidates = candidates.sort_by(
        [("model_id", "ascending"), ("row_id", "ascending")]
    )
    is_first = np.r_[
        True,
        (np.diff(column(candidates, "model_id")) != 0)
        | (np.diff(column(candidates, "row_id")) != 0),
    ]
    query = np.repeat(
        is_first.cumsum() - 1, pc.list_value_length(candidates["neighbour_ids"])
    )
    ids, labels, distances = (
        pc.list_flatten(candidates[name]).to_numpy() for name in NEIGHBOUR_ARRAY_COLUMNS
    )
    top_k = np.lexsort((ids, distances.round(DISTANCE_DECIMALS), query))[
        positions_within_runs(query) < k
    ]
    merged = candidates.select(NEIGHBOUR_KEY).filter(is_first)
    for name, values in zip(NEIGHBOUR_ARRAY_COLUMNS, (ids, labels, distances)):
        merged = merged.append_column(
            name, to_list_array(values[top_k], np.bincount(query[top_k]))
        )
    return merged
