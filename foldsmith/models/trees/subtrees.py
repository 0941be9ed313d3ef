"""Grow subtrees in memory for nodes small enough to fit in a single task.

Operations are vectorised over one level of many subtrees at a time, which avoids a Python call per tree or per
node. A variant with a larger minimum leaf size reuses the nodes of a variant with a smaller one, and is grown
separately only from the splits that violate its own minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.models.arrays import column, to_list_array, to_matrix
from foldsmith.models.trees.rules import GrowthConfig
from foldsmith.operators.ordering import TIE_TOLERANCE

# Composite key that identifies a node within a training run.
NODE_KEY = ("model_id", "variants", "node_path")

NODE_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "variant": pa.int32(),
        "node_path": pa.string(),
        "parent_n": pa.int64(),
        "n": pa.int64(),
        "class_counts": pa.list_(pa.int64()),
        "held_out_counts": pa.list_(pa.int64()),
        "majority": pa.int32(),
        "position": pa.int32(),
        "threshold": pa.float64(),
    }
)

_NO_SPLIT = -1


class _NodeRows(NamedTuple):
    """Row data for a set of nodes. ``values`` has shape (features, rows) and ``class_weights`` (classes, rows)."""

    values: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    class_weights: np.ndarray


def grow_subtrees(
    batches: Iterator[pa.RecordBatch], growth: GrowthConfig
) -> Iterator[pa.RecordBatch]:
    """Grow each node's subtree from rows that are contiguous by node, buffering at most one node and one batch."""
    buffered = []
    for batch in batches:
        previous_row = [buffered[-1][-1:]] if buffered else []
        starts = np.flatnonzero(
            _node_start_mask(pa.Table.from_batches([*previous_row, batch]))[
                len(previous_row) :
            ]
        )
        if len(starts):
            yield from _finish(
                pa.Table.from_batches([*buffered, batch[: starts[-1]]]), growth
            )
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield from _finish(pa.Table.from_batches(buffered), growth)


def _node_start_mask(table: pa.Table) -> np.ndarray:
    is_start = np.arange(len(table)) == 0
    for name in NODE_KEY:
        previous = table[name][:-1]
        current = table[name][1:]
        is_start[1:] |= pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        ).to_numpy()
    return is_start


def _finish(table: pa.Table, growth: GrowthConfig) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    is_start = _node_start_mask(table)
    is_train = column(table, "is_train")
    roots = table.select([*NODE_KEY, "parent_n"]).filter(is_start)
    root_idx = is_start.cumsum() - 1
    values = np.ascontiguousarray(
        to_matrix(table["vector"], growth.width, allow_gaps=True).T
    )
    targets = np.searchsorted(growth.classes, column(table, "label"))
    weights = column(table, "weight")
    class_weights = (targets == np.arange(len(growth.classes))[:, None]) * weights
    class_weights = class_weights.astype(np.min_scalar_type(weights.max()))
    rows = _NodeRows(values, targets, weights, column(table, "row_id"), class_weights)
    train_idx = np.flatnonzero(is_train)
    order = train_idx[np.argsort(values.take(train_idx, axis=1), axis=1)]
    if len(roots) > 1:
        order = np.take_along_axis(
            order, np.argsort(root_idx[order], axis=1, kind="stable"), axis=1
        )
    sizes = np.bincount(root_idx[train_idx], minlength=len(roots))
    held_out = np.flatnonzero(~is_train)
    root_level = _Level(
        roots.drop_columns("variants"),
        column(roots, "variants"),
        sizes,
        order,
        held_out,
        root_idx[held_out],
    )
    pending_levels = [root_level.only(sizes > 0)]
    for base_variant in range(len(growth.min_leaves)):
        level = _merge_levels(
            [
                pending.only(pending.variants & -pending.variants == 1 << base_variant)
                for pending in pending_levels
            ]
        )
        while len(level.sizes):
            nodes, valid_variants, children = _split_level(
                rows, level, growth.min_leaves[base_variant], growth
            )
            for variant in range(base_variant, len(growth.min_leaves)):
                variant_nodes = pa.table(
                    {**nodes, "variant": np.full(len(valid_variants), variant)},
                    NODE_SCHEMA,
                )
                yield from variant_nodes.filter(
                    valid_variants >> variant & 1 == 1
                ).to_batches()
            if (deferred_variants := level.variants & ~valid_variants).any():
                pending_levels.append(
                    level._replace(variants=deferred_variants).only(
                        deferred_variants != 0
                    )
                )
            level = children


class _Level(NamedTuple):
    """The next nodes to split, with their training rows and the node index of each held-out row.

    ``order[f]`` holds the level's training row indices, grouped by node and sorted by feature ``f``
    within each node. A stable partition into left-child and right-child rows preserves both
    properties, so the rows never need re-sorting.
    """

    nodes: pa.Table
    variants: np.ndarray
    sizes: np.ndarray
    order: np.ndarray
    held_out: np.ndarray
    held_node: np.ndarray

    def only(self, kept: np.ndarray) -> _Level:
        """Filter the level to the nodes selected by the boolean mask ``kept``."""
        held_out_mask = kept[self.held_node]
        order = self.order.compress(np.repeat(kept, self.sizes), axis=1)
        held_out = (
            self.held_out[held_out_mask],
            (kept.cumsum() - 1)[self.held_node[held_out_mask]],
        )
        return _Level(
            self.nodes.filter(kept),
            self.variants[kept],
            self.sizes[kept],
            order,
            *held_out,
        )


def _merge_levels(levels: list[_Level]) -> _Level:
    """Concatenate levels with disjoint rows into a single level."""
    nodes, variants, sizes, orders, held_out, held_nodes = zip(*levels)
    held_nodes = [
        node_idx + offset
        for node_idx, offset in zip(held_nodes, accumulate(map(len, sizes), initial=0))
    ]
    nodes = pa.concat_tables(nodes, promote_options="default")
    return _Level(
        nodes, *map(np.hstack, (variants, sizes, orders, held_out, held_nodes))
    )


def _split_level(
    rows: _NodeRows, level: _Level, min_leaf: int, growth: GrowthConfig
) -> tuple[dict, np.ndarray, _Level]:
    """Split a level and return its node columns, a bitmask of valid variants per node, and the child level."""
    nodes, variants, sizes, order, held_out, held_node = level
    row_idx = order[0]
    node = np.repeat(np.arange(len(sizes)), sizes)
    counts = _class_counts(rows, row_idx, node, (len(sizes), len(growth.classes)))
    n = counts.sum(axis=1)
    depth = pc.binary_length(nodes["node_path"]).to_numpy() - 1
    can_split = (
        (counts.max(axis=1) < n) & (n >= growth.min_split) & growth.may_split_at(depth)
    )
    position, threshold, min_child_weight = _find_best_splits(
        rows, order, node, counts, can_split, min_leaf, growth
    )
    valid_variants = (
        variants
        & (1 << np.searchsorted(growth.min_leaves, min_child_weight, side="right")) - 1
    )
    has_split = position != _NO_SPLIT
    list_lengths = np.full(len(sizes), len(growth.classes))
    node_columns = {
        **{name: nodes[name] for name in ("model_id", "node_path", "parent_n")},
        "n": n,
        "class_counts": to_list_array(counts.ravel(), list_lengths),
        "held_out_counts": to_list_array(
            _class_counts(rows, held_out, held_node, counts.shape).ravel(), list_lengths
        ),
        "majority": _majority_class(rows, row_idx, node, counts, growth),
        "position": pa.array(position, mask=~has_split),
        "threshold": pa.array(threshold, mask=~has_split),
    }

    left_child = np.cumsum(has_split) - 1
    num_splits = has_split.sum()

    def route_to_children(
        indices: np.ndarray, node_idx: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = indices[has_split[node_idx]]
        node_idx = node_idx[has_split[node_idx]]
        return indices, left_child[node_idx] + num_splits * ~(
            rows.values[position[node_idx], indices] <= threshold[node_idx] + tolerance
        )

    row_idx, child_idx = route_to_children(row_idx, node, 0.0)
    side = np.full(len(rows.ids), _NO_SPLIT, np.int8)
    side[row_idx] = child_idx >= num_splits
    ordered_sides = side.take(order.ravel())
    order = np.hstack(
        [
            order.compress(ordered_sides == branch).reshape(growth.width, -1)
            for branch in (0, 1)
        ]
    )
    parents = np.tile(np.flatnonzero(has_split), 2)
    paths = column(nodes, "node_path")[parents] + np.repeat(
        ["L", "R"], num_splits
    ).astype(object)
    children = pa.table(
        {
            "model_id": nodes["model_id"].take(parents),
            "node_path": paths,
            "parent_n": n[parents],
        }
    )
    child_held_out = route_to_children(held_out, held_node, growth.style.slack)
    return (
        node_columns,
        valid_variants,
        _Level(
            children,
            valid_variants[parents],
            np.bincount(child_idx),
            order,
            *child_held_out,
        ),
    )


def _class_counts(
    rows: _NodeRows, row_idx: np.ndarray, node: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    flat_idx = node * shape[1] + rows.targets[row_idx]
    return (
        np.bincount(flat_idx, rows.weights[row_idx], shape[0] * shape[1])
        .astype(np.int64)
        .reshape(shape)
    )


def _majority_class(
    rows: _NodeRows,
    row_idx: np.ndarray,
    node: np.ndarray,
    counts: np.ndarray,
    growth: GrowthConfig,
) -> np.ndarray:
    if not growth.style.first_seen_wins:
        return np.take(growth.classes, counts.argmax(axis=1))
    sentinel_id = np.iinfo(np.int64).max
    first_ids = np.full(counts.size, sentinel_id)
    np.minimum.at(
        first_ids, node * counts.shape[1] + rows.targets[row_idx], rows.ids[row_idx]
    )
    is_most_frequent = counts == counts.max(axis=1, keepdims=True)
    return np.take(
        growth.classes,
        np.where(is_most_frequent, first_ids.reshape(counts.shape), sentinel_id).argmin(
            axis=1
        ),
    )


def _weighted_impurity(counts: np.ndarray, impurity: str) -> np.ndarray:
    """Return the size-weighted impurity of each column of class counts."""
    counts = counts.astype(float)
    size = counts.sum(axis=0)
    if impurity == "gini":
        return size - (counts * counts).sum(axis=0) / size
    return size * np.log2(size) - (counts * np.log2(np.maximum(counts, 1))).sum(axis=0)


def _find_best_splits(
    rows: _NodeRows,
    order: np.ndarray,
    node: np.ndarray,
    counts: np.ndarray,
    can_split: np.ndarray,
    min_leaf: int,
    growth: GrowthConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature position and threshold, and the minimum child weight among tied best splits."""
    position = np.full(len(counts), _NO_SPLIT)
    threshold = np.zeros(len(counts))
    min_child_weight = np.full(len(counts), growth.min_leaves[-1])
    if not can_split.any():
        return position, threshold, min_child_weight
    strategy = growth.style
    totals = np.ascontiguousarray(counts.T)
    n = counts.sum(axis=1)
    preceding_totals = totals.cumsum(axis=1) - totals
    is_eligible = (node[:-1] == node[1:]) & can_split[node[:-1]]
    best_cost = np.full(len(counts), np.inf)
    candidates = []
    for feature, row_idx in enumerate(order):
        sorted_values = rows.values[feature].take(row_idx)
        is_boundary = sorted_values[:-1] < sorted_values[1:]
        if not strategy.midpoints:
            is_boundary |= np.isnan(sorted_values[1:]) & ~np.isnan(sorted_values[:-1])
        split_idx = np.flatnonzero(is_eligible & is_boundary)
        split_node = node[split_idx]
        cumulative = rows.class_weights.take(row_idx, axis=1).astype(np.int64)
        left = cumulative.cumsum(axis=1, out=cumulative).take(
            split_idx, axis=1
        ) - preceding_totals.take(split_node, axis=1)
        right = totals.take(split_node, axis=1) - left
        cost = (
            _weighted_impurity(left, strategy.impurity)
            + _weighted_impurity(right, strategy.impurity)
        ) / n[split_node]
        smaller_weight = np.minimum(left.sum(axis=0), right.sum(axis=0))
        cost[smaller_weight < min_leaf] = np.inf
        np.minimum.at(best_cost, split_node, cost)
        candidates.append(
            (feature, sorted_values, split_idx, split_node, cost, smaller_weight)
        )

    # Iterate in reverse so that, on a tie, the earliest feature overwrites the later ones.
    for feature, sorted_values, split_idx, split_node, cost, smaller_weight in reversed(
        candidates
    ):
        tied_idx = np.flatnonzero(
            (cost <= best_cost[split_node] + TIE_TOLERANCE) & (cost < np.inf)
        )
        np.minimum.at(min_child_weight, split_node[tied_idx], smaller_weight[tied_idx])
        node_idx, first_idx = np.unique(split_node[tied_idx], return_index=True)
        lower = sorted_values[split_idx[tied_idx[first_idx]]]
        upper = sorted_values[split_idx[tied_idx[first_idx]] + 1]
        midpoint = (lower + upper) / 2
        position[node_idx] = feature
        threshold[node_idx] = (
            np.where(midpoint < upper, midpoint, lower) if strategy.midpoints else lower
        )
    return position, threshold, min_child_weight
