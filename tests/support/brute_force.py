"""Simple single-machine reference implementations that fit one model at a time."""

from collections import Counter
from typing import NamedTuple

import numpy as np


class Sample(NamedTuple):
    """An in-memory dataset sorted by id, with missing values stored as NaN."""

    ids: np.ndarray
    values: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows, id_column, features, label_column):
        rows = sorted(rows, key=lambda row: row[id_column])
        values = np.array(
            [[row[name] for name in features] for row in rows], float
        ).reshape(-1, len(features))
        return cls(
            np.array([row[id_column] for row in rows]),
            values,
            np.array([row[label_column] for row in rows]),
        )

    def where(self, mask):
        return Sample(*(array[mask] for array in self))


def weighted_f1(actual, predicted):
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    total = 0.0
    for label in set(actual.tolist()):
        actual_mask = actual == label
        predicted_mask = predicted == label
        total += (
            actual_mask.mean()
            * 2
            * (actual_mask & predicted_mask).sum()
            / (actual_mask.sum() + predicted_mask.sum())
        )
    return float(total)


def argmax_with_tolerance(scores):
    return next(i for i, score in enumerate(scores) if score >= max(scores) - 1e-12)


def _impurity(counts, criterion):
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    if criterion == "gini":
        return 1 - (proportions**2).sum(axis=1)
    return -(proportions * np.log2(np.where(proportions > 0, proportions, 1))).sum(
        axis=1
    )


def _find_best_split(sample, style, min_leaf):
    candidates, classes = [], np.unique(sample.labels)
    total_counts = np.array([(sample.labels == label).sum() for label in classes])
    for feature_index, values in enumerate(sample.values.T):
        thresholds = np.unique(values[~np.isnan(values)])
        if style.midpoints:
            thresholds = (thresholds[:-1] + thresholds[1:]) / 2
        left_counts = np.column_stack(
            [
                np.sort(values[sample.labels == label]).searchsorted(
                    thresholds, "right"
                )
                for label in classes
            ]
        )
        sizes = [
            counts.sum(axis=1) for counts in (left_counts, total_counts - left_counts)
        ]
        cost = sizes[0] * _impurity(left_counts, style.impurity) + sizes[1] * _impurity(
            total_counts - left_counts, style.impurity
        )
        feature_splits = np.column_stack(
            [cost / len(values), np.full(len(thresholds), feature_index), thresholds]
        )
        candidates.append(feature_splits[np.minimum(*sizes) >= min_leaf])
    candidates = np.vstack(candidates)
    if not len(candidates):
        return None
    _, feature_index, threshold = candidates[
        np.argmax(candidates[:, 0] <= candidates[:, 0].min() + 1e-12)
    ]
    return int(feature_index), float(threshold)


def grow_tree(sample, style, limits, split_cache=None):
    """Fit a tree and return its nodes by path, depth first. ``split_cache`` memoises splits for the same sample."""
    nodes = {}
    num_leaves = 0
    stack = [("T", sample)] if len(sample.ids) else []
    split_cache = {} if split_cache is None else split_cache
    while stack:
        path, node_sample = stack.pop()
        counts = Counter(node_sample.labels.tolist())
        should_stop = (
            len(counts) == 1
            or len(node_sample.ids) < limits.min_split
            or len(path) - 1 == limits.max_depth
        )
        should_stop = should_stop or (
            limits.leaf_budget is not None and num_leaves >= limits.leaf_budget
        )
        if not should_stop and (path, limits.min_leaf) not in split_cache:
            split_cache[path, limits.min_leaf] = _find_best_split(
                node_sample, style, limits.min_leaf
            )
        split = None if should_stop else split_cache[path, limits.min_leaf]
        majority = max(
            counts if style.first_seen_wins else sorted(counts), key=counts.get
        )
        nodes[path] = {
            "n": len(node_sample.ids),
            "counts": counts,
            "majority": majority,
            "split": split,
        }
        if split:
            left_mask = node_sample.values[:, split[0]] <= split[1]
            stack += [
                (path + "R", node_sample.where(~left_mask)),
                (path + "L", node_sample.where(left_mask)),
            ]
        else:
            num_leaves += 1
    return nodes


def find_leaf_path(nodes, row, slack=0.0):
    path = "T"
    while split := nodes[path]["split"]:
        path += "L" if row[split[0]] <= split[1] + slack else "R"
    return path


def tree_predictions(nodes, sample, slack=0.0):
    return np.array(
        [
            nodes[find_leaf_path(nodes, row, slack)]["majority"]
            for row in sample.values.tolist()
        ]
    )


def tree_accuracy(nodes, sample):
    return float(np.mean(tree_predictions(nodes, sample) == sample.labels))


def tree_to_rows(nodes, features):
    """Convert a tree to records that use the node table's column names."""
    return [
        {
            "node_path": path,
            "n": node["n"],
            "feature": node["split"] and features[node["split"][0]],
            "threshold": node["split"] and node["split"][1],
            "majority": node["majority"],
        }
        for path, node in nodes.items()
    ]


def summarize_tree(nodes, features):
    split_features = {
        path: features[node["split"][0]]
        for path, node in nodes.items()
        if node["split"]
    }
    path_lengths = sorted({len(path) for path in split_features})
    return {
        "nodes": len(nodes),
        "leaves": len(nodes) - len(split_features),
        "internal_nodes": len(split_features),
        "split_depth": max(path_lengths, default=1) - 1,
        "leaf_depth": max(map(len, nodes)) - 1,
        "level_features": [
            [name for path, name in split_features.items() if len(path) == length]
            for length in path_lengths
        ],
        "leaf_labels": [
            node["majority"] for node in nodes.values() if not node["split"]
        ],
    }


def find_nearest_neighbours(train, point, k):
    """Return the indices and Euclidean distances of the ``k`` nearest training rows."""
    squared_distances = ((train.values - point) ** 2).sum(axis=1)
    rounded = squared_distances.round(9)
    indices = np.flatnonzero(
        rounded
        <= np.partition(rounded, min(k, len(rounded)) - 1)[min(k, len(rounded)) - 1]
    )
    indices = indices[np.argsort(rounded[indices], kind="stable")][:k]
    return indices, np.sqrt(squared_distances[indices])


def knn_predictions(train, test, k_values):
    """Return a list of majority-vote predictions for each k in ``k_values``."""
    neighbour_labels = [
        train.labels[find_nearest_neighbours(train, point, max(k_values))[0]].tolist()
        for point in test.values
    ]
    return [
        [
            max(sorted(set(labels[:k])), key=labels[:k].count)
            for labels in neighbour_labels
        ]
        for k in k_values
    ]


def logistic_coefficients(train, c):
    """Return the intercept and weights, fitted by iteratively reweighted least squares."""
    design_matrix = np.column_stack([np.ones(len(train.ids)), train.values])
    ridge = np.diag([0] + [1 / c if c else 0] * train.values.shape[1])
    beta = np.zeros(design_matrix.shape[1])
    for _ in range(15):
        probabilities = 1 / (1 + np.exp(-design_matrix @ beta))
        weighted = design_matrix.T * (probabilities * (1 - probabilities))
        beta = np.linalg.solve(
            weighted @ design_matrix + ridge,
            weighted @ design_matrix @ beta
            + design_matrix.T @ (train.labels - probabilities),
        )
    return beta


def logistic_predictions(train, test, c):
    beta = logistic_coefficients(train, c)
    return (beta[0] + test.values @ beta[1:] > 0).astype(int)
