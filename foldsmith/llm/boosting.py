"""Gradient-boosted trees for a small table of integer features, compiled to a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from foldsmith.functions.sql import literal
from foldsmith.llm.calibration import sigmoid


@dataclass(frozen=True)
class SplitNode:
    """A tree split: rows with a feature value <= ``bound`` go to ``low``, others to ``high``. Leaves are floats."""

    feature: int
    bound: int
    low: SplitNode | float
    high: SplitNode | float


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[SplitNode | float]:
    """Fit trees that sum to the positive-class log-odds using Newton boosting. Rows are weighted by ``counts``."""

    def build_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> SplitNode | float:
        best_split = None
        best_gain = residuals[rows].sum() ** 2 / (hessians[rows].sum() + 1) + 1e-3
        for feature in range(features.shape[1] if remaining_depth else 0):
            values, bin_indices = np.unique(
                features[rows, feature], return_inverse=True
            )
            cum_residuals = np.bincount(bin_indices, residuals[rows]).cumsum()
            cum_hessians = np.bincount(bin_indices, hessians[rows]).cumsum()
            gains = (
                cum_residuals**2 / (cum_hessians + 1)
                + (cum_residuals[-1] - cum_residuals) ** 2
                / (cum_hessians[-1] - cum_hessians + 1)
            )[:-1]
            if gains.max(initial=0) > best_gain:
                best_split = (feature, int(values[gains.argmax()]))
                best_gain = gains.max()
        if best_split is None:
            return float(
                learning_rate * residuals[rows].sum() / (hessians[rows].sum() + 1)
            )
        low_mask = features[rows, best_split[0]] <= best_split[1]
        return SplitNode(
            *best_split,
            build_tree(rows[low_mask], residuals, hessians, remaining_depth - 1),
            build_tree(rows[~low_mask], residuals, hessians, remaining_depth - 1),
        )

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        trees.append(
            build_tree(
                np.arange(len(labels)),
                counts * (labels - probabilities),
                counts * probabilities * (1 - probabilities),
                depth,
            )
        )
        log_odds += margins(trees[-1:], features)
    return trees


def margins(trees: Sequence[SplitNode | float], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row."""

    def predict_tree(tree: SplitNode | float) -> np.ndarray | float:
        if not isinstance(tree, SplitNode):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.bound,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[SplitNode | float], features_expr: str) -> str:
    """Build the SQL equivalent of :func:`margins` for a feature array expression."""

    def render_tree(tree: SplitNode | float) -> str:
        if not isinstance(tree, SplitNode):
            return literal(tree)
        return f"if({features_expr}[{tree.feature}] <= {tree.bound}, {render_tree(tree.low)}, {render_tree(tree.high)})"

    return f"aggregate(array({', '.join(map(render_tree, trees))}), 0D, (total, leaf) -> total + leaf)"
