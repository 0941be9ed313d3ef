"""Prune fitted trees. The limits applied here never change a split, so no retraining is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from foldsmith.models.trees.rules import TreeLimits
from foldsmith.operators.joins import null_safe_join
from foldsmith.operators.ordering import running_totals
from foldsmith.sources.tables import create_literal_table

TREE_KEY = ("model_id", "grid_order")
NODE_COLUMNS = (
    *TREE_KEY,
    "node_path",
    "depth",
    "n",
    "majority",
    "feature",
    "threshold",
    "class_counts",
    "held_out_counts",
)


def prune_trees(unpruned_nodes: DataFrame, settings: Sequence[TreeLimits]) -> DataFrame:
    """Derive the tree for each setting by pruning the fitted tree with the same ``min_leaf``."""
    param_grid = create_literal_table(
        unpruned_nodes.sparkSession,
        [
            (index, s.min_leaf, s.min_split, s.max_depth, s.leaf_budget)
            for index, s in enumerate(settings)
        ],
        "grid_order int, min_leaf int, min_split int, max_depth int, leaf_budget int",
    )
    is_reachable = (
        "depth = 0 OR (parent_n >= min_split AND (depth > max_depth) IS NOT TRUE)"
    )
    nodes = _convert_to_leaves(
        unpruned_nodes.join(broadcast(param_grid), "min_leaf").where(is_reachable),
        "depth = max_depth OR n < min_split",
    )
    if any(limits.leaf_budget is not None for limits in settings):
        within_budget = _count_earlier_leaves(nodes).where(
            "(leaves_before_parent >= leaf_budget) IS NOT TRUE"
        )
        nodes = _convert_to_leaves(within_budget, "leaves_before >= leaf_budget")
    return nodes.select(*NODE_COLUMNS)


def _convert_to_leaves(nodes: DataFrame, condition: str) -> DataFrame:
    return nodes.withColumns(
        {
            name: F.expr(f"if({condition}, NULL, {name})")
            for name in ("feature", "threshold")
        }
    )


def _count_earlier_leaves(nodes: DataFrame) -> DataFrame:
    """Add the number of leaves that precede each node and its parent in preorder, plus ``total_leaf``."""
    flagged_nodes = nodes.withColumn("leaf", F.expr("int(feature IS NULL)"))
    leaf_counts = running_totals(
        flagged_nodes, TREE_KEY, "node_path", ["leaf"]
    ).selectExpr("*", "running_leaf - leaf AS leaves_before")
    children = leaf_counts.where("leaf = 0").selectExpr(
        *TREE_KEY,
        "explode(array(node_path || 'L', node_path || 'R')) AS node_path",
        "leaves_before AS leaves_before_parent",
    )
    return null_safe_join(leaf_counts, children, [*TREE_KEY, "node_path"], "left")


def leaf_budget_curve(nodes: DataFrame) -> DataFrame:
    """Compute ``leaves`` and train and test accuracy per tree for each ``leaf_budget`` from 1 to its leaf count.

    A node is a leaf over one contiguous range of budgets. Adding its metrics at the start of that range and
    subtracting them at the end lets a single running total cover all budgets.
    """
    metric_exprs = {
        "leaves": "1",
        "train_rows": "n",
        "train_hits": "class_counts[majority]",
        "test_rows": "aggregate(map_values(held_out_counts), 0L, (total, count) -> total + count)",
        "test_hits": "held_out_counts[majority]",
    }
    endpoints_expr = """inline(array(
        named_struct('leaf_budget', coalesce(leaves_before_parent, 0) + 1, 'sign', 1),
        named_struct('leaf_budget', leaves_before + 1, 'sign', leaf - 1)))"""
    deltas = (
        _count_earlier_leaves(nodes)
        .selectExpr(
            *TREE_KEY,
            endpoints_expr,
            *[f"{expr} AS {name}" for name, expr in metric_exprs.items()],
        )
        .groupBy(*TREE_KEY, "leaf_budget")
        .agg(*[F.expr(f"sum(sign * {name}) AS {name}") for name in metric_exprs])
    )
    return running_totals(
        deltas, TREE_KEY, "leaf_budget", list(metric_exprs)
    ).selectExpr(
        *TREE_KEY,
        "int(leaf_budget) AS leaf_budget",
        "int(running_leaves) AS leaves",
        "running_train_hits / running_train_rows AS train_accuracy",
        "try_divide(running_test_hits, running_test_rows) AS test_accuracy",
    )
