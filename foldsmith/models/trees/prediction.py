"""Generate predictions from a stored decision tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from foldsmith.functions.sql import array_literal, literal, quoted
from foldsmith.functions.values import vector
from foldsmith.limits import LITERAL_ROWS
from foldsmith.models.trees.rules import ROOT
from foldsmith.operators.joins import skew_safe_join
from foldsmith.sources.scratch import release, materialise

# Node table columns required for prediction.
STORED_COLUMNS = ("node_path", "feature", "threshold", "majority")

# Trees with up to this many nodes become one nested conditional, which stays within the codegen method size limit.
_MAX_COMPILED_NODES = 127


@dataclass(frozen=True)
class Tree:
    """A fitted tree stored as a table of ``nodes``. Values up to ``slack`` above a threshold still go left."""

    features: Sequence[str]
    slack: float
    nodes: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """See :func:`predict_with_tree`."""
        return predict_with_tree(rows, self.nodes, self.features, self.slack)


def predict_with_tree(
    rows: DataFrame, nodes: DataFrame, features: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Add each row's ``leaf_path`` and that leaf's majority class as ``predicted``.

    Values at most ``tolerance`` above the threshold go left; larger and missing values go right. A tree with
    up to ``spark.foldsmith.literalRows`` nodes is inlined as one expression, which avoids a shuffle. Larger
    trees are joined to the rows level by level.
    """
    nodes = nodes.select(*STORED_COLUMNS)
    max_inline_nodes = LITERAL_ROWS.of(rows.sparkSession)
    collected_nodes = nodes.limit(max_inline_nodes + 1).collect()
    features_df = rows.selectExpr("*", f"{vector(features)} AS _values")
    if len(collected_nodes) <= max_inline_nodes:
        predictions = _predict_by_expression(
            features_df,
            collected_nodes,
            features,
            tolerance,
            nodes.schema["majority"].dataType.simpleString(),
        )
    else:
        predictions = _predict_by_join(features_df, nodes, features, tolerance)
    return predictions.selectExpr(*map(quoted, rows.columns), "leaf_path", "predicted")


def _predict_by_expression(
    rows: DataFrame,
    nodes: Sequence[Row],
    features: Sequence[str],
    tolerance: float,
    class_type: str,
) -> DataFrame:
    nodes = sorted(nodes, key=lambda node: node["node_path"])
    index_by_path = {node["node_path"]: index for index, node in enumerate(nodes)}
    transitions = [
        # Leaves point to themselves, so every row can take the same number of steps.
        (
            {
                "position": 0,
                "cut": 0.0,
                "left": index_by_path[path],
                "right": index_by_path[path],
            }
            if feature is None
            else {
                "position": features.index(feature),
                "cut": threshold + tolerance,
                "left": index_by_path[path + "L"],
                "right": index_by_path[path + "R"],
            }
        )
        for path, feature, threshold, _ in nodes
    ]
    depth = max(map(len, index_by_path), default=1) - 1
    next_node_expr = "if(own[_steps[at].position] <= _steps[at].cut, _steps[at].left, _steps[at].right)"

    def build_subtree_expr(node_index: int) -> str:
        position, split_threshold, left, right = transitions[node_index].values()
        if left == node_index:
            return str(node_index)
        return f"if(_values[{position}] <= {literal(split_threshold)}, {build_subtree_expr(left)}, {build_subtree_expr(right)})"

    if 0 < len(nodes) <= _MAX_COMPILED_NODES:
        routed_rows = rows.selectExpr("*", f"{build_subtree_expr(0)} AS _leaf")
    else:
        transitions_expr = array_literal(
            transitions, "struct<position:int, cut:double, left:int, right:int>"
        )
        traversal_expr = f"aggregate(array_repeat(_values, {depth}), 0, (at, own) -> {next_node_expr}) AS _leaf"
        routed_rows = rows.selectExpr("*", f"{transitions_expr} AS _steps").selectExpr(
            "*", traversal_expr
        )
    return routed_rows.selectExpr(
        "*",
        f"get({array_literal(list(index_by_path), 'string')}, _leaf) AS leaf_path",
        f"get({array_literal([node['majority'] for node in nodes], class_type)}, _leaf) AS predicted",
    )


def _predict_by_join(
    rows: DataFrame, nodes: DataFrame, features: Sequence[str], tolerance: float
) -> DataFrame:
    node_lookup = materialise(
        nodes.selectExpr(
            "node_path AS leaf_path",
            f"int(array_position({array_literal(features, 'string')}, feature)) - 1 AS _position",
            f"threshold + {literal(tolerance)} AS _cut",
            "majority AS predicted",
        )
    )
    node_count, depth = node_lookup.selectExpr(
        "count(*)", "max(length(leaf_path)) - 1"
    ).first()
    input_columns = list(map(quoted, rows.columns))
    branch_expr = "CASE WHEN _position IS NULL THEN '' WHEN _values[_position] <= _cut THEN 'L' ELSE 'R' END"
    _, position, threshold, _ = node_lookup.where(
        f"leaf_path = {literal(ROOT)}"
    ).first()
    rows = rows.selectExpr(
        "*",
        f"{literal(ROOT)} || if(_values[{position}] <= {literal(threshold)}, 'L', 'R') AS leaf_path",
    )
    for _ in range(1, depth):
        joined_rows = skew_safe_join(
            rows, node_lookup, ["leaf_path"], fact_bound=node_count
        )
        previous_rows = rows
        rows = materialise(
            joined_rows.selectExpr(
                *input_columns, f"concat(leaf_path, {branch_expr}) AS leaf_path"
            )
        )
        release(previous_rows)
    return skew_safe_join(rows, node_lookup, ["leaf_path"], fact_bound=node_count)
