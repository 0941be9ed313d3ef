"""Report tree size, accuracy and structure from node tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldsmith.models.trees.pruning import TREE_KEY

_TREE_AGGREGATES = (
    "int(count(*)) AS nodes",
    "int(count_if(feature IS NULL)) AS leaves",
    "int(count(feature)) AS internal_nodes",
    "max(if(feature IS NULL, 0, depth)) AS split_depth",
    "max(depth) AS leaf_depth",
    "max(n) AS train_rows",
    "sum(if(feature IS NULL, class_counts[majority], 0)) AS train_hits",
    "max(aggregate(map_values(held_out_counts), 0L, (total, count) -> total + count)) AS test_rows",
    "sum(if(feature IS NULL, held_out_counts[majority], 0)) AS test_hits",
)
_ACCURACY_EXPRESSIONS = (
    "train_hits / train_rows AS train_accuracy",
    "try_divide(test_hits, test_rows) AS test_accuracy",
)


def compute_tree_metrics(nodes: DataFrame) -> DataFrame:
    """Compute each tree's node counts, maximum split and leaf depths, and train and test rows, hits and accuracy."""
    return (
        nodes.groupBy(*TREE_KEY)
        .agg(*map(expr, _TREE_AGGREGATES))
        .selectExpr("*", *_ACCURACY_EXPRESSIONS)
    )


def describe_trees(nodes: DataFrame) -> DataFrame:
    """Return one row per tree with the metrics of :func:`compute_tree_metrics` and a summary of its structure.

    ``leaf_labels`` lists the leaf classes from left to right, and ``level_features`` lists the split features
    at each level. Intended for trees small enough to inspect manually.
    """
    node_list_expr = "sort_array(collect_list(struct(node_path, depth, feature, majority))) AS listing"
    level_features_expr = "filter(listing, node -> node.depth = level AND node.feature IS NOT NULL).feature"
    return (
        nodes.groupBy(*TREE_KEY)
        .agg(*map(expr, (*_TREE_AGGREGATES, node_list_expr)))
        .selectExpr(
            "*",
            *_ACCURACY_EXPRESSIONS,
            "filter(listing, node -> node.feature IS NULL).majority AS leaf_labels",
            f"transform(array_repeat(0, leaf_depth), (_, level) -> {level_features_expr}) AS level_features",
        )
        .drop("listing")
    )


def tree_confusion(nodes: DataFrame) -> DataFrame:
    """Compute each tree's confusion matrix counts on the held-out rows."""
    return (
        nodes.where("feature IS NULL")
        .selectExpr(
            *TREE_KEY,
            "majority AS predicted",
            "explode(held_out_counts) AS (actual, rows)",
        )
        .where("rows > 0")
        .groupBy(*TREE_KEY, "actual", "predicted")
        .agg(F.sum("rows").alias("n"))
    )
