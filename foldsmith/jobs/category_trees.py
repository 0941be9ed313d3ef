"""Entropy-based decision trees for the headerless car and mushroom files. Null codes always go to the right child."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.datasets.category_files import (
    CARS,
    CODES_TABLE,
    MUSHROOMS,
    get_labelled_rows,
    get_lines_table_name,
)
from foldsmith.models.examples import Examples
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.prediction import STORED_COLUMNS, predict_with_tree
from foldsmith.models.trees.reports import compute_tree_metrics
from foldsmith.models.trees.rules import ENTROPY_TREE, TreeLimits
from foldsmith.operators.folds import outer_folds
from foldsmith.operators.splitting import assign_equal_blocks, split_by_class
from foldsmith.sources.headerless import encode_lines, find_malformed_lines
from foldsmith.sources.runs import JobRun
from foldsmith.sources.scratch import materialise
from foldsmith.sources.tables import create_literal_table, read_table

TREE_PARAMS = TreeLimits(max_depth=10, min_leaf=2)


def car_tree_cv(
    spark: SparkSession, data_dir: str, *, blocks: int = 10, test_share: float = 0.3
) -> DataFrame:
    """Cross-validate a tree that predicts a car's verdict. Returns one row per fold; the last fold may be smaller."""
    folds = outer_folds(blocks, test_share)
    encoded = encode_lines(
        read_table(spark, data_dir, get_lines_table_name(CARS)),
        read_table(spark, data_dir, CODES_TABLE),
        CARS,
    )
    with_blocks = assign_equal_blocks(
        get_labelled_rows(materialise(encoded.drop("line_text")), CARS),
        "line_id",
        blocks,
    )
    examples = Examples.of(
        with_blocks, "line_id", CARS.features, "class_code", folds=folds
    )
    metrics = compute_tree_metrics(fit_trees(examples, ENTROPY_TREE, [TREE_PARAMS]))
    splits = create_literal_table(
        spark,
        enumerate(fold.held_out for fold in folds),
        "split_no int, test_blocks array<int>",
    )
    return (
        splits.join(metrics, splits.split_no == metrics.model_id, "left")
        .fillna(0, ["train_rows", "test_rows", "leaves"])
        .selectExpr(
            "split_no",
            "test_blocks",
            "train_rows",
            "test_rows",
            "leaves",
            "test_accuracy AS accuracy",
        )
    )


def mushroom_tree_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a decision tree and predict mushroom edibility on a stratified 15% holdout set.

    Writes ``nodes`` and ``predictions`` and reports test accuracy. Malformed and unlabelled lines go to ``rejected``.
    """
    run = JobRun(spark, "mushroom_tree_holdout", data_dir, output_dir)
    lines = run.read(get_lines_table_name(MUSHROOMS))
    encoded = materialise(encode_lines(lines, run.read(CODES_TABLE), MUSHROOMS))
    unlabelled = encoded.where("class_code IS NULL").selectExpr(
        "line_id", "line_text", "'no class' AS reason"
    )
    run.table(
        "rejected", find_malformed_lines(lines, MUSHROOMS).unionByName(unlabelled)
    )

    split_df = split_by_class(
        get_labelled_rows(encoded, MUSHROOMS), "line_id", "class_code"
    )
    examples = Examples.of(
        split_df.where("set_name = 'train'"),
        "line_id",
        MUSHROOMS.features,
        "class_code",
    )
    nodes = run.table(
        "nodes",
        lambda: fit_trees(examples, ENTROPY_TREE, [TREE_PARAMS]).select(
            *STORED_COLUMNS, "n"
        ),
    )
    scored = predict_with_tree(
        split_df.where("set_name = 'test'"), nodes, MUSHROOMS.features
    )
    predictions = run.table(
        "predictions",
        scored.selectExpr("line_id", "class_code AS actual", "leaf_path", "predicted"),
    )
    run.report(
        "report",
        predictions.selectExpr(
            "count(*) AS test_rows", "avg(int(predicted = actual)) AS accuracy"
        ),
    )
    return predictions
