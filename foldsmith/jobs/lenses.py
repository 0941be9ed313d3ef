"""Entropy-based decision trees for contact lens recommendation, with leave-one-out cross-validation.

The encoding allows only 72 distinct rows, so once duplicates are aggregated, training cost is independent of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from foldsmith.datasets import lenses
from foldsmith.datasets.lenses import EXAMS, ID, TREE_CONFIGS
from foldsmith.functions.categories import decode_category
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.leave_one_out import leave_one_out
from foldsmith.models.trees.reports import describe_trees
from foldsmith.models.trees.rules import ENTROPY_TREE, TreeLimits
from foldsmith.operators.profiles import rank_by_frequency
from foldsmith.sources.runs import JobRun
from foldsmith.sources.tables import read_table


def lens_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw lens labels by frequency, including misspelt ones."""
    return rank_by_frequency(read_table(spark, data_dir, EXAMS), lenses.LABEL)


def lens_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical exam columns as integers and count unmapped values."""
    return lenses.encode(read_table(spark, data_dir, EXAMS))


def _fit(exams_df: DataFrame, *param_grid: TreeLimits) -> DataFrame:
    return fit_trees(lenses.build_examples(exams_df), ENTROPY_TREE, param_grid)


def lens_tree_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an unconstrained entropy-based tree. Writes the tree to ``nodes`` and invalid exams to ``rejected``."""
    run = JobRun(spark, "lens_tree_fit", data_dir, output_dir)
    exams_df = run.read(EXAMS)
    columns = (
        "node_path",
        "depth AS node_depth",
        "n",
        "feature",
        "int(threshold) AS threshold",
        "majority",
    )
    nodes_df, _ = run.tables(
        {
            "nodes": lambda: _fit(exams_df, TREE_CONFIGS["unlimited"]).selectExpr(
                *columns
            ),
            "rejected": lenses.get_invalid_rows(exams_df),
        }
    )
    return nodes_df


def lens_tree_report(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = TREE_CONFIGS["limited"].max_depth,
    min_leaf: int = TREE_CONFIGS["limited"].min_leaf,
    leaf_budget: int = TREE_CONFIGS["limited"].leaf_budget,
) -> DataFrame:
    """Compare the structure and training accuracy of an unconstrained tree and one fitted with the given limits."""
    tree_configs = {
        **TREE_CONFIGS,
        "limited": TreeLimits(max_depth, min_leaf, leaf_budget=leaf_budget),
    }
    return describe_trees(
        _fit(read_table(spark, data_dir, EXAMS), *tree_configs.values())
    ).selectExpr(
        f"{decode_category('grid_order', list(tree_configs))} AS tree_name",
        "nodes",
        "leaves",
        "internal_nodes",
        "split_depth",
        "leaf_depth",
        "level_features",
        "leaf_labels",
        "train_accuracy AS accuracy",
    )


def lens_leave_one_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each exam's label with a tree trained on all other exams. Reports the accuracy."""
    run = JobRun(spark, "lens_leave_one_out", data_dir, output_dir)
    results_df = leave_one_out(
        lenses.build_examples(run.read(EXAMS)), ENTROPY_TREE, TREE_CONFIGS["unlimited"]
    )
    predictions_df = results_df.selectExpr(
        f"row_id AS {ID}", "actual", "predicted", "predicted <=> actual AS hit"
    )
    run.report(
        "report",
        predictions_df.selectExpr(
            "count_if(hit) AS hits", "count(*) AS total", "avg(int(hit)) AS accuracy"
        ),
    )
    return predictions_df


def lens_leave_one_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each leave-one-out tree on the full dataset and flag the most accurate."""
    examples = lenses.build_examples(read_table(spark, data_dir, EXAMS))
    scores_df = leave_one_out(examples, ENTROPY_TREE, TREE_CONFIGS["unlimited"]).dropna(
        subset=["hits"]
    )
    best_row = scores_df.orderBy(desc("hits"), "row_id").first()
    return scores_df.select(
        col("row_id").alias(ID),
        "nodes",
        "hits",
        expr("hits / total_rows AS accuracy"),
        (col("row_id") == lit(best_row["row_id"] if best_row else None)).alias(
            "is_best"
        ),
    )
