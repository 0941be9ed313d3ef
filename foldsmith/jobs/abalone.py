"""Abalone age classification jobs, comparing interpretable decision trees with black-box neural networks."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from foldsmith.concurrency import run_concurrently
from foldsmith.datasets import abalone
from foldsmith.datasets.abalone import (
    FEATURES,
    ID,
    NETWORK_GRID,
    RING_CLASSES,
    SPECIMENS,
    DEFAULT_TREE_PARAMS,
    TREE_GRID,
)
from foldsmith.functions.categories import decode_category
from foldsmith.functions.sql import array_literal
from foldsmith.models.families import CART, MLP
from foldsmith.models.network import TrainingSchedule
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.prediction import predict_with_tree
from foldsmith.models.trees.pruning import leaf_budget_curve
from foldsmith.models.trees.reports import describe_trees
from foldsmith.models.trees.rules import ENTROPY_TREE, TreeLimits
from foldsmith.models.trees.splits import select_best_splits, candidate_splits
from foldsmith.operators.features import standardise
from foldsmith.operators.metrics import score_confusion
from foldsmith.operators.ordering import mark_first_best, over
from foldsmith.operators.profiles import label_counts, with_row_share
from foldsmith.sources.filesystem import Location
from foldsmith.sources.runs import JobRun
from foldsmith.sources.scratch import materialise
from foldsmith.sources.tables import create_literal_table, read_table


def ring_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the ring counts into six ordered classes and return the class distribution."""
    counts = label_counts(
        abalone.encode(read_table(spark, data_dir, SPECIMENS)), "class_order"
    )
    classes = create_literal_table(
        spark, enumerate(RING_CLASSES), "class_order int, ring_class string"
    )
    return with_row_share(
        classes.join(broadcast(counts), "class_order", "left").fillna({"n": 0})
    )


def abalone_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode sex, bin the rings, apply a stratified 85/15 split and standardise with training set statistics.

    Writes ``train``, ``test`` and ``scaling``. Invalid specimens go to ``rejected``.
    """
    run = JobRun(spark, "abalone_prepare", data_dir, output_dir)
    specimens = run.read(SPECIMENS)
    get_split = cache(lambda: abalone.split(specimens))
    get_scaling = cache(lambda: abalone.scaling(get_split()))

    def prepare_set(set_name: str) -> DataFrame:
        scaled = standardise(
            get_split().where(col("set_name") == set_name), get_scaling()
        )
        return scaled.selectExpr(
            ID,
            "set_name",
            f"{decode_category('class_order', RING_CLASSES)} AS ring_class",
            *FEATURES,
        )

    builders = {name: partial(prepare_set, name) for name in ("train", "test")}
    train, test, *_ = run.tables(
        {
            **builders,
            "scaling": lambda: get_scaling().table,
            "rejected": abalone.get_invalid_rows(specimens),
        }
    )
    return train.unionByName(test)


def split_gain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of every candidate root split and flag the best one per feature."""
    specimens = read_table(spark, data_dir, SPECIMENS)
    examples = abalone.build_examples(abalone.usable(specimens))
    weighted = examples.table.withColumn("weight", lit(1))
    candidates = candidate_splits(
        weighted, [], examples.classes, ENTROPY_TREE, specimens.count()
    )
    candidates = materialise(
        candidates.selectExpr(
            "*", f"{decode_category('position', FEATURES)} AS feature"
        )
    )
    best_splits = select_best_splits(candidates, ["feature"]).selectExpr(
        "feature", "threshold AS best_threshold"
    )
    return candidates.join(broadcast(best_splits), "feature").selectExpr(
        "feature",
        "threshold",
        "left_rows",
        "right_rows",
        "least(greatest(gain, 0), 1) AS gain",
        "threshold = best_threshold AS is_best",
    )


def _fit_and_save_tree(
    run: JobRun, specimens: DataFrame, limits: TreeLimits
) -> DataFrame:
    def build_nodes() -> DataFrame:
        examples = abalone.build_examples(abalone.split(specimens)).without_held_out()
        return fit_trees(examples, ENTROPY_TREE, [limits]).selectExpr(
            "node_path",
            "n",
            "feature",
            "threshold",
            f"{decode_category('majority', RING_CLASSES)} AS majority",
        )

    return run.table("nodes", build_nodes)


def abalone_tree_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = DEFAULT_TREE_PARAMS.max_depth,
    min_leaf: int = DEFAULT_TREE_PARAMS.min_leaf,
) -> DataFrame:
    """Fit a decision tree with exact entropy-based splits on the unscaled training set. Writes ``nodes``."""
    limits = TreeLimits(max_depth, min_leaf)
    run = JobRun(spark, "abalone_tree_fit", data_dir, output_dir, limits=limits)
    return _fit_and_save_tree(run, run.read(SPECIMENS), limits)


def abalone_tree_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every specimen with a saved tree, even those with missing features or labels. Writes ``predictions``.

    ``model_dir`` is the output directory of ``abalone_tree_fit``. If omitted, a tree is fitted and saved first.
    """
    run = JobRun(
        spark, "abalone_tree_predict", data_dir, output_dir, model_dir=model_dir
    )
    specimens = run.read(SPECIMENS)
    nodes = (
        (Location(spark, model_dir) / "nodes").read_table()
        if model_dir
        else _fit_and_save_tree(run, specimens, DEFAULT_TREE_PARAMS)
    )
    scored = predict_with_tree(abalone.encode(specimens), nodes, FEATURES)
    columns = (
        ID,
        "leaf_path",
        "predicted",
        "ring_class AS actual",
        "predicted = ring_class AS hit",
    )
    return run.table("predictions", scored.selectExpr(*columns))


def abalone_tree_leaf_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune one fitted tree to each leaf budget to show the trade-off between interpretability and accuracy."""
    examples = abalone.build_examples(
        abalone.split(read_table(spark, data_dir, SPECIMENS))
    )
    return leaf_budget_curve(
        fit_trees(examples, ENTROPY_TREE, [DEFAULT_TREE_PARAMS])
    ).drop("model_id", "grid_order")


def _evaluate_trees(run: JobRun, split: Callable[[], DataFrame]) -> DataFrame:
    def build_results() -> DataFrame:
        summaries = describe_trees(
            fit_trees(abalone.build_examples(split()), ENTROPY_TREE, TREE_GRID)
        )
        return summaries.join(
            CART.grid(run.spark, TREE_GRID), "grid_order", "right"
        ).selectExpr(
            "grid_order",
            "max_depth",
            "min_leaf",
            "leaf_budget",
            "nodes",
            "leaves",
            "internal_nodes",
            f"transform(leaf_labels, label -> {array_literal(RING_CLASSES, 'string')}[label]) AS leaf_labels",
            "level_features",
            "test_accuracy AS accuracy",
        )

    return run.table("tree_results", build_results)


def _evaluate_networks(
    run: JobRun, split: Callable[[], DataFrame], schedule: TrainingSchedule
) -> DataFrame:
    def build_results() -> DataFrame:
        split_df = split()
        examples = abalone.build_examples(
            standardise(split_df, abalone.scaling(split_df))
        )
        scores = score_confusion(
            MLP.confusion(examples, NETWORK_GRID, schedule), ["grid_order"]
        )
        return scores.join(
            MLP.grid(run.spark, NETWORK_GRID), "grid_order", "right"
        ).selectExpr(
            "grid_order",
            "hidden_layers",
            "learning_rate",
            "coalesce(n, 0) AS test_rows",
            "coalesce(hits, 0) AS hits",
            "accuracy",
        )

    return run.table("mlp_results", build_results)


def abalone_tree_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report tree structure and test accuracy for eight hyperparameter combinations. Writes ``tree_results``."""
    run = JobRun(spark, "abalone_tree_grid", data_dir, output_dir)
    specimens = run.read(SPECIMENS)
    return _evaluate_trees(run, lambda: abalone.split(specimens))


def abalone_mlp_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    network_seed: int = TrainingSchedule.seed,
    max_passes: int = TrainingSchedule.max_passes,
) -> DataFrame:
    """Report test accuracy for eight MLP architectures at three learning rates. Writes ``mlp_results``."""
    schedule = TrainingSchedule(network_seed, max_passes)
    run = JobRun(spark, "abalone_mlp_grid", data_dir, output_dir, schedule=schedule)
    specimens = run.read(SPECIMENS)
    return _evaluate_networks(run, lambda: abalone.split(specimens), schedule)


def abalone_tree_vs_mlp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    network_seed: int = TrainingSchedule.seed,
    max_passes: int = TrainingSchedule.max_passes,
) -> DataFrame:
    """Compare the best decision tree with the best MLP on the same test set.

    Writes ``split``, each model family's results, and ``results`` with accuracy and leaf count for all 32 models.
    """
    schedule = TrainingSchedule(network_seed, max_passes)
    run = JobRun(spark, "abalone_tree_vs_mlp", data_dir, output_dir, schedule=schedule)
    specimens = run.read(SPECIMENS)
    split_df = run.table("split", lambda: abalone.split(specimens))
    set_sizes = run.report(
        "set_sizes",
        split_df.selectExpr(
            *[f"count_if(set_name = '{s}') AS {s}_rows" for s in ("train", "test")]
        ),
    )
    stages = partial(_evaluate_trees, run, lambda: split_df), partial(
        _evaluate_networks, run, lambda: split_df, schedule
    )
    tree_results, mlp_results = run_concurrently(spark, *stages)
    tree_results = tree_results.selectExpr(
        "'tree' AS model_family", "grid_order", "accuracy", "leaves"
    )
    mlp_results = mlp_results.selectExpr(
        "'mlp' AS model_family", "grid_order", "accuracy"
    )
    results = run.table(
        "results", tree_results.unionByName(mlp_results, allowMissingColumns=True)
    )
    with_grid_size = results.selectExpr(
        "*", f"int(count(*) {over(['model_family'])}) AS settings"
    )
    return (
        mark_first_best(with_grid_size, ["model_family"], "accuracy", ["grid_order"])
        .where("is_best")
        .selectExpr(
            "model_family",
            "settings",
            *(f"{row_count}L AS {name}" for name, row_count in set_sizes.items()),
            "grid_order",
            "accuracy",
            "leaves",
            f"max(accuracy) {over([])} - accuracy AS gap_to_best",
        )
    )
