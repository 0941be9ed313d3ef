"""Jobs that fit, save and apply individual wine quality classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from foldsmith.datasets import wine
from foldsmith.datasets.wine import (
    DEFAULT_PARAMS,
    HOLDOUT_TABLE,
    ID,
    SAMPLES_TABLE,
    WINERY,
)
from foldsmith.models.examples import Examples
from foldsmith.models.families import CART, LOGISTIC, MLP
from foldsmith.models.logistic import MAX_NEWTON_PASSES, Penalty
from foldsmith.models.neighbours.search import nearest_neighbours
from foldsmith.models.network import NetworkParams, TrainingSchedule
from foldsmith.models.trees.binned import fit_binned_tree
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.prediction import Tree
from foldsmith.models.trees.rules import ENTROPY_TREE, TreeLimits
from foldsmith.plans.cleaning import GOOD, CleaningPipeline
from foldsmith.plans.preparation import Preprocessor
from foldsmith.plans.scoring import Intake, SavedClassifier, is_saved, save_classifier
from foldsmith.sources.runs import JobRun
from foldsmith.sources.tables import create_literal_table, read_table

_VOTERS, _PENALTY, _TREE, _NETWORK = (
    DEFAULT_PARAMS[name] for name in ("knn", "logistic", "cart", "mlp")
)


def _lazy_preparation(run: JobRun) -> Callable[[], Preprocessor]:
    samples_df = run.read(SAMPLES_TABLE)
    return cache(lambda: wine.fit_final_preparation(samples_df))


def _find_holdout_neighbours(
    spark: SparkSession, data_dir: str, k: int, exact: bool
) -> DataFrame:
    preprocessor = wine.fit_final_preparation(
        read_table(spark, data_dir, SAMPLES_TABLE)
    )
    test_df = preprocessor.prepare_unseen(read_table(spark, data_dir, HOLDOUT_TABLE))
    return nearest_neighbours(
        wine.build_holdout_examples(preprocessor.rows, test_df), k, exact
    )


def _explode_neighbours(neighbours_df: DataFrame) -> DataFrame:
    return neighbours_df.selectExpr(
        "*", "posexplode(neighbour_ids) AS (place, neighbour_id)"
    ).selectExpr(
        f"row_id AS {ID}",
        "place + 1 AS neighbour_rank",
        "neighbour_id",
        "neighbour_labels[place] AS neighbour_good",
        "sqrt(squared_distances[place]) AS distance",
    )


def knn_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = _VOTERS.k
) -> DataFrame:
    """Find the exact ``k`` nearest training samples for each holdout sample."""
    return _explode_neighbours(_find_holdout_neighbours(spark, data_dir, k, exact=True))


def approx_knn_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = _VOTERS.k
) -> DataFrame:
    """Find approximate nearest training samples, searching only each holdout sample's region of feature space."""
    return _explode_neighbours(
        _find_holdout_neighbours(spark, data_dir, k, exact=False)
    ).drop("neighbour_good")


def knn_predict(spark: SparkSession, data_dir: str, *, k: int = _VOTERS.k) -> DataFrame:
    """Classify a holdout sample as good if more than half of its ``k`` nearest training samples are good."""
    return _find_holdout_neighbours(spark, data_dir, k, exact=True).selectExpr(
        f"row_id AS {ID}",
        "label AS actual",
        "size(array_remove(neighbour_labels, 0)) AS good_votes",
        "int(2 * good_votes > size(neighbour_labels)) AS predicted",
    )


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = _PENALTY.c,
    newton_passes: int = MAX_NEWTON_PASSES,
) -> DataFrame:
    """Fit and save a regularised logistic regression model, and return its intercept and coefficients."""
    penalty = Penalty(c)
    run = JobRun(spark, "logistic_fit", data_dir, output_dir, c=c)
    get_preprocessor = _lazy_preparation(run)
    if not is_saved(run.folder):
        # Infer the classes from the data so that fitting fails unless both are present.
        examples = Examples.of(
            get_preprocessor().rows, ID, get_preprocessor().features, GOOD
        )
        model = LOGISTIC.fit(examples, penalty, max_passes=newton_passes)
        save_classifier(run, Intake.of(get_preprocessor()), model, penalty)
    model = SavedClassifier(spark, run.folder).model
    terms = [("intercept", model.intercept), *zip(model.features, model.weights)]
    return create_literal_table(spark, terms, "term string, coefficient double")


def cart_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = _TREE.max_depth,
    min_leaf: int = _TREE.min_leaf,
    min_split: int = _TREE.min_split,
) -> DataFrame:
    """Fit and save an exact Gini decision tree on the preprocessed training data, and return its nodes."""
    limits = TreeLimits(max_depth, min_leaf, min_split)
    run = JobRun(spark, "cart_fit", data_dir, output_dir, limits=limits)
    get_preprocessor = _lazy_preparation(run)
    if not is_saved(run.folder):
        save_classifier(
            run,
            Intake.of(get_preprocessor()),
            CART.fit(wine.build_examples(get_preprocessor().rows), limits),
            limits,
        )
    return SavedClassifier(spark, run.folder).model.nodes


def approx_cart_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = _TREE.max_depth,
    min_leaf: int = _TREE.min_leaf,
) -> DataFrame:
    """Fit and save a Gini decision tree with binned split thresholds, and classify the holdout set."""
    limits = TreeLimits(max_depth, min_leaf)
    run = JobRun(spark, "approx_cart_predict", data_dir, output_dir, limits=limits)
    preprocessor = _lazy_preparation(run)()
    holdout_df = read_table(spark, data_dir, HOLDOUT_TABLE)
    if not is_saved(run.folder):
        nodes_df = fit_binned_tree(
            wine.build_examples(preprocessor.rows), max_depth, min_leaf
        )
        save_classifier(
            run,
            Intake.of(preprocessor),
            Tree(preprocessor.features, 0.0, nodes_df),
            limits,
        )
    predictions_df = SavedClassifier(spark, run.folder).model.predict(
        preprocessor.prepare_unseen(holdout_df)
    )
    return predictions_df.selectExpr(ID, f"{GOOD} AS actual", "leaf_path", "predicted")


def mlp_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hidden_layers: Sequence[int] = _NETWORK.hidden_layers,
    learning_rate: float = _NETWORK.learning_rate,
    network_seed: int = TrainingSchedule.seed,
    max_passes: int = TrainingSchedule.max_passes,
) -> DataFrame:
    """Train and save a small neural network, and predict the probability that each holdout sample is good."""
    network_params = NetworkParams(hidden_layers, learning_rate)
    schedule = TrainingSchedule(network_seed, max_passes)
    run = JobRun(
        spark,
        "mlp_predict",
        data_dir,
        output_dir,
        design=network_params,
        schedule=schedule,
    )
    preprocessor = _lazy_preparation(run)()
    holdout_df = read_table(spark, data_dir, HOLDOUT_TABLE)
    if not is_saved(run.folder):
        network = MLP.fit(
            wine.build_examples(preprocessor.rows), network_params, schedule=schedule
        )
        save_classifier(run, Intake.of(preprocessor), network, network_params)
    return (
        SavedClassifier(spark, run.folder)
        .model.predict(preprocessor.prepare_unseen(holdout_df))
        .selectExpr(
            ID, f"{GOOD} AS actual", "probabilities[1] AS good_probability", "predicted"
        )
    )


def winery_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = 4,
    min_leaf: int = 3,
) -> DataFrame:
    """Train a small entropy-based tree per winery on its cleaned, unscaled samples. Writes all trees to ``nodes``."""
    limits = TreeLimits(max_depth, min_leaf)
    run = JobRun(spark, "winery_trees", data_dir, output_dir, limits=limits)
    samples_df = run.read(SAMPLES_TABLE)

    def build_nodes() -> DataFrame:
        clean_df = CleaningPipeline.of(
            samples_df, wine.CLEANING_RULES, carry=[WINERY]
        ).rows
        return fit_trees(
            wine.build_examples(clean_df, cohort=WINERY), ENTROPY_TREE, [limits]
        ).selectExpr(
            f"model_id AS {WINERY}",
            "node_path",
            "n",
            "feature",
            "threshold",
            "majority",
        )

    return run.table("nodes", build_nodes)
