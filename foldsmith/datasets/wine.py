"""Wine dataset: lab measurements with a quality score, and the configuration for classifying wines as good or not."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.models.examples import Examples
from foldsmith.models.logistic import Penalty
from foldsmith.models.neighbours.voting import KnnParams
from foldsmith.models.network import NetworkParams
from foldsmith.models.trees.rules import TreeLimits
from foldsmith.operators.folds import Fold
from foldsmith.plans.cleaning import GOOD, CleaningPipeline, CleaningRules
from foldsmith.plans.preparation import Preprocessor

SAMPLES_TABLE = "wine_samples"
HOLDOUT_TABLE = "wine_holdout"
CSV_LINES_TABLE = "wine_csv_lines"
ID = "sample_id"
WINERY = "winery_id"
LABEL = "quality"

FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
ANALYSIS_SCHEMA = ", ".join([*(f"{name} double" for name in FEATURES), f"{LABEL} int"])
SAMPLE_SCHEMA = (
    f"{ID} bigint, {WINERY} bigint, measured_at timestamp, {ANALYSIS_SCHEMA}"
)

# Minimum physically possible value of each feature. Density has no bound.
LOWER_BOUNDS = {
    "fixed_acidity": 0,
    "volatile_acidity": 0,
    "citric_acid": 0,
    "residual_sugar": 0,
    "chlorides": 0,
    "free_sulfur_dioxide": 0,
    "total_sulfur_dioxide": 0,
    "ph": 2,
    "sulphates": 0,
    "alcohol": 0,
}

# Minimum quality score for a wine to be labelled good.
GOOD_QUALITY_THRESHOLD = 7

# Features used to train and evaluate the final models.
SELECTED_FEATURES = (
    "alcohol",
    "density",
    "chlorides",
    "total_sulfur_dioxide",
    "residual_sugar",
)

CLEANING_RULES = CleaningRules(
    ID, FEATURES, LABEL, GOOD_QUALITY_THRESHOLD, LOWER_BOUNDS
)
SELECTED_FEATURE_RULES = replace(CLEANING_RULES, features=SELECTED_FEATURES)

_KNN_GRID = tuple(KnnParams(k) for k in range(1, 20, 2))
_TREE_GRID = tuple(
    TreeLimits(max_depth, min_leaf, min_split)
    for min_leaf, min_split in ((1, 2), (1, 5), (2, 5), (10, 20), (10, 50), (50, 100))
    for max_depth in range(1, 15)
)

# Hyperparameter grids for an initial broad search on a single outer training set.
WIDE_GRIDS = {
    "knn": _KNN_GRID,
    "logistic": tuple(
        map(Penalty, (0.001, 0.01, 0.1, 0.2, 0.5, 1.0, 10.0, 50.0, None))
    ),
    "cart": _TREE_GRID,
    "mlp": tuple(
        NetworkParams(*params)
        for params in product(
            ((4,), (8,), (4, 2), (8, 3), (2, 4, 2)), (0.0001, 0.001, 0.005, 0.01, 0.1)
        )
    ),
}

# Hyperparameter grids for nested cross-validation.
NESTED_GRIDS = {
    "knn": _KNN_GRID,
    "logistic": tuple(map(Penalty, (0.001, 0.01, 0.1, 0.2, 0.5, 1.0, 10.0, None))),
    "cart": _TREE_GRID,
    "mlp": tuple(
        NetworkParams(*params)
        for params in product(((4,), (8,), (4, 2), (8, 3)), (0.001, 0.005, 0.01))
    ),
}

# Hyperparameters for the final models, unless overridden by model selection.
DEFAULT_PARAMS = {
    "knn": KnnParams(5),
    "logistic": Penalty(10.0),
    "cart": TreeLimits(max_depth=6, min_leaf=10, min_split=20),
    "mlp": NetworkParams((8, 3), 0.01),
}


def build_examples(
    df: DataFrame, folds: Sequence[Fold] | None = None, cohort: str | None = None
) -> Examples:
    """Build examples labelled by ``good`` from cleaned or preprocessed samples, using the feature columns present."""
    return Examples.of(
        df,
        ID,
        [name for name in df.columns if name in FEATURES],
        GOOD,
        (0, 1),
        folds,
        cohort,
    )


def fit_final_preparation(
    samples: DataFrame,
    rules: CleaningRules = SELECTED_FEATURE_RULES,
    scale: bool = True,
) -> Preprocessor:
    """Fit the preprocessor for the final models. By default it cleans and scales only the selected features."""
    return Preprocessor.fit(
        CleaningPipeline.of(rules.check(samples, SAMPLES_TABLE), rules),
        share=None,
        scale=scale,
    )


def both_sets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the two sets, adding a leading ``set_name`` column of 'train' or 'test'."""
    return train.selectExpr("'train' AS set_name", "*").unionByName(
        test.selectExpr("'test' AS set_name", "*")
    )


def build_holdout_examples(train: DataFrame, test: DataFrame) -> Examples:
    """Build examples from the preprocessed train and test sets, holding out the test rows."""
    return build_examples(
        both_sets(train, test).withColumn("is_train", expr("set_name = 'train'"))
    )
