"""Abalone dataset: physical measurements used to predict an age class derived from the ring count."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from foldsmith.functions.categories import encode_category, decode_category
from foldsmith.functions.sql import with_columns
from foldsmith.functions.values import finite, first_null_column, bin_index
from foldsmith.models.examples import Examples
from foldsmith.models.network import NetworkParams
from foldsmith.models.trees.rules import TreeLimits
from foldsmith.operators.features import fit_scaling
from foldsmith.operators.splitting import split_by_class
from foldsmith.operators.statistics import FeatureStatistics
from foldsmith.sources.tables import require_columns, require_numeric

SPECIMENS, ID = "abalone_specimens", "specimen_id"
MEASUREMENT_COLUMNS = (
    "shell_length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
)
FEATURES = ("sex", *MEASUREMENT_COLUMNS)

# Maps alternative source column names to canonical names.
COLUMN_ALIASES = {"length": "shell_length"}

# Category codes for male, female and infant.
SEX_CODES = {"M": 0, "F": 1, "I": 2}

# Right-closed ring count bins. The widths vary to keep the classes roughly balanced.
RING_BIN_EDGES = (0, 7, 9, 10, 11, 13, 30)
RING_CLASSES = ("1-7", "8-9", "10", "11", "12-13", "14+")

# Hyperparameters for the single saved tree, and the search grids for trees and neural networks.
DEFAULT_TREE_PARAMS = TreeLimits(max_depth=8, min_leaf=3)
TREE_GRID = tuple(
    TreeLimits(max_depth, min_leaf, leaf_budget=leaf_budget)
    for max_depth, min_leaf, leaf_budget in product((8, 9), (3, 4), (30, 40))
)
HIDDEN_LAYER_SIZES = (
    (5,),
    (10,),
    (20,),
    (10, 5),
    (10, 10),
    (20, 10),
    (10, 5, 5),
    (20, 10, 5),
)
NETWORK_GRID = tuple(
    NetworkParams(*params)
    for params in product(HIDDEN_LAYER_SIZES, (0.001, 0.005, 0.01))
)


def encode(specimens: DataFrame) -> DataFrame:
    """Encode the features as doubles and add ``class_order`` and ``ring_class``. Invalid values become null."""
    require_columns(specimens, [ID, "sex"], SPECIMENS)
    require_numeric(specimens, [*MEASUREMENT_COLUMNS, "rings"], SPECIMENS)
    feature_exprs = {
        "sex": f"double({encode_category('sex', SEX_CODES)})",
        **{name: finite(name) for name in MEASUREMENT_COLUMNS},
    }
    binned = with_columns(
        specimens, {**feature_exprs, "class_order": bin_index("rings", RING_BIN_EDGES)}
    )
    return with_columns(
        binned, {"ring_class": decode_category("class_order", RING_CLASSES)}
    )


def usable(specimens: DataFrame) -> DataFrame:
    """Encode the specimens and drop rows with a null feature or ring class."""
    return encode(specimens).select(ID, "class_order", *FEATURES).dropna()


def get_invalid_rows(specimens: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a ``reason`` naming the first invalid column."""
    encoded = encode(specimens.withColumn("raw", struct("*"))).withColumn(
        "rings", col("class_order")
    )
    reason_expr = f"'unusable ' || {first_null_column([*FEATURES, 'rings'])} AS reason"
    return encoded.selectExpr("raw.*", reason_expr).where("reason IS NOT NULL")


def split(specimens: DataFrame) -> DataFrame:
    """Assign valid specimens a ``set_name`` using an 85/15 train/test split stratified by ring class."""
    return split_by_class(usable(specimens), ID, "class_order")


def scaling(split_df: DataFrame) -> FeatureStatistics:
    """Compute feature means and standard deviations on the training set."""
    return fit_scaling(split_df.where("set_name = 'train'"), FEATURES)


def build_examples(df: DataFrame) -> Examples:
    """Build examples labelled by ``class_order`` from valid specimens, holding out the test set if there is one."""
    if "set_name" in df.columns:
        df = df.withColumn("is_train", expr("set_name = 'train'"))
    return Examples.of(
        df, ID, FEATURES, "class_order", classes=range(len(RING_CLASSES))
    )
