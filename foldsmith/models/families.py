"""A common interface to the four classifier families, so that model selection handles them uniformly."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldsmith.models.examples import Examples
from foldsmith.models.logistic import (
    LogisticModel,
    Penalty,
    fit_logistic,
    logistic_confusion,
)
from foldsmith.models.neighbours.voting import NeighbourModel, KnnParams, vote_confusion
from foldsmith.models.network import (
    Network,
    NetworkParams,
    fit_networks,
    network_confusion,
)
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.prediction import Tree
from foldsmith.models.trees.reports import tree_confusion
from foldsmith.models.trees.rules import GINI_TREE, TreeLimits
from foldsmith.sources.tables import create_literal_table

# A fitted classifier. Its ``predict`` adds at least ``predicted`` to a DataFrame with its ``features`` columns.
Model = NeighbourModel | LogisticModel | Tree | Network


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type with its training and evaluation functions.

    ``confusion(examples, settings)`` fits every hyperparameter setting for every model and counts the held-out
    predictions by ``model_id``, ``grid_order``, ``actual`` and ``predicted``. ``fit(examples, setting)`` fits a
    single model of ``model_type``.
    """

    name: str
    setting_type: type
    setting_columns: str
    model_type: type
    confusion: Callable[[Examples, Sequence], DataFrame]
    fit: Callable[[Examples, object], Model]

    def trained_with(self, **options) -> ModelFamily:
        """Return a copy of this family with training options bound, such as a network's ``schedule``."""
        return replace(
            self,
            confusion=partial(self.confusion, **options),
            fit=partial(self.fit, **options),
        )

    def grid(self, spark: SparkSession, settings: Sequence) -> DataFrame:
        """Return the hyperparameter grid as a DataFrame, numbered by ``grid_order``."""
        records = [(order, *astuple(setting)) for order, setting in enumerate(settings)]
        return create_literal_table(
            spark, records, f"grid_order int, {self.setting_columns}"
        )


def get_single_model(models_by_id: dict[int, list]):
    """Return the only model from fitting one hyperparameter setting on one training set."""
    if not models_by_id:
        raise ValueError("there are no training rows")
    ((model,),) = models_by_id.values()
    return model


def _fit_knn(examples: Examples, voters: KnnParams) -> NeighbourModel:
    return NeighbourModel(examples.features, voters.k, examples.training)


def _fit_logistic(examples: Examples, penalty: Penalty, **options) -> LogisticModel:
    return get_single_model(fit_logistic(examples, [penalty], **options))


def _cart_confusion(examples: Examples, settings: Sequence[TreeLimits]) -> DataFrame:
    return tree_confusion(fit_trees(examples, GINI_TREE, settings))


def _fit_cart(examples: Examples, limits: TreeLimits) -> Tree:
    nodes_df = fit_trees(examples.without_held_out(), GINI_TREE, [limits]).selectExpr(
        "node_path",
        "n",
        "class_counts[1] AS good_rows",
        "majority",
        "feature",
        "threshold",
    )
    return Tree(examples.features, GINI_TREE.slack, nodes_df)


def _fit_network(examples: Examples, design: NetworkParams, **options) -> Network:
    return get_single_model(fit_networks(examples, [design], **options))


_TREE_COLUMNS = "max_depth int, min_leaf int, min_split int, leaf_budget int"
_NETWORK_COLUMNS = "hidden_layers array<int>, learning_rate double"

KNN = ModelFamily("knn", KnnParams, "k int", NeighbourModel, vote_confusion, _fit_knn)
LOGISTIC = ModelFamily(
    "logistic", Penalty, "c double", LogisticModel, logistic_confusion, _fit_logistic
)
CART = ModelFamily("cart", TreeLimits, _TREE_COLUMNS, Tree, _cart_confusion, _fit_cart)
MLP = ModelFamily(
    "mlp", NetworkParams, _NETWORK_COLUMNS, Network, network_confusion, _fit_network
)

FAMILIES = {family.name: family for family in (KNN, LOGISTIC, CART, MLP)}


def parse_setting(family: str, fields: Mapping[str, object]):
    """Parse a hyperparameter setting for the named family from a JSON object, such as ``{"k": 5}``."""
    if family not in FAMILIES:
        raise ValueError(
            f"unknown model family {family!r}; choose among {', '.join(FAMILIES)}"
        )
    try:
        return FAMILIES[family].setting_type(**fields)
    except TypeError as exc:
        raise ValueError(f"{fields} is not a setting for {family}: {exc}") from exc
