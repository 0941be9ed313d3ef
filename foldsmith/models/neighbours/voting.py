"""k-nearest-neighbour classification by unweighted majority vote. One search is reused for every ``k``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from foldsmith.functions.sql import array_expr, quoted
from foldsmith.functions.values import vector
from foldsmith.models.examples import Examples
from foldsmith.models.neighbours.search import nearest_neighbours
from foldsmith.operators.metrics import confusion
from foldsmith.sources.scratch import materialise

_VOTE_COLUMNS = ("neighbour_labels",)


@dataclass(frozen=True)
class KnnParams:
    """k-NN hyperparameters: ``k`` is the number of neighbours that vote."""

    k: int

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(
                f"the number of neighbours must be at least 1, not {self.k}"
            )


def predict_by_vote(examples: Examples, settings: Sequence[KnnParams]) -> DataFrame:
    """Return ``actual`` and ``predicted`` per model, held-out ``row_id`` and ``grid_order``.

    Ties go to the lowest class label.
    """
    k_values = [params.k for params in settings]
    votes_expr = array_expr(f"slice(neighbour_labels, 1, {k})" for k in k_values)
    return (
        nearest_neighbours(examples, max(k_values), arrays=_VOTE_COLUMNS)
        .selectExpr(
            "model_id",
            "row_id",
            "label AS actual",
            f"posexplode({votes_expr}) AS (grid_order, votes)",
        )
        .selectExpr(
            "model_id",
            "row_id",
            "grid_order",
            "actual",
            f"{_majority_vote_sql(examples.classes)} AS predicted",
        )
    )


def _majority_vote_sql(classes: Sequence[int]) -> str:
    """Build SQL for the most frequent label in ``votes``, with ties going to the lowest label.

    ``classes`` is used only for the binary special case and may be empty.
    """
    if len(classes) == 2:
        return f"if(2 * size(array_remove(votes, {classes[0]})) > size(votes), {classes[1]}, {classes[0]})"
    sort_key = "struct(size(array_remove(votes, one)) AS against, one AS label)"
    return f"array_min(transform(array_distinct(votes), one -> {sort_key})).label"


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN classifier: ``k`` and one model's ``training`` rows, in the :class:`Examples` schema."""

    features: Sequence[str]
    k: int
    training: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the neighbours' ``votes`` and the ``predicted`` class. A row with a missing feature gets nulls."""
        indexed_df = materialise(df.withColumn("_row", monotonically_increasing_id()))
        queries_df = indexed_df.dropna(
            subset=list(map(quoted, self.features))
        ).selectExpr(
            "0L AS cohort",
            "1 AS block_no",
            "_row AS row_id",
            "0 AS label",
            f"{vector(self.features)} AS vector",
        )
        examples = Examples(
            self.training.unionByName(queries_df), tuple(self.features), ()
        )
        neighbours_df = nearest_neighbours(examples, self.k, arrays=_VOTE_COLUMNS)
        votes_df = indexed_df.join(
            neighbours_df.selectExpr("row_id AS _row", "neighbour_labels AS votes"),
            "_row",
            "left",
        )
        return votes_df.selectExpr(
            *map(quoted, df.columns), "votes", f"{_majority_vote_sql(())} AS predicted"
        )


def vote_confusion(examples: Examples, settings: Sequence[KnnParams]) -> DataFrame:
    """Return held-out confusion counts per model and ``grid_order``."""
    return confusion(predict_by_vote(examples, settings), ["model_id", "grid_order"])
