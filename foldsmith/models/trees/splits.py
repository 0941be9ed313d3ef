"""Distributed split search for nodes of any size, using per-value histograms and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.impurity import WEIGHTED_IMPURITY
from foldsmith.functions.sql import array_expr, literal
from foldsmith.models.trees.rules import SplitStrategy
from foldsmith.operators.ordering import (
    UNBOUNDED_FRAME,
    PRECEDING_ROWS_FRAME,
    TIE_TOLERANCE,
    mark_first_best,
    over,
    running_totals,
)


def candidate_splits(
    df: DataFrame,
    node_keys: Sequence[str],
    classes: Sequence[int],
    strategy: SplitStrategy,
    group_bound: int | None = None,
) -> DataFrame:
    """Return every candidate binary split of each node, given rows with ``vector``, ``label`` and ``weight``.

    The result has one row per node, feature ``position`` and ``threshold``, with the impurity decrease (``gain``)
    and each side's total weight (e.g. ``left_rows``) and physical row count (e.g. ``left_size``). Rows are
    aggregated to class counts per distinct value before the shuffle.
    """
    values_df = df.selectExpr(
        *node_keys, "label", "weight", "posexplode(vector) AS (position, value)"
    )
    return histogram_splits(
        build_histogram(values_df, node_keys, classes),
        node_keys,
        classes,
        strategy,
        group_bound,
    )


def build_histogram(
    values_df: DataFrame,
    node_keys: Sequence[str],
    classes: Sequence[int],
    *extra_aggs: str,
) -> DataFrame:
    """Compute the row count, class weights and any extra aggregates per node, ``position`` and ``value``."""
    weight_aggs = [
        f"sum(if(label = {label}, weight, 0)) AS class_{i}"
        for i, label in enumerate(classes)
    ]
    return values_df.groupBy(*node_keys, "position", "value").agg(
        *map(expr, ["count(*) AS size", *weight_aggs, *extra_aggs])
    )


def histogram_splits(
    histogram_df: DataFrame,
    node_keys: Sequence[str],
    classes: Sequence[int],
    strategy: SplitStrategy,
    group_bound: int | None = None,
    histogram_size: int | None = None,
) -> DataFrame:
    """Compute :func:`candidate_splits` from :func:`build_histogram` output; pass its size if it is materialised."""
    count_columns = [f"class_{i}" for i in range(len(classes))]
    parent = [f"total_{name}" for name in count_columns]
    left = [f"running_{name}" for name in count_columns]
    right = [f"(total_{name} - running_{name})" for name in count_columns]
    impurity_sql = WEIGHTED_IMPURITY[strategy.impurity]
    # The midpoint of two adjacent doubles can round to the upper one, which would wrongly send that value left.
    midpoint = (
        "if((value + next_value) / 2 >= next_value, value, (value + next_value) / 2)"
    )
    return (
        running_totals(
            histogram_df,
            [*node_keys, "position"],
            "value",
            ["size", *count_columns],
            group_bound,
            histogram_size,
        )
        .selectExpr(
            *node_keys,
            "position",
            "slice",
            "value",
            f"{midpoint if strategy.midpoints else 'value'} AS threshold",
            f"{' + '.join(left)} AS left_rows",
            f"{' + '.join(right)} AS right_rows",
            "running_size AS left_size",
            "total_size - running_size AS right_size",
            f"({impurity_sql(parent)} - {impurity_sql(left)} - {impurity_sql(right)}) / ({' + '.join(parent)}) AS gain",
        )
        .where("threshold IS NOT NULL AND right_rows > 0")
    )


def shortlist_splits(
    candidates_df: DataFrame, node_keys: Sequence[str], min_leaves: Sequence[int]
) -> DataFrame:
    """Keep the :func:`candidate_splits` that could be best per node and ``variant`` (an index into ``min_leaves``).

    Within each slice, drop candidates more than the tie tolerance below the best gain or no better than an earlier one.
    """
    partition_keys = [*node_keys, "position", "slice", "variant"]
    order_by = "value NULLS LAST"
    return (
        candidates_df.selectExpr(
            "*",
            f"posexplode({array_expr(map(str, min_leaves))}) AS (variant, min_leaf)",
        )
        .where("least(left_rows, right_rows) >= min_leaf")
        .selectExpr(
            "*",
            f"max(gain) {over(partition_keys, order_by, UNBOUNDED_FRAME)} AS top_gain",
            f"max(gain) {over(partition_keys, order_by, PRECEDING_ROWS_FRAME)} AS earlier_gain",
        )
        .where(
            f"gain >= top_gain - {literal(TIE_TOLERANCE)} AND (gain <= earlier_gain) IS NOT TRUE"
        )
        .select(
            *node_keys,
            "variant",
            "gain",
            "position",
            "threshold",
            "left_size",
            "right_size",
        )
    )


def select_best_splits(
    candidates_df: DataFrame, node_keys: Sequence[str], min_leaves: Sequence[int] = (1,)
) -> DataFrame:
    """Select the highest-gain split per node and variant, breaking ties by lowest position, then threshold."""
    shortlist_df = shortlist_splits(candidates_df, node_keys, min_leaves)
    flagged_df = mark_first_best(
        shortlist_df, [*node_keys, "variant"], "gain", ["position", "threshold"]
    )
    return flagged_df.where("is_best").drop("gain", "is_best")
