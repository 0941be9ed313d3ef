"""Exact leave-one-out cross-validation of a decision tree on categorical data of any size.

Rows with identical features and label form one *pattern*. Leaving out any of them gives the same tree,
except that leaving out the first also changes which row ID breaks majority ties. Two trees per pattern,
each trained on the weighted patterns, therefore cover every case. The cost is three scans plus work that
is quadratic in the number of patterns (bounded by the category cardinalities) rather than the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldsmith.models.examples import Examples
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.rules import TreeLimits, SplitStrategy
from foldsmith.operators.joins import skew_safe_join
from foldsmith.operators.ordering import add_row_numbers
from foldsmith.sources.scratch import materialise

_PATTERN = ("vector", "label")


def leave_one_out(
    examples: Examples, style: SplitStrategy, limits: TreeLimits
) -> DataFrame:
    """Return each training row's ``row_id`` and ``actual`` label, with metrics of the tree fitted on all other rows.

    ``predicted`` is that tree's prediction for the row, ``nodes`` is its node count, and ``hits`` is the number
    of rows it classifies correctly out of the table's ``total_rows``. All four are null for a single-row table.
    """
    rows = examples.training.select("row_id", *_PATTERN)
    distinct_patterns = rows.groupBy(*_PATTERN).agg(F.min("row_id").alias("first_id"))
    indexed_patterns = materialise(
        add_row_numbers(distinct_patterns, ["first_id"]).selectExpr(
            *_PATTERN, "first_id", "row_no AS pattern"
        )
    )
    pattern_count = indexed_patterns.count()
    # Tree 2p leaves out the first row of pattern p; tree 2p + 1 leaves out any later row.
    rows = skew_safe_join(
        rows, indexed_patterns, _PATTERN, fact_bound=pattern_count
    ).selectExpr("*", "2 * pattern + int(row_id > first_id) AS model_id")
    patterns = materialise(
        rows.groupBy(*_PATTERN, "pattern", "first_id").agg(
            expr("count(*) AS copies"),
            expr("min(nullif(row_id, first_id)) AS second_id"),
        )
    )
    train_df = (
        patterns.selectExpr(
            "*", f"explode(sequence(0L, {2 * pattern_count - 1}L)) AS model_id"
        )
        .selectExpr(
            "model_id AS cohort",
            "0 AS block_no",
            *_PATTERN,
            "if(model_id = 2 * pattern, second_id, first_id) AS row_id",
            "copies - int(model_id DIV 2 = pattern) AS weight",
        )
        .where("weight > 0")
    )
    held_out_df = patterns.selectExpr(
        "explode(array(2 * pattern, 2 * pattern + 1)) AS cohort",
        "1 AS block_no",
        *_PATTERN,
        "first_id AS row_id",
        "1L AS weight",
    )
    model_results = (
        fit_trees(
            Examples(
                train_df.unionByName(held_out_df), examples.features, examples.classes
            ),
            style,
            [limits],
        )
        .groupBy("model_id")
        .agg(
            expr(
                "max(if(feature IS NULL AND array_max(map_values(held_out_counts)) > 0, majority, NULL)) AS predicted"
            ),
            expr("int(count(*)) AS nodes"),
            expr(
                "sum(if(feature IS NULL, class_counts[majority] + held_out_counts[majority], 0)) AS hits"
            ),
            expr("max(n) + 1 AS total_rows"),
        )
    )
    return skew_safe_join(rows, model_results, ["model_id"], "left").selectExpr(
        "row_id", "label AS actual", "predicted", "nodes", "hits", "total_rows"
    )
