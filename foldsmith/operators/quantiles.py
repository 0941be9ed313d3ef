"""Exact and approximate quantiles of multiple columns in one pass.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory, so it is used only for
groups that are known to be small. Large groups are first aggregated to value counts, which reduces the shuffle
size, and ranks are derived from running totals distributed over as many tasks as the counts require.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from foldsmith.functions.categories import decode_category
from foldsmith.functions.sql import array_expr, literal, quoted
from foldsmith.functions.values import finite
from foldsmith.limits import GROUP_VALUES
from foldsmith.operators.joins import skew_safe_join
from foldsmith.operators.ordering import running_totals
from foldsmith.operators.statistics import aggregate_features, melt
from foldsmith.sources.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value`` per group and ``feature`` as ``copies``. Missing values produce a row with a zero count."""
    return (
        melt(df, features, by, pad=not by)
        .groupBy(*by, "position", "value")
        .agg(count("value").alias("copies"))
        .selectExpr(
            *map(quoted, by),
            f"{decode_category('position', features)} AS feature",
            "value",
            "copies",
        )
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    group_bound: int | None = None,
) -> DataFrame:
    """Compute ``n`` and a column for each named level ``p``, per group and feature, from :func:`value_counts` output.

    Each quantile is linearly interpolated at position ``p * (n - 1)`` of the sorted values.
    """
    keys = [*by, "feature"]
    neighbour_exprs, interpolation_exprs = [], []
    for name, level in levels.items():
        position = f"{literal(level)} * (total_copies - 1)"
        neighbour_exprs.append(
            f"min(if(running_copies > floor({position}), value, NULL)) AS _low_{name}"
        )
        neighbour_exprs.append(
            f"min(if(running_copies > ceil({position}), value, NULL)) AS _high_{name}"
        )
        low = f"_low_{name}"
        high = f"_high_{name}"
        weight = f"({literal(level)} * (n - 1) % 1)"
        interpolation_exprs.append(
            f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight}) AS {name}"
        )
    return (
        running_totals(counts_df, keys, "value", ["copies"], group_bound)
        .groupBy(*keys)
        .agg(F.max("total_copies").alias("n"), *map(expr, neighbour_exprs))
        .selectExpr(*map(quoted, keys), "n", *interpolation_exprs)
    )


def quantiles(
    df: DataFrame,
    features: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    exact: bool = True,
    group_bound: int | None = None,
) -> DataFrame:
    """Compute the non-missing count ``n`` and a column for each named quantile level, per group and ``feature``.

    ``group_bound``, if known, is an upper bound on the row count of any group. Approximate quantiles come from
    a mergeable sketch and are always observed values.
    """
    if any(not 0 <= level <= 1 for level in levels.values()):
        raise ValueError(
            f"quantile levels must lie between 0 and 1, not {dict(levels)}"
        )
    max_group_rows = GROUP_VALUES.of(df.sparkSession) // len(features)
    if not exact or (group_bound is not None and group_bound <= max_group_rows):
        return _quantiles_by_aggregate(df, features, levels, by, exact)

    def compute_via_counts(input_df: DataFrame) -> DataFrame:
        return quantiles_from_counts(
            value_counts(input_df, features, by), levels, by, group_bound
        )

    if not by:
        return compute_via_counts(df)
    groups_df = materialise(
        df.groupBy(*by).agg(expr(f"count(*) > {max_group_rows} AS _is_large"))
    )
    num_groups, num_large_groups = groups_df.selectExpr(
        "count(*)", "count_if(_is_large)"
    ).first()
    if not num_large_groups:
        return _quantiles_by_aggregate(df, features, levels, by, exact)
    if num_large_groups == num_groups:
        return compute_via_counts(df)
    flagged_df = skew_safe_join(
        df, groups_df.where("_is_large"), by, "left", fact_bound=num_large_groups
    )
    # Partial aggregates of many small groups are larger than their input rows, so repartition before aggregating.
    small_groups_df = _quantiles_by_aggregate(
        flagged_df.where("_is_large IS NULL").repartition(*by),
        features,
        levels,
        by,
        exact,
    )
    return small_groups_df.unionByName(
        compute_via_counts(flagged_df.where("_is_large"))
    )


def _quantiles_by_aggregate(
    df: DataFrame,
    features: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str],
    exact: bool,
) -> DataFrame:
    levels_expr = array_expr(literal(float(level)) for level in levels.values())

    def build_aggregates(name: str) -> dict[str, str]:
        arguments = f"{finite(name)}, {levels_expr}"
        percentile_expr = (
            f"percentile({arguments})"
            if exact
            else f"percentile_approx({arguments}, {SKETCH_ACCURACY})"
        )
        return {"n": f"count({finite(name)})", "found": percentile_expr}

    quantile_columns = [
        f"found[{index}] AS {name}" for index, name in enumerate(levels)
    ]
    return aggregate_features(df, features, build_aggregates, by).selectExpr(
        *map(quoted, by), "feature", "n", *quantile_columns
    )
