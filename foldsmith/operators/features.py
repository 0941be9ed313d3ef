"""Feature scoring, selection and standardisation, all based on per-class moments computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.categories import decode_category
from foldsmith.functions.sql import literal, quoted, with_columns
from foldsmith.functions.values import finite
from foldsmith.operators.ordering import (
    UNBOUNDED_FRAME,
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    over,
)
from foldsmith.operators.statistics import FeatureStatistics, aggregate_features, melt

CUMULATIVE_SCORE_FRACTION = 0.95


def class_moments(
    values_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, variance and range of melted values per group, ``position`` and class.

    The moments are mergeable, so this also runs as a streaming aggregation.
    """
    return values_df.groupBy(*by, "position", label).agg(
        expr("count(value) AS n"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) AS variance"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )


def summarise_moments(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean_value``, population standard ``deviation`` and ``f_score`` per group and ``position``.

    The score is the one-way ANOVA F-statistic, null with fewer than two classes or no within-class variance.
    Constant values are detected from the range, because a computed variance is rarely exactly zero.
    """
    keys = [*by, "position"]
    return (
        moments_df.selectExpr(
            "*",
            f"try_divide(sum(n * mean) {over(keys)}, sum(n) {over(keys)}) AS grand_mean",
        )
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            expr("count_if(n > 0) AS classes"),
            expr("min(low) = max(high) AS is_constant"),
            expr("if(min(low) = max(high), min(low), max(grand_mean)) AS mean_value"),
            expr("sum(n * pow(mean - grand_mean, 2)) AS between_squares"),
            expr("sum(if(low = high, 0, n * variance)) AS within_squares"),
        )
        .selectExpr(
            *map(quoted, keys),
            "n",
            "mean_value",
            "if(is_constant, 0, sqrt(try_divide(between_squares + within_squares, n))) AS deviation",
            "try_divide(between_squares * (n - classes), within_squares * (classes - 1)) AS f_score",
        )
    )


def rank_by_score(
    summary_df: DataFrame,
    score_fraction: float = CUMULATIVE_SCORE_FRACTION,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank features by ``f_score`` and flag as ``selected`` the fewest that reach ``score_fraction`` of the total.

    An undefined score counts as 0 and ties go to the later feature. If the total is 0, all are selected.
    Each window partition holds one row per feature.
    """
    if not 0 < score_fraction <= 1:
        raise ValueError(
            f"the score share must be above 0 and at most 1, not {score_fraction}"
        )
    order_by = "f_score DESC, position DESC"
    total = f"sum(f_score) {over(by, order_by, UNBOUNDED_FRAME)}"
    preceding_fraction = (
        f"try_divide(sum(f_score) {over(by, order_by, PRECEDING_ROWS_FRAME)}, {total})"
    )
    return summary_df.withColumn(
        "f_score", expr("coalesce(nanvl(f_score, NULL), 0)")
    ).selectExpr(
        "*",
        f"row_number() {over(by, order_by)} AS score_rank",
        f"try_divide(f_score, {total}) AS score_share",
        f"try_divide(sum(f_score) {over(by, order_by, CUMULATIVE_FRAME)}, {total}) AS cumulative_share",
        f"coalesce({preceding_fraction} < {literal(float(score_fraction))}, true) AS selected",
    )


def describe_features(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`summarise_moments` for the given columns, adding each column's name as ``feature``."""
    moments_df = class_moments(melt(df, features, [*by, label], pad=not by), label, by)
    # Each group now has only one row per feature and class, so one repartition covers all remaining steps.
    moments_df = moments_df.repartition(*by) if by else moments_df.repartition(1)
    return summarise_moments(moments_df, by).selectExpr(
        "*", f"{decode_category('position', features)} AS feature"
    )


def fit_scaling(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> FeatureStatistics:
    """Compute each feature's ``mean_value`` and population standard ``deviation``, without scoring it."""

    def build_aggregates(name: str) -> dict[str, str]:
        value = finite(name)
        is_constant = f"min({value}) = max({value})"
        return {
            "mean_value": f"if({is_constant}, min({value}), avg({value}))",
            "deviation": f"if({is_constant}, 0, stddev_pop({value}))",
        }

    return FeatureStatistics(
        aggregate_features(df, features, build_aggregates, by), features, by
    )


def standardise(df: DataFrame, scaling_stats: FeatureStatistics) -> DataFrame:
    """Subtract each feature's ``mean_value`` and divide by its ``deviation``, or by 1 where that is 0."""

    def z_score_sql(name: str) -> str:
        mean = scaling_stats.sql("mean_value", name)
        stddev = scaling_stats.sql("deviation", name)
        return f"({quoted(name)} - {mean}) / if({stddev} = 0, 1, {stddev})"

    scaled_exprs = {name: z_score_sql(name) for name in scaling_stats.features}
    return with_columns(
        scaling_stats.onto(df, "mean_value", "deviation"), scaled_exprs, df.columns
    )
