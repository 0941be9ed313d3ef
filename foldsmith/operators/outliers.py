"""Outlier detection using the interquartile range (IQR), and box plot statistics."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.sql import (
    count_true,
    literal,
    quoted,
    struct_expr,
    with_columns,
)
from foldsmith.operators.joins import skew_safe_join
from foldsmith.operators.quantiles import QUARTILES, quantiles, quantiles_from_counts
from foldsmith.operators.statistics import FeatureStatistics, aggregate_features
from foldsmith.sources.scratch import materialise
from foldsmith.sources.tables import get_numeric_columns

IQR_MULTIPLIER = 1.5

# Round the fences so that floating-point error does not turn a value exactly on a fence into an outlier.
FENCE_DECIMALS = 9

_FILTERS_PER_CHECKPOINT = 3


def _with_fences(quartiles_df: DataFrame, factor: float) -> DataFrame:
    scaled_iqr = f"{literal(float(factor))} * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*",
        f"round(q1 - {scaled_iqr}, {FENCE_DECIMALS}) AS lower_fence",
        f"round(q3 + {scaled_iqr}, {FENCE_DECIMALS}) AS upper_fence",
    )


def compute_fences(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    factor: float = IQR_MULTIPLIER,
    exact: bool = True,
    group_bound: int | None = None,
) -> DataFrame:
    """Compute ``n``, ``q1``, ``median``, ``q3``, ``lower_fence`` and ``upper_fence`` per group and feature."""
    return _with_fences(
        quantiles(df, features, QUARTILES, by, exact, group_bound), factor
    )


def fit_fences(
    df: DataFrame,
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    factor: float = IQR_MULTIPLIER,
    exact: bool = True,
    group_bound: int | None = None,
) -> FeatureStatistics:
    """Return :func:`compute_fences` as fitted statistics. ``features`` defaults to all numeric columns not in ``by``."""
    if features is None:
        features = [name for name in get_numeric_columns(df) if name not in by]
    return FeatureStatistics(
        compute_fences(df, features, by, factor, exact, group_bound), features, by
    )


def _outlier_conditions(fences: FeatureStatistics) -> dict[str, str]:
    def build_condition(name: str) -> str:
        return f"({quoted(name)} NOT BETWEEN {fences.sql('lower_fence', name)} AND {fences.sql('upper_fence', name)})"

    return {name: build_condition(name) for name in fences.features}


def flag_outliers(df: DataFrame, fences: FeatureStatistics) -> DataFrame:
    """Add ``outlier``, a struct with one flag per feature, and ``outlier_values``, the number of flags set.

    A value is an outlier when it lies strictly outside its fences. Missing values must be null and are never flagged.
    """
    conditions = _outlier_conditions(fences)
    flags = struct_expr(
        {name: f"{condition} IS TRUE" for name, condition in conditions.items()}
    )
    new_columns = {"outlier": flags, "outlier_values": count_true(conditions.values())}
    return with_columns(
        fences.onto(df, "lower_fence", "upper_fence"), new_columns, df.columns
    )


def drop_outliers(df: DataFrame, fences: FeatureStatistics) -> DataFrame:
    """Drop the rows that :func:`flag_outliers` would flag."""
    is_inlier = f"({' OR '.join(_outlier_conditions(fences).values())}) IS NOT TRUE"
    return (
        fences.onto(df, "lower_fence", "upper_fence")
        .where(is_inlier)
        .selectExpr(*map(quoted, df.columns))
    )


def outlier_counts(df: DataFrame, fences: FeatureStatistics) -> DataFrame:
    """Return each feature's ungrouped fences with counts of ``outliers`` and ``sole_outliers`` (a row's only outlier)."""

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "n": f"count({quoted(name)})",
            "lower_fence": fences.sql("lower_fence", name),
            "upper_fence": fences.sql("upper_fence", name),
            "outliers": f"count_if(outlier.{quoted(name)})",
            "sole_outliers": f"count_if(outlier.{quoted(name)} AND outlier_values = 1)",
        }

    return aggregate_features(
        flag_outliers(df, fences), fences.features, build_aggregates
    )


def drop_outliers_iteratively(
    df: DataFrame, features: Sequence[str], factor: float = IQR_MULTIPLIER
) -> Iterator[tuple[int, int]]:
    """Repeatedly refit the fences and drop outliers, yielding the row counts before and after each iteration.

    Stops after yielding the first iteration that removes no rows.
    """
    df = df.selectExpr(*map(quoted, features))
    count_before = df.count()
    for iteration in itertools.count(1):
        df = drop_outliers(
            df, fit_fences(df, features, factor=factor, group_bound=count_before)
        )
        if iteration % _FILTERS_PER_CHECKPOINT == 0:
            df = materialise(df)
        count_after = df.count()
        yield count_before, count_after
        if count_after == count_before:
            return
        count_before = count_after


def compute_boxplot_stats(
    counts_df: DataFrame, by: Sequence[str] = (), factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts from value counts, without rescanning the source rows.

    A whisker ends at the most extreme value inside its fence, but never inside the box.
    """
    counts_df = materialise(counts_df)
    row_count = counts_df.count()
    fences_df = _with_fences(
        quantiles_from_counts(counts_df, QUARTILES, by, row_count), factor
    )
    return (
        skew_safe_join(counts_df, fences_df, [*by, "feature"])
        .groupBy(*fences_df.columns)
        .agg(
            expr(
                "least(q1, min(if(value >= lower_fence, value, NULL))) AS whisker_low"
            ),
            expr(
                "greatest(q3, max(if(value <= upper_fence, value, NULL))) AS whisker_high"
            ),
            expr("sum(if(value < lower_fence, copies, 0)) AS low_outliers"),
            expr("sum(if(value > upper_fence, copies, 0)) AS high_outliers"),
        )
    )
