"""Completeness filtering and missing-value imputation. Only nulls count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldsmith.functions.sql import literal, quoted, with_columns
from foldsmith.functions.values import first_null_column, count_nulls
from foldsmith.operators.quantiles import quantiles
from foldsmith.operators.statistics import FeatureStatistics

MAX_MISSING_FRACTION = 0.15
COMPLETENESS_STATUSES = ("unlabelled", "too_sparse", "fillable", "complete")


def classify_completeness(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_missing_fraction: float = MAX_MISSING_FRACTION,
) -> DataFrame:
    """Add ``missing_share``, a completeness status (``verdict``) and the ``kept_lenient`` and ``kept_strict`` flags.

    The missing fraction covers the features and the label. The lenient policy keeps labelled rows whose
    fraction is at most ``max_missing_fraction``; the strict policy keeps only rows with no nulls.
    """
    columns = [*features, label]
    has_label = f"{quoted(label)} IS NOT NULL"
    within_limit = f"missing_share <= {literal(float(max_missing_fraction))}"
    return df.selectExpr(
        "*", f"{count_nulls(columns)} / {len(columns)} AS missing_share"
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT {has_label} THEN 'unlabelled' WHEN NOT {within_limit} THEN 'too_sparse'
                 WHEN missing_share > 0 THEN 'fillable' ELSE 'complete' END AS verdict""",
        f"{has_label} AND {within_limit} AS kept_lenient",
        "missing_share = 0 AS kept_strict",
    )


def drop_unusable(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_missing_fraction: float = MAX_MISSING_FRACTION,
) -> DataFrame:
    """Drop rows that are unlabelled or exceed ``max_missing_fraction``; 0 drops every row with a missing value."""
    classified_df = classify_completeness(df, features, label, max_missing_fraction)
    return classified_df.where("kept_lenient").selectExpr(*map(quoted, df.columns))


def fit_medians(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    exact: bool = True,
    group_bound: int | None = None,
) -> FeatureStatistics:
    """Compute the ``median`` of each feature's non-null values per group."""
    return FeatureStatistics(
        quantiles(df, features, {"median": 0.5}, by, exact, group_bound), features, by
    )


def impute_missing(df: DataFrame, medians: FeatureStatistics) -> DataFrame:
    """Impute nulls with medians fitted on any DataFrame, recording the first null feature in ``filled_feature``."""
    imputed_exprs = {
        name: f"coalesce({quoted(name)}, {medians.sql('median', name)})"
        for name in medians.features
    }
    audit_exprs = {"filled_feature": first_null_column(medians.features)}
    return with_columns(
        medians.onto(df, "median"), imputed_exprs | audit_exprs, df.columns
    )
