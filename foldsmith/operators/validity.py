"""Replace invalid values with nulls, without dropping any rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldsmith.functions.sql import with_columns
from foldsmith.functions.values import null_if_below, count_below_bounds, finite


def nullify_non_finite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double and replace NaN and infinite values with null."""
    return with_columns(df, {name: finite(name) for name in features})


def nullify_below_limits(df: DataFrame, lower_limits: Mapping[str, float]) -> DataFrame:
    """Nullify values strictly below their column's limit and count them in ``impossible_values``.

    Limits for absent columns are ignored, so the same limits work for any subset of features.
    Apply :func:`nullify_non_finite` first, or negative infinity is counted as invalid rather than missing.
    """
    limits = {name: limit for name, limit in lower_limits.items() if name in df.columns}
    nullified_columns = {
        name: null_if_below(name, limit) for name, limit in limits.items()
    }
    return with_columns(
        df, {**nullified_columns, "impossible_values": count_below_bounds(limits)}
    )
