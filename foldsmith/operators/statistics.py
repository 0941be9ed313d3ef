"""Compute per-feature statistics, such as fences, medians or means, and apply them to rows."""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from foldsmith.functions.sql import array_expr, literal, quoted, struct_expr
from foldsmith.functions.values import finite
from foldsmith.operators.joins import skew_safe_join
from foldsmith.sources.scratch import materialise
from foldsmith.sources.tables import create_literal_table


def melt(
    df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str] = (),
    pad: bool = False,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_columns``, a zero-based ``position`` and ``value``.

    Missing values are null. ``pad`` adds one all-null row per feature, so that an aggregate includes every
    feature even when the table is empty.
    """
    quoted_ids = [quoted(name) for name in id_columns]
    values = array_expr(f"double({quoted(name)})" for name in features)
    melted_df = df.selectExpr(*quoted_ids, f"posexplode({values}) AS (position, value)")
    melted_df = melted_df.selectExpr(
        *quoted_ids, "position", f"{finite('value')} AS value"
    )
    if not pad:
        return melted_df
    padding_df = df.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return melted_df.unionByName(padding_df, allowMissingColumns=True)


def aggregate_features(
    df: DataFrame,
    features: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the SQL aggregates from ``build_aggregates(feature)`` in one pass, one row per group and ``feature``."""
    stats_array = array_expr(
        struct_expr({"feature": literal(name), **build_aggregates(name)})
        for name in features
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"{stats_array} AS listing"))
        .selectExpr(*map(quoted, by), "inline(listing)")
    )


class FeatureStatistics:
    """Statistics computed once, with one row per ``feature``, and per group if ``by`` is given.

    Ungrouped statistics are collected to the driver and inlined into query plans as literals. Grouped
    statistics grow with the data, so they stay distributed and are joined.
    """

    def __init__(
        self, table: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ):
        self.features = tuple(features)
        self.by = tuple(by)
        self._records: dict[str, Row] = {}
        if self.by:
            self._table = materialise(table)
            self._groups = self._table.count() // len(self.features)
        else:
            self._table = table
            self._records = {record["feature"]: record for record in table.collect()}

    @property
    def table(self) -> DataFrame:
        """The statistics as a DataFrame that requires no recomputation."""
        if self.by:
            return self._table
        records = [self._records[name] for name in self.features]
        return create_literal_table(
            self._table.sparkSession, records, self._table.schema
        )

    def of(self, feature: str) -> Row:
        """Return the statistics for one feature. Requires ungrouped statistics."""
        return self._records[feature]

    def only(self, features: Sequence[str]) -> FeatureStatistics:
        """Return a copy restricted to the given features. Requires ungrouped statistics."""
        subset = copy.copy(self)
        subset.features = tuple(features)
        return subset

    def onto(self, df: DataFrame, *stat_names: str) -> DataFrame:
        """Join each group's named statistics onto ``df`` for use by :meth:`sql`. This is a no-op if ungrouped."""
        if not self.by:
            return df

        def pivot(stat_name: str) -> str:
            return struct_expr(
                {
                    name: f"max(if(feature = {literal(name)}, {stat_name}, NULL))"
                    for name in self.features
                }
            )

        wide_df = self._table.groupBy(*self.by).agg(
            *[expr(f"{pivot(stat_name)} AS _{stat_name}") for stat_name in stat_names]
        )
        return skew_safe_join(df, wide_df, self.by, "left", fact_bound=self._groups)

    def sql(self, stat_name: str, feature: str) -> str:
        """Return the SQL expression for one statistic of a feature, valid on the output of :meth:`onto`."""
        return (
            f"_{stat_name}.{quoted(feature)}"
            if self.by
            else literal(self.of(feature)[stat_name])
        )
