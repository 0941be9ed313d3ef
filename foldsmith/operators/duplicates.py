"""Deduplication on a set of columns, using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from foldsmith.functions.sql import quoted
from foldsmith.functions.values import count_nulls


def collapse_copies(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping each group's smallest id and adding its row count as ``copies``.

    ``extra_columns`` are taken from the row with that id. As a plain aggregation, this combines any
    number of duplicates before the shuffle and also works on streaming DataFrames.
    """
    extra_aggs = [min_by(name, id_column).alias(name) for name in extra_columns]
    return (
        df.groupBy(*map(quoted, keys))
        .agg(F.min(id_column).alias(id_column), count("*").alias("copies"), *extra_aggs)
        .selectExpr(*map(quoted, [id_column, "copies", *keys, *extra_columns]))
    )


def duplicate_groups(deduplicated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter :func:`collapse_copies` output to duplicated rows, adding ``surplus`` and ``is_complete`` (no nulls)."""
    return deduplicated_df.where("copies > 1").selectExpr(
        "*", "copies - 1 AS surplus", f"{count_nulls(keys)} = 0 AS is_complete"
    )
