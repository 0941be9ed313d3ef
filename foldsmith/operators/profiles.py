"""Data profiling: head and tail previews, label distributions and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from foldsmith.functions.sql import quoted
from foldsmith.functions.values import finite
from foldsmith.operators.ordering import add_row_numbers, over
from foldsmith.operators.statistics import aggregate_features

# Distinct counts use 2**13 registers, for a standard error of about 1%.
_SKETCH_BITS = 13


def preview(df: DataFrame, id_column: str, num_rows: int = 5) -> DataFrame:
    """Return the first and last ``num_rows`` rows by id, with their ``row_no`` and the table's shape.

    The head and tail each use a top-k scan; the table is counted but not sorted.
    """
    total_rows = df.count()
    quoted_id = quoted(id_column)
    head_df = df.orderBy(id_column).limit(num_rows)
    tail_df = df.orderBy(desc(id_column)).limit(
        max(0, min(num_rows, total_rows - num_rows))
    )
    head_df = head_df.selectExpr(
        "*", f"row_number() {over([], quoted_id)} - 1L AS row_no"
    )
    tail_df = tail_df.selectExpr(
        "*", f"{total_rows}L - row_number() {over([], f'{quoted_id} DESC')} AS row_no"
    )
    return head_df.unionByName(tail_df).selectExpr(
        "*", f"{total_rows}L AS total_rows", f"{len(df.columns)} AS total_columns"
    )


def label_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` per group and non-null label."""
    return (
        df.where(col(label).isNotNull()).groupBy(*by, label).agg(count("*").alias("n"))
    )


def with_row_share(
    counts: DataFrame, by: Sequence[str] = (), name: str = "row_share"
) -> DataFrame:
    """Add each count as a fraction of its group total, or null if that total is zero."""
    return counts.selectExpr("*", f"try_divide(n, sum(n) {over(by)}) AS {name}")


def rank_by_frequency(df: DataFrame, label: str) -> DataFrame:
    """Return :func:`label_counts` with a one-based ``frequency_rank``, ties broken by label. Labels may be free text."""
    counts_df = label_counts(df, label).selectExpr("*", "-n AS rarity")
    return add_row_numbers(counts_df, ["rarity", label]).selectExpr(
        quoted(label), "n", "int(row_no + 1) AS frequency_rank"
    )


def summarise_labels(
    df: DataFrame, id_column: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``distinct_labels``, base-2 ``entropy``, ``majority`` and ``majority_rows`` per group.

    Ties for the majority label are broken by the lowest row id.
    """
    return (
        df.where(col(label).isNotNull())
        .groupBy(*by, label)
        .agg(count("*").alias("n"), F.min(id_column).alias("first_id"))
        .transform(with_row_share, by)
        .groupBy(*by)
        .agg(
            expr("sum(n) AS n"),
            expr("int(count(*)) AS distinct_labels"),
            expr("sum(row_share * log2(1 / row_share)) AS entropy"),
            expr(f"min_by({quoted(label)}, struct(-n, first_id)) AS majority"),
            expr("max(n) AS majority_rows"),
        )
    )


def estimate_distinct_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact non-missing count ``n`` and approximate ``distinct_values`` per group and ``feature``.

    The estimate comes from a HyperLogLog sketch, which has a fixed size regardless of the group size.
    """

    def build_aggregates(name: str) -> dict[str, str]:
        value = finite(name)
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value} + 0D)), {_SKETCH_BITS})"
        return {
            "n": f"count({value})",
            "distinct_values": f"least(hll_sketch_estimate({sketch}), count({value}))",
        }

    return aggregate_features(df, features, build_aggregates, by)
