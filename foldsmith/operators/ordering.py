"""Row numbering, running totals and best-row selection without moving a whole table into one partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from foldsmith.functions.sql import array_literal, literal, quoted
from foldsmith.limits import GROUP_VALUES
from foldsmith.operators.joins import skew_safe_join, null_safe_join
from foldsmith.sources.scratch import materialise, materialise_with_metrics

# Scores within this tolerance are ties, so floating-point summation order cannot change which row is selected.
TIE_TOLERANCE = 1e-12

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause.

    Without ``by`` the window runs in a single partition. Use that only for tables with one row per feature,
    class, setting or partition; use :func:`add_row_numbers` to number a full dataset.
    """
    partition_clause = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_no`` in the given order, and the row count as ``total_rows``.

    The ``order_by`` columns must uniquely identify each row. The table is range-partitioned, and each partition
    adds a constant offset to its local row positions.
    """
    sorted_df = df.repartitionByRange(*map(quoted, order_by)).sortWithinPartitions(
        *map(quoted, order_by)
    )
    indexed_df = materialise(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_mark": monotonically_increasing_id()}
        )
    )
    spans = {
        partition_id: (size, first_id)
        for partition_id, size, first_id in _compute_spans(
            indexed_df, ["_slice"]
        ).collect()
    }
    sizes, first_ids = zip(
        *(
            spans.get(partition_id, (0, 0))
            for partition_id in range(max(spans, default=0) + 1)
        )
    )
    offsets = [
        preceding_rows - first_id
        for preceding_rows, first_id in zip(accumulate(sizes, initial=0), first_ids)
    ]
    return indexed_df.selectExpr(
        *map(quoted, df.columns),
        f"{sum(sizes)}L AS total_rows",
        f"_mark + {array_literal(offsets, 'bigint')}[_slice] AS row_no",
    )


def _compute_spans(indexed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return indexed_df.groupBy(*keys).agg(
        expr("count(*) AS _rows"), expr("min(_mark) AS _first")
    )


def add_presorted_row_numbers(
    df: DataFrame,
    chunk_columns: Sequence[str],
    by: Sequence[str] = (),
    first_row_flag: str | None = None,
) -> DataFrame:
    """Add a zero-based ``row_no`` within each group of presorted rows, without shuffling them.

    Each chunk of a group must be contiguous within one partition, like a file split; ``chunk_columns`` defines
    the order of the chunks. Only one offset per chunk is sent over the network. ``first_row_flag`` names an
    optional output column that flags the first row of each chunk.
    """
    indexed_df = materialise(df.withColumn("_mark", monotonically_increasing_id()))
    keys = [*by, *chunk_columns]
    order_by = ", ".join(map(quoted, chunk_columns))
    offsets_df = _compute_spans(indexed_df, keys).selectExpr(
        *map(quoted, keys),
        "_first",
        f"sum(_rows) {over(by, order_by, CUMULATIVE_FRAME)} - _rows - _first AS _offset",
    )
    new_columns = [
        "_mark + _offset AS row_no",
        *([f"_mark = _first AS {quoted(first_row_flag)}"] if first_row_flag else []),
    ]
    return skew_safe_join(indexed_df, offsets_df, keys).selectExpr(
        *map(quoted, df.columns), *new_columns
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    group_bound: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``running_<c>`` and ``total_<c>`` for each column, plus ``next_<order_by>`` and ``slice``.

    The ``order_by`` column must be unique within a group; nulls sort last. Group sizes are measured unless
    ``group_bound`` guarantees that they are small. If any group is large, the table is range-partitioned into
    slices that are summed separately and offset by the totals of the preceding slices. The result is
    partitioned by group and ``slice``, so further windows over those keys need no shuffle. If the table is
    already materialised, pass its ``row_count`` to avoid writing it again just to count it.
    """
    limit = GROUP_VALUES.of(df.sparkSession)
    if group_bound is None or group_bound > limit:
        if row_count is None:
            df, row_count = materialise_with_metrics(df, "count(*)")
        group_bound = (
            row_count
            if row_count <= limit
            else df.groupBy(*by).count().selectExpr("max(count)").first()[0]
        )
    if group_bound <= limit:
        # Counts compress so well that AQE, which coalesces by byte size, would put all groups in one partition.
        repartitioned_df = df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
        )
        return _totals_within_slices(
            repartitioned_df.withColumn("slice", lit(0)), by, order_by, columns
        )

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_slices = max(math.ceil(2 * row_count / limit), parallelism)
    range_partitioned_df = df.repartitionByRange(
        num_slices, *by, asc_nulls_last(order_by)
    )
    sliced_df = materialise(
        range_partitioned_df.withColumn("slice", spark_partition_id())
    )
    # Only groups that cross a slice boundary need an offset: at most two rows per slice.
    offsets_df = (
        sliced_df.groupBy(*by, "slice")
        .agg(
            F.min(order_by).alias(order_by),
            *[F.sum(name).alias(name) for name in columns],
        )
        .selectExpr(
            *map(quoted, by),
            "slice",
            f"count(*) {over(by, 'slice', UNBOUNDED_FRAME)} AS _slices",
            f"lead({order_by}) {over(by, 'slice')} AS _next",
            *[
                f"sum({name}) {over(by, 'slice', CUMULATIVE_FRAME)} - {name} AS _before_{name}"
                for name in columns
            ],
            *[
                f"sum({name}) {over(by, 'slice', UNBOUNDED_FRAME)} - {name} AS _others_{name}"
                for name in columns
            ],
        )
        .where("_slices > 1")
    )
    slice_totals_df = _totals_within_slices(sliced_df, by, order_by, columns)
    adjusted_columns = {f"next_{order_by}": coalesce(f"next_{order_by}", "_next")}
    for name in columns:
        adjusted_columns[f"running_{name}"] = expr(
            f"running_{name} + coalesce(_before_{name}, 0)"
        )
        adjusted_columns[f"total_{name}"] = expr(
            f"total_{name} + coalesce(_others_{name}, 0)"
        )
    joined_df = null_safe_join(
        slice_totals_df, broadcast(offsets_df), [*by, "slice"], "left"
    )
    return joined_df.withColumns(adjusted_columns).select(*slice_totals_df.columns)


def _totals_within_slices(
    df: DataFrame, by: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    keys = [*by, "slice"]
    sort_expr = f"{order_by} NULLS LAST"
    return df.selectExpr(
        "*",
        f"lead({order_by}) {over(keys, sort_expr)} AS next_{order_by}",
        *[
            f"sum({name}) {over(keys, sort_expr, CUMULATIVE_FRAME)} AS running_{name}"
            for name in columns
        ],
        *[
            f"sum({name}) {over(keys, sort_expr, UNBOUNDED_FRAME)} AS total_{name}"
            for name in columns
        ],
    )


def mark_first_best(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    order_by: Sequence[str],
    flag_column: str = "is_best",
) -> DataFrame:
    """Flag the highest-scoring row in each group of an aggregated table, breaking ties with ``order_by``.

    Rows with a null score are never flagged.
    """
    sort_expr = ", ".join(["_tied DESC", *order_by])
    return (
        df.selectExpr(
            "*",
            f"{score} >= max({score}) {over(by)} - {literal(TIE_TOLERANCE)} AS _tied",
        )
        .selectExpr(
            "*",
            f"_tied IS TRUE AND row_number() {over(by, sort_expr)} = 1 AS {flag_column}",
        )
        .drop("_tied")
    )
