"""Seeded splits of a table into blocks or into training and test sets.

The random order is defined by a hash of the id. To avoid a global sort, the few boundary keys are found by counting,
and each row is then assigned by comparing its own key with them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from foldsmith.functions.sql import array_literal, count_true, literal, quoted
from foldsmith.functions.values import shuffle_key
from foldsmith.limits import GROUP_VALUES
from foldsmith.operators.joins import skew_safe_join, null_safe_join
from foldsmith.operators.ordering import CUMULATIVE_FRAME, add_row_numbers, over
from foldsmith.sources.scratch import ScratchScope, materialise_with_metrics

SEED = 42
BLOCKS = 6
TEST_FRACTION = 0.15

# Length of a shuffle key in hex digits, and the number of digits each counting pass adds to the prefix.
_KEY_DIGITS = 32
_DIGITS_PER_PASS = 3


def _find_boundary_keys(
    keys_df: DataFrame, get_target_ranks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the ``key`` at each zero-based target ``rank`` of each ``stratum``.

    ``get_target_ranks`` returns the ranks, given the ``size`` of every stratum. Rows are counted by progressively
    longer key prefixes, until each bucket that contains a boundary is small enough to sort in one task.
    """
    limit = GROUP_VALUES.of(keys_df.sparkSession)
    bucket_columns = ["stratum", "prefix"]
    candidates_df = keys_df.withColumn("prefix", lit(""))
    targets_df = None
    for prefix_length in range(_DIGITS_PER_PASS, _KEY_DIGITS, _DIGITS_PER_PASS):
        next_prefix = expr(f"left(key, {prefix_length})")
        counts_df = candidates_df.groupBy(
            *bucket_columns, next_prefix.alias("longer")
        ).count()
        if targets_df is None:
            sizes_df = counts_df.groupBy("stratum").agg(expr("sum(count) AS size"))
            targets_df = get_target_ranks(sizes_df).withColumn("prefix", lit(""))
        offsets_df = counts_df.selectExpr(
            "*",
            f"sum(count) {over(bucket_columns, 'longer', CUMULATIVE_FRAME)} - count AS before",
        )
        boundary_buckets_df = (
            null_safe_join(
                offsets_df, targets_df.select(*bucket_columns, "rank"), bucket_columns
            )
            .where("rank - before BETWEEN 0 AND count - 1")
            .selectExpr("stratum", "longer AS prefix", "rank - before AS rank", "count")
        )
        targets_df, num_boundaries, max_bucket_size = materialise_with_metrics(
            boundary_buckets_df, "count(*)", "coalesce(max(count), 0)"
        )
        prefixes_df = targets_df.groupBy(*bucket_columns).agg(
            expr("collect_list(rank) AS ranks")
        )
        candidates_df = skew_safe_join(
            keys_df.withColumn("prefix", next_prefix),
            prefixes_df,
            bucket_columns,
            fact_bound=num_boundaries,
        )
        if max_bucket_size <= limit:
            break
    ranked_df = candidates_df.selectExpr(
        "*", f"row_number() {over(bucket_columns, 'key')} - 1 AS rank"
    )
    return ranked_df.where("array_contains(ranks, rank)").select("stratum", "key")


def assign_equal_blocks(
    df: DataFrame, id_column: str, num_blocks: int = BLOCKS, seed: int = SEED
) -> DataFrame:
    """Randomly assign each row a ``block_no``. Block sizes differ by at most 1, with the larger blocks first."""
    if num_blocks < 1:
        raise ValueError(f"there must be at least one block, not {num_blocks}")

    def get_block_start_ranks(sizes_df: DataFrame) -> DataFrame:
        blocks_df = sizes_df.selectExpr(
            "*", f"explode(sequence(1, {num_blocks})) AS block"
        )
        return blocks_df.selectExpr(
            "stratum",
            f"block * (size DIV {num_blocks}) + least(block, size % {num_blocks}) AS rank",
        )

    keyed_df = df.selectExpr("*", f"{shuffle_key(id_column, seed)} AS _key")
    with ScratchScope():
        boundaries = _find_boundary_keys(
            keyed_df.selectExpr("0 AS stratum", "_key AS key"), get_block_start_ranks
        ).collect()
    block_no_expr = count_true(f"_key >= {literal(key)}" for _, key in boundaries)
    return keyed_df.selectExpr(*map(quoted, df.columns), f"{block_no_expr} AS block_no")


def validate_blocks(block_numbers: Sequence[int], num_blocks: int = BLOCKS) -> None:
    """Raise ``ValueError`` if any block number is out of range."""
    invalid_blocks = [
        block for block in block_numbers if block not in range(num_blocks)
    ]
    if invalid_blocks:
        raise ValueError(
            f"there is no block {invalid_blocks[0]}; blocks are numbered 0 to {num_blocks - 1}"
        )


def concatenate_blocks(
    df: DataFrame,
    id_column: str,
    block_numbers: Sequence[int],
    num_blocks: int = BLOCKS,
) -> DataFrame:
    """Concatenate the given blocks in order, including repeats, and add ``list_position`` and a new ``row_no``."""
    validate_blocks(block_numbers, num_blocks)
    positions = [
        [index for index, entry in enumerate(block_numbers) if entry == block]
        for block in range(num_blocks)
    ]
    exploded_df = df.selectExpr(
        "*",
        f"explode({array_literal(positions, 'array<int>')}[block_no]) AS list_position",
    )
    return add_row_numbers(exploded_df, ["list_position", id_column]).drop("total_rows")


def split_by_class(
    df: DataFrame,
    id_column: str,
    label: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``set_name`` ('train' or 'test') using a split stratified by class.

    The test size is rounded up and allocated to classes by the largest remainder method, with ties going to
    the lower class. Each class fills its test quota with its first rows in shuffle key order.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie strictly between 0 and 1, not {test_fraction}"
        )
    ratio = Fraction(test_fraction).limit_denominator(1_000_000)
    test_size_expr = (
        f"(n * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    gets_extra_row = f"row_number() {over([], 'remainder DESC, stratum')} <= test_rows - sum(places) {over([])}"

    def get_last_test_ranks(sizes_df: DataFrame) -> DataFrame:
        # Integer arithmetic on one row per class. Use DECIMAL because the products overflow 64 bits on large tables.
        return (
            sizes_df.selectExpr(
                "stratum",
                "CAST(size AS DECIMAL(19, 0)) AS size",
                f"sum(size) {over([])} AS n",
            )
            .selectExpr("*", f"{test_size_expr} AS test_rows")
            .selectExpr(
                "*",
                "(size * test_rows) DIV n AS places",
                "(size * test_rows) % n AS remainder",
            )
            .selectExpr("stratum", f"places + int({gets_extra_row}) - 1 AS rank")
        )

    key = shuffle_key(id_column, seed)
    boundaries_df = _find_boundary_keys(
        df.selectExpr(f"{quoted(label)} AS stratum", f"{key} AS key"),
        get_last_test_ranks,
    )
    set_name_expr = f"if({key} <= _last_test_key, 'test', 'train') AS set_name"
    joined_df = skew_safe_join(
        df, boundaries_df.toDF(label, "_last_test_key"), [label], "left"
    )
    return joined_df.selectExpr(*map(quoted, df.columns), set_name_expr)
