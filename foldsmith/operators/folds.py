"""Assign blocks to training and held-out sets for k-fold and nested cross-validation.

A fold stores only block numbers. Rows are assigned to all folds in one projection, so a whole
cross-validation is a single DataFrame keyed by fold rather than a separate copy per fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.sql import array_literal
from foldsmith.operators.splitting import BLOCKS
from foldsmith.sources.tables import create_literal_table

OUTER_TEST_FRACTION = 1 / 3
INNER_VALIDATION_FRACTION = 1 / 4

# Sentinel `inner_split` value for a fold that is evaluated on the outer split's test blocks.
OUTER_FOLD = -1


@dataclass(frozen=True)
class Fold:
    """The training and held-out blocks of one cross-validation fold."""

    outer_split: int
    inner_split: int
    train: tuple[int, ...]
    held_out: tuple[int, ...]


def k_fold_splits(
    blocks: Sequence[int], test_fraction: float
) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Return (train, test) pairs of blocks such that each block is in exactly one test set.

    The test set size is rounded down, and test sets are taken from the end; the last one may be smaller.
    """
    test_size = math.floor(
        len(blocks) * Fraction(test_fraction).limit_denominator(1_000_000)
    )
    if test_size < 1:
        raise ValueError(
            f"a test proportion of {test_fraction} gives less than one of {len(blocks)} blocks"
        )
    if test_size >= len(blocks):
        raise ValueError(
            f"a test proportion of {test_fraction} leaves none of {len(blocks)} blocks to train on"
        )
    split_by_block = {
        block: (len(blocks) - 1 - i) // test_size for i, block in enumerate(blocks)
    }
    return [
        (
            tuple(b for b in blocks if split_by_block[b] != split),
            tuple(b for b in blocks if split_by_block[b] == split),
        )
        for split in sorted(set(split_by_block.values()))
    ]


def outer_folds(
    num_blocks: int = BLOCKS, test_fraction: float = OUTER_TEST_FRACTION
) -> list[Fold]:
    """Return the folds for non-nested cross-validation."""
    return [
        Fold(split, OUTER_FOLD, *pair)
        for split, pair in enumerate(k_fold_splits(range(num_blocks), test_fraction))
    ]


def inner_folds(
    outer: Fold, validation_fraction: float = INNER_VALIDATION_FRACTION
) -> list[Fold]:
    """Split an outer fold's training blocks into validation folds."""
    return [
        Fold(outer.outer_split, split, *pair)
        for split, pair in enumerate(k_fold_splits(outer.train, validation_fraction))
    ]


def nested_folds(
    num_blocks: int = BLOCKS,
    test_fraction: float = OUTER_TEST_FRACTION,
    validation_fraction: float = INNER_VALIDATION_FRACTION,
) -> list[Fold]:
    """Return all outer folds, each followed by its inner folds."""
    test_folds = outer_folds(num_blocks, test_fraction)
    return [
        fold
        for outer in test_folds
        for fold in (outer, *inner_folds(outer, validation_fraction))
    ]


def block_count(folds: Sequence[Fold]) -> int:
    """Return the number of blocks the data must be split into for these folds."""
    return 1 + max(block for fold in folds for block in fold.train + fold.held_out)


def assign_to_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per fold that uses its ``block_no``, adding ``model_id`` and ``is_train``.

    ``model_id`` is the fold's index in ``folds``.
    """
    assignments = [[] for _ in range(block_count(folds))]
    for model_id, fold in enumerate(folds):
        for block in fold.train + fold.held_out:
            assignments[block].append(
                {"model_id": model_id, "is_train": block in fold.train}
            )
    lookup_sql = array_literal(
        assignments, "array<struct<model_id: bigint, is_train: boolean>>"
    )
    return df.selectExpr("*", f"inline(get({lookup_sql}, block_no))")


def label_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Replace ``model_id`` with the fold's ``outer_split`` and ``inner_split``."""
    return df.selectExpr(
        f"{array_literal([fold.outer_split for fold in folds], 'int')}[int(model_id)] AS outer_split",
        f"{array_literal([fold.inner_split for fold in folds], 'int')}[int(model_id)] AS inner_split",
        "*",
    ).drop("model_id")


def build_fold_plan(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Build a DataFrame with one row per fold and set ('train', 'validation' or 'test'), listing its ``blocks``."""
    records = []
    for fold in folds:
        held_out_name = "test" if fold.inner_split == OUTER_FOLD else "validation"
        records.append((fold.outer_split, fold.inner_split, "train", fold.train))
        records.append(
            (fold.outer_split, fold.inner_split, held_out_name, fold.held_out)
        )
    return create_literal_table(
        spark,
        records,
        "outer_split int, inner_split int, set_name string, blocks array<int>",
    )


def select_fold_set(
    df: DataFrame, plan_df: DataFrame, outer_split: int, inner_split: int, set_name: str
) -> DataFrame:
    """Filter to one set of a :func:`build_fold_plan` plan. Partition pruning applies to data partitioned by block."""
    condition = (
        (plan_df.outer_split == outer_split)
        & (plan_df.inner_split == inner_split)
        & (plan_df.set_name == set_name)
    )
    entry = plan_df.where(condition).first()
    if entry is None:
        raise ValueError(
            f"the plan has no {set_name!r} set for outer split {outer_split}, inner split {inner_split}"
        )
    return df.where(df.block_no.isin(entry["blocks"]))
