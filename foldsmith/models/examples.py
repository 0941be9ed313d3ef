"""The input schema shared by all classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from foldsmith.functions.sql import quoted
from foldsmith.functions.values import vector
from foldsmith.limits import SHARED_MODELS
from foldsmith.models.arrays import FoldMasks
from foldsmith.operators.folds import OUTER_FOLD, Fold, block_count, assign_to_folds
from foldsmith.operators.ordering import add_row_numbers

# The single fold of a plain train/test split.
TRAIN_AND_TEST = Fold(0, OUTER_FOLD, train=(0,), held_out=(1,))


@dataclass(frozen=True)
class Examples:
    """Training and held-out rows for any number of models.

    ``table`` has the columns ``cohort`` (e.g. a producer), ``block_no``, ``row_id``, ``label`` (one of ``classes``)
    and ``vector`` (one double per name in ``features``). Each cohort gets one model per fold, whose
    ``model_id`` is ``cohort * len(folds)`` plus the fold index. A row is stored once however many folds use
    it. Row ids are unique within a model's training rows and within its held-out rows.
    """

    table: DataFrame
    features: tuple[str, ...]
    classes: tuple[int, ...]
    folds: tuple[Fold, ...] = (TRAIN_AND_TEST,)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        label_column: str,
        classes: Sequence[int] | None = None,
        folds: Sequence[Fold] | None = None,
        cohort: str | None = None,
    ) -> Examples:
        """Build examples from a DataFrame with integer ids, labels and cohorts.

        With ``folds``, a ``block_no`` column is required. Otherwise all rows are used for training, except those
        held out by an optional ``is_train`` column. If ``classes`` is omitted, it is inferred by scanning the
        labels; k-NN voting does not need any classes.
        """
        block_sql = (
            "block_no"
            if folds
            else "int(NOT is_train)" if "is_train" in df.columns else "0"
        )
        examples_df = df.selectExpr(
            f"bigint({quoted(cohort) if cohort else 0}) AS cohort",
            f"{block_sql} AS block_no",
            f"bigint({quoted(id_column)}) AS row_id",
            f"int({quoted(label_column)}) AS label",
            f"{vector(features)} AS vector",
        ).where("label IS NOT NULL")
        classes = (
            get_distinct_labels(examples_df)
            if classes is None
            else tuple(sorted(classes))
        )
        return cls(
            examples_df, tuple(features), classes, tuple(folds or [TRAIN_AND_TEST])
        )

    @property
    def training(self) -> DataFrame:
        """The rows used for training in at least one fold."""
        return self.table.where(
            _block_filter_sql(block for fold in self.folds for block in fold.train)
        )

    @property
    def held_out(self) -> DataFrame:
        """The rows held out for evaluation in at least one fold."""
        return self.table.where(
            _block_filter_sql(block for fold in self.folds for block in fold.held_out)
        )

    @property
    def used(self) -> DataFrame:
        """The rows used for training or evaluation in at least one fold."""
        return self.table.where(
            _block_filter_sql(
                block for fold in self.folds for block in fold.train + fold.held_out
            )
        )

    @property
    def dealt(self) -> DataFrame:
        """The rows replicated once per model that uses them, with ``model_id`` and ``is_train`` columns."""
        data_columns = [
            name for name in self.table.columns if name not in ("cohort", "block_no")
        ]
        model_id_sql = f"cohort * {len(self.folds)} + model_id AS model_id"
        return assign_to_folds(self.table, self.folds).selectExpr(
            model_id_sql, "is_train", *data_columns
        )

    @property
    def roles(self) -> FoldMasks:
        """The folds as boolean masks, for use inside tasks."""
        blocks = np.arange(block_count(self.folds))
        train_mask = np.array([np.isin(blocks, fold.train) for fold in self.folds])
        return FoldMasks(
            train_mask,
            np.array([np.isin(blocks, fold.held_out) for fold in self.folds]),
        )

    @cached_property
    def batches(self) -> list[Examples]:
        """The examples split by cohort range into batches of at most ``spark.foldsmith.sharedModels`` models."""
        if self._few_block_sizes is not None:
            return [self]
        cohorts_df = add_row_numbers(
            self.training.select("cohort").distinct(), ["cohort"]
        )
        starts = sorted(
            row["cohort"]
            for row in cohorts_df.where(f"row_no % {self._most_cohorts} = 0").collect()
        )
        predicates = [
            f"cohort >= {start} AND cohort < {end}" for start, end in pairwise(starts)
        ]
        return [
            replace(self, table=self.table.where(predicate))
            for predicate in [*predicates, f"cohort >= {starts[-1]}"]
        ]

    @property
    def block_sizes(self) -> dict[int, np.ndarray]:
        """Training row counts per block, for each cohort that has training rows."""
        return {
            cohort: sizes
            for batch in self.batches
            for cohort, sizes in batch._few_block_sizes.items()
        }

    @property
    def _most_cohorts(self) -> int:
        return max(SHARED_MODELS.of(self.table.sparkSession) // len(self.folds), 1)

    @cached_property
    def _few_block_sizes(self) -> dict[int, np.ndarray] | None:
        n_blocks, sizes = block_count(self.folds), {}
        counts_df = (
            self.training.groupBy("cohort", "block_no")
            .count()
            .limit(self._most_cohorts * n_blocks + 1)
        )
        for cohort, block, size in counts_df.collect():
            sizes.setdefault(cohort, np.zeros(n_blocks, np.int64))[block] = size
        if None in sizes:
            raise ValueError("this classifier takes no null cohort")
        return dict(sorted(sizes.items())) if len(sizes) <= self._most_cohorts else None

    @cached_property
    def training_sizes(self) -> dict[int, int]:
        """Training row counts by model id, omitting models without training rows."""
        train_mask = self.roles.trains
        return {
            cohort * len(self.folds) + fold: int(size)
            for cohort, sizes in self.block_sizes.items()
            for fold, size in enumerate(train_mask @ sizes)
            if size
        }

    def without_held_out(self) -> Examples:
        """Return a copy with only the rows used for training in at least one fold."""
        return replace(self, table=self.training)

    def held_out_columns(self) -> DataFrame:
        """Return the held-out rows as ``row_id``, ``actual`` and one column per feature."""
        columns = [
            f"vector[{position}] AS {quoted(name)}"
            for position, name in enumerate(self.features)
        ]
        return self.held_out.selectExpr("row_id", "label AS actual", *columns)


def _block_filter_sql(blocks: Iterable[int]) -> str:
    return f"block_no IN ({', '.join(map(str, sorted(set(blocks))))})"


def get_distinct_labels(df: DataFrame) -> tuple[int, ...]:
    """Return the distinct ``label`` values in ascending order, for models with one output per class."""
    return tuple(sorted(label for (label,) in df.select("label").distinct().collect()))
