"""Shard and cache training rows for iterative trainers whose entire state is a few weights per model."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from foldsmith.functions.sql import array_literal
from foldsmith.models.arrays import FoldMasks, column, to_matrix, group_indices_by_value
from foldsmith.models.examples import Examples
from foldsmith.models.packets import coalesce_batches, serialize_rows, unpacked
from foldsmith.operators.joins import union_all

_SHARDS_PER_TASK = 8
_SHUFFLE_BATCH_BYTES = 32 << 20

# Partial sums from up to this many tasks are collected directly; with more tasks, Spark aggregates them first.
_COLLECTED_TASKS = 64


class Shard(NamedTuple):
    """A random subset of one cohort's training rows, as replica number ``copy`` out of ``copies``.

    ``targets`` holds class indices, and ``members`` maps each ``model_id`` to the indices of its training rows.
    """

    inputs: np.ndarray
    targets: np.ndarray
    members: dict[int, np.ndarray]
    copy: int
    copies: int

    def share_of(self, chores: Sequence) -> Sequence:
        """Return the slice of the shard's work items that is assigned to this replica."""
        return chores[
            len(chores)
            * self.copy
            // self.copies : len(chores)
            * (self.copy + 1)
            // self.copies
        ]


# For each shard: a vector of partial sums per model and setting.
PartialAggregates = Iterable[tuple[int, int, np.ndarray]]
ShardAggregator = Callable[[Shard], PartialAggregates]


class TrainingShards:
    """Training rows packed once into compressed matrices of bounded size, and cached until the ``with`` block ends.

    All folds share the same matrices. ``get_shard_count`` maps a cohort's row count to its number of shards. Rows
    are assigned to shards by hashing their id with the seed, so results do not depend on input partitioning and a
    lost shard can be recomputed. ``chores`` is the trainer's number of independent work items; when there are too few
    shards to keep the cores busy, the shards are replicated and the work items split across the replicas.
    """

    def __init__(
        self,
        examples: Examples,
        get_shard_count: Callable[[int], int],
        seed: int = 0,
        chores: int = 1,
    ):
        num_cores = examples.table.sparkSession.sparkContext.defaultParallelism
        shard_counts = [
            get_shard_count(sizes.sum()) for sizes in examples.block_sizes.values()
        ]
        num_shards = sum(shard_counts)
        self._roles = examples.roles
        self._copies = max(
            1, min(chores, num_cores, 3 * num_cores // max(num_shards, 1))
        )
        # Give every core the same number of tasks, so that none is idle at the end of a pass.
        self._tasks = max(
            min(
                num_cores * math.ceil(num_shards / (num_cores * _SHARDS_PER_TASK)),
                num_shards * self._copies,
            ),
            1,
        )
        cohort_index_expr = f"int(array_position({array_literal(examples.block_sizes, 'bigint')}, cohort)) - 1"
        offset_expr, count_expr = (
            f"get({array_literal(values, 'int')}, {cohort_index_expr})"
            for values in (accumulate(shard_counts, initial=0), shard_counts)
        )
        self._packed = (
            examples.training.selectExpr(
                "*",
                f"int({offset_expr} + pmod(xxhash64(row_id, {seed}L), {count_expr})) AS shard",
            )
            .mapInArrow(_serialize_by_shard, "shard int, packet binary")
            .repartitionById(self._tasks, "shard")
            .groupBy("shard")
            .applyInArrow(
                _make_shard_packer(len(examples.features), examples.classes),
                _PACKED_SCHEMA,
            )
            .selectExpr("*", f"explode(sequence(0, {self._copies - 1})) AS copy")
        )
        if self._copies > 1:
            self._packed = self._packed.repartitionById(
                self._tasks, expr(f"shard * {self._copies} + copy")
            )

    def __enter__(self) -> TrainingShards:
        # Spark shares one cache entry among identical plans; a unique id stops another trainer from unpersisting ours.
        self._packed = self._packed.withColumn(
            "trainer", lit(uuid.uuid4().hex)
        ).persist()
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type:
            self._packed.unpersist()
            return
        # Unpersisting leaves the shuffle files behind. Spark can clean them up once it has resolved the RDD lineage.
        rdd = self._packed.select("shard").rdd
        rdd.toDebugString()
        self._packed.unpersist()
        rdd.cleanShuffleDependencies(blocking=True)

    def total(self, aggregator: ShardAggregator) -> dict[tuple[int, int], np.ndarray]:
        """Apply ``aggregator`` to each shard in one pass, and sum the resulting vectors per model and setting."""
        return self.total_by_task(
            lambda shards: chain.from_iterable(map(aggregator, shards))
        )

    def total_by_task(
        self, aggregator: Callable[[Iterable[Shard]], PartialAggregates]
    ) -> dict[tuple[int, int], np.ndarray]:
        """Like :meth:`total`, but ``aggregator`` receives all the shards of a task together."""
        fold_masks = self._roles
        num_replicas = self._copies

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = _sum_by_key(
                aggregator(_unpack_shards(batches, fold_masks, num_replicas))
            )
            if sums:
                model_ids, settings = zip(*sums)
                yield pa.record_batch(
                    {
                        "model_id": model_ids,
                        "setting": settings,
                        "sums": list(sums.values()),
                    }
                )

        partial_sums = self._packed.mapInArrow(
            aggregate_partition, "model_id bigint, setting bigint, sums array<double>"
        )
        if self._tasks > _COLLECTED_TASKS:
            partial_sums = (
                partial_sums.selectExpr(
                    "model_id", "setting", "posexplode(sums) AS (slot, value)"
                )
                .groupBy("model_id", "setting", "slot")
                .agg(F.sum("value").alias("value"))
                .groupBy("model_id", "setting")
                .agg(expr("sort_array(collect_list(struct(slot, value))).value"))
            )
        return _sum_by_key(partial_sums.collect())


def _sum_by_key(vectors: Iterable[tuple]) -> dict[tuple[int, int], np.ndarray]:
    sums = {}
    for model_id, setting, values in vectors:
        sums[model_id, setting] = sums.get((model_id, setting), 0) + np.asarray(values)
    return sums


_PACKED_SCHEMA = (
    "shard int, cohort bigint, inputs binary, targets binary, blocks binary"
)


def _serialize_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _SHUFFLE_BATCH_BYTES):
        shard_ids, indices_by_shard = zip(
            *group_indices_by_value(column(batch, "shard"))
        )
        packets = [
            serialize_rows(batch.take(row_indices)) for row_indices in indices_by_shard
        ]
        yield pa.record_batch(
            {"shard": pa.array(shard_ids, pa.int32()), "packet": packets}
        )


def _make_shard_packer(
    width: int, classes: tuple[int, ...]
) -> Callable[[pa.Table], pa.Table]:
    def pack_shard(packets: pa.Table) -> pa.Table:
        rows = pa.Table.from_batches(
            map(unpacked, packets["packet"].to_pylist())
        ).sort_by("row_id")
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "cohort": rows["cohort"][:1],
                "inputs": [
                    serialize_rows(
                        pa.record_batch(
                            {"value": to_matrix(rows["vector"], width).ravel()}
                        )
                    )
                ],
                "targets": [
                    np.searchsorted(classes, column(rows, "label"))
                    .astype(np.int32)
                    .tobytes()
                ],
                "blocks": [column(rows, "block_no").astype(np.int32).tobytes()],
            }
        )

    return pack_shard


def _unpack_shards(
    batches: Iterator[pa.RecordBatch], fold_masks: FoldMasks, num_replicas: int
) -> Iterator[Shard]:
    for record in (record for batch in batches for record in batch.to_pylist()):
        targets = np.frombuffer(record["targets"], np.int32)
        blocks = np.frombuffer(record["blocks"], np.int32)
        inputs = column(unpacked(record["inputs"]), "value").reshape(len(targets), -1)
        indices_by_model = {
            fold_masks.model_id(record["cohort"], fold): np.flatnonzero(is_training)
            for fold, is_training in enumerate(fold_masks.trains[:, blocks])
            if is_training.any()
        }
        yield Shard(inputs, targets, indices_by_model, record["copy"], num_replicas)


def compute_confusion_counts(
    examples: Examples, fit: Callable[[Examples], dict[int, list]]
) -> DataFrame:
    """Compute held-out confusion counts per model and ``grid_order``, in one scan per batch of models.

    For each ``model_id``, ``fit`` must return one model per setting, with a ``classify`` method that takes a matrix.
    """
    return union_all(
        _compute_batch_confusion(batch, fit(batch)) for batch in examples.batches
    )


def _compute_batch_confusion(examples: Examples, models: dict[int, list]) -> DataFrame:
    width = len(examples.features)
    classes = np.array(examples.classes, np.int32)
    fold_masks = examples.roles

    def iter_held_out_sets(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        inputs = to_matrix(batch["vector"], width)
        actual = np.searchsorted(classes, column(batch, "label"))
        for cohort, row_indices in group_indices_by_value(column(batch, "cohort")):
            for fold, is_held_out in enumerate(
                fold_masks.holds_out[:, column(batch, "block_no")[row_indices]]
            ):
                if fold_masks.model_id(cohort, fold) in models and is_held_out.any():
                    yield fold_masks.model_id(cohort, fold), inputs[
                        row_indices[is_held_out]
                    ], actual[row_indices[is_held_out]]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_model = {}
        for batch in batches:
            for model_id, inputs, actual in iter_held_out_sets(batch):
                cells = [
                    actual * len(classes) + model.classify(inputs)
                    for model in models[model_id]
                ]
                counts = np.array(
                    [np.bincount(cell, minlength=len(classes) ** 2) for cell in cells]
                )
                counts_by_model[model_id] = counts_by_model.get(model_id, 0) + counts
        for model_id, counts in counts_by_model.items():
            setting, cell = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "model_id": np.full(len(cell), model_id),
                    "grid_order": setting.astype(np.int32),
                    "actual": classes[cell // len(classes)],
                    "predicted": classes[cell % len(classes)],
                    "n": counts[setting, cell],
                }
            )

    return (
        examples.held_out.drop("row_id")
        .mapInArrow(
            count_partition,
            "model_id bigint, grid_order int, actual int, predicted int, n bigint",
        )
        .groupBy("model_id", "grid_order", "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )
