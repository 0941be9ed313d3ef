"""The top levels of all trees, small enough to send to every task, and the data passes that use them.

Each row is read once per pass, regardless of how many folds and variants use it. The task routes it through each of
their trees.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.models.arrays import FoldMasks, column, group_indices_by_value
from foldsmith.models.packets import coalesce_batches, iter_rows
from foldsmith.models.trees.chunks import PACKET_COLUMN, Chunk, read_chunks
from foldsmith.models.trees.rules import ROOT, GrowthConfig
from foldsmith.models.trees.subtrees import NODE_KEY, NODE_SCHEMA, grow_subtrees
from foldsmith.sources.tables import create_literal_table

# Sentinel feature positions under which a histogram counts the labels of training and held-out rows.
TRAINING_LABEL, HELD_OUT_LABEL = -1, -2

_ROW_SCHEMA = (
    "row_id bigint, label int, weight bigint, is_train boolean, vector array<double>"
)
_NODE_METADATA_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "variants": pa.int32(),
        "node_path": pa.string(),
        "parent_n": pa.int64(),
    }
)


class Node(NamedTuple):
    """A node that has not been split yet, with an upper bound on its stored row count."""

    model_id: int | None
    variants: int
    node_path: str
    parent_n: int
    size: int


class _NodeRowIndices(NamedTuple):
    """Indices of the rows in a batch that reach the node at index ``number``."""

    number: int
    training: np.ndarray
    held_out: np.ndarray


_ChunkFunction = Callable[[Chunk, Iterator[_NodeRowIndices]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class PartialTrees:
    """Partially grown trees. ``splits`` maps each node key to its (feature position, threshold, variants) tuples."""

    growth: GrowthConfig
    roles: FoldMasks
    splits: dict[tuple, list[tuple[int, float, int]]] = field(default_factory=dict)

    def extend(self, level: DataFrame) -> list[Node]:
        """Record the splits of a level and return the child nodes."""
        children = []
        for split in level.where("is_route").collect():
            key = tuple(split[name] for name in NODE_KEY)
            self.splits.setdefault(key, []).append(
                (split.position, split.threshold, split.child_variants)
            )
            for side, size in (("L", split.left_bound), ("R", split.right_bound)):
                children.append(
                    Node(
                        split.model_id,
                        split.child_variants,
                        split.node_path + side,
                        split.n,
                        size,
                    )
                )
        return children

    def histogram(self, rows: DataFrame, nodes: Sequence[Node]) -> DataFrame:
        """Aggregate stored row counts and class weights by node, ``position`` and ``value``.

        Label entries also include the minimum row ID.
        """
        class_columns = [f"class_{index}" for index in range(len(self.growth.classes))]
        stat_fields = dict.fromkeys(["row_id", "size", *class_columns], pa.int64())
        schema = pa.schema(
            {
                "node": pa.int32(),
                "position": pa.int32(),
                "value": pa.float64(),
                **stat_fields,
            }
        )

        def aggregate_chunk(
            chunk: Chunk, assignments: Iterator[_NodeRowIndices]
        ) -> Iterator[pa.RecordBatch]:
            return coalesce_batches(
                _compute_chunk_histogram(chunk, assignments, nodes, self.growth, schema)
            )

        node_records = [
            (node_index, *node[: len(_NODE_METADATA_SCHEMA)])
            for node_index, node in enumerate(nodes)
        ]
        node_metadata = create_literal_table(
            rows.sparkSession,
            node_records,
            f"node int, {from_arrow_schema(_NODE_METADATA_SCHEMA).toDDL()}",
        )
        return (
            self._walk(rows, nodes, aggregate_chunk, from_arrow_schema(schema))
            .groupBy("node", "position", "value")
            .agg(
                F.min("row_id").alias("row_id"),
                *[F.sum(name).alias(name) for name in ("size", *class_columns)],
            )
            .join(broadcast(node_metadata), "node")
            .withColumn("weight", expr(" + ".join(class_columns)))
            .drop("node")
        )

    def finish(
        self, rows: DataFrame, nodes: Sequence[Node], num_partitions: int
    ) -> DataFrame:
        """Grow the subtrees of small nodes, assigning the nodes to partitions round-robin, largest first."""
        nodes, growth = sorted(nodes, key=lambda node: -node.size), self.growth

        def serialize_by_node(
            chunk: Chunk, assignments: Iterator[_NodeRowIndices]
        ) -> Iterator[pa.RecordBatch]:
            for node_index, node_chunk in _rows_by_node(
                chunk, assignments, with_ids=growth.style.first_seen_wins
            ):
                yield pa.record_batch(
                    {
                        "node": pa.array([node_index], pa.int32()),
                        PACKET_COLUMN: [node_chunk.packet()],
                    }
                )

        def grow_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for node_index, packets in groupby(
                iter_rows(batches), key=lambda row: row["node"]
            ):
                chunks = (
                    Chunk.opened(row[PACKET_COLUMN], growth.width) for row in packets
                )
                node_batches = coalesce_batches(map(Chunk.batch, chunks))
                yield from grow_subtrees(
                    (
                        _with_node_metadata(batch, nodes[node_index])
                        for batch in node_batches
                    ),
                    growth,
                )

        by_node = self._walk(
            rows, nodes, serialize_by_node, f"node int, {PACKET_COLUMN} binary"
        ).repartitionById(num_partitions, "node")
        return by_node.groupBy("node").applyInArrow(
            grow_group, from_arrow_schema(NODE_SCHEMA)
        )

    def deal(self, rows: DataFrame, nodes: Sequence[Node]) -> DataFrame:
        """Emit a copy of each row for every node in ``nodes`` it reaches, with the node key and ``is_train``."""

        def emit_node_rows(
            chunk: Chunk, assignments: Iterator[_NodeRowIndices]
        ) -> Iterator[pa.RecordBatch]:
            return (
                _with_node_metadata(node_chunk.batch(), nodes[node_index])
                for node_index, node_chunk in _rows_by_node(chunk, assignments)
            )

        return self._walk(
            rows,
            nodes,
            emit_node_rows,
            f"{_ROW_SCHEMA}, {from_arrow_schema(_NODE_METADATA_SCHEMA).toDDL()}",
        )

    def regroup(
        self,
        rows: DataFrame,
        nodes: Sequence[Node],
        num_partitions: int,
        rows_per_bucket: int,
    ) -> DataFrame:
        """Repartition the rows that reach any of ``nodes`` into packets sorted by the first node reached.

        Each row is emitted once. The trees of different folds are similar, so a task then sees only a few nodes of
        each tree. A node's rows are spread across partitions in buckets of about ``rows_per_bucket``.
        """
        nodes = sorted(nodes, key=lambda node: (node.model_id or 0, node.node_path))
        bucket_counts = [
            max(math.ceil(node.size / rows_per_bucket), 1) for node in nodes
        ]
        bucket_offsets = list(accumulate(bucket_counts, initial=0))

        def serialize_by_bucket(
            chunk: Chunk, assignments: Iterator[_NodeRowIndices]
        ) -> Iterator[pa.RecordBatch]:
            first_node = np.full(
                len(chunk.rows), len(nodes), np.min_scalar_type(len(nodes))
            )
            for node_index, *index_arrays in assignments:
                row_indices = np.concatenate(index_arrays)
                first_node[row_indices] = np.minimum(
                    first_node[row_indices], node_index
                )
            for node_index, row_indices in group_indices_by_value(first_node):
                if node_index < len(nodes):
                    packet = chunk.take(row_indices).packet()
                    bucket = (
                        bucket_offsets[node_index]
                        + zlib.crc32(packet) % bucket_counts[node_index]
                    )
                    yield pa.record_batch(
                        {"lot": pa.array([bucket], pa.int32()), PACKET_COLUMN: [packet]}
                    )

        by_bucket = self._walk(
            rows, nodes, serialize_by_bucket, f"lot int, {PACKET_COLUMN} binary"
        ).repartitionById(num_partitions, "lot")
        return by_bucket.sortWithinPartitions("lot")

    def _walk(
        self,
        rows: DataFrame,
        nodes: Sequence[Node],
        chunk_fn: _ChunkFunction,
        schema: StructType | str,
    ) -> DataFrame:
        """Scan plain rows or stored chunks once, calling ``chunk_fn`` with each chunk and its row indices per node."""
        index_by_key = {
            node[: len(NODE_KEY)]: node_index for node_index, node in enumerate(nodes)
        }
        path_prefixes = {
            (model_id, path[: end + 1])
            for model_id, _, path in index_by_key
            for end in range(len(path))
        }
        is_serialized = PACKET_COLUMN in rows.columns

        def route_rows(chunk: Chunk) -> Iterator[_NodeRowIndices]:
            for model_id, *index_arrays in self._roots(chunk.rows):
                stack = [(self.growth.all_variants, ROOT, *index_arrays)]
                while stack:
                    variants, path, training, held_out = stack.pop()
                    if (model_id, path) not in path_prefixes or not len(training) + len(
                        held_out
                    ):
                        continue
                    if (key := (model_id, variants, path)) in index_by_key:
                        yield _NodeRowIndices(index_by_key[key], training, held_out)
                    for position, threshold, child_variants in self.splits.get(key, ()):
                        train_left = chunk.is_at_most(training, position, threshold)
                        held_out_left = chunk.is_at_most(
                            held_out, position, threshold + self.growth.style.slack
                        )
                        stack.append(
                            (
                                child_variants,
                                path + "L",
                                training.compress(train_left),
                                held_out.compress(held_out_left),
                            )
                        )
                        stack.append(
                            (
                                child_variants,
                                path + "R",
                                training.compress(~train_left),
                                held_out.compress(~held_out_left),
                            )
                        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in read_chunks(batches, self.growth.width, is_serialized):
                yield from chunk_fn(chunk, route_rows(chunk))

        return rows.mapInArrow(process_partition, schema)

    def _roots(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
        cohorts = pc.dictionary_encode(batch["cohort"], null_encoding="encode")
        for code, row_indices in group_indices_by_value(cohorts.indices.to_numpy()):
            cohort = cohorts.dictionary[code].as_py()
            blocks = column(batch, "block_no")[row_indices]
            for fold, (train_mask, held_out_mask) in enumerate(zip(*self.roles)):
                model_id = None if cohort is None else self.roles.model_id(cohort, fold)
                yield model_id, row_indices.compress(
                    train_mask.take(blocks)
                ), row_indices.compress(held_out_mask.take(blocks))


def _rows_by_node(
    chunk: Chunk, assignments: Iterator[_NodeRowIndices], with_ids: bool = True
) -> Iterator[tuple[int, Chunk]]:
    """Yield each node's index and rows. Row IDs compress poorly, so they are zeroed unless needed to break ties."""
    rows = chunk.rows.select(["label", "weight"])
    row_ids = (
        chunk.rows["row_id"] if with_ids else pa.array(np.zeros(len(rows), np.int8))
    )
    projected_chunk = chunk._replace(rows=rows.add_column(0, "row_id", row_ids))
    for node_index, training, held_out in assignments:
        node_chunk = projected_chunk.take(np.concatenate([training, held_out]))
        is_train = pa.array(np.arange(len(node_chunk.rows)) < len(training))
        yield node_index, node_chunk._replace(
            rows=node_chunk.rows.append_column("is_train", is_train)
        )


def _with_node_metadata(batch: pa.RecordBatch, node: Node) -> pa.RecordBatch:
    for schema_field, value in zip(_NODE_METADATA_SCHEMA, node):
        batch = batch.append_column(
            schema_field, pa.repeat(pa.scalar(value, schema_field.type), len(batch))
        )
    return batch


def _compute_chunk_histogram(
    chunk: Chunk,
    assignments: Iterator[_NodeRowIndices],
    nodes: Sequence[Node],
    growth: GrowthConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Compute one chunk's partial aggregates for :meth:`PartialTrees.histogram`."""
    batch, features = chunk
    classes = np.array(growth.classes, float)
    weights = column(batch, "weight").astype(float)
    targets = np.searchsorted(classes, column(batch, "label")).astype(np.int32)
    is_weighted = (weights != 1).any()
    for node_index, training, held_out in assignments:
        split_features = (
            dict(enumerate(features))
            if growth.may_split_at(len(nodes[node_index].node_path) - 1)
            else {}
        )
        for row_indices, label_position, encoded_features in (
            (training, TRAINING_LABEL, split_features),
            (held_out, HELD_OUT_LABEL, {}),
        ):
            node_targets, node_weights = targets.take(row_indices), (
                weights.take(row_indices) if is_weighted else None
            )
            for position, (distinct_values, codes) in {
                label_position: (classes, targets),
                **encoded_features,
            }.items():
                observed_codes, row_counts, class_weights = _count_by_code(
                    codes.take(row_indices),
                    len(distinct_values),
                    node_targets,
                    len(classes),
                    node_weights,
                )
                first_ids = pa.nulls(len(observed_codes), pa.int64())
                if position == label_position:
                    row_ids = batch["row_id"].take(row_indices)
                    first_ids = [
                        pc.min(row_ids.filter(node_targets == target)).as_py()
                        for target in observed_codes
                    ]
                key_arrays = [
                    np.full(len(observed_codes), key_value, np.int32)
                    for key_value in (node_index, position)
                ]
                observed_values = pa.array(
                    distinct_values[observed_codes], from_pandas=True
                )
                yield pa.record_batch(
                    [
                        *key_arrays,
                        observed_values,
                        first_ids,
                        row_counts,
                        *class_weights,
                    ],
                    schema=schema,
                )


def _count_by_code(
    codes: np.ndarray,
    code_count: int,
    targets: np.ndarray,
    class_count: int,
    weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed codes, their row counts and their total weight per class."""
    if code_count > 8 * len(codes):
        candidate_codes, codes = np.unique(codes, return_inverse=True)
    else:
        candidate_codes = np.arange(code_count)
        codes = codes.astype(np.intp)
    class_weights = np.bincount(
        codes * class_count + targets, weights, len(candidate_codes) * class_count
    ).reshape(-1, class_count)
    row_counts = (
        class_weights.sum(axis=1)
        if weights is None
        else np.bincount(codes, minlength=len(candidate_codes))
    )
    nonzero_indices = np.flatnonzero(row_counts)
    return (
        candidate_codes[nonzero_indices],
        row_counts[nonzero_indices],
        class_weights[nonzero_indices].T.astype(np.int64, order="C"),
    )
