"""Chunks of examples for tasks to aggregate: batches of rows with every feature rank-encoded.

Large tables are also stored in this format. On each pass a task then reads a few serialized chunks (packets),
instead of converting and ranking every value of every row again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldsmith.models.arrays import to_list_array, to_matrix
from foldsmith.models.packets import (
    coalesce_batches,
    iter_rows,
    serialize_rows,
    unpacked,
)
from foldsmith.sources.scratch import materialise

PACKET_COLUMN = "packet"

_CHUNK_BYTES = 32 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Packets are large and already compressed. Small row groups let a scan split the files and load only a few at once.
_PACKET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Chunk(NamedTuple):
    """A batch of ``rows`` without the vector column, and their rank-encoded ``features``.

    Each feature is a pair of its sorted distinct values, with the missing value last, and each row's rank among them.
    """

    rows: pa.RecordBatch
    features: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> Chunk:
        """Build a chunk by rank-encoding each feature in the batch's ``vector`` column."""
        feature_columns = np.ascontiguousarray(
            to_matrix(batch["vector"], width, allow_gaps=True).T
        )
        return cls(
            batch.drop_columns("vector"), list(map(_rank_encode, feature_columns))
        )

    @classmethod
    def opened(cls, packet: bytes, width: int) -> Chunk:
        """Deserialize a chunk from the output of :meth:`packet`."""
        batch = unpacked(packet)
        features = [
            (encoded.dictionary.to_numpy(), encoded.indices.to_numpy())
            for encoded in batch.columns[:width]
        ]
        return cls(batch.select(batch.column_names[width:]), features)

    def packet(self) -> bytes:
        """Serialize the chunk as one value of a binary column."""
        encoded = [
            pa.DictionaryArray.from_arrays(ranks, values, safe=False)
            for values, ranks in self.features
        ]
        names = [*map(str, range(len(encoded))), *self.rows.column_names]
        return serialize_rows(
            pa.record_batch([*encoded, *self.rows.columns], names=names)
        )

    def batch(self) -> pa.RecordBatch:
        """Decode the chunk into a batch with ``vector`` as the last column."""
        vectors = np.column_stack(
            [values.take(ranks) for values, ranks in self.features]
        )
        lengths = np.full(len(vectors), len(self.features))
        return self.rows.append_column(
            "vector",
            to_list_array(pa.array(vectors.ravel(), from_pandas=True), lengths),
        )

    def take(self, row_indices: np.ndarray) -> Chunk:
        """Return a chunk of the selected rows, dropping unused feature values."""
        features = []
        for values, ranks in self.features:
            used_ranks, new_ranks = _rank_encode(ranks.take(row_indices))
            features.append((values.take(used_ranks), new_ranks))
        return Chunk(self.rows.take(row_indices), features)

    def is_at_most(
        self, row_indices: np.ndarray, feature_index: int, threshold: float
    ) -> np.ndarray:
        """Return a mask over the selected rows, true where the feature is present and at most ``threshold``."""
        values, ranks = self.features[feature_index]
        return ranks.take(row_indices) < int(
            np.searchsorted(values, threshold, side="right")
        )

    def patterns(self) -> int:
        """Estimate the number of distinct rows, ignoring id and weight."""
        hashes = np.zeros(len(self.rows), np.uint64)
        key_columns = [
            self.rows[name].fill_null(-1).to_numpy()
            for name in ("cohort", "block_no", "label")
        ]
        for values in (*key_columns, *(ranks for _, ranks in self.features)):
            hashes *= _HASH_MULTIPLIER
            hashes += values.astype(np.uint64)
        return 1 + int(np.count_nonzero(np.diff(np.sort(hashes))))


def _rank_encode(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(line)
    values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return values, ranks.astype(np.min_scalar_type(len(values))).take(
        encoded.indices.to_numpy()
    )


def read_chunks(
    batches: Iterable[pa.RecordBatch], width: int, are_packets: bool
) -> Iterator[Chunk]:
    """Read chunks of bounded size from packets or plain rows."""
    if are_packets:
        return (Chunk.opened(row[PACKET_COLUMN], width) for row in iter_rows(batches))
    return (Chunk.of(batch, width) for batch in coalesce_batches(batches, _CHUNK_BYTES))


def store_chunks(df: DataFrame, width: int) -> DataFrame:
    """Materialise plain rows or small packets as full-size chunks.

    Each chunk is stored with its row count (``size``) and approximate distinct row count (``patterns``).
    """
    are_packets = PACKET_COLUMN in df.columns

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_batches = (
            map(Chunk.batch, read_chunks(batches, width, are_packets))
            if are_packets
            else batches
        )
        for chunk in read_chunks(row_batches, width, are_packets=False):
            yield pa.record_batch(
                {
                    "size": [len(chunk.rows)],
                    "patterns": [chunk.patterns()],
                    PACKET_COLUMN: [chunk.packet()],
                }
            )

    return materialise(
        df.mapInArrow(
            encode_partition, f"size bigint, patterns bigint, {PACKET_COLUMN} binary"
        ),
        options=_PACKET_WRITE_OPTIONS,
    )


def decode_chunks(chunks: DataFrame, width: int, schema: StructType) -> DataFrame:
    """Decode stored chunks into individual rows."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk.batch().select(schema.names)
            for chunk in read_chunks(batches, width, are_packets=True)
        )

    return chunks.mapInArrow(decode_partition, schema)


def block_sizes(chunks: DataFrame) -> DataFrame:
    """Return the row count (``size``) per ``cohort`` and ``block_no`` in each stored chunk."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            blocks = pa.table(unpacked(row[PACKET_COLUMN])).group_by(
                ["cohort", "block_no"], use_threads=False
            )
            yield from blocks.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "size"}
            ).to_batches()

    return chunks.mapInArrow(
        count_partition, "cohort bigint, block_no int, size bigint"
    )
