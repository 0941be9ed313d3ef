"""Co-group training rows and query rows by cell, in tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from foldsmith.models.arrays import column, group_indices_by_value
from foldsmith.models.packets import (
    coalesce_batches,
    iter_rows,
    serialize_rows,
    unpacked,
)

PACKET_SCHEMA = "tile int, is_resident boolean, packet binary"

_GROUPS_PER_TASK = 16
_TASKS_PER_CORE = 8

TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]
Replicator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class CellAssignment(NamedTuple):
    """Rows with a ``cell`` column, and the row count per cell. ``copier`` replicates some rows to additional cells."""

    rows: DataFrame
    counts: Mapping[int, int]
    copier: Replicator = iter


class _TileLayout(NamedTuple):
    """One cell's tile ids, indexed by searched training part and query batch, and its total number of ``parts``."""

    tiles: np.ndarray
    parts: int


def apply_to_tiles(
    training: CellAssignment,
    queries: CellAssignment,
    tile_rows: int,
    func: TileFunction,
    schema: str,
    whole_cell: bool = True,
) -> DataFrame:
    """Call ``func(training, queries)`` on every tile that has query rows. Training rows are sorted by id.

    Each cell's training rows are split into parts and its queries into batches, both of up to ``tile_rows`` rows; a
    tile pairs one part with one batch. Queries are paired with every part if ``whole_cell`` is set, otherwise only
    with the first.
    """
    layout, num_tiles = {}, 0
    for cell, num_queries in sorted(queries.counts.items()):
        num_parts = math.ceil(training.counts[cell] / tile_rows)
        num_batches = math.ceil(num_queries / tile_rows)
        searched_parts = num_parts if whole_cell else 1
        layout[cell] = _TileLayout(
            num_tiles
            + np.arange(searched_parts * num_batches).reshape(
                searched_parts, num_batches
            ),
            num_parts,
        )
        num_tiles += searched_parts * num_batches

    def to_packets(side: CellAssignment, is_resident: bool) -> DataFrame:
        assign_tiles = partial(
            _assign_to_tiles, copier=side.copier, layout=layout, is_resident=is_resident
        )
        return side.rows.selectExpr("*", "xxhash64(row_id) AS draw").mapInArrow(
            assign_tiles, PACKET_SCHEMA
        )

    return apply_to_packets(
        to_packets(training, True).union(to_packets(queries, False)),
        num_tiles,
        func,
        schema,
    )


def _assign_to_tiles(
    batches: Iterator[pa.RecordBatch],
    copier: Replicator,
    layout: Mapping[int, _TileLayout],
    is_resident: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in copier(coalesce_batches(batches)):
        hashes, payload, tile_packets = (
            column(batch, "draw"),
            batch.drop_columns("draw"),
            [],
        )
        for cell, cell_indices in group_indices_by_value(column(batch, "cell")):
            if cell in layout:
                tiles, num_parts = layout[cell]
                tiles, num_buckets = (
                    (tiles, num_parts) if is_resident else (tiles.T, tiles.shape[1])
                )
                for bucket, bucket_indices in group_indices_by_value(
                    hashes[cell_indices] % num_buckets
                ):
                    if bucket < len(tiles):
                        packet = serialize_rows(
                            payload.take(cell_indices[bucket_indices])
                        )
                        tile_packets += [(tile, packet) for tile in tiles[bucket]]
        yield from (
            build_packet_row(tile, is_resident, packet) for tile, packet in tile_packets
        )


def build_packet_row(tile: int, is_resident: bool, packet: bytes) -> pa.RecordBatch:
    """Build a single-row batch that assigns a packet to a tile. ``is_resident`` marks training rows."""
    return pa.record_batch(
        {
            "tile": pa.array([tile], pa.int32()),
            "is_resident": [is_resident],
            "packet": [packet],
        }
    )


def apply_to_packets(
    packets: DataFrame, num_tiles: int, func: TileFunction, schema: str
) -> DataFrame:
    """Like :func:`apply_to_tiles`, for rows that are already serialized and assigned to tiles."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets_by_side = {True: [], False: []}
        for row in iter_rows(batches):
            packets_by_side[row["is_resident"]].append(row["packet"])
        if packets_by_side[False]:
            yield from func(
                _deserialize_packets(packets_by_side.pop(True)),
                _deserialize_packets(packets_by_side.pop(False)),
            )

    return group_round_robin(packets, "tile", num_tiles).applyInArrow(
        process_tile, schema
    )


def _deserialize_packets(packets: list[bytes]) -> pa.Table:
    """Deserialize one side of a tile, sorted by row id. Empties ``packets`` so that only one copy stays in memory."""
    if not packets:
        return pa.table({})
    rows = pa.concat_batches([unpacked(packets.pop()) for _ in range(len(packets))])
    pa.default_memory_pool().release_unused()
    rows = rows.sort_by("row_id")
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches([rows])


def group_round_robin(df: DataFrame, group_id_col: str, num_groups: int) -> GroupedData:
    """Group by a zero-based id column, assigning the groups to partitions round-robin.

    Hash partitioning could put several large groups in one partition, and adaptive query execution would coalesce
    partitions that are small but expensive to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_groups, _TASKS_PER_CORE * num_cores),
        math.ceil(num_groups / _GROUPS_PER_TASK),
        1,
    )
    return df.repartitionById(num_partitions, group_id_col).groupBy(group_id_col)
