"""Approximate neighbour search: each query searches only its own cell and the halo rows replicated to it.

Rows are assigned to cells on the map side of the only shuffle, and are shuffled in serialized batches per tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.models.arrays import column, group_indices_by_value
from foldsmith.models.neighbours.atlas import NEIGHBOUR_SCHEMA, SpatialIndex
from foldsmith.models.neighbours.tiles import (
    PACKET_SCHEMA,
    apply_to_packets,
    build_packet_row,
)
from foldsmith.models.packets import coalesce_batches, serialize_rows

# The fraction of true neighbours that may be missed, and the measured rate at which that fraction decays with
# halo width, in units of the typical neighbour distance.
_TARGET_MISS_RATE = 0.03
_DECAY_RATE = 3.2


def estimate_halo_ratio(k: int, cell_rows: int, width: int) -> float:
    """Estimate the squared halo width as a fraction of the typical squared neighbour distance."""
    base_miss_rate = (k / cell_rows) ** (1 / width)
    return (max(math.log(base_miss_rate / _TARGET_MISS_RATE), 1) / _DECAY_RATE) ** 2


def search_own_cells(
    training: DataFrame,
    queries: DataFrame,
    atlas: SpatialIndex,
    tiles_of_cell: np.ndarray,
) -> DataFrame:
    """Find each query's neighbours. A hot cell's queries are salted across tiles, each with all its training rows."""
    assign_tiles = partial(_assign_to_tiles, atlas=atlas, tiles_of_cell=tiles_of_cell)
    packets = training.mapInArrow(
        partial(assign_tiles, is_resident=True), PACKET_SCHEMA
    )
    packets = packets.union(
        queries.mapInArrow(partial(assign_tiles, is_resident=False), PACKET_SCHEMA)
    )
    return apply_to_packets(
        packets, int(tiles_of_cell.sum()), atlas.answer, NEIGHBOUR_SCHEMA
    )


def _assign_to_tiles(
    batches: Iterator[pa.RecordBatch],
    atlas: SpatialIndex,
    tiles_of_cell: np.ndarray,
    is_resident: bool,
) -> Iterator[pa.RecordBatch]:
    first_tile = tiles_of_cell.cumsum() - tiles_of_cell
    for batch in (atlas.place_with_borders if is_resident else atlas.place)(
        coalesce_batches(batches)
    ):
        cells = column(batch, "cell")
        if is_resident:
            assignments = [
                (first_tile[cell] + replica, rows)
                for cell, rows in group_indices_by_value(cells)
                for replica in range(tiles_of_cell[cell])
            ]
        else:
            hashes = column(batch, "row_id") * 0x2545F4914F6CDD1D >> 32
            assignments = list(
                group_indices_by_value(
                    first_tile[cells] + hashes % tiles_of_cell[cells]
                )
            )
        yield from (
            build_packet_row(tile, is_resident, serialize_rows(batch.take(rows)))
            for tile, rows in assignments
        )
