"""Count pairwise row overlaps by multiplying a block of a sparse incidence matrix by its transpose."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from foldsmith.llm.ragged import (
    iter_bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)

# Number of matrix cells or entry pairs to expand at a time.
_CHUNK_SIZE = 2_000_000

# For columns present in at least this fraction of rows, a dense product is cheaper than enumerating pairs.
_DENSITY_THRESHOLD = 1 / 32


def count_overlaps(columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a strictly upper triangular matrix with the number of columns shared by each pair of rows.

    ``columns`` holds the concatenated column ids of all rows, with ``lengths[i]`` entries for row i.
    """
    n_rows = len(lengths)
    order = np.argsort(columns, kind="stable")
    rows = segment_ids(lengths)[order]
    _, column_counts = runs(columns[order])
    is_dense = column_counts >= max(2, n_rows * _DENSITY_THRESHOLD)

    overlaps = np.zeros((n_rows, n_rows), np.int32)
    for panel in _iter_dense_panels(
        rows[np.repeat(is_dense, column_counts)], column_counts[is_dense], n_rows
    ):
        overlaps += (panel @ panel.T).astype(np.int32)
    sparse_rows = rows[np.repeat(~is_dense, column_counts)]
    pair_counts = (
        np.repeat(np.cumsum(column_counts[~is_dense]), column_counts[~is_dense])
        - np.arange(len(sparse_rows))
        - 1
    )
    for chunk in iter_bounded_slices(pair_counts, _CHUNK_SIZE):
        paired_rows = sparse_rows[
            concat_ranges(np.arange(chunk.start, chunk.stop) + 1, pair_counts[chunk])
        ]
        np.add.at(
            overlaps.ravel(),
            np.repeat(sparse_rows[chunk] * n_rows, pair_counts[chunk]) + paired_rows,
            np.int32(1),
        )
    return np.triu(overlaps, 1)


def _iter_dense_panels(
    rows: np.ndarray, column_counts: np.ndarray, n_rows: int
) -> Iterator[np.ndarray]:
    offsets = lengths_to_offsets(column_counts)
    panel_width = max(_CHUNK_SIZE // n_rows, 1)
    for start in range(0, len(column_counts), panel_width):
        panel_counts = column_counts[start : start + panel_width]
        panel = np.zeros((n_rows, len(panel_counts)), np.float32)
        panel[
            rows[offsets[start] : offsets[start + len(panel_counts)]],
            segment_ids(panel_counts),
        ] = 1
        yield panel
