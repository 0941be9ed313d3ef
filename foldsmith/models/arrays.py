"""Helpers for converting Arrow batches of examples to NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class FoldMasks(NamedTuple):
    """Boolean masks, indexed by fold and block, that mark the training and held-out blocks."""

    trains: np.ndarray
    holds_out: np.ndarray

    def model_id(self, cohort: int, fold: int) -> int:
        """Return the model id for a cohort and fold."""
        return cohort * len(self.trains) + fold


def column(batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, allow_gaps: bool = False
) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row each. Null values become NaN if ``allow_gaps`` is set."""
    values = pc.list_flatten(vectors)
    if values.null_count and not allow_gaps:
        raise ValueError(
            "this classifier cannot take missing feature values; fill or drop them first"
        )
    return values.to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into an Arrow list array with the given lengths."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], values)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
