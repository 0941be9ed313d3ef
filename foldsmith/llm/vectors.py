"""Helpers for vector columns: validation, bounded sampling and conversion to matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from foldsmith.llm.ragged import from_list_array

# Maximum number of values in a pivot sample, which caps the data sent to every task.
MAX_SAMPLE_VALUES = 1 << 23

# Maximum number of elements in a score or distance matrix that a task computes at once.
MAX_MATRIX_ELEMENTS = 1 << 21


def is_finite_sql(vector_expr: str) -> str:
    """Return a SQL predicate that checks that a vector is non-null and has only finite components."""
    return f"forall({vector_expr}, part -> abs(double(part)) < double('inf')) IS TRUE"


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded to ``width``."""
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def sample_vectors(df: DataFrame, max_rows: int, width: int, seed: int) -> np.ndarray:
    """Sample up to ``max_rows`` rows of ``vector`` by hash of ``id``, capped at :data:`MAX_SAMPLE_VALUES` values."""
    size = max(min(max_rows, MAX_SAMPLE_VALUES // max(width, 1)), 1)
    hashed_df = df.select(xxhash64("id", lit(seed)).alias("draw"), "vector")
    # Hashes are uniform, so the smallest lie well below this bound, and filtering on it keeps task output small.
    bound = min(-(2**63) + 2**64 * (2 * size + 100) // max(df.count(), 1), 2**63 - 1)
    return as_matrix(
        hashed_df.where(col("draw") <= bound)
        .orderBy("draw")
        .limit(size)
        .toArrow()["vector"],
        width,
    )
