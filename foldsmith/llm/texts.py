"""Helpers for processing text columns within tasks as size-bounded slices and flat byte or code point arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from foldsmith.functions.sql import quoted
from foldsmith.llm.memory import release_unused_memory
from foldsmith.llm.ragged import iter_bounded_slices, segment_sum

# Maximum bytes of text processed at once. This bounds task memory unless a single text exceeds the limit.
SLICE_BYTES = 4 << 20


def text_sql(text_column: str) -> str:
    """Return the SQL all operators use to read a text column: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce(CAST({quoted(text_column)} AS STRING), ''))"


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose texts total at most ``max_bytes`` bytes."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    text_column: str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    once: bool = False,
) -> Column:
    """Apply ``func`` to a text column in size-bounded slices. It must return one result per text.

    ``once`` marks the UDF as nondeterministic, so the optimiser cannot re-evaluate it for each downstream reference
    or push filters past it.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in iter_text_slices(texts)]
        )
        release_unused_memory()
        return results

    udf = arrow_udf(process_batch, result_type)
    return (udf.asNondeterministic() if once else udf)(expr(text_sql(text_column)))


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer into a binary array at the given start offsets, without copying the data."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def decode_utf8(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.int32)


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the code point count of each."""
    data, lengths = flatten_bytes(strings)
    return decode_utf8(data), segment_sum(data & 0xC0 != 0x80, lengths)


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each input's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened non-empty words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), segment_sum(
        is_non_empty, parts.value_lengths().to_numpy()
    )
