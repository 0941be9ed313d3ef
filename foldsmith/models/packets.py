"""Serialize rows as compressed Arrow batches (packets), which take far less disk and time to shuffle than rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_TARGET_BATCH_BYTES = 16 << 20


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive small batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined


def serialize_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch as a compressed Arrow IPC stream, to be stored as one value of a binary column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(packet: bytes) -> pa.RecordBatch:
    """Deserialize a packet created by :func:`serialize_rows`."""
    return pa.ipc.open_stream(
        packet, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert each row to a dictionary, so that only one packet is copied at a time."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
