"""Word shingle sets, filtered to the shingles that occur in more than one document.

Shingles are represented as 64-bit hashes. This only affects a document pair's overlap if two shingles within that
pair collide, which has a probability of about one in a billion for texts of 100,000 words each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from foldsmith.llm.memory import release_unused_memory
from foldsmith.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    segment_reduce,
    runs,
    splitmix64,
    to_list_array,
    segment_sum,
)
from foldsmith.llm.tables import map_buckets, estimate_task_count
from foldsmith.llm.texts import (
    split_bytes,
    distinct,
    flatten_bytes,
    split_words,
    iter_text_slices,
)
from foldsmith.sources.scratch import materialise_with_metrics

_ENTRIES_PER_BUCKET = 1_000_000
_PACKET_SCHEMA = "bucket bigint, shingles binary, ids binary"

# A shingle is frequent if it occurs in at least this many documents of one slice. The most frequent are pre-counted
# and spread across tasks to avoid skew; the rest are too rare to overload a bucket.
_MIN_SLICE_FREQUENCY = 4
_MAX_FREQUENT_SHINGLES = 250_000


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and their count. A text under ``width`` words is one shingle."""
    words, n_words = split_words(pc.ascii_lower(texts))
    unique_words, inverse = distinct(words.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    padded_lengths = np.maximum(n_words, width)
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hashes[inverse]
    shingles = np.zeros(starts[-1], np.uint64)
    for pos in range(width):
        shingles *= 0x9E3779B97F4A7C15
        shingles += padded[pos : pos + len(shingles)]
    counts = np.where(n_words > 0, padded_lengths - width + 1, 0)
    shingles = splitmix64(shingles[concat_ranges(starts[:-1], counts)]).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], segment_sum(is_first, counts)


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            yield batch["id"][rows].to_numpy(), *compute_shingle_sets(
                batch["text"][rows], width
            )
        release_unused_memory()


class ShingleStats:
    """Shingle set sizes and frequent shingles, computed in a single pass over ``id`` and ``text``.

    ``sets`` has ``id``, ``size`` and a 128-bit ``digest`` that is identical for equal sets. ``entries`` is the sum
    of all set sizes.
    """

    def __init__(self, docs: DataFrame, width: int):
        self._docs, self._width = docs, width
        schema = "id bigint, size bigint, digest binary, shingle bigint, holders bigint"
        self._census, self.entries = materialise_with_metrics(
            docs.mapInArrow(partial(_compute_shingle_stats, width=width), schema),
            "coalesce(sum(size), 0)",
        )
        self.sets = self._census.where("id IS NOT NULL").select("id", "size", "digest")

    def shared_rows(self, candidates_df: DataFrame) -> DataFrame:
        """Return document-shingle incidence rows, dropping singleton shingles since they cannot add to an overlap.

        ``candidates_df`` has ``id``, ``size``, ``copies`` and ``least``, the minimum number of shared shingles (at
        least 1) a document needs to be returned. In the output, ``shingles`` is sorted rarest first by log2 of
        document frequency. ``family`` is the smallest shingle hash in the document's median frequency bin, which
        near-duplicates usually share.
        """
        frequent = (
            self._census.where("shingle IS NOT NULL")
            .groupBy("shingle")
            .agg(expr("sum(holders) AS holders"))
            .orderBy(desc("holders"), "shingle")
            .limit(_MAX_FREQUENT_SHINGLES)
            .toArrow()
        )
        doc_freqs = pd.Series(
            frequent["holders"].to_numpy(), frequent["shingle"].to_numpy()
        )
        buckets = estimate_task_count(
            self._docs.sparkSession, self.entries, _ENTRIES_PER_BUCKET
        )
        partition_entries = partial(
            _partition_entries,
            width=self._width,
            frequent=doc_freqs.index,
            buckets=buckets,
        )
        packed_df = self._docs.mapInArrow(partition_entries, _PACKET_SCHEMA)
        filter_shared = partial(
            _filter_shared_shingles, frequent=doc_freqs, homes=buckets
        )
        shared_df = map_buckets(
            packed_df, filter_shared, f"{_PACKET_SCHEMA}, grades binary", buckets
        )
        bucket_udf = arrow_udf(
            lambda ids: pa.array(_hash_to_bucket(ids.to_numpy(), buckets), pa.int64()),
            "bigint",
        )
        combined_df = shared_df.unionByName(
            candidates_df.withColumn("bucket", bucket_udf("id")),
            allowMissingColumns=True,
        )
        schema = "id bigint, size bigint, copies bigint, shingles array<bigint>, family bigint"
        return map_buckets(combined_df, _assemble_rows, schema, buckets)


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for ids, shingles, sizes in _iter_shingle_sets(batches, width):
        digest_inputs = (shingles.view(np.uint64), splitmix64(shingles.view(np.uint64)))
        sums = np.stack(
            [
                segment_reduce(np.add, hashes, sizes, np.uint64(0))
                for hashes in digest_inputs
            ],
            axis=1,
        )
        digests = _packed(sums.ravel(), 2 * np.arange(len(ids)))
        nulls = pa.nulls(len(ids), pa.int64())
        yield pa.record_batch(
            {
                "id": ids,
                "size": sizes,
                "digest": digests,
                "shingle": nulls,
                "holders": nulls,
            }
        )

        unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
        unique_shingles = unique_shingles[doc_freqs >= _MIN_SLICE_FREQUENCY]
        doc_freqs = doc_freqs[doc_freqs >= _MIN_SLICE_FREQUENCY]
        nulls = pa.nulls(len(doc_freqs), pa.int64())
        null_digests = pa.nulls(len(doc_freqs), pa.binary())
        yield pa.record_batch(
            {
                "id": nulls,
                "size": nulls,
                "digest": null_digests,
                "shingle": unique_shingles,
                "holders": doc_freqs,
            }
        )


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack segments of a numeric array into binary values, which Spark shuffles without per-element overhead."""
    return split_bytes(values.view(np.uint8), values.itemsize * starts).cast(
        pa.binary()
    )


def _unpack_column(
    packets: pa.RecordBatch, name: str, dtype: type = np.int64
) -> np.ndarray:
    return flatten_bytes(packets[name].drop_null())[0].view(dtype)


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row per bucket, preserving input order within each bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, _ = runs(buckets[order])
    packed = {name: _packed(values[order], starts) for name, values in columns.items()}
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def _hash_to_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return splitmix64(ids.view(np.uint64)) % buckets


def _partition_entries(
    batches: Iterator[pa.RecordBatch], width: int, frequent: pd.Index, buckets: int
) -> Iterator[pa.RecordBatch]:
    for ids, shingles, sizes in _iter_shingle_sets(batches, width):
        is_frequent = frequent.get_indexer(shingles) >= 0
        bucket = np.where(
            is_frequent,
            np.repeat(_hash_to_bucket(ids, buckets), sizes),
            shingles.view(np.uint64) % buckets,
        )
        yield _pack_by_bucket(bucket, shingles=shingles, ids=np.repeat(ids, sizes))


def _filter_shared_shingles(
    packets: pa.RecordBatch, frequent: pd.Series, homes: int
) -> Iterator[pa.RecordBatch]:
    shingles = _unpack_column(packets, "shingles")
    ids = _unpack_column(packets, "ids")
    unique_shingles, inverse, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    frequent_idx = frequent.index.get_indexer(unique_shingles)
    doc_freqs[frequent_idx >= 0] = frequent.to_numpy()[frequent_idx[frequent_idx >= 0]]
    is_shared = doc_freqs[inverse] > 1
    freq_bins = np.log2(doc_freqs[inverse[is_shared]]).astype(np.int8)
    yield _pack_by_bucket(
        _hash_to_bucket(ids[is_shared], homes),
        shingles=shingles[is_shared],
        ids=ids[is_shared],
        grades=freq_bins,
    )


def _assemble_rows(parts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    candidates = parts.select(["id", "size", "copies", "least"]).drop_null()
    row_idx = pd.Index(candidates["id"].to_numpy()).get_indexer(
        _unpack_column(parts, "ids")
    )
    lengths = np.bincount(row_idx[row_idx >= 0], minlength=len(candidates))
    meets_minimum = lengths >= candidates["least"].to_numpy()
    mask = np.append(meets_minimum, False)[row_idx]
    row_idx = row_idx[mask]
    shingles = _unpack_column(parts, "shingles")[mask]
    freq_bins = _unpack_column(parts, "grades", np.int8)[mask]
    order = np.lexsort((shingles, freq_bins, row_idx))
    lengths = lengths[meets_minimum]
    sort_keys = row_idx[order] << 8 | freq_bins[order]
    shingles = shingles[order]
    family_keys = shingles[
        np.searchsorted(
            sort_keys, sort_keys[lengths_to_offsets(lengths)[:-1] + lengths // 2]
        )
    ]
    rows = candidates.filter(meets_minimum).drop_columns("least")
    yield rows.append_column(
        "shingles", to_list_array(shingles, lengths)
    ).append_column("family", pa.array(family_keys))
