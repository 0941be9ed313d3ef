"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

1. Assign every window to an anchor (see :mod:`anchors`). Anchors with a unique seed cannot repeat and are dropped.
2. Partition the remaining anchors into buckets by seed, each with the span of text that its windows cover.
3. Within each bucket, sort the forward and reversed suffixes starting at the anchors. Two windows are equal if and
   only if the common prefixes at their anchors are long enough in both directions.
4. Salt seeds that are too frequent for one bucket across several. Each of these buckets emits one representative
   per set of equal windows, keyed by a hash of most of the window (all of it in later passes), and the steps repeat
   with the spans as input texts.

Hashes are used only for partitioning and ordering. Every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from foldsmith.functions.sql import quoted
from foldsmith.limits import ConfigLimit
from foldsmith.llm.anchors import RollingHash, find_anchored_runs
from foldsmith.llm.ragged import (
    iter_bounded_slices,
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    splitmix64,
    to_list_array,
)
from foldsmith.llm.suffix_sort import sort_suffixes
from foldsmith.llm.tables import (
    coalesce_batches,
    select_unique_by_id,
    map_buckets,
    operator_scope,
    estimate_task_count,
)
from foldsmith.llm.texts import split_bytes, distinct, flatten_bytes, iter_text_slices
from foldsmith.operators.joins import skew_safe_join, union_all
from foldsmith.sources.scratch import release, materialise, materialise_with_metrics

# Target number of anchors per bucket. Seeds with more anchors than this are salted across several buckets.
BUCKET_ANCHORS = ConfigLimit("spark.foldsmith.llm.bucketAnchors", 20_000)

# Long texts are processed in overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 1 << 16
_SPAN_BYTES = 2 << 20

# The first pass emits unresolved windows in runs of up to this many, keyed by a hash of their shared bytes.
_BUNDLED_WINDOWS = 16

# A chunk is identified by its document id and its start offset in that document.
_CHUNK_KEYS = ("id", "origin")
_RUN_COLUMNS = ("start", "windows", "lead", "key")
_RUNS_SCHEMA = ", ".join(f"{name} bigint" for name in (*_CHUNK_KEYS, *_RUN_COLUMNS))
_RESULT_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns each document's id, ``n_bytes``, ``removed`` (start and end of each maximal removed span) and ``kept``,
    the remaining bytes. ``kept`` is binary because a removal may split a multi-byte character. All occurrences are
    removed, including the first. Repeats may overlap or occur within one document, but never cross document
    boundaries. Null texts are treated as empty, texts shorter than the window are unchanged, and identical longer
    texts with different ids are removed entirely. Rows with a null id are dropped, duplicate ids keep only the
    greatest text, other columns are not read, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    with operator_scope(docs.sparkSession) as scope:
        texts_df = select_unique_by_id(
            docs, id_column, data=f"binary(coalesce(string({quoted(text_column)}), ''))"
        )
        chunks_df = _split_into_chunks(texts_df, window)
        pending_df = materialise(
            chunks_df.mapInArrow(partial(_find_anchors, window=window), _RUNS_SCHEMA)
        )
        duplicate_dfs, has_pending = [], True
        while has_pending:
            pass_df, has_pending = _run_matching_pass(
                pending_df,
                chunks_df,
                window,
                1 if duplicate_dfs else min(_BUNDLED_WINDOWS, window),
            )
            duplicate_dfs.append(pass_df.where("key IS NULL AND windows > 0"))
            pending_df = pass_df.where("key IS NOT NULL").drop("data")
            chunks_df = pass_df.where("data IS NOT NULL").select(*_CHUNK_KEYS, "data")
        spans_agg = expr(
            f"collect_list(struct(start, start + windows + {window - 1} AS end)) AS spans"
        )
        spans_df = scope.keep(union_all(duplicate_dfs).groupBy("id").agg(spans_agg))
    schema = f"{quoted(id_column)} bigint, {_RESULT_SCHEMA}"
    return texts_df.join(spans_df, "id", "left").mapInArrow(
        partial(_remove_spans, id_column=id_column), schema
    )


def _split_into_chunks(texts_df: DataFrame, window: int) -> DataFrame:
    chunk_starts = f"sequence(0L, length(data) - {window}, {_WINDOWS_PER_CHUNK})"
    chunk_struct = f"struct(origin AS origin, substring(data, int(origin) + 1, {_WINDOWS_PER_CHUNK + window - 1}) AS data)"
    return texts_df.where(f"length(data) >= {window}").selectExpr(
        "id", f"inline(transform({chunk_starts}, origin -> {chunk_struct}))"
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    max_bytes = _WINDOWS_PER_CHUNK + window
    rolling_hash = RollingHash(max_bytes)

    def find_runs(chunks: pa.RecordBatch) -> pa.RecordBatch:
        anchored_runs = find_anchored_runs(
            *flatten_bytes(chunks["data"]), window, rolling_hash
        )
        rows = anchored_runs.pop("row")
        ids, origins = (chunks[name].to_numpy()[rows] for name in _CHUNK_KEYS)
        return pa.record_batch(
            {
                "id": ids,
                "origin": origins,
                **anchored_runs,
                "start": origins + anchored_runs["start"],
            }
        )

    return coalesce_batches(
        find_runs(batch[rows])
        for batch in batches
        for rows in iter_text_slices(batch["data"], max_bytes)
    )


def _run_matching_pass(
    anchors_df: DataFrame, chunks_df: DataFrame, window: int, bundle: int
) -> tuple[DataFrame, int]:
    """Run one matching pass and return its output and the number of runs that need another pass.

    The output holds confirmed duplicate runs, unresolved runs (``key`` is set) and their chunks (``data`` is set).
    """
    spark = chunks_df.sparkSession
    anchors_per_bucket = max(BUCKET_ANCHORS.of(spark), 2)
    seeds_df, n_seeds, n_anchors = materialise_with_metrics(
        anchors_df.groupBy("key").count().where("count > 1"),
        "count(*)",
        "coalesce(sum(count), 0)",
    )
    candidate_runs_df = (
        skew_safe_join(
            anchors_df,
            seeds_df.selectExpr("key", f"ceil(count / {anchors_per_bucket}) AS parts"),
            ["key"],
            fact_bound=n_seeds,
        )
        .groupBy(*_CHUNK_KEYS)
        .agg(collect_list(struct(*_RUN_COLUMNS, "parts")).alias("runs"))
    )
    buckets = estimate_task_count(spark, n_anchors, anchors_per_bucket)
    spans_df = chunks_df.join(candidate_runs_df, list(_CHUNK_KEYS)).mapInArrow(
        partial(_extract_spans, window=window, buckets=buckets),
        "bucket bigint, key bigint, dealt boolean, lead bigint, data binary, ids array<bigint>, starts array<bigint>",
    )
    match_fn = partial(_match_bucket, window=window, bundle=bundle)
    pass_df = map_buckets(spans_df, match_fn, f"{_RUNS_SCHEMA}, data binary", buckets)
    result = materialise_with_metrics(pass_df, "count(key)")
    release(anchors_df, seeds_df)
    return result


def _extract_spans(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes each run covers. Identical spans are shuffled once, with all their ``ids`` and ``starts``."""
    for batch in batches:
        data, lengths = flatten_bytes(batch["data"])
        base_offsets = lengths_to_offsets(lengths)[:-1] - batch["origin"].to_numpy()
        all_runs, rows = batch["runs"].flatten(), segment_ids(
            batch["runs"].value_lengths().to_numpy()
        )
        all_sizes = all_runs.field("windows").to_numpy() + window - 1
        for run_slice in iter_bounded_slices(all_sizes, _SPAN_BYTES):
            starts, _, anchor_offsets, keys, n_salts = (
                field.to_numpy() for field in all_runs[run_slice].flatten()
            )
            ids = batch["id"].to_numpy()[rows[run_slice]]
            sizes = all_sizes[run_slice]
            spans = split_bytes(
                data[concat_ranges(base_offsets[rows[run_slice]] + starts, sizes)],
                lengths_to_offsets(sizes)[:-1],
            )
            # A run's bucket depends only on the run itself, so salting is deterministic across task retries.
            salts = (
                splitmix64(
                    splitmix64(ids.view(np.uint64)) + starts.view(np.uint64)
                ).view(np.int64)
                % n_salts
            )
            bucket_ids = (
                splitmix64(keys.view(np.uint64)).view(np.int64) % buckets + salts
            ) % buckets
            dedup_keys = distinct(spans)[1] * np.int64(buckets) + bucket_ids
            order = np.argsort(dedup_keys, kind="stable")
            group_starts, group_sizes = runs(dedup_keys[order])
            first_idx = order[group_starts]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[first_idx],
                    "key": keys[first_idx],
                    "dealt": n_salts[first_idx] > 1,
                    "lead": anchor_offsets[first_idx],
                    "data": spans.take(first_idx).cast(pa.binary()),
                    "ids": to_list_array(ids[order], group_sizes),
                    "starts": to_list_array(starts[order], group_sizes),
                }
            )


def _match_bucket(
    bucket: pa.RecordBatch, window: int, bundle: int
) -> Iterator[pa.RecordBatch]:
    bucket = bucket.sort_by("key")
    spans, row_to_span = distinct(bucket["data"])
    first_idx = np.unique(row_to_span, return_index=True)[1]
    keys, anchor_offsets, is_salted = (
        bucket[name].to_numpy(zero_copy_only=False)[first_idx]
        for name in ("key", "lead", "dealt")
    )
    (ids, n_occurrences), (starts, _) = from_list_array(bucket["ids"]), from_list_array(
        bucket["starts"]
    )
    occurrence_to_span = np.repeat(row_to_span, n_occurrences)

    data, sizes = flatten_bytes(spans)
    n_windows = sizes - window + 1
    window_to_span = segment_ids(n_windows).astype(np.int32)
    window_offsets = concat_ranges(0, n_windows).astype(np.int32)
    is_duplicate, is_first = _find_duplicate_windows(
        data, sizes, anchor_offsets, keys, window
    )
    is_duplicate |= (np.bincount(occurrence_to_span) > 1)[window_to_span]

    run_starts, run_lengths = _find_selected_runs(is_duplicate, window_to_span)
    n_runs = np.bincount(window_to_span[run_starts], minlength=len(sizes))
    run_idx = concat_ranges(
        lengths_to_offsets(n_runs)[occurrence_to_span], n_runs[occurrence_to_span]
    )
    occurrence_idx = segment_ids(n_runs[occurrence_to_span])
    yield _build_result_batch(
        id=ids[occurrence_idx],
        start=starts[occurrence_idx] + window_offsets[run_starts[run_idx]],
        windows=run_lengths[run_idx],
    )

    if is_salted.any():
        ids = ids[lengths_to_offsets(n_occurrences)[first_idx]]
        origins = starts[lengths_to_offsets(n_occurrences)[first_idx]]
        yield _build_result_batch(
            id=ids[is_salted], origin=origins[is_salted], data=spans.filter(is_salted)
        )
        anchor_distances = (
            anchor_offsets[window_to_span].astype(np.int32) - window_offsets
        )
        run_starts, run_lengths = _find_selected_runs(
            is_first & is_salted[window_to_span],
            window_to_span,
            anchor_distances // bundle,
        )
        run_to_span = window_to_span[run_starts]
        anchor_distances = anchor_distances[run_starts].astype(np.int64)
        window_offsets = window_offsets[run_starts]
        keys = _hash_substrings(
            data,
            lengths_to_offsets(sizes)[run_to_span]
            + window_offsets
            + anchor_distances % bundle,
            window - bundle + 1,
        )
        ids = ids[run_to_span]
        origins = origins[run_to_span]
        yield _build_result_batch(
            id=ids,
            origin=origins,
            start=origins + window_offsets,
            windows=run_lengths,
            lead=anchor_distances,
            key=keys,
        )


def _find_selected_runs(
    mask: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = runs(mask, *keys)
    return starts[mask[starts]], lengths[mask[starts]]


def _hash_substrings(
    data: np.ndarray, sorted_offsets: np.ndarray, length: int
) -> np.ndarray:
    rolling_hash = RollingHash(_WINDOWS_PER_CHUNK + length)
    hashes = np.empty(len(sorted_offsets), np.uint64)
    for start, count in zip(*runs(sorted_offsets // _WINDOWS_PER_CHUNK)):
        offsets = sorted_offsets[start : start + count]
        hashes[start : start + count] = rolling_hash.of(
            data[offsets[0] : offsets[-1] + length], length
        )[offsets - offsets[0]]
    return hashes.view(np.int64)


def _build_result_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(columns["id"])
    null_columns = dict.fromkeys(
        (*_CHUNK_KEYS, *_RUN_COLUMNS), pa.nulls(n_rows, pa.int64())
    )
    return pa.record_batch(
        {**null_columns, "data": pa.nulls(n_rows, pa.binary()), **columns}
    )


def _find_duplicate_windows(
    data: np.ndarray,
    sizes: np.ndarray,
    anchor_offsets: np.ndarray,
    keys: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the spans' windows: whether each has a duplicate, and whether it is a first occurrence."""
    anchors = lengths_to_offsets(sizes)[:-1] + anchor_offsets
    forward_order, forward_lcp = _build_suffix_array(
        data, anchors, np.minimum(sizes - anchor_offsets, window), keys
    )
    backward_order, backward_lcp = _build_suffix_array(
        data[::-1], len(data) - anchors, anchor_offsets, keys
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    n_windows = sizes - window + 1
    offsets = lengths_to_offsets(n_windows)
    is_duplicate, is_first = np.zeros((2, offsets[-1]), bool)
    for anchor_distance in range(anchor_offsets.max() + 1):
        span_idx = np.flatnonzero(
            (anchor_offsets >= anchor_distance)
            & (anchor_offsets - n_windows < anchor_distance)
        )
        forward_group = np.cumsum(forward_lcp < window - anchor_distance)[
            forward_rank[span_idx]
        ]
        backward_group = np.cumsum(backward_lcp < anchor_distance)[
            backward_rank[span_idx]
        ]
        _, first_idx, inverse, counts = np.unique_all(
            forward_group << 32 | backward_group
        )
        window_idx = offsets[span_idx] + anchor_offsets[span_idx] - anchor_distance
        is_duplicate[window_idx], is_first[window_idx[first_idx]] = (
            counts[inverse] > 1,
            True,
        )
    return is_duplicate, is_first


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    width = lengths.max() // 8 * 8 + 8
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    suffixes[np.arange(width) >= lengths[:, None]] = 0
    return sort_suffixes(suffixes, lengths, keys)


def _remove_spans(
    batches: Iterator[pa.RecordBatch], id_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["data"])
    ):
        data, lengths = flatten_bytes(batch["data"])
        # Offsets are relative to the whole slice, with a gap between texts so spans never merge across documents.
        doc_offsets = lengths_to_offsets(lengths + 1)
        rows = segment_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            np.sort(field.to_numpy() + doc_offsets[rows])
            for field in batch["spans"].flatten().flatten()
        )
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] > ends[:-1]
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

        boundaries = np.stack([starts - rows, ends - rows], axis=1).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        kept_lengths = lengths - np.bincount(rows, ends - starts, len(lengths)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[rows], ends - doc_offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                id_column: batch["id"],
                "n_bytes": lengths,
                "removed": to_list_array(
                    spans, np.bincount(rows, minlength=len(lengths))
                ),
                "kept": split_bytes(
                    data[keep_mask], lengths_to_offsets(kept_lengths)[:-1]
                ).cast(pa.binary()),
            }
        )
