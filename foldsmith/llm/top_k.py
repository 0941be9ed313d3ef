"""Exact top-k search by inner product using a pivot-distance index (iDistance, Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance from it, so a key range is an annulus around a pivot.
The triangle inequality gives a lower bound on the distance from a query to an annulus, and therefore an upper
bound on its score there. Each query first searches its home ring, the group of annuli that contains it. The k-th
score found there becomes a pruning threshold (the ``floor`` column): the query then scans only the rings, and the
annuli within them, whose upper bound reaches that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from foldsmith.functions.sql import quoted
from foldsmith.limits import ConfigLimit
from foldsmith.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    to_list_array,
    segment_sum,
)
from foldsmith.llm.tables import (
    select_unique_by_id,
    operator_scope,
    estimate_task_count,
)
from foldsmith.llm.vectors import MAX_MATRIX_ELEMENTS, as_matrix, sample_vectors
from foldsmith.sources.scratch import materialise, materialise_with_metrics

# Target number of values per cell, the part of a ring that a task holds in memory: 65,536 vectors of dimension 64.
CELL_VALUES = ConfigLimit("spark.foldsmith.llm.cellValues", 1 << 22)

# These two limits cap the size of the index metadata that is sent to every task.
_MAX_PIVOTS = 4_096
_MAX_RINGS_PER_PIVOT = 64

_ANNULI_PER_CELL = 16
_QUERY_BATCH_SIZE = 4_096

# To absorb floating-point error, bounds are widened by this fraction of the squared norms they are computed from.
_TOLERANCE = 1e-6

_MATCH_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantise(
    df: DataFrame, scale: float, vector_column: str = "embedding"
) -> DataFrame:
    """Replace each component x with floor(scale * x). Vectors not representable as 64-bit integers become null."""
    scaled_sql = (
        f"transform({quoted(vector_column)}, part -> {float(scale)}D * double(part))"
    )
    in_range = f"forall({scaled_sql}, part -> abs(part) < {float(2**63)}D)"
    return df.withColumn(
        vector_column,
        expr(f"if({in_range}, transform({scaled_sql}, part -> floor(part)), NULL)"),
    )


def top_k_inner_product(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` items by inner product as ``query_id``, 1-based ``rank``, item id and ``score``.

    Vectors must hold integers (see :func:`quantise`), so scores are exact. Ties go to the smaller id. If there are
    fewer than ``k`` items, all are returned. A vector is dropped if it is null, has a null component or has a norm
    large enough (2^31) that a score could overflow. Vectors with fewer dimensions are zero-padded. The pivots are a
    seeded sample of at most 4,096 items and affect only performance. If the vectors have no cluster structure,
    nothing is pruned and every query scans every cell.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest row. Other columns are
    not read. Empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = items.sparkSession
    with operator_scope(spark) as scope:
        items, n_items, item_width = _prepare_valid_vectors(
            items, id_column, vector_column
        )
        queries, _, query_width = _prepare_valid_vectors(
            queries, id_column, vector_column
        )
        matches_df = spark.range(0).selectExpr(
            "id AS query_id", "0 AS rank", "id", "id AS score"
        )
        if n_items:
            index = _VectorIndex.build(
                items, n_items, max(item_width, query_width or 0, 1), seed
            )
            search = partial(index.search, k=k, exclude_own_id=exclude_own_id)
            home_matches_df = materialise(
                _select_top_k(
                    search(queries.withColumn("floor", lit(-math.inf)), home=True), k
                )
            )
            thresholds_df = home_matches_df.where(f"rank = {k}").selectExpr(
                "query_id AS id", "double(score) AS floor"
            )
            bounded_queries_df = queries.join(thresholds_df, "id", "left").fillna(
                -math.inf, "floor"
            )
            matches_df = _select_top_k(
                search(bounded_queries_df, home=False).unionByName(
                    home_matches_df.drop("rank")
                ),
                k,
            )
        return scope.keep(
            matches_df.selectExpr(
                "query_id", "rank", f"id AS {quoted(id_column)}", "score"
            )
        )


def _prepare_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int | None]:
    if "int" not in df.schema[vector_column].dataType.simpleString():
        raise ValueError(f"{vector_column} must hold integers; quantise it first")
    vectors_df = select_unique_by_id(
        df, id_column, vector=f"CAST({quoted(vector_column)} AS ARRAY<BIGINT>)"
    )
    norm_filter = f"aggregate(vector, 0D, (total, part) -> total + double(part) * part) < {float(2**62)}D"
    return materialise_with_metrics(
        vectors_df.where(norm_filter), "count(*)", "max(size(vector))"
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)")
    return matches_df.withColumn("rank", rank).where(f"rank <= {k}")


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            + _squared_norms(pivots)
            - 2 * vectors @ pivots.T,
            0,
        )
    )


@dataclass(frozen=True)
class _Annuli:
    """Sets of vectors, each at distance ``near`` to ``far`` from a ``pivot``, with squared norms up to ``square``."""

    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    square: np.ndarray

    def ceilings(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each annulus, using 2 q.x = |q|^2 + |x|^2 - |q - x|^2."""
        distances = _pairwise_distances(queries, pivots)[:, self.pivot]
        sq_norm_sums = _squared_norms(queries)[:, None] + self.square
        min_distances = np.maximum(
            np.maximum(distances - self.far, self.near - distances), 0
        )
        return (sq_norm_sums - min_distances**2) / 2 + _TOLERANCE * (
            sq_norm_sums + _squared_norms(pivots)[self.pivot]
        )


@dataclass(frozen=True)
class _PivotIndex:
    """The pivots and the distance boundaries between their rings."""

    pivots: np.ndarray
    edges: np.ndarray

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's global ring id and its distance from that ring's pivot."""
        distances = _pairwise_distances(vectors, self.pivots)
        nearest = distances.min(axis=1)
        return (
            distances.argmin(axis=1) * _MAX_RINGS_PER_PIVOT
            + np.searchsorted(self.edges, nearest),
            nearest,
        )

    def blocks(self, vectors: pa.Array, n_columns: int) -> list[np.ndarray]:
        """Split the vectors into row blocks to limit the size of a result matrix with ``n_columns`` columns."""
        matrix = as_matrix(vectors, self.pivots.shape[1]).astype(np.float64)
        return np.array_split(
            matrix,
            min(math.ceil(len(matrix) * n_columns / MAX_MATRIX_ELEMENTS), len(matrix)),
        )

    def describe(self, vectors: pa.Array) -> pa.Array:
        """Return a struct of ``ring``, ``distance`` and squared norm (``square``) for each vector."""
        parts = [
            (*self.of(block), _squared_norms(block))
            for block in self.blocks(vectors, len(self.pivots))
        ]
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*parts))), ["ring", "distance", "square"]
        )


@dataclass(frozen=True)
class _IndexMetadata:
    """The non-empty rings, with their extents and the number of cells each is partitioned into."""

    keys: _PivotIndex
    rings: np.ndarray
    extents: _Annuli
    cells: np.ndarray

    def cell_of(self, rings: pa.Array, hashes: pa.Array) -> pa.Array:
        """Return each item's cell id by hash partitioning within its ring."""
        ring_idx = np.searchsorted(self.rings, rings.to_numpy())
        return pa.array(
            lengths_to_offsets(self.cells)[ring_idx]
            + hashes.to_numpy() % self.cells[ring_idx]
        )

    def cells_to_visit(
        self, vectors: pa.Array, thresholds: pa.Array, home: bool
    ) -> pa.Array:
        """Return each query's cells to probe: its home ring if ``home``, else other rings that can reach its threshold."""
        probes = []
        thresholds = thresholds.to_numpy()
        cell_offsets = lengths_to_offsets(self.cells)
        for block in self.keys.blocks(
            vectors, max(len(self.rings), len(self.keys.pivots))
        ):
            home_idx = np.minimum(
                np.searchsorted(self.rings, self.keys.of(block)[0]), len(self.rings) - 1
            )
            ring_mask = home_idx[:, None] == np.arange(len(self.rings))
            if not home:
                ring_mask = ~ring_mask & (
                    self.extents.ceilings(block, self.keys.pivots)
                    >= thresholds[: len(block), None]
                )
            thresholds = thresholds[len(block) :]
            ring_idx = np.nonzero(ring_mask)[1]
            cell_ids = concat_ranges(cell_offsets[ring_idx], self.cells[ring_idx])
            probes.append(
                to_list_array(
                    cell_ids, segment_sum(self.cells[ring_idx], ring_mask.sum(axis=1))
                )
            )
        return pa.concat_arrays(probes)


@dataclass(frozen=True)
class _VectorIndex:
    """All items with their ``cell`` assignment, and the metadata that routes queries to cells."""

    items: DataFrame
    directory: _IndexMetadata

    @classmethod
    def build(
        cls, items: DataFrame, n_items: int, width: int, seed: int
    ) -> _VectorIndex:
        """Index the items. An oversized ring, such as one full of duplicates, is split across several cells."""
        spark = items.sparkSession
        rows_per_cell = max(CELL_VALUES.of(spark) // width, 1)
        n_pivots = min(
            estimate_task_count(spark, n_items, 2 * rows_per_cell), _MAX_PIVOTS
        )
        n_rings = min(
            max(math.ceil(n_items / n_pivots / rows_per_cell), 2), _MAX_RINGS_PER_PIVOT
        )
        sample = sample_vectors(items, n_pivots + 1_000, width, seed).astype(np.float64)
        pivot_distances = _pairwise_distances(sample[-1_000:], sample[:n_pivots]).min(
            axis=1
        )
        pivot_index = _PivotIndex(
            sample[:n_pivots],
            np.quantile(pivot_distances, np.arange(1, n_rings) / n_rings),
        )

        key_udf = arrow_udf(
            lambda vectors: pivot_index.describe(vectors),
            "ring bigint, distance double, square double",
        )
        keyed_df = materialise(
            items.withColumn("key", key_udf("vector")).select("id", "vector", "key.*")
        )
        agg_exprs = (
            "min(distance)",
            "max(distance)",
            "max(square)",
            f"ceil(count(*) / {rows_per_cell})",
        )
        ring_stats = (
            keyed_df.groupBy("ring")
            .agg(*map(expr, agg_exprs))
            .toArrow()
            .sort_by("ring")
        )
        rings, *extents, cell_counts = (
            column.to_numpy() for column in ring_stats.columns
        )
        directory = _IndexMetadata(
            pivot_index,
            rings,
            _Annuli(rings // _MAX_RINGS_PER_PIVOT, *extents),
            cell_counts,
        )
        cell = arrow_udf(
            lambda rings, hashes: directory.cell_of(rings, hashes), "bigint"
        )("ring", xxhash64("id"))
        return cls(
            keyed_df.select(cell.alias("cell"), "id", "vector", "distance"), directory
        )

    def search(
        self, queries: DataFrame, home: bool, k: int, exclude_own_id: bool
    ) -> DataFrame:
        """Return up to ``k`` matches per query and cell. Each task buffers one cell at a time and streams its queries."""
        directory = self.directory
        route_udf = arrow_udf(
            lambda vectors, thresholds: directory.cells_to_visit(
                vectors, thresholds, home
            ),
            "array<bigint>",
        )
        probes_df = queries.select(
            explode(route_udf("vector", "floor")).alias("cell"), "id", "vector", "floor"
        )
        n_partitions = estimate_task_count(
            queries.sparkSession, directory.cells.sum(), 4
        )
        combined_df = self.items.unionByName(
            probes_df, allowMissingColumns=True
        ).withColumn("asks", isnotnull("floor"))
        partitioned_df = combined_df.repartitionById(
            n_partitions, col("cell").cast("int")
        ).sortWithinPartitions("cell", "asks", "distance")
        search_partition = partial(
            _search_cells, directory=directory, k=k, exclude_own_id=exclude_own_id
        )
        return partitioned_df.mapInArrow(search_partition, _MATCH_SCHEMA)


def _search_cells(
    batches: Iterator[pa.RecordBatch],
    directory: _IndexMetadata,
    k: int,
    exclude_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    pivot_by_cell = directory.extents.pivot[segment_ids(directory.cells)]
    cell_id, item_batches, cell = None, [], None
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        for start, length in zip(
            *runs(cell_ids, is_query, np.arange(len(batch)) // _QUERY_BATCH_SIZE)
        ):
            if cell_ids[start] != cell_id:
                cell_id = cell_ids[start]
                item_batches = []
                cell = None
            if is_query[start]:
                cell = cell or _Cell(
                    pa.concat_batches(item_batches),
                    directory.keys.pivots[[pivot_by_cell[cell_id]]],
                )
                yield cell.search(batch.slice(start, length), k, exclude_own_id)
            else:
                item_batches.append(batch.slice(start, length))


class _Cell:
    """Items sorted by distance from their pivot and split into equal-sized annuli."""

    def __init__(self, items: pa.RecordBatch, pivot: np.ndarray):
        self._pivot = pivot
        self._ids = items["id"].to_numpy()
        self._vectors = as_matrix(items["vector"], pivot.shape[1]).astype(np.float64)
        self._step = math.ceil(len(items) / _ANNULI_PER_CELL)
        starts = np.arange(0, len(items), self._step)
        distances = items["distance"].to_numpy()
        max_distances, max_sq_norms = (
            np.maximum.reduceat(values, starts)
            for values in (distances, _squared_norms(self._vectors))
        )
        self._annuli = _Annuli(
            np.zeros_like(starts), distances[starts], max_distances, max_sq_norms
        )

    def search(
        self, queries: pa.RecordBatch, k: int, exclude_own_id: bool
    ) -> pa.RecordBatch:
        """Scan each query's annuli by descending upper bound, stopping at the first bound below its k-th score."""
        query_ids = queries["id"].to_numpy()
        thresholds = queries["floor"].to_numpy().copy()
        vectors = as_matrix(queries["vector"], self._pivot.shape[1]).astype(np.float64)
        upper_bounds = self._annuli.ceilings(vectors, self._pivot)
        top_k = np.zeros((3, 0), np.int64)
        for next_annuli in np.argsort(-upper_bounds, axis=1).T:
            is_active = (
                upper_bounds[np.arange(len(query_ids)), next_annuli] >= thresholds
            )
            if not is_active.any():
                break
            candidates = [top_k]
            for annulus in np.unique(next_annuli[is_active]):
                query_idx = np.flatnonzero(is_active & (next_annuli == annulus))
                for chunk in np.array_split(
                    query_idx,
                    math.ceil(len(query_idx) * self._step / MAX_MATRIX_ELEMENTS),
                ):
                    rows, item_ids, scores = self._leaders(
                        annulus, vectors[chunk], thresholds[chunk], k + exclude_own_id
                    )
                    is_allowed = (query_ids[chunk[rows]] != item_ids) | (
                        not exclude_own_id
                    )
                    candidates.append(
                        np.stack([chunk[rows], item_ids, scores])[:, is_allowed]
                    )
            top_k = np.concatenate(candidates, axis=1)
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = concat_ranges(1, runs(top_k[0])[1])
            thresholds[top_k[0, rank == k]], top_k = (
                top_k[2, rank == k],
                top_k[:, rank <= k],
            )
        return pa.record_batch(
            {"query_id": query_ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
        )

    def _leaders(
        self, annulus: int, queries: np.ndarray, thresholds: np.ndarray, top_n: int
    ) -> tuple[np.ndarray, ...]:
        """Return query index, item id and score of an annulus's ``top_n`` candidates that reach each query's threshold."""
        rows = np.arange(
            annulus * self._step, min((annulus + 1) * self._step, len(self._ids))
        )
        rows = rows[np.argsort(self._ids[rows])]
        # Prefer float64: it multiplies fastest and represents every integer up to 2^53 exactly.
        dtype = (
            np.float64
            if _squared_norms(queries).max(initial=0) * self._annuli.square[annulus]
            < 2.0**104
            else np.int64
        )
        scores = queries.astype(dtype) @ self._vectors[rows].astype(dtype).T
        cutoff = np.partition(scores, -min(top_n, len(rows)), axis=1)[
            :, [-min(top_n, len(rows))]
        ]
        is_tied = scores == cutoff
        is_candidate = (scores > cutoff) | (
            is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= top_n)
        )
        query_idx, item_idx = np.nonzero(is_candidate & (scores >= thresholds[:, None]))
        return (
            query_idx,
            self._ids[rows[item_idx]],
            scores[query_idx, item_idx].astype(np.int64),
        )
