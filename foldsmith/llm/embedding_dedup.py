"""Near-duplicate vector detection with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Each vector is represented by its nearest pivots, in order, and added to each pivot's posting list. Vectors in the
same list that share enough pivots form candidate pairs, which are linked if their exact cosine similarity is at
least the threshold.

A pivot's core is the set of vectors that are nearest to it and within half the threshold angle of it. By the
triangle inequality, all pairs in a core are linked. Large clusters of near-duplicates, which the pivot sample is
bound to cover, are therefore counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, xxhash64

from foldsmith.functions.sql import quoted
from foldsmith.limits import ConfigLimit
from foldsmith.llm.components import connected_components, find_local_components
from foldsmith.llm.overlaps import count_overlaps
from foldsmith.llm.ragged import from_list_array, to_list_array, segment_sum
from foldsmith.llm.tables import (
    select_unique_by_id,
    map_groups,
    operator_scope,
    estimate_task_count,
)
from foldsmith.llm.vectors import (
    MAX_MATRIX_ELEMENTS,
    as_matrix,
    is_finite_sql,
    sample_vectors,
)
from foldsmith.operators.joins import skew_safe_join
from foldsmith.sources.scratch import materialise, materialise_with_metrics

# Target number of vectors per posting list chunk. Longer lists are split into chunks that are compared pairwise.
POSTING_LIST_ROWS = ConfigLimit("spark.foldsmith.llm.listRows", 1_000)

_POSTING_LIST_KEYS = ("group_id", "pivot")


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings: each vector is indexed by its ``nearest`` pivots, and candidates need ``shared`` in common.

    Pivots are a seeded sample whose size is ``pivot_factor`` times the square root of the distinct vector count,
    capped at 2^23 elements in total. Every vector is indexed.
    """

    nearest: int = 10
    shared: int = 2
    pivot_factor: float = 8.0
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.shared <= self.nearest or self.pivot_factor <= 0:
            raise ValueError(
                "shared must be from 1 to nearest, and pivot_factor positive"
            )


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    index_config: PivotIndexConfig = PivotIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns each vector's id, ``n_links``, ``component_id`` (the smallest id in its component) and a ``kept`` flag.

    Every linked pair has a double-precision cosine similarity of at least ``threshold``. The index may miss a few
    pairs near the threshold, but never identical vectors. If ``within`` is set, only rows with the same non-null
    value in that column are compared. Null vectors, zero vectors and vectors with a null or non-finite element are
    never linked. Shorter vectors are zero-padded. Rows with a null id are dropped, duplicate ids keep only the
    greatest row, other columns are not read, and empty input gives an empty result.

    Identical vectors are deduplicated before comparison. Pairs are counted in bounded tiles and never materialised.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with operator_scope(df.sparkSession) as scope:
        df = select_unique_by_id(
            df,
            id_column,
            vector=quoted(vector_column),
            label=quoted(within) if within else "0",
        )
        is_valid_sql = f"label IS NOT NULL AND {is_finite_sql('vector')} AND exists(vector, part -> part != 0)"
        digest_sql = f"if({is_valid_sql}, struct(xxhash64(label, vector), xxhash64(vector, label, 1)), NULL)"
        df = df.withColumn("digest", expr(digest_sql))
        distinct_vectors = df.where("digest IS NOT NULL").groupBy(
            "digest", xxhash64("label").alias("group_id"), "vector"
        )
        distinct_vectors, n_distinct, width = materialise_with_metrics(
            distinct_vectors.agg(expr("min(id) AS id"), expr("count(*) AS copies")),
            "count(*)",
            "max(size(vector))",
        )
        edges = _search(
            distinct_vectors.drop("digest"),
            n_distinct,
            width or 1,
            threshold,
            index_config,
        )

        neighbour_counts = edges.groupBy("id").agg(expr("sum(partners) AS partners"))
        cluster_lookup = (
            distinct_vectors.join(neighbour_counts, "id", "left")
            .join(connected_components(edges.select("id", "parent")), "id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(partners, 0) AS n_links",
                "coalesce(component_id, id) AS root",
            )
        )
        clustered = skew_safe_join(
            df.select("id", "digest"), cluster_lookup, ["digest"], "left", n_distinct
        ).selectExpr(
            f"id AS {quoted(id_column)}",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
            "coalesce(root, id) = id AS kept",
        )
        return scope.keep(clustered)


def _search(
    vectors: DataFrame,
    n_vectors: int,
    width: int,
    threshold: float,
    index_config: PivotIndexConfig,
) -> DataFrame:
    """Return ``id``, a connected ``parent`` and the neighbour count ``partners`` for each match, per tile and core."""
    spark = vectors.sparkSession
    rows_per_chunk = POSTING_LIST_ROWS.of(spark)
    sample = sample_vectors(
        vectors,
        math.ceil(index_config.pivot_factor * math.sqrt(n_vectors)),
        width,
        index_config.seed,
    )
    pivots = _prune_close_pivots(_l2_normalise(sample), threshold)
    n_nearest = min(index_config.nearest, len(pivots))

    assign_pivots_udf = arrow_udf(
        lambda column: _assign_pivots(column, pivots, n_nearest, threshold),
        "pivots array<int>, core int",
    )
    indexed = materialise(
        vectors.withColumn("view", assign_pivots_udf("vector")).select(
            *vectors.columns, "view.*"
        )
    )
    tiled = _tile_posting_lists(
        indexed.withColumn("pivot", explode("pivots")), rows_per_chunk
    )
    find_edges = partial(
        _find_tile_edges,
        width=width,
        threshold=threshold,
        shared=min(index_config.shared, n_nearest),
    )
    n_tasks = estimate_task_count(spark, n_vectors * n_nearest, 20 * rows_per_chunk)
    tile_edges = map_groups(
        tiled,
        [*_POSTING_LIST_KEYS, "low", "high"],
        find_edges,
        "id bigint, parent bigint, partners bigint",
        n_tasks,
    )

    core_members = indexed.where("core IS NOT NULL")
    cores = core_members.groupBy("group_id", "core").agg(
        expr("min(id) AS parent"), expr("sum(copies) AS members")
    )
    core_edges = skew_safe_join(core_members, cores, ["group_id", "core"]).selectExpr(
        "id", "parent", "members - copies AS partners"
    )
    return materialise(tile_edges.unionByName(core_edges.where("partners > 0")))


def _tile_posting_lists(postings: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Split long posting lists into chunks and pair them into tiles, skipping pairs within a list's largest core."""
    max_core_size_sql = "coalesce(max(if(core IS NULL, NULL, count)), 0)"
    list_stats = (
        postings.groupBy(*_POSTING_LIST_KEYS, "core")
        .count()
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(
            expr("sum(count) AS length"),
            expr("max_by(core, if(core IS NULL, NULL, count)) AS crowd"),
            expr(f"ceil({max_core_size_sql} / {rows_per_chunk}) AS crowd_parts"),
            expr(
                f"greatest(ceil((sum(count) - {max_core_size_sql}) / {rows_per_chunk}), 1) AS parts"
            ),
        )
    )
    with_stats = skew_safe_join(
        postings,
        list_stats.where(f"length > {rows_per_chunk}"),
        _POSTING_LIST_KEYS,
        "left",
    )
    paired = with_stats.fillna({"parts": 1, "crowd_parts": 0}).selectExpr(
        *postings.columns,
        "if(core = crowd, parts + pmod(xxhash64(id), crowd_parts), pmod(xxhash64(id), parts)) AS part",
        "explode(sequence(0, parts - 1 + if(core = crowd, 0, crowd_parts))) AS other",
    )
    return paired.selectExpr(
        *postings.columns,
        "part",
        "least(part, other) AS low",
        "greatest(part, other) AS high",
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _prune_close_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Drop pivots within twice the threshold angle of an earlier one, as near-duplicates would rank them arbitrarily."""
    is_redundant = np.zeros(len(sample), bool)
    batch_size = max(MAX_MATRIX_ELEMENTS // max(len(sample), 1), 1)
    for start in range(0, len(sample), batch_size):
        is_close = (
            sample[start : start + batch_size] @ sample[: start + batch_size].T
            >= 2 * threshold**2 - 1
        )
        is_redundant[start : start + batch_size] = np.tril(is_close, start - 1).any(
            axis=1
        )
    return sample[~is_redundant]


def _assign_pivots(
    vectors: pa.Array, pivots: np.ndarray, n_nearest: int, threshold: float
) -> pa.Array:
    """Return each vector's nearest ``pivots`` in order, and ``core``: the nearest pivot, or null if outside its core."""
    unit_vectors = _l2_normalise(as_matrix(vectors, pivots.shape[1]))
    pivot_matrix = pivots.T.astype(np.float32)
    ranked = []
    for block in np.array_split(
        unit_vectors.astype(np.float32),
        math.ceil(len(unit_vectors) * len(pivots) / MAX_MATRIX_ELEMENTS),
    ):
        distances = -(block @ pivot_matrix)
        closest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
        ranked.append(
            np.take_along_axis(
                closest, np.take_along_axis(distances, closest, 1).argsort(axis=1), 1
            )
        )
    ranked = np.concatenate(ranked, dtype=np.int32)
    is_outside_core = (
        np.einsum("ij,ij->i", unit_vectors, pivots[ranked[:, 0]])
        < math.sqrt((1 + threshold) / 2) + 1e-9
    )
    columns = [
        to_list_array(ranked.ravel(), np.full(len(unit_vectors), n_nearest)),
        pa.array(ranked[:, 0], mask=is_outside_core),
    ]
    return pa.StructArray.from_arrays(columns, ["pivots", "core"])


def _find_tile_edges(
    tile: pa.RecordBatch, width: int, threshold: float, shared: int
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in one tile.

    Each pair is checked only in the posting list of its lowest shared pivot. Pairs in the same core are skipped.
    """
    if len(tile) < 2:
        return
    pivots, lengths = from_list_array(tile["pivots"])
    is_lower = pivots < tile["pivot"][0].as_py()
    is_higher = pivots > tile["pivot"][0].as_py()
    candidates = (
        1 + count_overlaps(pivots[is_higher], segment_sum(is_higher, lengths)) >= shared
    )
    candidates = np.triu(
        candidates
        & (count_overlaps(pivots[is_lower], segment_sum(is_lower, lengths)) == 0),
        1,
    )
    cores = tile["core"].fill_null(-1).to_numpy()
    candidates &= (cores[:, None] != cores) | (cores < 0)
    if tile["low"][0] != tile["high"][0]:
        candidates &= tile["part"].to_numpy()[:, None] != tile["part"].to_numpy()
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    if not len(rows):
        return

    unit_vectors = _l2_normalise(as_matrix(tile["vector"], width))
    left, right = np.nonzero(
        candidates[rows][:, columns]
        & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
    )
    if len(left):
        left, right = rows[left], columns[right]
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        neighbour_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        parents = ids[find_local_components(len(ids), left, right)]
        edges = pa.record_batch(
            {
                "id": ids,
                "parent": parents,
                "partners": neighbour_counts.astype(np.int64),
            }
        )
        yield edges.filter(neighbour_counts > 0)
