"""Exact Jaccard join on word shingles, as a blocked sparse product of the document-by-shingle incidence matrix.

1. Documents with identical shingle sets are deduplicated into one row, and columns with a single entry are dropped.
2. Size filtering discards rows that cannot reach the threshold. Each remaining row gets a prefix of its rarest
   shingles, which must overlap the prefix of any matching row (prefix filtering).
3. Similar rows are grouped into blocks of bounded size. Two blocks (a tile) are multiplied only if their prefixes
   overlap, using only the rows with overlapping prefixes. The product holds the exact intersection sizes.
4. Each tile emits one edge per row instead of all matching pairs, which is enough to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from foldsmith.functions.sql import quoted
from foldsmith.limits import ConfigLimit
from foldsmith.llm.components import connected_components, find_local_components
from foldsmith.llm.overlaps import count_overlaps
from foldsmith.llm.ragged import from_list_array
from foldsmith.llm.shingles import ShingleStats
from foldsmith.llm.tables import (
    select_unique_by_id,
    map_groups,
    operator_scope,
    estimate_task_count,
)
from foldsmith.llm.texts import text_sql
from foldsmith.operators.joins import skew_safe_join
from foldsmith.sources.scratch import materialise, materialise_with_metrics

# Target number of rows per block. Every 512 shingles in a row count as one extra row.
BLOCK_ROWS = ConfigLimit("spark.foldsmith.llm.blockRows", 1_000)
_SHINGLES_PER_ROW = 512

# Rows replicated to every block of their family, to connect blocks of near-duplicates without comparing them pairwise.
_REPRESENTATIVES_PER_FAMILY = 8

_TILE_KEYS = ("low_block", "high_block")


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

    Returns each document's id, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Shingles are the distinct ``width``-word n-grams of the full text, with A-Z lower-cased and words split on ASCII
    whitespace; a shorter text yields one shingle. Two documents are linked if their similarity is at least
    ``threshold``. The comparison uses integers, so pairs exactly at the threshold are linked. Null, empty and blank
    texts are never linked. Rows with a null id are dropped, duplicate ids keep only the greatest row, other columns
    are not read, and empty input gives an empty result.

    Pairs already known to be connected are skipped, which keeps the cost linear for large near-duplicate clusters.
    ``count_links`` disables this optimisation and adds ``n_links``, the number of other documents linked directly.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with operator_scope(docs.sparkSession) as scope:
        shingle_stats = ShingleStats(
            select_unique_by_id(docs, id_column, text=text_sql(text_column)), width
        )
        distinct_sets = shingle_stats.sets.where("size > 0").groupBy("digest", "size")
        distinct_sets, n_sets = materialise_with_metrics(
            distinct_sets.agg(expr("min(id) AS first_id"), expr("count(*) AS copies")),
            "count(*)",
        )
        min_overlap_sql = f"({min_similarity.numerator} * size - 1) DIV {min_similarity.denominator} + 1 AS least"
        rows = shingle_stats.shared_rows(
            distinct_sets.selectExpr(
                "first_id AS id", "size", "copies", min_overlap_sql
            )
        )
        edges = _link_similar_rows(rows, min_similarity, count_links)

        components = connected_components(
            edges.select("id", "parent")
        ).withColumnRenamed("id", "first_id")
        distinct_sets = distinct_sets.join(components, "first_id", "left")
        columns = [
            "size AS n_shingles",
            "coalesce(component_id, first_id, id) AS component_id",
        ]
        if count_links:
            neighbour_counts = edges.groupBy(col("id").alias("first_id")).agg(
                expr("sum(partners) AS partners")
            )
            distinct_sets = distinct_sets.join(neighbour_counts, "first_id", "left")
            columns.append("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links")
        clustered = skew_safe_join(
            shingle_stats.sets, distinct_sets, ["digest", "size"], "left", n_sets
        )
        return scope.keep(clustered.selectExpr(f"id AS {quoted(id_column)}", *columns))


def _link_similar_rows(
    rows: DataFrame, least: Fraction, count_links: bool
) -> DataFrame:
    """Return ``id``, a connected ``parent`` and the neighbour count ``partners`` for each matched row, per tile."""
    spark = rows.sparkSession
    rows_per_block = BLOCK_ROWS.of(spark)
    weighted = rows.withColumn(
        "weight", expr(f"1 + size(shingles) DIV {_SHINGLES_PER_ROW}")
    )
    rows, total_weight = materialise_with_metrics(weighted, "coalesce(sum(weight), 0)")
    n_tasks = estimate_task_count(spark, total_weight, 4 * rows_per_block)

    def compute_edges(tiled: DataFrame) -> DataFrame:
        tiled = tiled.select(
            *_TILE_KEYS, "block", "id", "size", "copies", "shingles", "envoy"
        )
        schema = "id bigint, parent bigint, partners bigint, escorted boolean"
        return materialise(
            map_groups(
                tiled,
                _TILE_KEYS,
                partial(_find_tile_edges, least=least),
                schema,
                n_tasks,
            )
        )

    rows = rows.withColumn("label", col("id"))
    # When blocks are only compared with representatives, smaller blocks cost less per row.
    oversized, n_oversized = _find_oversized_families(
        rows,
        (
            rows_per_block
            if count_links
            else max(rows_per_block // 4, _REPRESENTATIVES_PER_FAMILY)
        ),
    )
    family_edges = None
    if n_oversized and not count_links:
        family_edges = compute_edges(
            _add_representatives(
                skew_safe_join(rows, oversized, ["family"], fact_bound=n_oversized)
            )
        )
        labels = (
            family_edges.where("escorted")
            .groupBy("id")
            .agg(expr("min(parent) AS envoy_id"))
        )
        relabelled = {name: coalesce("envoy_id", name) for name in ("label", "family")}
        rows = materialise(rows.join(labels, "id", "left").withColumns(relabelled))
        oversized, n_oversized = _find_oversized_families(rows, rows_per_block)

    block_id = expr("xxhash64(family, pmod(xxhash64(id), coalesce(blocks, 1)))")
    rows = skew_safe_join(rows, oversized, ["family"], "left", n_oversized).withColumn(
        "block", block_id
    )
    edges = compute_edges(
        rows.join(_find_candidate_tiles(rows, least), "id").withColumn(
            "envoy", lit(False)
        )
    )
    return edges if family_edges is None else edges.unionByName(family_edges)


def _find_oversized_families(
    rows: DataFrame, rows_per_block: int
) -> tuple[DataFrame, int]:
    """Return the families that span multiple blocks, with ``blocks`` and ``members`` counts, and the family count."""
    block_count = expr(
        f"least(ceil(sum(weight) / {rows_per_block}), count(*)) AS blocks"
    )
    families = rows.groupBy("family").agg(block_count, expr("count(*) AS members"))
    return materialise_with_metrics(families.where("blocks > 1"), "count(*)")


def _add_representatives(family_rows: DataFrame) -> DataFrame:
    """Create one tile per block of an oversized family and replicate its representatives (``envoy``) to each tile."""
    return (
        family_rows.withColumn(
            "envoy",
            expr(
                f"pmod(xxhash64(id, family), members) < {_REPRESENTATIVES_PER_FAMILY}"
            ),
        )
        .withColumn(
            "part",
            expr(
                "explode(if(envoy, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks))))"
            ),
        )
        .withColumns(dict.fromkeys((*_TILE_KEYS, "block"), xxhash64("family", "part")))
    )


def _find_candidate_tiles(rows: DataFrame, least: Fraction) -> DataFrame:
    """Return, for each row, the block pairs in which it may match a row with a different ``label``.

    For a minimum similarity ``least``, the intersection of two matching sets covers at least that fraction of each
    set and ``2 * least / (1 + least)`` of the smaller one. Their rarest common shingle is therefore in both
    prefixes, and in the shorter, leading prefix of at least one.
    """

    def prefix_length_sql(min_overlap: Fraction) -> str:
        return f"int(size(shingles) - ({min_overlap.numerator} * size - 1) DIV {min_overlap.denominator})"

    prefix_entries = rows.selectExpr(
        "id",
        "block",
        "label",
        f"{prefix_length_sql(2 * least / (1 + least))} AS leading",
        f"posexplode(slice(shingles, 1, {prefix_length_sql(least)})) AS (place, shingle)",
    )
    postings = prefix_entries.groupBy("shingle", "block").agg(
        expr("collect_list(id) AS ids"),
        expr("bool_or(place < leading) AS leads"),
        expr("if(min(label) = max(label), min(label), NULL) AS label"),
    )
    # Each shingle now has one posting per block. Postings that share its most common label need not be compared.
    dominant_label_sql = "max_by(label, if(label IS NULL, NULL, struct(size(ids), label))) OVER (PARTITION BY shingle)"
    flagged = postings.selectExpr(
        "*", f"(label = {dominant_label_sql}) IS NOT TRUE AS stray"
    )
    flagged = materialise(
        flagged.selectExpr(
            "*", "bool_or(stray) OVER (PARTITION BY shingle) AS open"
        ).where("open")
    )
    minority_postings = flagged.where("stray").selectExpr(
        "shingle", "block AS own_block", "ids AS own_ids", "leads AS own_leads"
    )
    posting_pairs = (
        minority_postings.join(flagged, "shingle")
        .where("own_leads OR leads")
        .where("NOT stray OR own_block <= block")
    )
    block_pairs = posting_pairs.where("own_block != block OR label IS NULL").selectExpr(
        "least(own_block, block) AS low_block",
        "greatest(own_block, block) AS high_block",
        "if(own_block = block, ids, concat(own_ids, ids)) AS ids",
    )
    tile_members = block_pairs.groupBy(*_TILE_KEYS).agg(
        expr("array_distinct(flatten(collect_set(ids))) AS ids")
    )
    return tile_members.selectExpr(*_TILE_KEYS, "explode(ids) AS id")


def _find_tile_edges(tile: pa.RecordBatch, least: Fraction) -> Iterator[pa.RecordBatch]:
    """Link the matching rows in one tile. A row's parent is its component's first representative, or else first row."""
    tile = tile.sort_by([("envoy", "descending"), ("id", "ascending")])
    ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("id", "size", "copies", "block")
    )
    overlaps = count_overlaps(*from_list_array(tile["shingles"]))
    # Check overlap / (a + b - overlap) >= n / d, cross-multiplied to avoid division.
    scaled_sizes = least.numerator * sizes
    is_match = (
        overlaps * np.int64(least.numerator + least.denominator) - scaled_sizes[:, None]
        >= scaled_sizes
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        is_match &= blocks[:, None] != blocks
    left, right = np.nonzero(is_match)
    neighbour_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = find_local_components(len(ids), left, right)
    result = {
        "id": ids,
        "parent": ids[roots],
        "partners": neighbour_counts.astype(np.int64),
    }
    yield pa.record_batch({**result, "escorted": tile["envoy"].take(roots)}).filter(
        neighbour_counts > 0
    )
