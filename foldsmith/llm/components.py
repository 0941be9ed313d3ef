"""Distributed connected components, computed without collecting the graph on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.llm.tables import coalesce_batches
from foldsmith.sources.scratch import release, materialise_with_metrics

_EDGE_BATCH_SIZE = 1_000_000


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(n_nodes)`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for each node that can reach a smaller id.

    ``edges`` has two bigint columns. In each iteration, tasks contract their local edges into stars. Each node then
    connects its other parents to its smallest parent and is repointed to its grandparent (small-star and large-star,
    Kiveris et al., 2014). A node has at most one parent per task, and pointer jumping is a regular join whose skewed
    keys Spark splits, so even a giant component is distributed across tasks.
    """
    stars = edges.toDF("id", "parent")
    while True:
        parents = stars.mapInArrow(_contract_edges, "id bigint, parent bigint").groupBy(
            "id"
        )
        parents = parents.agg(
            expr("collect_set(parent) AS parents"), expr("min(parent) AS parent")
        )
        reparented = parents.selectExpr(
            "id", "parent", "explode(parents) AS other"
        ).selectExpr(
            "if(other = parent, id, other) AS id", "parent", "other != parent AS moved"
        )
        compressed = reparented.join(
            parents.selectExpr("id AS parent", "parent AS above"), "parent", "left"
        ).selectExpr(
            "id",
            "coalesce(above, parent) AS parent",
            "moved OR above IS NOT NULL AS moved",
        )
        previous_stars = stars
        stars, n_changed = materialise_with_metrics(compressed, "count_if(moved)")
        release(previous_stars)
        if not n_changed:
            return stars.selectExpr("id", "parent AS component_id")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGE_BATCH_SIZE):
        ids, endpoints = np.unique(
            [edges["id"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
        )
        parents = ids[find_local_components(len(ids), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"id": ids[parents != ids], "parent": parents[parents != ids]}
        )
