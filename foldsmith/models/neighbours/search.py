"""Find the nearest training rows for every held-out row using a spatial join.

1. A bounded sample partitions each cohort's space into cells of similar size, and every row is assigned to a cell.
2. Duplicate vectors cannot be split across cells and cause skew. Only the first ``k`` of each can ever be
   neighbours, so the rest are dropped, which removes the hot spot without changing the result.
3. Each cell also receives a halo of rows just outside its boundaries, and handles the queries closest to it. A
   result is final if no row outside the cell and its halo can be as near as the ``k``-th neighbour. Most are.
4. Each remaining query probes only the cells whose bounding box is within that neighbour's distance. Each cell
   returns at most ``k`` candidates, and the nearest ``k`` overall are kept.

All folds share the cells and the shuffles. The sample only affects load balancing; the result is exact. With few
features a query probes a few cells regardless of table size. With many unstructured features bounding boxes prune
little, as with any exact method. If the sample shows this, steps 3 and 4 are replaced by a cross join of the largest
tiles that fit in memory, which materialises no probes and emits ``k`` pairs per query and tile.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.functions.sql import array_literal, array_expr
from foldsmith.limits import CELL_ROWS, EXACT_CELL_ROWS
from foldsmith.models.arrays import column, to_matrix, group_indices_by_value
from foldsmith.models.examples import Examples
from foldsmith.models.neighbours.atlas import (
    NEIGHBOUR_ARRAY_COLUMNS,
    NEIGHBOUR_KEY,
    NEIGHBOUR_SCHEMA,
    NOT_QUERIED,
    PROBE_SCHEMA,
    SpatialIndex,
    CohortIndex,
    merge_neighbours,
)
from foldsmith.models.neighbours.borders import compute_halo_widths
from foldsmith.models.neighbours.cells import (
    CellTree,
    build_kd_tree,
    estimate_search_radius,
)
from foldsmith.models.neighbours.own_cell import estimate_halo_ratio, search_own_cells
from foldsmith.models.neighbours.tiles import (
    CellAssignment,
    group_round_robin,
    apply_to_tiles,
)
from foldsmith.operators.joins import union_all
from foldsmith.operators.ordering import over
from foldsmith.sources.scratch import materialise

# Approximate cap on the number of values in the sample, which also bounds the cell trees and the tile layout.
_MAX_SAMPLE_VALUES = 1 << 24
_SAMPLE_ROWS_PER_CELL = 64
_MIN_CELL_ROWS = 1_000

# A cell is skewed once it has this multiple of the target row count. Tiles hold as many rows, up to a cap on values.
_SKEW_FACTOR = 4
_MAX_TILE_VALUES = 1 << 23

# Candidates from different tiles are merged in hash buckets of queries with about this many pairs each.
_MERGED_PAIRS = 1_000_000

# Skip spatial partitioning if this many trial queries would, on average, probe more than this fraction of the cells.
_TRIAL_POINTS = 64
_FUTILE_FRACTION = 0.9


def nearest_neighbours(
    examples: Examples,
    k: int,
    exact: bool = True,
    arrays: Sequence[str] = NEIGHBOUR_ARRAY_COLUMNS,
) -> DataFrame:
    """Return the ``k`` nearest training rows, or all if there are fewer, for each held-out row of each model.

    The result has one row per ``model_id`` and ``row_id``, with the row's ``label`` and the arrays ``neighbour_ids``,
    ``neighbour_labels`` and ``squared_distances``, nearest first. Squared Euclidean distances equal to nine decimals
    are ties, broken by the smaller id. List only the required columns in ``arrays`` to avoid storing the rest.

    With ``exact=False``, training rows near a cell boundary are replicated to nearby cells, and each query searches
    only its own cell, after one shuffle. Distances are still exact, but neighbours beyond the halo may be missed.
    """
    if k < 1:
        raise ValueError(f"the number of neighbours must be at least 1, not {k}")
    return union_all(
        _search_batch(batch, k, exact, arrays).select(*NEIGHBOUR_KEY, *arrays)
        for batch in examples.batches
    )


def _search_batch(
    examples: Examples, k: int, exact: bool, arrays: Sequence[str]
) -> DataFrame:
    if not examples.block_sizes:
        empty_arrays = [
            f"array() AS {name}"
            for name in ("neighbour_ids", "neighbour_labels", "squared_distances")
        ]
        return examples.dealt.selectExpr("*", *empty_arrays).to(
            StructType.fromDDL(NEIGHBOUR_SCHEMA)
        )
    spark = examples.table.sparkSession
    sizing = _choose_partition_sizing(examples, k, CELL_ROWS.of(spark))
    # Fall back to exact search when cells are larger than tiles, since no single tile could resolve a query.
    exact = exact or sizing.cell_rows > sizing.tile_rows
    if exact:
        max_cell_rows = max(
            _MAX_TILE_VALUES // len(examples.features) // _SKEW_FACTOR, 1
        )
        sizing = _choose_partition_sizing(
            examples, k, min(EXACT_CELL_ROWS.of(spark), max_cell_rows)
        )
    sample = (
        _sample_by_hash(examples.training, sizing.sampled_share)
        .select("cohort", "vector")
        .toArrow()
    )
    atlas = SpatialIndex(
        _build_cohort_indexes(examples, sample, k, sizing, exact),
        examples.roles,
        len(examples.features),
        k,
    )
    if exact:
        return _exact_search(examples, atlas, sizing, arrays)
    return _approximate_search(examples, sample, atlas, sizing)


def _exact_search(
    examples: Examples,
    atlas: SpatialIndex,
    sizing: _PartitionSizing,
    arrays: Sequence[str],
) -> DataFrame:
    width, k = atlas.width, atlas.k

    def assign_cells(rows: DataFrame, is_train: bool) -> DataFrame:
        # Any cell gives a query a valid search radius, but a close one gives a tighter bound.
        assign_batches = partial(
            atlas.place, locate=CellTree.home if is_train else CellTree.closest
        )
        return rows.mapInArrow(
            assign_batches, f"{rows.schema.toDDL()}, cell int"
        ).withColumn("is_train", lit(is_train))

    assigned_df = materialise(
        assign_cells(examples.training, True).unionByName(
            assign_cells(examples.held_out, False)
        )
    )
    cell_stats = _compute_cell_stats(assigned_df, width)
    atlas = atlas.with_true_boxes(cell_stats)
    training = CellAssignment(
        assigned_df.where("is_train").drop("is_train"),
        _counts_by_cell(cell_stats, "residents"),
    )
    training = _drop_excess_duplicates(
        training, k, crowded_from=_SKEW_FACTOR * sizing.cell_rows
    )
    queries = CellAssignment(
        assigned_df.where("NOT is_train").drop("is_train"),
        _counts_by_cell(cell_stats, "queries"),
    )

    if all(len(index.tree.leaves()) == 1 for index in atlas.spaces.values()):
        probes = CellAssignment(
            _with_unbounded_radius(queries.rows, atlas), queries.counts
        )
        # Tiles are as large as memory allows, but small enough for every core to get one.
        tiles_per_side = math.ceil(
            math.sqrt(
                assigned_df.sparkSession.sparkContext.defaultParallelism
                / len(atlas.spaces)
            )
        )
        balanced_rows = max(
            math.ceil(max(training.counts.values()) / tiles_per_side),
            min(sizing.tile_rows, _MIN_CELL_ROWS),
        )
        return _search_tiles(
            training, probes, min(balanced_rows, _MAX_TILE_VALUES // width), atlas
        )

    resolved_df, probes = _search_closest_cells(
        training, queries, sizing.tile_rows, atlas, arrays
    )
    if not probes.counts:
        return resolved_df
    return resolved_df.unionByName(
        _search_tiles(training, probes, sizing.tile_rows, atlas).select(
            resolved_df.columns
        )
    )


def _search_closest_cells(
    residents: CellAssignment,
    queries: CellAssignment,
    tile_rows: int,
    atlas: SpatialIndex,
    arrays: Sequence[str],
) -> tuple[DataFrame, CellAssignment]:
    """Search each query's closest cell, returning the final results and the probes for unresolved queries."""
    atlas = atlas.without_borders(
        [cell for cell, count in residents.counts.items() if count > tile_rows]
    )
    neighbour_schema = StructType.fromDDL(NEIGHBOUR_SCHEMA)
    probe_schema = StructType.fromDDL(PROBE_SCHEMA)
    combined_schema = StructType(
        [neighbour_schema[name] for name in ("model_id", *arrays)] + probe_schema.fields
    )
    arrow_schema = to_arrow_schema(combined_schema)

    def search_tile(
        tile_training: pa.Table, tile_queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in atlas.settle(tile_training, tile_queries, arrays):
            null_columns = {
                field.name: pa.nulls(len(batch), field.type) for field in arrow_schema
            }
            yield pa.record_batch(
                null_columns | dict(zip(batch.column_names, batch.columns)),
                arrow_schema,
            )

    with_halos = residents._replace(copier=atlas.copy_over_borders)
    results_df = materialise(
        apply_to_tiles(
            with_halos,
            queries,
            tile_rows,
            search_tile,
            combined_schema.toDDL(),
            whole_cell=False,
        )
    )
    resolved_df = results_df.where("cell IS NULL").select(*NEIGHBOUR_KEY, *arrays)
    return resolved_df, _with_cell_counts(
        results_df.where("cell IS NOT NULL").select(probe_schema.names)
    )


def _approximate_search(
    examples: Examples, sample: pa.Table, atlas: SpatialIndex, sizing: _PartitionSizing
) -> DataFrame:
    """Run the approximate search, sampling to detect skew from duplicates and cells with too many queries for a tile."""
    training = examples.training
    sample_counts = Counter(
        cell
        for batch in atlas.place(sample.to_batches())
        for cell in batch["cell"].to_pylist()
    )
    if (
        max(sample_counts.values(), default=0)
        >= _SKEW_FACTOR * sizing.sample_rows_per_cell
    ):
        training = _keep_first_k_duplicates(training, atlas.k)
    query_sample = _sample_by_hash(examples.held_out, sizing.sampled_share)
    query_counts = _with_cell_counts(
        query_sample.mapInArrow(atlas.place, f"{query_sample.schema.toDDL()}, cell int")
    ).counts
    tile_counts = np.zeros(
        sum(len(index.tree.axis) for index in atlas.spaces.values()), np.int64
    )
    for cell in (
        first_cell + leaf
        for first_cell, tree, _ in atlas.spaces.values()
        for leaf in tree.leaves()
    ):
        tile_counts[cell] = (
            query_counts.get(cell, 0) / sizing.sampled_share // sizing.tile_rows + 1
        )
    return search_own_cells(
        training, _with_unbounded_radius(examples.held_out, atlas), atlas, tile_counts
    )


def _with_unbounded_radius(queries: DataFrame, atlas: SpatialIndex) -> DataFrame:
    radii_by_block = array_literal(
        np.where(atlas.roles.holds_out.T, np.inf, NOT_QUERIED).tolist(), "array<double>"
    )
    return queries.selectExpr("*", f"{radii_by_block}[block_no] AS reach")


def _search_tiles(
    residents: CellAssignment,
    visitors: CellAssignment,
    tile_rows: int,
    atlas: SpatialIndex,
) -> DataFrame:
    k = atlas.k
    candidates_df = apply_to_tiles(
        residents, visitors, tile_rows, atlas.search, NEIGHBOUR_SCHEMA
    )
    num_tile_probes = sum(
        count * math.ceil(residents.counts[cell] / tile_rows)
        for cell, count in visitors.counts.items()
    )
    max_pairs = num_tile_probes * int(atlas.roles.holds_out.sum(axis=0).max()) * k
    num_buckets = max(1, math.ceil(max_pairs / _MERGED_PAIRS))
    bucketed_df = candidates_df.withColumn(
        "bundle", expr(f"int(pmod(xxhash64(row_id), {num_buckets}))")
    )
    return group_round_robin(bucketed_df, "bundle", num_buckets).applyInArrow(
        lambda candidates: merge_neighbours(candidates, k), NEIGHBOUR_SCHEMA
    )


def _drop_excess_duplicates(
    residents: CellAssignment, k: int, crowded_from: int
) -> CellAssignment:
    skewed_cells = [
        cell for cell, count in residents.counts.items() if count >= crowded_from
    ]
    if not skewed_cells:
        return residents
    is_skewed = f"cell IN ({', '.join(map(str, skewed_cells))})"
    capped_df = materialise(
        _keep_first_k_duplicates(residents.rows.where(is_skewed), k)
    )
    rows = residents.rows.where(f"NOT {is_skewed}").unionByName(capped_df)
    return CellAssignment(
        rows, {**residents.counts, **_with_cell_counts(capped_df).counts}
    )


def _keep_first_k_duplicates(training: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` rows per cohort, block and vector. Spark also limits before the shuffle, avoiding skew."""
    ranked_df = training.selectExpr(
        "*", f"row_number() {over(['cohort', 'block_no', 'vector'], 'row_id')} AS copy"
    )
    return ranked_df.where(f"copy <= {k}").drop("copy")


def _with_cell_counts(rows: DataFrame) -> CellAssignment:
    return CellAssignment(
        rows, _counts_by_cell(rows.groupBy("cell").count().toArrow(), "count")
    )


class _PartitionSizing(NamedTuple):
    """Target row counts for the sample, cells and tiles."""

    sample_rows_per_cell: int
    cell_rows: int
    tile_rows: int

    @property
    def sampled_share(self) -> float:
        """The fraction of rows to sample."""
        return min(self.sample_rows_per_cell / self.cell_rows, 1.0)


def _choose_partition_sizing(
    examples: Examples, k: int, target_rows: int
) -> _PartitionSizing:
    """Choose partition sizes: smaller cells on small tables to use all cores, larger on huge ones to bound the sample."""
    spark = examples.table.sparkSession
    width = len(examples.features)
    total_rows = int(sum(sizes.sum() for sizes in examples.block_sizes.values()))
    samples_per_cell = max(_SAMPLE_ROWS_PER_CELL, 4 * k)
    balanced_rows = max(
        _MIN_CELL_ROWS, 3 * total_rows // (2 * spark.sparkContext.defaultParallelism)
    )
    cell_rows = max(
        min(target_rows, balanced_rows),
        total_rows * samples_per_cell * width // _MAX_SAMPLE_VALUES,
    )
    return _PartitionSizing(
        samples_per_cell,
        cell_rows,
        min(_SKEW_FACTOR * cell_rows, _MAX_TILE_VALUES // width),
    )


def _sample_by_hash(rows: DataFrame, share: float) -> DataFrame:
    return rows.where(xxhash64("row_id", "cohort") < lit((share - 0.5) * 2.0**64))


def _build_cohort_indexes(
    examples: Examples, sample: pa.Table, k: int, sizing: _PartitionSizing, exact: bool
) -> dict[int, CohortIndex]:
    width = len(examples.features)
    sample_fraction = sizing.sampled_share
    train_masks = examples.roles.trains
    points = to_matrix(sample["vector"], width)
    rows_by_cohort = dict(group_indices_by_value(column(sample, "cohort")))

    indexes, first_cell = {}, 0
    for cohort, sizes in examples.block_sizes.items():
        cohort_sample = (
            points[rows_by_cohort[cohort]]
            if cohort in rows_by_cohort
            else np.zeros((1, width))
        )
        distinct = np.unique(cohort_sample, axis=0)
        tree, leaves = build_kd_tree(distinct, sizing.sample_rows_per_cell, k)
        trial_queries = distinct[:: math.ceil(len(distinct) / _TRIAL_POINTS)]
        radii = np.zeros(len(tree.axis))
        for leaf in set(tree.home(trial_queries)) if exact else leaves:
            radii[leaf] = estimate_search_radius(
                distinct[leaves[leaf]], sample_fraction, k
            )
        num_probes = sum(
            len(indices)
            for _, indices in tree.near(trial_queries, radii[tree.home(trial_queries)])
        )
        if exact:
            if num_probes > _FUTILE_FRACTION * len(trial_queries) * len(leaves):
                tree, leaves = build_kd_tree(distinct, len(distinct), k)
            # The fold with the fewest training rows has the farthest neighbours.
            sampled_k = (
                k
                * sample_fraction
                * sizes.sum()
                / min(filter(None, train_masks @ sizes))
            )
            points_by_leaf = {
                leaf: distinct[indices] for leaf, indices in leaves.items()
            }
            halos = compute_halo_widths(
                tree,
                points_by_leaf,
                cohort_sample,
                sampled_k,
                sample_fraction * sizing.tile_rows,
            )
        else:
            tree, halos = (
                tree.gapless(),
                estimate_halo_ratio(k, sizing.cell_rows, width) * radii,
            )
        indexes[cohort] = CohortIndex(first_cell, tree, halos)
        first_cell += len(tree.axis)
    return indexes


def _compute_cell_stats(assigned_df: DataFrame, width: int) -> pa.Table:
    def build_bound_expr(agg_func: str) -> str:
        return array_expr(
            f"{agg_func}(if(is_train, vector[{axis}], NULL))" for axis in range(width)
        )

    count_exprs = (
        "count_if(is_train) AS residents",
        "count_if(NOT is_train) AS queries",
    )
    bound_exprs = (
        f"{build_bound_expr('min')} AS low",
        f"{build_bound_expr('max')} AS high",
    )
    return (
        assigned_df.groupBy("cohort", "cell")
        .agg(*map(expr, count_exprs + bound_exprs))
        .toArrow()
    )


def _counts_by_cell(table: pa.Table, count_col: str) -> dict[int, int]:
    return {
        cell: count
        for cell, count in zip(table["cell"].to_pylist(), table[count_col].to_pylist())
        if count
    }
