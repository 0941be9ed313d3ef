"""Train exact decision trees for many models at once.

Large nodes are split level by level across the cluster. Once a node is small enough, a single task grows
its subtree (following Panda et al., "PLANET", 2009). One job can therefore handle skewed data, such as one
producer with a third of all rows and thousands with a dozen each, and no task holds more than
``spark.foldsmith.subtreeRows`` rows.

Four optimisations reduce the number of passes. A level is aggregated for all folds in one scan. Trees that
differ only in minimum leaf size share a node and its rows as long as they choose the same splits;
``variants`` is the bitmask of those trees. Other limits only truncate a tree, so they are applied afterwards
by pruning. Held-out rows are routed alongside the training rows without affecting any split, which scores
every node without a prediction pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from foldsmith.functions.categories import decode_category
from foldsmith.functions.sql import array_literal, array_expr, literal
from foldsmith.limits import GROUP_VALUES, SUBTREE_ROWS
from foldsmith.models.examples import Examples
from foldsmith.models.trees.chunks import (
    PACKET_COLUMN,
    block_sizes,
    decode_chunks,
    store_chunks,
)
from foldsmith.models.trees.crown import (
    HELD_OUT_LABEL,
    TRAINING_LABEL,
    PartialTrees,
    Node,
)
from foldsmith.models.trees.pruning import prune_trees
from foldsmith.models.trees.rules import ROOT, GrowthConfig, TreeLimits, SplitStrategy
from foldsmith.models.trees.splits import (
    candidate_splits,
    shortlist_splits,
    build_histogram,
    histogram_splits,
)
from foldsmith.models.trees.subtrees import NODE_KEY, NODE_SCHEMA, grow_subtrees
from foldsmith.operators.duplicates import collapse_copies
from foldsmith.operators.joins import skew_safe_join, union_all
from foldsmith.operators.ordering import mark_first_best, over
from foldsmith.sources.scratch import (
    ScratchScope,
    lean_scope,
    release,
    materialise,
    materialise_with_metrics,
)

# The variants of one batch must fit in an integer bitmask.
_VARIANTS_PER_BATCH = 31

# Levels with up to this many large nodes send their splits to every task; wider levels join them to the rows.
_LISTED_NODES = 20_000
_ROUTING_COLUMNS = (
    "n",
    "position",
    "threshold",
    "child_variants",
    "left_bound",
    "right_bound",
)

# Deduplication is only worth the shuffle if at most this fraction of the rows remains.
_MERGED_FRACTION = 0.5

# Minimum row count at which chunked storage is worth the extra pass through Python.
_CHUNKED_ROWS = 500_000

# Each fold shuffles its own copy of a row to its small nodes. Keep about this many copies on disk at a time.
_COPIES_AT_ONCE = 4

_LEVELS_BETWEEN_STASHES = 6
_TASKS_PER_CORE = 4
_SUBTREES_PER_TASK = 2
_MIN_TASK_ROWS = 5_000

# Roots above this fraction of the subtree row limit are split across the cluster, so a single tree uses multiple cores.
_ROOT_FRACTION = 0.1

# Maps the rows of a level to its nodes and their candidate splits.
_LevelAggregator = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def fit_trees(
    examples: Examples, style: SplitStrategy, settings: Sequence[TreeLimits]
) -> DataFrame:
    """Fit one tree per ``model_id`` and setting (``grid_order``) and return a table of nodes.

    Each node has a ``node_path``, ``depth``, training row count ``n``, ``majority`` class, the maps
    ``class_counts`` and ``held_out_counts``, and, unless it is a leaf, a ``feature`` and a ``threshold``.
    If there are many duplicate rows, they are first collapsed into rows with a ``weight``, unless the examples
    already have that column. This reduces categorical data of any size to its few distinct patterns.
    """
    node_dfs = []
    for min_leaves in batched(
        sorted({limits.min_leaf for limits in settings}), _VARIANTS_PER_BATCH
    ):
        grid_indices = [
            index
            for index, limits in enumerate(settings)
            if limits.min_leaf in min_leaves
        ]
        nodes = _fit_variants(
            examples, style, [settings[index] for index in grid_indices]
        )
        node_dfs.append(
            nodes.withColumn(
                "grid_order", expr(f"{array_literal(grid_indices, 'int')}[grid_order]")
            )
        )
    return union_all(node_dfs)


def _fit_variants(
    examples: Examples, style: SplitStrategy, settings: Sequence[TreeLimits]
) -> DataFrame:
    max_depths = [limits.max_depth for limits in settings]
    growth = GrowthConfig(
        style=style,
        classes=examples.classes or (0,),
        width=len(examples.features),
        min_leaves=tuple(sorted({limits.min_leaf for limits in settings})),
        min_split=min(limits.min_split for limits in settings),
        max_depth=None if None in max_depths else max(max_depths),
    )
    classes_expr = array_expr(map(str, growth.classes))
    unpruned_nodes = _grow(*_build_weighted_examples(examples), growth).selectExpr(
        "model_id",
        "node_path",
        "parent_n",
        "n",
        "majority",
        "threshold",
        f"{array_expr(map(str, growth.min_leaves))}[variant] AS min_leaf",
        "length(node_path) - 1 AS depth",
        f"map_from_arrays({classes_expr}, class_counts) AS class_counts",
        f"map_from_arrays({classes_expr}, held_out_counts) AS held_out_counts",
        f"{decode_category('position', examples.features)} AS feature",
    )
    return prune_trees(unpruned_nodes, settings)


def _build_weighted_examples(examples: Examples) -> tuple[Examples, DataFrame]:
    """Return the examples used by any fold, with a ``weight``, and their stored form (plain rows or chunks)."""
    dedup_columns = ["cohort", "block_no", "label", "vector"]
    num_features = len(examples.features)
    rows = examples.used.withColumn("block_no", expr("int(block_no)"))
    if "weight" in rows.columns:
        stored_df = materialise(
            rows.selectExpr(*dedup_columns, "row_id", "bigint(weight) AS weight")
        )
        return replace(examples, table=stored_df), stored_df
    rows = rows.selectExpr(*dedup_columns, "row_id", "1L AS weight")
    if examples.table.count() < _CHUNKED_ROWS:
        distinct_count_expr = (
            f"approx_count_distinct(xxhash64({', '.join(dedup_columns)}))"
        )
        stored_df, row_count, distinct_count = materialise_with_metrics(
            rows, "count(*)", distinct_count_expr
        )
        plain_df = stored_df
    else:
        stored_df = store_chunks(rows, num_features)
        row_count, distinct_count = stored_df.selectExpr(
            "coalesce(sum(size), 0)", "coalesce(sum(patterns), 0)"
        ).first()
        plain_df = decode_chunks(stored_df, num_features, rows.schema)
    if distinct_count > _MERGED_FRACTION * row_count:
        return replace(examples, table=plain_df), stored_df
    deduplicated_df = materialise(
        collapse_copies(plain_df, "row_id", dedup_columns).withColumnRenamed(
            "copies", "weight"
        )
    )
    release(stored_df)
    return replace(examples, table=deduplicated_df), deduplicated_df


def _count_stored_rows(stored_df: DataFrame) -> int:
    return (
        stored_df.selectExpr("sum(size)").first()[0]
        if PACKET_COLUMN in stored_df.columns
        else stored_df.count()
    )


def _grow(examples: Examples, stored_df: DataFrame, growth: GrowthConfig) -> DataFrame:
    max_subtree_rows = SUBTREE_ROWS.of(examples.table.sparkSession)
    root_exprs = (
        f"{growth.all_variants} AS variants",
        f"{literal(ROOT)} AS node_path",
        "0L AS parent_n",
    )
    rows = examples.dealt.selectExpr("*", *root_exprs)
    is_large = f"count > {_ROOT_FRACTION * max_subtree_rows}"
    sizes = (
        materialise(block_sizes(stored_df))
        if PACKET_COLUMN in stored_df.columns
        else stored_df.withColumn("size", lit(1))
    )
    roots = (
        replace(examples, table=sizes)
        .dealt.groupBy("model_id")
        .agg(F.sum("size").alias("count"))
    )
    root_stats = roots.selectExpr(
        f"count_if({is_large})",
        f"coalesce(sum(if({is_large}, 0, count)), 0)",
        "max(count)",
    )
    large_root_count, small_row_count, largest = root_stats.first()
    if not large_root_count:
        return _grow_small_subtrees(rows, growth, small_row_count)

    def flag_large_roots() -> DataFrame:
        flags = materialise(
            roots.where(is_large).selectExpr("model_id", "true AS is_large")
        )
        return skew_safe_join(
            rows, flags, ["model_id"], "left", large_root_count
        ).fillna({"is_large": False})

    if large_root_count > _LISTED_NODES:
        return _grow_by_join(flag_large_roots(), growth, 0, largest, rows.count())
    large_roots = [
        Node(model_id, growth.all_variants, ROOT, 0, size)
        for model_id, size in roots.where(is_large).collect()
    ]
    nodes = _grow_by_lookup(
        stored_df, PartialTrees(growth, examples.roles), large_roots
    )
    return (
        nodes.unionByName(
            _grow_small_subtrees(
                flag_large_roots().where("NOT is_large"), growth, small_row_count
            )
        )
        if small_row_count
        else nodes
    )


def _tasks(rows: DataFrame, size: int) -> int:
    """Choose the task count for ``size`` rows. Subtrees vary in size, so load balancing needs a few tasks per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_subtree_rows = SUBTREE_ROWS.of(rows.sparkSession)
    return max(
        min(_TASKS_PER_CORE * cores, size // _MIN_TASK_ROWS),
        size // (_SUBTREES_PER_TASK * max_subtree_rows),
        1,
    )


def _grow_small_subtrees(rows: DataFrame, growth: GrowthConfig, size: int) -> DataFrame:
    """Grow the subtrees of small nodes from about ``size`` rows that already have a node key."""

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return grow_subtrees(batches, growth)

    by_node = rows.repartition(_tasks(rows, size), *NODE_KEY).sortWithinPartitions(
        *NODE_KEY
    )
    return by_node.mapInArrow(grow_partition, from_arrow_schema(NODE_SCHEMA))


def _grow_by_lookup(
    rows: DataFrame, crown: PartialTrees, large_nodes: list[Node]
) -> DataFrame:
    """Grow trees from large roots, using rows stored once for all folds and variants.

    Each row is routed by looking up the splits of earlier levels, which is cheaper than rewriting it at every
    level. The rows are still rewritten periodically, sorted by node. Each task then sees only a few nodes, which
    keeps map-side aggregation effective, and the rows of small nodes are never scanned again.
    """
    growth = crown.growth
    max_subtree_rows = SUBTREE_ROWS.of(rows.sparkSession)
    node_dfs, small_nodes, depth = [], [], 0
    while 0 < len(large_nodes) <= _LISTED_NODES:
        with ScratchScope() as scope:
            level = scope.keep(
                _split_level(
                    rows,
                    growth,
                    partial(_aggregate_listed_nodes, crown=crown, nodes=large_nodes),
                )
            )
        node_dfs.append(level.select(*NODE_SCHEMA.names))
        children, depth = crown.extend(level), depth + 1
        # Nodes at the depth limit only need counts, so their rows do not have to be shuffled to one task.
        size_threshold = max_subtree_rows if growth.may_split_at(depth) else -1
        large_nodes = [node for node in children if node.size > size_threshold]
        small_nodes += [node for node in children if node.size <= size_threshold]
        should_continue = 0 < len(large_nodes) <= _LISTED_NODES
        should_repartition = (
            should_continue
            and depth % _LEVELS_BETWEEN_STASHES == 0
            and growth.may_split_at(depth)
        )
        if small_nodes and (should_repartition or not should_continue):
            node_dfs += _finish_small(rows, crown, small_nodes)
            small_nodes = []
        if should_repartition:
            num_partitions = _tasks(
                rows,
                min(_count_stored_rows(rows), sum(node.size for node in large_nodes)),
            )
            rows = store_chunks(
                crown.regroup(rows, large_nodes, num_partitions, max_subtree_rows),
                growth.width,
            )
    if large_nodes:
        sizes = [node.size for node in large_nodes]
        routed_rows = crown.deal(rows, large_nodes).withColumn("is_large", lit(True))
        node_dfs.append(
            _grow_by_join(
                materialise(routed_rows), growth, depth, max(sizes), sum(sizes)
            )
        )
    return union_all(node_dfs)


def _finish_small(
    rows: DataFrame, crown: PartialTrees, small: Sequence[Node]
) -> list[DataFrame]:
    """Grow the subtrees of small nodes in batches of a few folds, releasing shuffle data between batches."""
    spark = rows.sparkSession
    total_rows = sum(node.size for node in small)
    node_dfs = []
    cluster_row_capacity = (
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism * SUBTREE_ROWS.of(spark)
    )
    num_batches = (
        1
        if total_rows <= cluster_row_capacity
        else math.ceil(
            total_rows
            / max(cluster_row_capacity, _COPIES_AT_ONCE * _count_stored_rows(rows))
        )
    )
    for nodes in batched(
        sorted(small, key=lambda node: node.model_id or 0),
        math.ceil(len(small) / num_batches),
    ):
        num_partitions = min(_tasks(rows, sum(node.size for node in nodes)), len(nodes))
        with lean_scope(spark) as scope:
            node_dfs.append(scope.keep(crown.finish(rows, nodes, num_partitions)))
    return node_dfs


def _grow_by_join(
    rows: DataFrame, growth: GrowthConfig, depth: int, largest: int, size: int
) -> DataFrame:
    """Grow trees from ``size`` rows already assigned to nodes at ``depth``.

    This is the join-based equivalent of :func:`_grow_by_lookup` and supports any number of nodes.
    """
    max_subtree_rows = SUBTREE_ROWS.of(rows.sparkSession)
    levels = []
    small_row_dfs = []
    while True:
        aggregator = partial(
            _aggregate_level, growth=growth, depth=depth + len(levels), largest=largest
        )
        with ScratchScope() as scope:
            level = scope.keep(_split_level(rows.where("is_large"), growth, aggregator))
        routed_rows, large_node_count, largest = _route_by_join(
            rows, level, max_subtree_rows
        )
        levels.append(level.select(*NODE_SCHEMA.names))
        rows = _descend(routed_rows, growth.style, max_subtree_rows)
        if not large_node_count:
            return union_all(
                [
                    *levels,
                    _grow_small_subtrees(
                        union_all([*small_row_dfs, rows]), growth, size
                    ),
                ]
            )
        if len(levels) % _LEVELS_BETWEEN_STASHES == 0:
            rows = materialise(
                rows.repartitionByRange(*NODE_KEY, "row_id"), partition_by=["is_large"]
            )
            small_row_dfs.append(rows.where("NOT is_large"))
            rows = rows.where("is_large")


def _describe_nodes(rows: DataFrame, growth: GrowthConfig) -> DataFrame:
    """Compute class counts and the majority class per node and variant. Each input row represents ``size`` rows."""

    def class_count_exprs(condition: str) -> list[str]:
        return [
            f"sum(if({condition} AND label = {label}, weight, 0))"
            for label in growth.classes
        ]

    def first_seen_expr(label: int) -> str:
        return (
            f"min(if(is_train AND label = {label}, row_id, NULL))"
            if growth.style.first_seen_wins
            else "0"
        )

    class_sort_keys = array_expr(
        f"named_struct('rarity', -{count_expr}, 'seen', {first_seen_expr(label)}, 'label', {label})"
        for label, count_expr in zip(growth.classes, class_count_exprs("is_train"))
    )
    return (
        rows.groupBy(*NODE_KEY)
        .agg(
            expr("max(parent_n) AS parent_n"),
            expr("sum(if(is_train, weight, 0)) AS n"),
            expr("sum(if(is_train, 0, size)) AS held_out_rows"),
            expr(f"{array_expr(class_count_exprs('is_train'))} AS class_counts"),
            expr(f"{array_expr(class_count_exprs('NOT is_train'))} AS held_out_counts"),
            expr(f"array_min({class_sort_keys}).label AS majority"),
        )
        .selectExpr(
            "*", f"explode(sequence(0, {len(growth.min_leaves) - 1})) AS variant"
        )
        .where("n > 0 AND bit_get(variants, variant) = 1")
    )


def _aggregate_level(
    rows: DataFrame, growth: GrowthConfig, depth: int, largest: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of one level and their candidate splits.

    For very large nodes the histogram must be materialised anyway, so it also counts the labels and the rows are
    scanned once. For smaller nodes, a second scan is cheaper than writing a histogram that may be as large as the data.
    """
    split_row_filter = f"is_train AND {growth.may_split_at(depth)}"
    if largest <= GROUP_VALUES.of(rows.sparkSession):
        candidates = candidate_splits(
            rows.where(split_row_filter),
            NODE_KEY,
            growth.classes,
            growth.style,
            largest,
        )
        return _describe_nodes(rows.withColumn("size", lit(1)), growth), candidates

    all_positions = array_expr(map(str, [TRAINING_LABEL, *range(growth.width)]))
    label_position = f"array(if(is_train, {TRAINING_LABEL}, {HELD_OUT_LABEL}))"
    exploded_df = rows.withColumn(
        "position",
        expr(f"explode(if({split_row_filter}, {all_positions}, {label_position}))"),
    )
    exploded_df = exploded_df.withColumn(
        "value", expr("if(position < 0, label, vector[position])")
    )
    agg_exprs = (
        "sum(weight) AS weight",
        "min(if(position < 0, row_id, NULL)) AS row_id",
        "max(parent_n) AS parent_n",
    )
    return _read_histogram(
        build_histogram(exploded_df, NODE_KEY, growth.classes, *agg_exprs),
        growth,
        largest,
    )


def _aggregate_listed_nodes(
    rows: DataFrame, crown: PartialTrees, nodes: Sequence[Node]
) -> tuple[DataFrame, DataFrame]:
    return _read_histogram(
        crown.histogram(rows, nodes), crown.growth, max(node.size for node in nodes)
    )


def _read_histogram(
    histogram: DataFrame, growth: GrowthConfig, largest: int
) -> tuple[DataFrame, DataFrame]:
    histogram, bin_count = materialise_with_metrics(
        histogram, "count_if(position >= 0)"
    )
    label_histogram = histogram.where("position < 0").selectExpr(
        "*", f"position = {TRAINING_LABEL} AS is_train", "int(value) AS label"
    )
    feature_histogram = histogram.where("position >= 0").drop(
        "weight", "row_id", "parent_n"
    )
    candidates = histogram_splits(
        feature_histogram, NODE_KEY, growth.classes, growth.style, largest, bin_count
    )
    return _describe_nodes(label_histogram, growth), candidates


def _split_level(
    rows: DataFrame, growth: GrowthConfig, count: _LevelAggregator
) -> DataFrame:
    """Return the large nodes of one level with their best splits and child sizes."""
    nodes, candidates = count(rows)
    variant_key = [*NODE_KEY, "variant"]
    # Add a "no split" candidate per node. It carries the node statistics, which a window copies to the best candidate.
    no_split_candidates = nodes.selectExpr(
        *variant_key,
        "-1D AS gain",
        f"struct({', '.join(nodes.drop(*variant_key).columns)}) AS node",
    )
    all_candidates = no_split_candidates.unionByName(
        shortlist_splits(candidates, NODE_KEY, growth.min_leaves),
        allowMissingColumns=True,
    )
    all_candidates = all_candidates.repartition(*NODE_KEY).withColumn(
        "node", expr(f"any_value(node, true) {over(variant_key)}")
    )
    can_split = f"n >= {growth.min_split} AND array_max(class_counts) < n"
    split_window = over([*NODE_KEY, "position", "threshold"])
    return (
        mark_first_best(all_candidates, variant_key, "gain", ["position", "threshold"])
        .where("is_best AND node IS NOT NULL")
        .select("*", "node.*")
        .withColumns(
            {
                name: expr(f"if({can_split}, {name}, NULL)")
                for name in ("position", "threshold")
            }
        )
        .selectExpr(
            *NODE_SCHEMA.names,
            "variants",
            f"bit_or(shiftleft(1, variant)) {split_window} AS child_variants",
            f"position IS NOT NULL AND variant = min(variant) {split_window} AS is_route",
            # In the worst case, all of a node's held-out rows go to the same child.
            "left_size + held_out_rows AS left_bound",
            "right_size + held_out_rows AS right_bound",
        )
    )


def _route_by_join(
    rows: DataFrame, level: DataFrame, max_subtree_rows: int
) -> tuple[DataFrame, int, int]:
    """Return the rows joined to their nodes' splits, the number of large children, and the largest child size.

    A row is duplicated only when variants choose different splits for its node.
    """
    routes = level.where("is_route").select(*NODE_KEY, *_ROUTING_COLUMNS)
    large_count_expr = f"count_if(left_bound > {max_subtree_rows}) + count_if(right_bound > {max_subtree_rows})"
    route_stats = routes.selectExpr(
        "count(*)", large_count_expr, "max(greatest(left_bound, right_bound))"
    )
    route_count, large_child_count, largest = route_stats.first()
    return (
        skew_safe_join(rows, routes, NODE_KEY, "left", fact_bound=route_count),
        large_child_count,
        largest,
    )


def _descend(
    routed_rows: DataFrame, style: SplitStrategy, max_subtree_rows: int
) -> DataFrame:
    """Assign rows to child nodes using their joined splits, and drop rows that have reached a leaf."""
    return (
        routed_rows.where("position IS NOT NULL OR NOT is_large")
        .selectExpr(
            "*",
            f"vector[position] <= threshold + if(is_train, 0D, {literal(style.slack)}) AS goes_left",
        )
        .selectExpr(
            "model_id",
            "is_train",
            "row_id",
            "label",
            "vector",
            "weight",
            "coalesce(child_variants, variants) AS variants",
            "if(position IS NULL, node_path, concat(node_path, if(goes_left, 'L', 'R'))) AS node_path",
            "coalesce(n, parent_n) AS parent_n",
            f"(if(goes_left, left_bound, right_bound) > {max_subtree_rows}) IS TRUE AS is_large",
        )
    )
