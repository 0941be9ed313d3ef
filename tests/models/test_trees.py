"""Check that distributed and single-task tree training match a brute-force reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from foldsmith import limits
from foldsmith.models.examples import Examples
from foldsmith.models.trees import growth, subtrees
from foldsmith.models.trees.growth import fit_trees
from foldsmith.models.trees.leave_one_out import leave_one_out
from foldsmith.models.trees.reports import compute_tree_metrics
from foldsmith.models.trees.rules import (
    ENTROPY_TREE,
    GINI_TREE,
    GrowthConfig,
    TreeLimits,
)
from foldsmith.operators.folds import outer_folds
from foldsmith.sources.scratch import materialise
from foldsmith.sources.tables import create_literal_table
from tests.support.brute_force import Sample, grow_tree, tree_to_rows, tree_predictions
from tests.support.compare import assert_same_rows, collect_as_map, collect_records

FEATURES = ("a", "b", "c")
SCHEMA = "id int, a double, b double, c double, y int, is_train boolean"
SETTINGS = (
    TreeLimits(6),
    TreeLimits(5, 2, 9),
    TreeLimits(6, 25),
    TreeLimits(6, 2, leaf_budget=4),
    TreeLimits(0),
)


def make_tied_rows(num_rows=240):
    """Generate rows prone to gain and majority ties: low cardinality, a duplicate feature, NaNs and a rare class."""
    rng = np.random.default_rng(8)
    a = rng.integers(0, 9, num_rows) / 10
    b = np.where(rng.random(num_rows) < 0.15, np.nan, rng.integers(0, 30, num_rows))
    y = np.where(
        b >= 29, 7, rng.random(num_rows) < 0.3 + 0.4 * np.isnan(b) + 0.2 * (a > 0.5)
    )
    return list(
        zip(
            rng.permutation(num_rows).tolist(),
            a.tolist(),
            b.tolist(),
            a.tolist(),
            y.tolist(),
            rng.random(num_rows) < 0.8,
        )
    )


@pytest.mark.parametrize("style", [ENTROPY_TREE, GINI_TREE], ids=["entropy", "gini"])
@pytest.mark.parametrize(
    "subtree_rows", [10, 100_000], ids=["by the cluster", "in one task"]
)
def test_trees_match_brute_force(spark, style, subtree_rows, monkeypatch):
    # Route the upper levels by lookup and the lower levels by join.
    monkeypatch.setattr(growth, "_LISTED_NODES", 6)
    session = spark.newSession()
    session.conf.set(limits.SUBTREE_ROWS.key, subtree_rows)
    session.conf.set(limits.GROUP_VALUES.key, 2 * subtree_rows)
    df = create_literal_table(session, make_tied_rows(), SCHEMA)
    train, test = (
        Sample.of(collect_records(df.where(predicate)), "id", FEATURES, "y")
        for predicate in ("is_train", "NOT is_train")
    )
    trees = [grow_tree(train, style, params) for params in SETTINGS]
    expected = [
        {"grid_order": grid_order, **row}
        for grid_order, tree in enumerate(trees)
        for row in tree_to_rows(tree, FEATURES)
    ]

    nodes_df = materialise(
        fit_trees(Examples.of(df, "id", FEATURES, "y"), style, SETTINGS)
    )
    assert_same_rows(nodes_df.select(*expected[0]), expected)
    expected_hits = [
        (tree_predictions(tree, test, style.slack) == test.labels).sum()
        for tree in trees
    ]
    assert collect_as_map(
        compute_tree_metrics(nodes_df), "grid_order", "test_hits"
    ) == dict(enumerate(expected_hits))


def test_level_with_large_nodes_scans_rows_once(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(limits.SUBTREE_ROWS.key, 500)
    session.conf.set(limits.GROUP_VALUES.key, 100)
    rows_read = spark.sparkContext.accumulator(0)
    split_level = growth._split_level

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        growth,
        "_split_level",
        lambda df, *args: split_level(df.mapInArrow(count_rows, df.schema), *args),
    )
    rows = [(i, float(i), 0.0, 0.0, int(i >= 80), i % 4 > 0) for i in range(200)]
    nodes_df = fit_trees(
        Examples.of(create_literal_table(session, rows, SCHEMA), "id", FEATURES, "y"),
        GINI_TREE,
        [TreeLimits()],
    )
    assert collect_as_map(nodes_df, "node_path", "n") == {"T": 150, "TL": 60, "TR": 90}
    assert rows_read.value == len(rows)


def test_folds_share_one_scan_per_level(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(limits.SUBTREE_ROWS.key, 40)
    monkeypatch.setattr(growth, "_LEVELS_BETWEEN_STASHES", 2)
    row_counts, split_level = [], growth._split_level
    monkeypatch.setattr(
        growth,
        "_split_level",
        lambda *args: row_counts.append(args[0].count()) or split_level(*args),
    )
    rows = [(*row[:-1], i % 6) for i, row in enumerate(make_tied_rows())]
    df = create_literal_table(
        session, rows, "id int, a double, b double, c double, y int, block_no int"
    )
    folds = outer_folds()
    param_grid = [TreeLimits(4), TreeLimits(4, 12)]
    expected = []
    for model_id, fold in enumerate(folds):
        train = Sample.of(
            [row for row in collect_records(df) if row["block_no"] in fold.train],
            "id",
            FEATURES,
            "y",
        )
        for grid_order, params in enumerate(param_grid):
            node_rows = tree_to_rows(grow_tree(train, GINI_TREE, params), FEATURES)
            expected += [
                {"model_id": model_id, "grid_order": grid_order, **row}
                for row in node_rows
            ]
    nodes_df = fit_trees(
        Examples.of(df, "id", FEATURES, "y", folds=folds), GINI_TREE, param_grid
    )
    assert_same_rows(nodes_df.select(*expected[0]), expected)
    assert max(row_counts) == len(rows)


@pytest.mark.parametrize("style", [ENTROPY_TREE, GINI_TREE], ids=["entropy", "gini"])
def test_large_tables_are_chunked_and_subtrees_are_built_in_fold_batches(
    spark, style, monkeypatch
):
    session = spark.newSession()
    session.conf.set(limits.SUBTREE_ROWS.key, 70)
    overrides = {
        "_CHUNKED_ROWS": 100,
        "_LEVELS_BETWEEN_STASHES": 2,
        "_TASKS_PER_CORE": 0,
        "_COPIES_AT_ONCE": 1,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(growth, name, value)
    chunk_counts = []
    fold_batches = []
    split_level = growth._split_level
    finish_small = growth._finish_small
    monkeypatch.setattr(
        growth,
        "_split_level",
        lambda *args: chunk_counts.append(args[0].count()) or split_level(*args),
    )
    monkeypatch.setattr(
        growth,
        "_finish_small",
        lambda *args: fold_batches.append(finish_small(*args)) or fold_batches[-1],
    )
    rows = [(*row[:-1], i % 6) for i, row in enumerate(make_tied_rows())]
    df = create_literal_table(
        session, rows, "id int, a double, b double, c double, y int, block_no int"
    ).coalesce(2)
    folds = outer_folds()
    expected = []
    expected_hits = {}
    for model_id, fold in enumerate(folds):
        splits = (
            [row for row in collect_records(df) if row["block_no"] in blocks]
            for blocks in (fold.train, fold.held_out)
        )
        train, test = (
            Sample.of(split_rows, "id", FEATURES, "y") for split_rows in splits
        )
        tree = grow_tree(train, style, TreeLimits(4))
        expected += [
            {"model_id": model_id, **row} for row in tree_to_rows(tree, FEATURES)
        ]
        expected_hits[model_id] = (
            tree_predictions(tree, test, style.slack) == test.labels
        ).sum()
    nodes_df = materialise(
        fit_trees(
            Examples.of(df, "id", FEATURES, "y", folds=folds), style, [TreeLimits(4)]
        )
    )
    assert_same_rows(nodes_df.select(*expected[0]), expected)
    assert (
        collect_as_map(compute_tree_metrics(nodes_df), "model_id", "test_hits")
        == expected_hits
    )
    assert max(chunk_counts) == 2 and max(map(len, fold_batches)) > 1


@pytest.mark.parametrize("values", [3, 1_000], ids=["many copies", "distinct rows"])
def test_chunking_preserves_missing_values_null_cohorts_and_small_cohorts(
    spark, values, monkeypatch
):
    session = spark.newSession()
    session.conf.set(limits.SUBTREE_ROWS.key, 500)
    site_expr = "CASE WHEN id < 20 THEN 1 WHEN id % 2 = 0 THEN 4 END AS site"
    df = session.range(400).selectExpr(
        "id", site_expr, f"if(id % 9 = 0, NULL, id % {values}) AS a", "id % 7 > 3 AS y"
    )
    examples = Examples.of(df.coalesce(1), "id", "a", "y", (0, 1), cohort="site")
    unchunked_nodes = fit_trees(examples, ENTROPY_TREE, [TreeLimits(3)]).collect()
    monkeypatch.setattr(growth, "_CHUNKED_ROWS", 100)
    assert sorted(
        fit_trees(examples, ENTROPY_TREE, [TreeLimits(3)]).collect(), key=str
    ) == sorted(unchunked_nodes, key=str)


def test_min_leaf_variants_with_identical_splits_share_computation(monkeypatch):
    calls, split_level = [], subtrees._split_level
    monkeypatch.setattr(
        subtrees, "_split_level", lambda *args: calls.append(args) or split_level(*args)
    )
    root = {
        "model_id": 0,
        "variants": 7,
        "node_path": "T",
        "parent_n": 0,
        "is_train": True,
        "weight": 1,
    }
    rows = [
        {**root, "row_id": i, "label": int(i >= 8), "vector": [float(i)]}
        for i in range(20)
    ]
    config = GrowthConfig(GINI_TREE, (0, 1), 1, (1, 2, 8), 2, None)
    nodes = pa.Table.from_batches(
        subtrees.grow_subtrees([pa.RecordBatch.from_pylist(rows)], config)
    )
    assert sorted(nodes["n"].to_pylist()) == [8] * 3 + [12] * 3 + [20] * 3
    assert len(calls) == 2


def test_shallow_trees_on_large_cohorts_skip_deduplication_shuffle(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(limits.SUBTREE_ROWS.key, 500)
    monkeypatch.delattr(growth, "collapse_copies")
    monkeypatch.delattr(growth, "_tasks")
    df = session.range(400).selectExpr(
        "id", "if(id % 2 = 0, 4, NULL) AS site", "id AS a", "id >= 100 AS y"
    )
    nodes_df = fit_trees(
        Examples.of(df, "id", "a", "y", (0, 1), cohort="site"),
        GINI_TREE,
        [TreeLimits(1)],
    )
    expected = {
        (site, path, n)
        for site in (4, None)
        for path, n in (("T", 200), ("TL", 50), ("TR", 150))
    }
    assert (
        set(map(tuple, nodes_df.select("model_id", "node_path", "n").collect()))
        == expected
    )


def test_grid_supports_any_number_of_min_leaf_values(spark):
    df = create_literal_table(spark, make_tied_rows(), SCHEMA).drop("is_train")
    sample = Sample.of(collect_records(df), "id", FEATURES, "y")
    param_grid = [TreeLimits(2, min_leaf) for min_leaf in range(70, 0, -2)]
    expected = [
        {"grid_order": grid_order, **row}
        for grid_order, params in enumerate(param_grid)
        for row in tree_to_rows(grow_tree(sample, GINI_TREE, params), FEATURES)
    ]
    nodes_df = fit_trees(Examples.of(df, "id", FEATURES, "y"), GINI_TREE, param_grid)
    assert_same_rows(nodes_df.select(*expected[0]), expected)


def test_allows_zero_gain_splits(spark):
    rows = [
        (2 * a + b, float(a), float(b), 0.0, a ^ b, True)
        for a in (0, 1)
        for b in (0, 1)
    ]
    nodes_df = fit_trees(
        Examples.of(create_literal_table(spark, rows, SCHEMA), "id", FEATURES, "y"),
        ENTROPY_TREE,
        [TreeLimits()],
    )
    assert collect_as_map(nodes_df.dropna(), "node_path", "feature") == {
        "T": "a",
        "TL": "b",
        "TR": "b",
    }


def test_leave_one_out_predicts_null_for_single_row(spark):
    examples = Examples.of(
        create_literal_table(spark, [(9, 0.0, 0.0, 0.0, 1, True)], SCHEMA),
        "id",
        FEATURES,
        "y",
    )
    assert leave_one_out(examples, ENTROPY_TREE, TreeLimits()).collect() == [
        (9, 1, None, None, None, None)
    ]


@pytest.mark.parametrize(
    "wrong", [{"min_leaf": 0}, {"min_split": 1}, {"max_depth": -1}, {"leaf_budget": 0}]
)
def test_rejects_invalid_tree_limits(wrong):
    with pytest.raises(ValueError):
        TreeLimits(**wrong)
