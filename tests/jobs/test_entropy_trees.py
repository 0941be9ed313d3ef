"""Compare the lens, abalone, car and mushroom trees with a brute-force reference implementation."""

from functools import cache

import numpy as np

from foldsmith.datasets import abalone as specimens
from foldsmith.datasets import lenses as exams
from foldsmith.datasets.category_files import CARS, MUSHROOMS
from foldsmith.jobs import abalone, abalone_sql, category_trees, lenses, lenses_sql
from foldsmith.jobs.preparation_sql import assign_blocks_sql, stratified_split_sql
from foldsmith.models.trees.rules import ENTROPY_TREE, TreeLimits
from tests.support.brute_force import (
    Sample,
    argmax_with_tolerance,
    grow_tree,
    find_leaf_path,
    tree_to_rows,
    tree_accuracy,
    summarize_tree,
    tree_predictions,
)
from tests.support.compare import assert_same_rows


@cache
def lens_sample(tables):
    complete_rows = [
        row for row in tables.sql(lenses_sql.LENS_ENCODE) if None not in row.values()
    ]
    return Sample.of(complete_rows, "exam_id", exams.FEATURES, "lens_label")


@cache
def trees_without_each_exam(tables):
    sample = lens_sample(tables)
    return [
        grow_tree(sample.where(sample.ids != exam_id), ENTROPY_TREE, TreeLimits())
        for exam_id in sample.ids
    ]


@cache
def abalone_sets(tables):
    rows = tables.sql(abalone_sql.SPLIT_SPECIMENS)
    return [
        Sample.of(
            [row for row in rows if row["set_name"] == name],
            "specimen_id",
            specimens.FEATURES,
            "ring_class",
        )
        for name in ("train", "test")
    ]


def build_encoded_lines_sql(layout):
    """Build SQL that selects the labelled lines of a category file, with one encoded column per field."""
    code_columns = ", ".join(
        f"""(SELECT code FROM category_codes WHERE dataset = '{layout.dataset}' AND field_no = {field_no}
             AND category = trim(fields[{field_no}], E' \\t\\r')) AS {name}"""
        for field_no, name in enumerate(layout.fields, start=1)
    )
    lines_sql = f"(SELECT line_id, string_split(line_text, ',') AS fields FROM {layout.dataset}_lines)"
    encoded_sql = f"(SELECT line_id, {code_columns} FROM {lines_sql} WHERE len(fields) = {len(layout.fields)})"
    return f"(FROM {encoded_sql} WHERE {layout.class_field} IS NOT NULL)"


def test_lens_tree(tables):
    tables.start(
        lenses.lens_tree_fit,
        lenses.lens_tree_report,
        lenses.lens_leave_one_out,
        lenses.lens_leave_one_out_scores,
    )
    expected = [
        {"node_path": row["node_path"], "node_depth": len(row["node_path"]) - 1, **row}
        | {"threshold": row["feature"] and int(row["threshold"])}
        for row in tree_to_rows(
            grow_tree(lens_sample(tables), ENTROPY_TREE, TreeLimits()), exams.FEATURES
        )
    ]
    assert_same_rows(tables.result(lenses.lens_tree_fit), expected)


def test_lens_tree_report(tables):
    expected = []
    for name, limits in {
        "unlimited": TreeLimits(),
        "limited": TreeLimits(10, 2, leaf_budget=10),
    }.items():
        nodes = grow_tree(lens_sample(tables), ENTROPY_TREE, limits)
        accuracy = tree_accuracy(nodes, lens_sample(tables))
        expected.append(
            {
                "tree_name": name,
                **summarize_tree(nodes, exams.FEATURES),
                "accuracy": accuracy,
            }
        )
    assert_same_rows(tables.result(lenses.lens_tree_report), expected)


def test_leave_one_out_matches_one_tree_per_exam(tables):
    sample, expected = lens_sample(tables), []
    for i, nodes in enumerate(trees_without_each_exam(tables)):
        actual = int(sample.labels[i])
        predicted = nodes[find_leaf_path(nodes, sample.values[i])]["majority"]
        expected.append(
            {
                "exam_id": int(sample.ids[i]),
                "actual": actual,
                "predicted": predicted,
                "hit": actual == predicted,
            }
        )
    assert_same_rows(tables.result(lenses.lens_leave_one_out), expected)


def test_leave_one_out_trees_are_scored_on_full_dataset(tables):
    sample = lens_sample(tables)
    trees = trees_without_each_exam(tables)
    hit_counts = [
        int((tree_predictions(nodes, sample) == sample.labels).sum()) for nodes in trees
    ]
    best_exam_id = sample.ids[np.argmax(hit_counts)].item()
    expected = [
        {
            "exam_id": exam_id,
            "nodes": len(nodes),
            "hits": hit_count,
            "accuracy": hit_count / len(trees),
            "is_best": exam_id == best_exam_id,
        }
        for exam_id, nodes, hit_count in zip(sample.ids.tolist(), trees, hit_counts)
    ]
    assert_same_rows(tables.result(lenses.lens_leave_one_out_scores), expected)


def test_abalone_tree(tables):
    tables.start(
        abalone.abalone_tree_fit,
        abalone.abalone_tree_predict,
        abalone.abalone_tree_leaf_budget,
    )
    tables.start(
        abalone.abalone_tree_grid, abalone.abalone_mlp_grid, abalone.abalone_tree_vs_mlp
    )
    nodes = grow_tree(abalone_sets(tables)[0], ENTROPY_TREE, TreeLimits(8, 3))
    assert_same_rows(
        tables.result(abalone.abalone_tree_fit), tree_to_rows(nodes, specimens.FEATURES)
    )


def test_stored_abalone_tree_routes_missing_values_right(tables):
    nodes = grow_tree(abalone_sets(tables)[0], ENTROPY_TREE, TreeLimits(8, 3))
    class_by_rings = {rings: "1-7" if rings < 8 else "14+" for rings in range(1, 31)}
    class_by_rings |= {8: "8-9", 9: "8-9", 10: "10", 11: "11", 12: "12-13", 13: "12-13"}
    expected = []
    for row in tables.sql("FROM abalone_specimens"):
        values = np.array(
            [
                specimens.SEX_CODES.get(row["sex"]),
                *(row[name] for name in specimens.MEASUREMENT_COLUMNS),
            ],
            float,
        )
        leaf = find_leaf_path(nodes, np.where(np.isfinite(values), values, np.nan))
        predicted = nodes[leaf]["majority"]
        actual = class_by_rings.get(np.trunc(row["rings"] or 0))
        outcome = {
            "predicted": predicted,
            "actual": actual,
            "hit": actual and actual == predicted,
        }
        expected.append(
            {"specimen_id": row["specimen_id"], "leaf_path": leaf, **outcome}
        )
    assert_same_rows(tables.result(abalone.abalone_tree_predict), expected)


def test_each_leaf_budget_matches_reference_tree(tables):
    (train, test), node_cache, expected = abalone_sets(tables), {}, []
    for budget in range(
        1,
        (len(grow_tree(train, ENTROPY_TREE, TreeLimits(8, 3), node_cache)) + 1) // 2
        + 1,
    ):
        nodes = grow_tree(
            train, ENTROPY_TREE, TreeLimits(8, 3, leaf_budget=budget), node_cache
        )
        accuracies = {
            "train_accuracy": tree_accuracy(nodes, train),
            "test_accuracy": tree_accuracy(nodes, test),
        }
        expected.append(
            {"leaf_budget": budget, "leaves": (len(nodes) + 1) // 2, **accuracies}
        )
    assert_same_rows(tables.result(abalone.abalone_tree_leaf_budget), expected)


def test_abalone_tree_grid(tables):
    (train, test), node_cache, expected = abalone_sets(tables), {}, []
    grid = [
        (depth, min_leaf, budget)
        for depth in (8, 9)
        for min_leaf in (3, 4)
        for budget in (30, 40)
    ]
    for order, (depth, min_leaf, budget) in enumerate(grid):
        nodes = grow_tree(
            train,
            ENTROPY_TREE,
            TreeLimits(depth, min_leaf, leaf_budget=budget),
            node_cache,
        )
        summary = summarize_tree(nodes, specimens.FEATURES)
        expected.append(
            {
                "grid_order": order,
                "max_depth": depth,
                "min_leaf": min_leaf,
                "leaf_budget": budget,
            }
            | {
                name: summary[name]
                for name in (
                    "nodes",
                    "leaves",
                    "internal_nodes",
                    "leaf_labels",
                    "level_features",
                )
            }
            | {"accuracy": tree_accuracy(nodes, test)}
        )
    assert_same_rows(tables.result(abalone.abalone_tree_grid), expected)


def test_best_abalone_mlp_beats_majority_class_baseline(tables):
    (train, test), rows = abalone_sets(tables), tables.result(abalone.abalone_mlp_grid)
    assert sorted(row["grid_order"] for row in rows) == list(range(24))
    assert all(
        row["test_rows"] == len(test.ids)
        and row["accuracy"] == row["hits"] / len(test.ids)
        for row in rows
    )
    baseline = tree_accuracy(
        grow_tree(train, ENTROPY_TREE, TreeLimits(max_depth=0)), test
    )
    assert max(row["accuracy"] for row in rows) >= baseline + 0.12


def test_comparison_selects_best_config_from_each_grid(tables):
    (train, test), expected = abalone_sets(tables), []
    for family, job in (
        ("tree", abalone.abalone_tree_grid),
        ("mlp", abalone.abalone_mlp_grid),
    ):
        grid = sorted(tables.result(job), key=lambda row: row["grid_order"])
        best = grid[argmax_with_tolerance([row["accuracy"] for row in grid])]
        expected.append(
            {
                "model_family": family,
                "settings": len(grid),
                "train_rows": len(train.ids),
                "test_rows": len(test.ids),
            }
            | {name: best.get(name) for name in ("grid_order", "accuracy", "leaves")}
        )
    best_accuracy = max(row["accuracy"] for row in expected)
    expected = [
        {**row, "gap_to_best": best_accuracy - row["accuracy"]} for row in expected
    ]
    assert_same_rows(tables.result(abalone.abalone_tree_vs_mlp), expected)


def test_car_cross_validation(tables):
    tables.start(category_trees.car_tree_cv, category_trees.mushroom_tree_holdout)
    rows = tables.sql(
        f"FROM {assign_blocks_sql(build_encoded_lines_sql(CARS), 'line_id', 10)} ORDER BY line_id"
    )
    sample = Sample.of(rows, "line_id", CARS.features, CARS.class_field)
    expected = []
    for split, blocks in enumerate([[7, 8, 9], [4, 5, 6], [1, 2, 3], [0]]):
        is_test = np.isin([row["block_no"] for row in rows], blocks)
        train = sample.where(~is_test)
        test = sample.where(is_test)
        nodes = grow_tree(train, ENTROPY_TREE, TreeLimits(10, 2))
        expected.append(
            {
                "split_no": split,
                "test_blocks": blocks,
                "train_rows": len(train.ids),
                "test_rows": len(test.ids),
            }
            | {"leaves": (len(nodes) + 1) // 2, "accuracy": tree_accuracy(nodes, test)}
        )
    assert_same_rows(tables.result(category_trees.car_tree_cv), expected)


def test_mushroom_holdout(tables):
    rows = tables.sql(
        f"FROM {stratified_split_sql(build_encoded_lines_sql(MUSHROOMS), 'line_id', 'edibility')} ORDER BY line_id"
    )
    sample = Sample.of(rows, "line_id", MUSHROOMS.features, "edibility")
    is_test = np.array([row["set_name"] == "test" for row in rows])
    nodes = grow_tree(sample.where(~is_test), ENTROPY_TREE, TreeLimits(10, 2))
    expected = []
    for line_id, values, actual in zip(
        *(array.tolist() for array in sample.where(is_test))
    ):
        leaf = find_leaf_path(nodes, values)
        expected.append(
            {
                "line_id": line_id,
                "actual": actual,
                "leaf_path": leaf,
                "predicted": nodes[leaf]["majority"],
            }
        )
    assert_same_rows(tables.result(category_trees.mushroom_tree_holdout), expected)
