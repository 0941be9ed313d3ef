"""Test the final wine classifiers against brute-force references or their accuracy targets."""

from functools import cache

import numpy as np
import pytest

from foldsmith.datasets.wine import SELECTED_FEATURES, DEFAULT_PARAMS, FEATURES
from foldsmith.jobs import classifiers, cleaning_sql, holdout_sql
from foldsmith.models.trees.rules import ENTROPY_TREE, GINI_TREE, TreeLimits
from tests.support import brute_force
from tests.support.brute_force import Sample, weighted_f1
from tests.support.compare import assert_same_rows, collect_as_map


@cache
def holdout_sets(tables):
    rows = tables.sql(holdout_sql.HOLDOUT_PREPARE)
    return [
        Sample.of(
            [row for row in rows if row["set_name"] == name],
            "sample_id",
            SELECTED_FEATURES,
            "good",
        )
        for name in ("train", "test")
    ]


@cache
def holdout_predictions(tables, family, setting):
    train, test = holdout_sets(tables)
    if family == "knn":
        return np.array(brute_force.knn_predictions(train, test, [setting.k])[0])
    if family == "logistic":
        return brute_force.logistic_predictions(train, test, setting.c)
    return brute_force.tree_predictions(
        brute_force.grow_tree(train, GINI_TREE, setting), test, slack=1e-9
    )


def holdout_f1(tables, family, setting=None):
    return weighted_f1(
        holdout_sets(tables)[1].labels,
        holdout_predictions(tables, family, setting or DEFAULT_PARAMS[family]),
    )


@cache
def true_neighbours(tables):
    train, test = holdout_sets(tables)
    return [
        {
            "sample_id": sample_id,
            "neighbour_rank": rank,
            "neighbour_id": int(train.ids[index]),
            "neighbour_good": int(train.labels[index]),
            "distance": float(distance),
        }
        for sample_id, point in zip(test.ids.tolist(), test.values)
        for rank, (index, distance) in enumerate(
            zip(*brute_force.find_nearest_neighbours(train, point, 5)), start=1
        )
    ]


def f1_from_rows(rows):
    return weighted_f1(
        [row["actual"] for row in rows], [row["predicted"] for row in rows]
    )


def test_knn_predicts_majority_class_of_five_neighbours(tables):
    test = holdout_sets(tables)[1]
    votes = (
        np.reshape([row["neighbour_good"] for row in true_neighbours(tables)], (-1, 5))
        .sum(axis=1)
        .tolist()
    )
    expected = [
        {
            "sample_id": sample_id,
            "actual": actual,
            "good_votes": good_votes,
            "predicted": int(good_votes >= 3),
        }
        for sample_id, actual, good_votes in zip(
            test.ids.tolist(), test.labels.tolist(), votes
        )
    ]
    assert_same_rows(tables.result(classifiers.knn_predict), expected)


def test_approximate_knn_meets_recall_target(tables):
    train, test = (
        {int(i): point for i, point in zip(sample.ids, sample.values)}
        for sample in holdout_sets(tables)
    )
    rows = tables.result(classifiers.approx_knn_neighbours)
    kth_distances = collect_as_map(true_neighbours(tables), "sample_id", "distance")
    assert (
        len(rows)
        == len({(row["sample_id"], row["neighbour_id"]) for row in rows})
        == 5 * len(test)
    )
    distances = [
        np.linalg.norm(test[row["sample_id"]] - train[row["neighbour_id"]])
        for row in rows
    ]
    assert [row["distance"] for row in rows] == pytest.approx(
        distances, abs=1e-8, rel=1e-8
    )
    assert (
        np.mean(
            [
                distance <= kth_distances[row["sample_id"]] + 1e-9
                for row, distance in zip(rows, distances)
            ]
        )
        >= 0.95
    )


def test_logistic_coefficients_match_brute_force(tables):
    expected = brute_force.logistic_coefficients(holdout_sets(tables)[0], c=10)
    actual = collect_as_map(
        tables.result(classifiers.logistic_fit), "term", "coefficient"
    )
    assert actual == pytest.approx(
        dict(zip(("intercept", *SELECTED_FEATURES), expected)), abs=1e-6
    )


def test_gini_tree_matches_brute_force(tables):
    nodes = brute_force.grow_tree(
        holdout_sets(tables)[0], GINI_TREE, TreeLimits(6, 10, 20)
    )
    columns = ("node_path", "n", "good_rows", "majority", "feature", "threshold")
    rows = [
        {**row, "good_rows": nodes[row["node_path"]]["counts"][1]}
        for row in brute_force.tree_to_rows(nodes, SELECTED_FEATURES)
    ]
    assert_same_rows(
        tables.result(classifiers.cart_fit),
        [{name: row[name] for name in columns} for row in rows],
    )


def test_binned_tree_f1_is_within_tolerance_of_exact_tree(tables):
    rows = tables.result(classifiers.approx_cart_predict)
    assert len(rows) == len(holdout_sets(tables)[1].ids)
    assert max(len(row["leaf_path"]) for row in rows) <= 7
    assert len({(row["leaf_path"], row["predicted"]) for row in rows}) == len(
        {row["leaf_path"] for row in rows}
    )
    assert f1_from_rows(rows) >= holdout_f1(tables, "cart") - 0.01 - len(rows) ** -0.5


def test_mlp_f1_is_within_tolerance_of_logistic_regression(tables):
    rows = tables.result(classifiers.mlp_predict)
    assert len(rows) == len(holdout_sets(tables)[1].ids)
    assert all(
        0 <= row["good_probability"] <= 1
        and row["predicted"] == (row["good_probability"] > 0.5)
        for row in rows
    )
    assert f1_from_rows(rows) >= holdout_f1(tables, "logistic") - (
        0.02 if len(rows) > 1000 else len(rows) ** -0.5
    )


def test_per_winery_trees_match_brute_force(tables):
    rows_by_winery = {}
    for row in tables.sql(f"WITH {cleaning_sql.CLEANING_CTES} FROM clean"):
        rows_by_winery.setdefault(row["winery_id"], []).append(row)
    expected = []
    for winery_id, rows in rows_by_winery.items():
        nodes = brute_force.grow_tree(
            Sample.of(rows, "sample_id", FEATURES, "good"),
            ENTROPY_TREE,
            TreeLimits(4, 3),
        )
        expected += [
            {"winery_id": winery_id, **row}
            for row in brute_force.tree_to_rows(nodes, FEATURES)
        ]
    assert_same_rows(tables.result(classifiers.winery_trees), expected)
