import math
from dataclasses import replace

import numpy as np
import pytest

from foldsmith.functions.sql import literal
from foldsmith.functions.values import grid_cell, bin_index
from foldsmith.operators.features import (
    describe_features,
    fit_scaling,
    rank_by_score,
    standardise,
)
from foldsmith.operators.outliers import drop_outliers, fit_fences
from foldsmith.operators.profiles import preview
from foldsmith.operators.quantiles import quantiles
from foldsmith.operators.validity import nullify_below_limits, nullify_non_finite
from foldsmith.plans.cleaning import CleaningPipeline, CleaningRules
from foldsmith.plans.preparation import Preprocessor
from foldsmith.sources.tables import create_literal_table
from tests.support.compare import collect_as_map, collect_records


@pytest.mark.parametrize("group_bound", [None, 1000])
def test_exact_quantiles_interpolate_and_skip_missing_values(any_spark, group_bound):
    values = np.random.default_rng(3).normal(size=802).round(3).tolist()
    rows = [("many", value) for value in [*values, None, math.nan, math.inf]] + [
        ("one", 4.0),
        (None, None),
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    quantiles_df = quantiles(
        create_literal_table(any_spark, rows, "key string, x double"),
        ["x"],
        probabilities,
        ["key"],
        group_bound=group_bound,
    )
    actual = {
        row["key"]: [row[name] for name in ("n", *probabilities)]
        for row in collect_records(quantiles_df)
    }
    assert actual.pop("many") == pytest.approx(
        [802, *np.quantile(values, list(probabilities.values()))]
    )
    assert actual == {"one": [1, 4.0, 4.0, 4.0, 4.0], None: [0, None, None, None, None]}


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    df = create_literal_table(
        spark,
        [(x, "text") for x in (0.1, 0.1, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.61, None)],
        "x double, t string",
    )
    fences = fit_fences(df)
    assert fences.features == ("x",) and fences.of("x")["upper_fence"] == 0.6
    assert {row["x"] for row in collect_records(drop_outliers(df, fences))} == {
        0.1,
        0.2,
        0.3,
        0.6,
        None,
    }


def test_nullifies_values_strictly_below_limit_and_skips_missing_columns(spark):
    df = nullify_non_finite(
        create_literal_table(spark, [(2.0,), (1.99,), (-math.inf,)], "ph double"),
        ["ph"],
    )
    assert list(
        map(tuple, nullify_below_limits(df, {"ph": 2, "absent": 0}).collect())
    ) == [(2.0, 0), (None, 1), (None, 0)]


def test_bins_are_right_closed_after_truncation(spark):
    expected = {
        0.5: None,
        1.0: 0,
        7.9: 0,
        8.0: 1,
        9.0: 1,
        30.5: 2,
        31.0: None,
        -3.0: None,
        math.inf: None,
        1e300: None,
    }
    df = create_literal_table(spark, [(x,) for x in [*expected, math.nan]], "x double")
    actual = [row[0] for row in df.selectExpr(bin_index("x", (0, 7, 9, 30))).collect()]
    assert actual == [*expected.values(), None]
    with pytest.raises(ValueError, match="ascending"):
        bin_index("x", (0, 9, 7))


def test_grid_cell_tolerates_floating_point_error(spark):
    assert (
        create_literal_table(spark, [(0.29,)], "x double")
        .selectExpr(grid_cell("x", 100))
        .first()[0]
        == 29
    )


def test_sql_literal_escapes_special_characters(spark):
    strings = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nfeed",
        "é😀",
        "\\u0041",
        "%_",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


@pytest.mark.parametrize(
    ("policy", "expected"), [("median", {3: 2.0}), ("keep", {3: None}), ("drop", {})]
)
def test_missing_value_policies_handle_special_characters_in_column_names(
    spark, policy, expected
):
    rows = [(0, 1, 5.0, 1.0), (1, 2, 5.0, 2.0), (2, 4, 5.0, 3.0)]
    rows += [(3, None, 5.0, 1.0), (4, None, None, 1.0), (5, 3, 5.0, math.nan)]
    raw_df = create_literal_table(
        spark,
        rows,
        "`row id` int, `fixed acidity` int, `g/l.dry` double, `the grade` double",
    )
    rules = CleaningRules(
        "row id", ("fixed acidity", "g/l.dry"), "the grade", 2, max_missing_share=0.4
    )
    clean_df = Preprocessor.fit(
        CleaningPipeline.of(raw_df, replace(rules, gap_policy=policy)), scale=False
    ).rows
    assert clean_df.columns == ["row id", "fixed acidity", "good"]
    assert collect_as_map(clean_df, "row id", "fixed acidity") == {
        0: 1.0,
        1: 2.0,
        2: 4.0,
        **expected,
    }


def test_rejects_unknown_missing_value_policy():
    with pytest.raises(ValueError, match="gap policy"):
        CleaningRules("id", ("x",), "y", 1, gap_policy="mean")


def test_constant_and_all_null_features_have_null_scores_and_avoid_division_by_zero(
    spark,
):
    df = spark.range(0, 90, 1, 7).selectExpr(
        "id % 2 AS y", "0.1D AS flat", "double(NULL) AS void", "id % 2 * 0.3D AS pure"
    )
    scores = collect_as_map(
        describe_features(df, ["flat", "void", "pure"], "y"), "feature", "f_score"
    )
    assert scores == {"flat": None, "void": None, "pure": None}
    scaled_df = standardise(df, fit_scaling(df, ["flat", "void", "pure"]))
    assert scaled_df.first() == (0, 0.0, None, pytest.approx(-1))


@pytest.mark.parametrize(
    ("scores", "share", "selected"),
    [
        ((5.0, 5.0, 90.0), 0.95, {1, 2}),
        ((0.0, None, 0.0), 0.95, {0, 1, 2}),
        ((0.1, 0.7, 0.2), 1.0, {0, 1, 2}),
    ],
)
def test_selects_fewest_features_reaching_cumulative_score_threshold(
    spark, scores, share, selected
):
    ranked_df = rank_by_score(
        create_literal_table(spark, enumerate(scores), "position int, f_score double"),
        share,
    )
    assert {
        row["position"] for row in collect_records(ranked_df) if row["selected"]
    } == selected


@pytest.mark.parametrize("size", [0, 3, 7])
def test_preview_returns_each_row_of_small_table_once(spark, size):
    rows = preview(spark.range(0, 10 * size, 10), "id").collect()
    assert sorted(map(tuple, rows)) == [(10 * i, i, size, 1) for i in range(size)]
