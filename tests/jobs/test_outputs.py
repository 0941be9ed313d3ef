"""Tests for job outputs, options, input validation and resuming after a failure."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from foldsmith.datasets import wine
from foldsmith.jobs import abalone, category_trees, cleaning, lenses, preparation
from foldsmith.jobs.logged_predictions import best_config_by_metric
from foldsmith.models.families import parse_setting
from foldsmith.operators.folds import outer_folds, select_fold_set
from foldsmith.plans.preparation import FoldPreprocessor
from foldsmith.sources.filesystem import Location
from foldsmith.sources.tables import SchemaError, read_table
from tests.support.compare import assert_same_rows, collect_as_map, collect_records
from tests.support.odd_tables import write_table


def read_output_rows(output_dir, name):
    return pq.read_table(output_dir / name).to_pylist()


def document(output_dir, name="report"):
    return json.loads((output_dir / f"{name}.json").read_text())


def test_cleaning_accounts_for_every_row(spark, odd_dir, tmp_path):
    clean_df = cleaning.wine_clean(spark, odd_dir, str(tmp_path))
    report = document(tmp_path)
    assert (
        clean_df.count()
        == len(read_output_rows(tmp_path, "clean"))
        == report["clean_rows"]
    )
    assert (
        sum(
            report[f"{status}_rows"]
            for status in ("duplicate", "outlier", "unlabelled", "sparse", "clean")
        )
        == 800
    )
    assert document(tmp_path, "statistics")["sulphates"] == dict.fromkeys(
        ("q1", "q3", "lower_fence", "upper_fence", "fill_median"), 0.1
    )


def test_removed_outliers_are_written_with_their_flags(spark, odd_dir, tmp_path):
    cleaning.remove_outliers(spark, odd_dir, str(tmp_path))
    flags = [row["outlier"] for row in read_output_rows(tmp_path, "removed")]
    report = document(tmp_path)
    assert len(flags) == report["removed_rows"] > 0 and all(
        any(row.values()) for row in flags
    )
    assert report["outliers"] == {
        name: sum(row[name] for row in flags) for name in wine.FEATURES
    }


def test_triage_writes_strict_and_lenient_outputs(spark, odd_dir, tmp_path):
    cleaning.missing_row_triage(spark, odd_dir, str(tmp_path))
    report = document(tmp_path)
    assert (
        len(read_output_rows(tmp_path, "kept_strict")) == report["complete"]
        and sum(report.values()) == 800
    )
    assert (
        len(read_output_rows(tmp_path, "kept_lenient"))
        == report["complete"] + report["fillable"]
    )


def test_preparation_honours_label_threshold_share_and_scaling(
    spark, odd_dir, tmp_path
):
    raw_rows = (
        pq.read_table(f"{odd_dir}/wine_samples.parquet")
        .rename_columns({"quality": "grade"})
        .to_pylist()
    )
    write_table(tmp_path, "wine_samples", raw_rows)
    output = tmp_path / "out"
    preparation.wine_prepare(
        spark,
        str(tmp_path),
        str(output),
        label="grade",
        good_from=6,
        share=0.01,
        scale=False,
    )
    (feature,), rows = [
        row["feature"] for row in read_output_rows(output, "scaling")
    ], read_output_rows(output, "prepared")
    assert list(rows[0]) == ["sample_id", feature, "good"]
    grades = collect_as_map(raw_rows, "sample_id", "grade")
    assert all(row["good"] == (grades[row["sample_id"]] >= 6) for row in rows)
    assert np.mean([row[feature] for row in rows]) == pytest.approx(
        read_output_rows(output, "scaling")[0]["mean_value"]
    )


def test_fold_set_can_be_read_independently(spark, odd_dir, tmp_path):
    fold_sets_df = preparation.nested_fold_sets(spark, odd_dir, str(tmp_path))
    prepared_df, plan_df = (
        Location(spark, tmp_path / name).read_table() for name in ("prepared", "plan")
    )
    (expected,) = collect_records(
        fold_sets_df.where("outer_split = 1 AND inner_split = 0 AND set_name = 'train'")
    )
    blocks = [
        row["block_no"]
        for row in select_fold_set(prepared_df, plan_df, 1, 0, "train").collect()
    ]
    assert (len(blocks), set(blocks)) == (expected["n"], {0, 1, 4})


@pytest.mark.parametrize(
    ("job", "table", "used"),
    [
        (
            abalone.abalone_prepare,
            "abalone_specimens",
            lambda out: len(
                read_output_rows(out, "train") + read_output_rows(out, "test")
            ),
        ),
        (
            lenses.lens_tree_fit,
            "lens_exams",
            lambda out: collect_as_map(
                read_output_rows(out, "nodes"), "node_path", "n"
            )["T"],
        ),
        (
            category_trees.mushroom_tree_holdout,
            "mushroom_lines",
            lambda out: collect_as_map(
                read_output_rows(out, "nodes"), "node_path", "n"
            )["T"]
            + document(out)["test_rows"],
        ),
    ],
    ids=["abalone", "lenses", "mushrooms"],
)
def test_every_row_is_used_or_rejected_with_reason(
    spark, odd_dir, tmp_path, job, table, used
):
    job(spark, odd_dir, str(tmp_path))
    rejected = read_output_rows(tmp_path, "rejected")
    assert rejected and all(row["reason"] for row in rejected)
    assert used(tmp_path) + len(rejected) == read_table(spark, odd_dir, table).count()


def test_held_out_rows_do_not_leak_into_fold_statistics(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "wine_samples")
    folds = outer_folds()[:1]
    before_df = FoldPreprocessor(raw_df, wine.CLEANING_RULES, folds).rows
    held_out_ids = ", ".join(
        str(row["sample_id"]) for row in before_df.where("NOT is_train").collect()
    )
    # Double the value across each whole duplicate group so deduplication and block assignment are unchanged.
    is_held_out = f"bool_or(sample_id IN ({held_out_ids})) OVER (PARTITION BY {', '.join(wine.CLEANING_RULES.values)})"
    modified_df = raw_df.selectExpr(
        "* EXCEPT (alcohol)", f"alcohol * if({is_held_out}, 2, 1) AS alcohol"
    )
    after_df = FoldPreprocessor(modified_df, wine.CLEANING_RULES, folds).rows
    assert_same_rows(after_df.where("is_train"), before_df.where("is_train"))
    assert after_df.where("NOT is_train").agg({"alcohol": "avg"}).first()[0] > 2


def test_interrupted_comparison_resumes_without_refitting_trees(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(abalone, "MLP", replace(abalone.MLP, confusion=simulate_failure))
        abalone.abalone_tree_vs_mlp(spark, odd_dir, str(tmp_path), max_passes=20)
    monkeypatch.setattr(abalone, "fit_trees", simulate_failure)
    assert (
        abalone.abalone_tree_vs_mlp(
            spark, odd_dir, str(tmp_path), max_passes=20
        ).count()
        == 2
    )
    settings = [
        (row["model_family"], row["grid_order"])
        for row in read_output_rows(tmp_path, "results")
    ]
    assert len(settings) == len(set(settings)) == 32


@pytest.mark.parametrize(
    ("family", "fields"), [("forest", {}), ("knn", {"depth": 3}), ("knn", {"k": 0})]
)
def test_invalid_settings_are_rejected(family, fields):
    with pytest.raises(ValueError):
        parse_setting(family, fields)


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (best_config_by_metric, {"metrics": ["f1", "auc"]}, "unknown metric"),
        (abalone.abalone_tree_fit, {"min_leaf": 0}, "minimum leaf size"),
        (lenses.lens_tree_report, {"min_leaf": 0}, "minimum leaf size"),
        (preparation.nested_fold_sets, {"test_share": 0.1}, "less than one"),
        (preparation.block_union, {"listed": [1, 6]}, "no block 6"),
    ],
)
def test_invalid_options_are_rejected_before_reading_data(spark, job, options, message):
    with pytest.raises(ValueError, match=message):
        job(spark, "no such folder", **options)


@pytest.mark.parametrize(
    ("job", "table", "change", "message"),
    [
        (
            cleaning.wine_clean,
            "wine_samples",
            {"quality": None},
            "wine_samples lacks the column.* quality",
        ),
        (
            cleaning.wine_clean,
            "wine_samples",
            {"ph": "sour"},
            r"numbers in ph \(string\)",
        ),
    ],
)
def test_invalid_schema_raises_descriptive_error(
    spark, odd_dir, tmp_path, job, table, change, message
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    row = {"sample_id": 1, **dict.fromkeys(wine.FEATURES, 5.0), "quality": 5, **change}
    write_table(
        input_dir,
        table,
        [{name: value for name, value in row.items() if value is not None}],
    )
    with pytest.raises(SchemaError, match=message):
        job(spark, str(input_dir))
