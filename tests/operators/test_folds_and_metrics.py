from collections import Counter

import pytest

from foldsmith.operators.folds import assign_to_folds, nested_folds, k_fold_splits
from foldsmith.operators.metrics import metric_column, score_confusion
from foldsmith.operators.splitting import (
    concatenate_blocks,
    assign_equal_blocks,
    split_by_class,
)
from foldsmith.sources.tables import create_literal_table
from tests.support.compare import collect_as_map


def test_k_fold_splits_hold_out_last_groups_first():
    assert k_fold_splits(range(6), 1 / 3) == [
        ((0, 1, 2, 3), (4, 5)),
        ((0, 1, 4, 5), (2, 3)),
        ((2, 3, 4, 5), (0, 1)),
    ]
    assert [test_groups for _, test_groups in k_fold_splits(range(10), 0.3)] == [
        (7, 8, 9),
        (4, 5, 6),
        (1, 2, 3),
        (0,),
    ]
    assert len(k_fold_splits(range(49), 1 / 49)) == 49


@pytest.mark.parametrize(
    ("share", "message"), [(0.1, "less than one"), (1.0, "leaves none")]
)
def test_rejects_invalid_test_fractions(share, message):
    with pytest.raises(ValueError, match=message):
        k_fold_splits(range(6), share)


def test_nested_folds_hold_out_each_block_three_times_and_train_on_it_eight_times(
    spark,
):
    assigned_df = assign_to_folds(
        spark.range(6).selectExpr("int(id) AS block_no"), nested_folds()
    )
    counts = Counter(
        (row["block_no"], row["is_train"]) for row in assigned_df.collect()
    )
    assert counts == {
        (block, is_train): 8 if is_train else 3
        for block in range(6)
        for is_train in (True, False)
    }


@pytest.mark.parametrize(
    ("rows", "sizes"), [(4, [1, 1, 1, 1]), (603, [101, 101, 101, 100, 100, 100])]
)
def test_blocks_are_balanced_and_independent_of_row_order(any_spark, rows, sizes):
    block_by_id = collect_as_map(
        assign_equal_blocks(any_spark.range(rows), "id"), "id", "block_no"
    )
    assert Counter(block_by_id.values()) == dict(enumerate(sizes))
    assert (
        collect_as_map(
            assign_equal_blocks(any_spark.range(rows - 1, -1, -1, 3), "id"),
            "id",
            "block_no",
        )
        == block_by_id
    )


def test_rejects_unknown_block(spark):
    with pytest.raises(ValueError, match="no block 6"):
        concatenate_blocks(spark.range(1), "id", [0, 6])


def test_stratified_split_allocates_test_rows_by_largest_remainder(spark):
    df = spark.range(100).selectExpr(
        "id",
        "CASE WHEN id < 10 THEN 5 WHEN id < 20 THEN 4 WHEN id < 21 THEN 9 ELSE 6 END AS y",
    )
    test_df = split_by_class(df, "id", "y").where("set_name = 'test'")
    assert Counter(row["y"] for row in test_df.collect()) == {4: 2, 5: 1, 6: 12}


def test_metrics_handle_classes_missing_from_predictions_or_labels(spark):
    confusion_rows = [
        ("mixed", 0, 0, 6),
        ("mixed", 1, 0, 3),
        ("mixed", 1, 2, 1),
        ("one", 4, 4, 9),
    ]
    confusion_rows += [
        ("chance", actual, predicted, 3 * 10**12 * (1 + predicted))
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    metrics_df = score_confusion(
        create_literal_table(
            spark, confusion_rows, "key string, actual int, predicted int, n bigint"
        ),
        ["key"],
    )
    scores = {row["key"]: row for row in metrics_df.collect()}
    assert scores["mixed"][1:] == pytest.approx(
        (10, 6, 0.6, 0.4, 0.6, 0.48, 0.06 / 0.46)
    )
    assert (
        scores["one"]["weighted_f1"],
        scores["one"]["kappa"],
        scores["chance"]["kappa"],
    ) == (1.0, None, 0.0)


def test_rejects_unknown_metric():
    with pytest.raises(ValueError, match="unknown metric 'auc'"):
        metric_column("auc")
