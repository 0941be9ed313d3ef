"""Evaluation metrics and model selection across studies, computed from logged predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldsmith.datasets import wine
from foldsmith.datasets.prediction_log import (
    FAMILY_KEYS,
    FOLD_KEYS,
    OUTER_TEST_FILTER,
    PREDICTIONS_TABLE,
    CONFIG_KEYS,
    VALIDATION_FILTER,
    deduplicate_predictions,
)
from foldsmith.functions.sql import literal
from foldsmith.operators.joins import skew_safe_join
from foldsmith.operators.metrics import (
    METRICS,
    confusion,
    metric_column,
    score_classes,
    score_confusion,
)
from foldsmith.operators.ordering import over
from foldsmith.operators.profiles import with_row_share
from foldsmith.plans.selection import nested_choice, split_scores
from foldsmith.sources.tables import read_table


def _read_outer_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTIONS_TABLE).where(OUTER_TEST_FILTER)


def _compute_confusion_matrix(
    predictions_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return confusion(deduplicate_predictions(predictions_df, group_keys), group_keys)


def _compute_fold_metrics(predictions_df: DataFrame) -> DataFrame:
    return score_confusion(
        _compute_confusion_matrix(predictions_df, FOLD_KEYS), FOLD_KEYS
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each configuration from its outer test predictions."""
    return with_row_share(
        _compute_confusion_matrix(
            _read_outer_test_predictions(spark, data_dir), CONFIG_KEYS
        ),
        [*CONFIG_KEYS, "actual"],
        "share_of_actual",
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per configuration and class, since weighted metrics mask rare classes."""
    return score_classes(
        _compute_confusion_matrix(
            _read_outer_test_predictions(spark, data_dir), CONFIG_KEYS
        ),
        CONFIG_KEYS,
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, kappa and weighted precision, recall and F1 for each logged fold."""
    return _compute_fold_metrics(read_table(spark, data_dir, PREDICTIONS_TABLE)).drop(
        "hits"
    )


def best_config_by_metric(
    spark: SparkSession, data_dir: str, *, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Select the best configuration per outer split and metric, to show how the metric affects selection."""
    map_entries_sql = ", ".join(
        f"{literal(metric)}, {metric_column(metric)}"
        for metric in dict.fromkeys(metrics)
    )
    metrics_df = _compute_fold_metrics(
        read_table(spark, data_dir, PREDICTIONS_TABLE).where(VALIDATION_FILTER)
    )
    unpivoted_df = metrics_df.selectExpr(
        *FOLD_KEYS, "n", f"explode(map({map_entries_sql})) AS (metric, score)"
    )
    group_keys = [*FAMILY_KEYS, "metric"]
    return (
        split_scores(unpivoted_df, "score", group_keys)
        .selectExpr(
            "*",
            f"int(count(inner_score) {over([*group_keys, 'outer_split'])}) AS settings",
        )
        .where("is_best")
        .selectExpr(
            *FAMILY_KEYS,
            "outer_split",
            "metric",
            "grid_order",
            "inner_score AS mean_score",
            "folds",
            "settings",
        )
    )


def logged_nested_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nested cross-validation model selection for each logged study and rank its model families."""
    selected_df = nested_choice(
        _compute_fold_metrics(read_table(spark, data_dir, PREDICTIONS_TABLE)),
        "f1",
        FAMILY_KEYS,
    ).where("chosen")
    return selected_df.selectExpr(
        *FAMILY_KEYS,
        "grid_order",
        "mean_outer_score AS mean_outer_f1",
        "unbiased_score AS unbiased_f1",
        f"row_number() {over(['study_id'], 'round(mean_outer_score, 9) DESC, model_family')} AS family_rank",
    )


def majority_baseline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag configurations whose outer test accuracy does not beat the majority-class baseline."""
    return (
        deduplicate_predictions(
            _read_outer_test_predictions(spark, data_dir), CONFIG_KEYS
        )
        .groupBy(*CONFIG_KEYS, "actual")
        .agg(
            expr("count(*) AS rows"),
            expr("count_if(predicted = actual) AS hits"),
            expr("min(prediction_id) AS first_id"),
            expr("min(predicted) AS lowest"),
            expr("max(predicted) AS highest"),
        )
        .groupBy(*CONFIG_KEYS)
        .agg(
            expr("sum(rows) AS n"),
            expr("min_by(actual, struct(-rows, first_id)) AS majority_class"),
            expr("max(rows) / sum(rows) AS baseline_accuracy"),
            expr("sum(hits) / sum(rows) AS accuracy"),
            expr("sum(hits) > max(rows) AS beats_baseline"),
            expr("min(lowest) = max(highest) AS one_class_only"),
        )
    )


def winery_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outer test metrics per configuration and winery, to find where a configuration underperforms."""
    wineries_df = read_table(spark, data_dir, wine.SAMPLES_TABLE).select(
        wine.ID, wine.WINERY
    )
    predictions_df = _read_outer_test_predictions(spark, data_dir).select(
        "prediction_id", *CONFIG_KEYS, wine.ID, "actual", "predicted"
    )
    joined_df = skew_safe_join(
        predictions_df, wineries_df, [wine.ID], "left", fact_bound=wineries_df.count()
    )
    group_keys = [*CONFIG_KEYS, wine.WINERY]
    return score_confusion(
        _compute_confusion_matrix(joined_df, group_keys), group_keys
    ).select(*group_keys, "n", "accuracy", "weighted_f1")
