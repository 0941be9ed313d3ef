"""Classification metrics for any number of groups and classes, derived from confusion matrix counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from foldsmith.functions.sql import quoted

# Maps each metric name to its column in the output of `score_confusion`.
METRICS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "f1": "weighted_f1",
    "kappa": "kappa",
}


def metric_column(metric: str) -> str:
    """Return the score column for a metric name, raising ``ValueError`` if the name is unknown."""
    if metric not in METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
        )
    return METRICS[metric]


def mean_score(score: str, window: str = "") -> str:
    """Build SQL for the mean of the non-null scores, using an exact decimal sum so equal scores give equal means."""
    return f"try_divide(double(sum(CAST({score} AS DECIMAL(28, 20))) {window}), count({score}) {window})"


def confusion(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count predictions as ``n`` per group, ``actual`` class and ``predicted`` class."""
    return predictions_df.groupBy(*by, "actual", "predicted").agg(count("*").alias("n"))


def score_classes(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted ``class_code`` in a group.

    A ratio with a zero denominator is reported as 0.
    """
    unpivot_sql = """inline(array(
        named_struct('class_code', actual, 'as_actual', n, 'as_predicted', 0L, 'as_hit', if(actual = predicted, n, 0L)),
        named_struct('class_code', predicted, 'as_actual', 0L, 'as_predicted', n, 'as_hit', 0L)))"""
    return (
        confusion_df.selectExpr(*map(quoted, by), unpivot_sql)
        .groupBy(*by, "class_code")
        .agg(
            expr("sum(as_actual) AS actual_rows"),
            expr("sum(as_predicted) AS predicted_rows"),
            expr("sum(as_hit) AS hits"),
        )
        .selectExpr(
            "*",
            "hits / greatest(predicted_rows, 1) AS class_precision",
            "hits / greatest(actual_rows, 1) AS class_recall",
            "2 * hits / greatest(actual_rows + predicted_rows, 1) AS class_f1",
        )
    )


def score_confusion(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``hits``, accuracy, support-weighted precision, recall and F1, and Cohen's kappa per group.

    Kappa's numerator and denominator use integer arithmetic, so it is exactly 0 at chance level and
    null when the expected agreement is 1.
    """
    decimal_n = "CAST(n AS DECIMAL(18, 0))"
    return (
        score_classes(confusion_df, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(actual_rows), 0) AS n"),
            expr("coalesce(sum(hits), 0) AS hits"),
            expr("sum(actual_rows * class_precision) AS precision_mass"),
            expr("sum(actual_rows * class_f1) AS f1_mass"),
            expr(
                "sum(CAST(actual_rows AS DECIMAL(18, 0)) * CAST(predicted_rows AS DECIMAL(18, 0))) AS chance"
            ),
        )
        .selectExpr(
            *map(quoted, by),
            "n",
            "hits",
            "try_divide(hits, n) AS accuracy",
            "try_divide(precision_mass, n) AS weighted_precision",
            "try_divide(hits, n) AS weighted_recall",
            "try_divide(f1_mass, n) AS weighted_f1",
            f"try_divide(double({decimal_n} * hits - chance), double({decimal_n} * n - chance)) AS kappa",
        )
    )
