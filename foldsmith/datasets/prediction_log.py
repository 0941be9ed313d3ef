"""Prediction log of cross-validation studies. Retried writes produce exact duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PREDICTIONS_TABLE = "fold_predictions"
SCHEMA = (
    "prediction_id bigint, study_id bigint, model_family string, grid_order int, outer_split int, "
    "inner_split int, sample_id bigint, actual int, predicted int, logged_at timestamp"
)

FAMILY_KEYS = ("study_id", "model_family")
CONFIG_KEYS = (*FAMILY_KEYS, "grid_order")
FOLD_KEYS = (*CONFIG_KEYS, "outer_split", "inner_split")

OUTER_TEST_FILTER = "inner_split = -1"
VALIDATION_FILTER = "inner_split >= 0"


def deduplicate_predictions(
    predictions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return distinct predictions with non-null ``actual`` and ``predicted``, plus ``columns``. Supports streaming.

    Only the required columns are shuffled, and the shuffle key includes the id, so large studies do not cause skew.
    """
    scored = predictions.where("actual IS NOT NULL AND predicted IS NOT NULL")
    return scored.select("prediction_id", *columns, "actual", "predicted").distinct()
