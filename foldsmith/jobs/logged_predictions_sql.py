"""DuckDB SQL for the logged prediction jobs."""

from __future__ import annotations

CONFIG_KEYS_SQL = "study_id, model_family, grid_order"
DEDUPLICATED_PREDICTIONS = "(SELECT DISTINCT * FROM fold_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL)"
_OUTER_TEST_PREDICTIONS = f"(FROM {DEDUPLICATED_PREDICTIONS} WHERE inner_split = -1)"


def _metrics_sql(source: str, group_keys: str) -> str:
    """Build SQL for all metrics per group. Weighted metrics average the score of each prediction's true class."""
    return f"""
WITH scored AS (SELECT *, dense_rank() OVER (ORDER BY {group_keys}) AS g FROM {source}),
truths AS (
    SELECT g, actual, count(*) AS true_rows, count(*) FILTER (actual = predicted) AS tp FROM scored GROUP BY ALL),
answers AS (SELECT g, predicted AS actual, count(*) AS answered FROM scored GROUP BY g, predicted)
SELECT * EXCLUDE (hits, chance), (hits * n - chance) / nullif(n * n - chance, 0) AS kappa
FROM (SELECT {group_keys}, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
             avg(coalesce(tp / answered, 0)) AS weighted_precision, avg(tp / true_rows) AS weighted_recall,
             avg(2 * tp / (true_rows + coalesce(answered, 0))) AS weighted_f1,
             count(*) FILTER (actual = predicted) AS hits, sum(coalesce(answered, 0)) AS chance
      FROM scored JOIN truths USING (g, actual) LEFT JOIN answers USING (g, actual) GROUP BY {group_keys})"""


CONFUSION_COUNTS = f"""
SELECT {CONFIG_KEYS_SQL}, actual, predicted, count(*) AS n, n / sum(n) OVER (PARTITION BY {CONFIG_KEYS_SQL}, actual) AS share_of_actual
FROM {_OUTER_TEST_PREDICTIONS} GROUP BY {CONFIG_KEYS_SQL}, actual, predicted"""

CLASS_METRICS = f"""
SELECT {CONFIG_KEYS_SQL}, class_code, count(*) FILTER (actual = class_code) AS actual_rows,
       count(*) FILTER (predicted = class_code) AS predicted_rows, count(*) FILTER (actual = predicted) AS hits,
       coalesce(hits / nullif(predicted_rows, 0), 0) AS class_precision,
       coalesce(hits / nullif(actual_rows, 0), 0) AS class_recall, 2 * hits / (actual_rows + predicted_rows) AS class_f1
FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class_code FROM {_OUTER_TEST_PREDICTIONS})
GROUP BY {CONFIG_KEYS_SQL}, class_code"""

FOLD_METRICS = _metrics_sql(
    DEDUPLICATED_PREDICTIONS, f"{CONFIG_KEYS_SQL}, outer_split, inner_split"
)

BEST_CONFIG_BY_METRIC = f"""
WITH means AS (
    SELECT study_id, model_family, outer_split, metric, grid_order, avg(score) AS mean_score, count(*)::INT AS folds
    FROM (SELECT *, unnest(['accuracy', 'precision', 'recall', 'f1', 'kappa']) AS metric,
                 unnest([accuracy, weighted_precision, weighted_recall, weighted_f1, kappa]) AS score
          FROM ({FOLD_METRICS}) WHERE inner_split >= 0)
    WHERE score IS NOT NULL GROUP BY ALL)
SELECT DISTINCT ON (study_id, model_family, outer_split, metric) *
FROM (SELECT *, count(*) OVER contest::INT AS settings FROM means
      WINDOW contest AS (PARTITION BY study_id, model_family, outer_split, metric)
      QUALIFY mean_score >= max(mean_score) OVER contest - 1e-12)
ORDER BY grid_order"""

LOGGED_NESTED_SELECTION = f"""
WITH nominees AS (
    SELECT {CONFIG_KEYS_SQL}, best.outer_split, avg(weighted_f1) AS mean_outer_f1,
           max(weighted_f1) FILTER (tests.outer_split = best.outer_split) AS own_f1
    FROM ({BEST_CONFIG_BY_METRIC}) best JOIN ({FOLD_METRICS}) tests USING ({CONFIG_KEYS_SQL})
    WHERE metric = 'f1' AND inner_split = -1 GROUP BY ALL),
winners AS (
    SELECT DISTINCT ON (study_id, model_family) {CONFIG_KEYS_SQL}, mean_outer_f1, unbiased_f1
    FROM (SELECT *, avg(own_f1) OVER contest AS unbiased_f1 FROM nominees
          WINDOW contest AS (PARTITION BY study_id, model_family)
          QUALIFY mean_outer_f1 >= max(mean_outer_f1) OVER contest - 1e-12)
    ORDER BY outer_split)
SELECT *,
       row_number() OVER (PARTITION BY study_id ORDER BY round(mean_outer_f1, 9) DESC, model_family)::INT AS family_rank
FROM winners"""

MAJORITY_BASELINE_CHECK = f"""
SELECT {CONFIG_KEYS_SQL}, count(*) AS n, first(actual ORDER BY class_rows DESC, prediction_id) AS majority_class,
       max(class_rows) / n AS baseline_accuracy, avg((actual = predicted)::INT) AS accuracy,
       count(*) FILTER (actual = predicted) > max(class_rows) AS beats_baseline,
       count(DISTINCT predicted) = 1 AS one_class_only
FROM (SELECT *, count(*) OVER (PARTITION BY {CONFIG_KEYS_SQL}, actual) AS class_rows FROM {_OUTER_TEST_PREDICTIONS}) GROUP BY {CONFIG_KEYS_SQL}"""

_PREDICTIONS_WITH_WINERY = f"(SELECT tests.*, winery_id FROM {_OUTER_TEST_PREDICTIONS} tests LEFT JOIN wine_samples USING (sample_id))"

WINERY_PREDICTION_SCORES = f"""
SELECT {CONFIG_KEYS_SQL}, winery_id, n, accuracy, weighted_f1 FROM ({_metrics_sql(_PREDICTIONS_WITH_WINERY, f"{CONFIG_KEYS_SQL}, winery_id")})"""
