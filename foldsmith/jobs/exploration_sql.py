"""DuckDB SQL for the exploration jobs."""

from __future__ import annotations

from collections.abc import Sequence

from foldsmith.datasets.abalone import MEASUREMENT_COLUMNS
from foldsmith.datasets.wine import SELECTED_FEATURES, FEATURES
from foldsmith.jobs.cleaning_sql import (
    FEATURE_COLUMNS_SQL,
    SAMPLES,
    CLEANING_CTES,
    render_per_feature,
)
from foldsmith.jobs.holdout_sql import HOLDOUT, HOLDOUT_PREPARE
from foldsmith.jobs.lenses_sql import LENS_ENCODE
from foldsmith.jobs.preparation_sql import FEATURE_RANKING, WINE_PREPARE

_TRAIN_TEST_UNION = f"(SELECT 'train' AS set_name, * FROM {SAMPLES} UNION ALL SELECT 'test', * FROM {HOLDOUT})"

TABLE_PREVIEW = f"""
SELECT set_name, sample_id, row_number() OVER (PARTITION BY set_name ORDER BY sample_id) - 1 AS row_no,
       count(*) OVER (PARTITION BY set_name) AS total_rows, 15 AS total_columns, {FEATURE_COLUMNS_SQL}, quality
FROM {_TRAIN_TEST_UNION} QUALIFY row_no < 5 OR row_no >= total_rows - 5"""

QUALITY_HISTOGRAM = f"""
SELECT set_name, quality, count(*) AS n, n / sum(n) OVER (PARTITION BY set_name) AS row_share,
       (quality >= 7)::INT AS good
FROM {_TRAIN_TEST_UNION} WHERE quality IS NOT NULL GROUP BY set_name, quality"""


def _value_lists_sql(
    stage: str,
    source: str,
    features: Sequence[str] = FEATURES,
    value_template: str = "{f}",
) -> str:
    list_template = f"coalesce(list({value_template}) FILTER ({{f}} IS NOT NULL), [])"
    return render_per_feature(
        f"SELECT '{stage}' AS stage, '{{f}}' AS feature, {list_template} AS xs FROM {source}",
        " UNION ALL ",
        features,
    )


def _box_plot_stats_sql(*value_list_queries: str) -> str:
    return f"""
SELECT stage, feature, len(xs) AS n, q1, median, q3,
       least(q1, list_min([x FOR x IN xs IF x >= low])) AS whisker_low,
       greatest(q3, list_max([x FOR x IN xs IF x <= high])) AS whisker_high,
       len([x FOR x IN xs IF x < low OR x > high]) AS fliers
FROM (SELECT *, list_aggregate(xs, 'quantile_cont', 0.25) AS q1, list_median(xs) AS median,
             list_aggregate(xs, 'quantile_cont', 0.75) AS q3,
             round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
      FROM ({" UNION ALL ".join(value_list_queries)}))"""


WINE_BOX_REPORT = (
    f"WITH {CLEANING_CTES}, raw AS {SAMPLES}, holdout AS {HOLDOUT}"
    + _box_plot_stats_sql(
        _value_lists_sql("raw", "raw"),
        _value_lists_sql("inliers", "inliers"),
        _value_lists_sql("holdout", "holdout"),
    )
)

PREPARED_BOX_REPORT = (
    f"WITH prepared AS MATERIALIZED ({WINE_PREPARE}), final_sets AS MATERIALIZED ({HOLDOUT_PREPARE})"
    + _box_plot_stats_sql(
        _value_lists_sql("selection", "prepared", FEATURES, "round({f}, 9)"),
        _value_lists_sql(
            "train",
            "final_sets WHERE set_name = 'train'",
            SELECTED_FEATURES,
            "round({f}, 9)",
        ),
        _value_lists_sql(
            "test",
            "final_sets WHERE set_name = 'test'",
            SELECTED_FEATURES,
            "round({f}, 9)",
        ),
    )
    + f" WHERE stage <> 'selection' OR feature IN (SELECT feature FROM ({FEATURE_RANKING}) WHERE selected)"
)

CLASS_SCATTER_CELLS = f"""
WITH {CLEANING_CTES}
SELECT floor(round(alcohol * 10, 6))::BIGINT AS alcohol_cell, floor(round(density * 5000, 6))::BIGINT AS density_cell,
       count(*) FILTER (good = 1) AS good_rows, count(*) FILTER (good = 0) AS other_rows
FROM clean WHERE alcohol IS NOT NULL AND density IS NOT NULL GROUP BY ALL"""

WINERY_LABEL_ENTROPY = """
SELECT winery_id, sum(size)::BIGINT AS n, count(*)::INT AS distinct_grades, sum(-p * log2(p)) AS entropy,
       first(quality ORDER BY size DESC, first_id) AS majority_grade, max(size) AS majority_rows
FROM (SELECT winery_id, quality, count(*) AS size, min(sample_id) AS first_id,
             size / sum(size) OVER (PARTITION BY winery_id) AS p
      FROM wine_samples WHERE quality IS NOT NULL GROUP BY winery_id, quality)
GROUP BY winery_id"""

_NUMERIC_COLUMNS = ("specimen_id", *MEASUREMENT_COLUMNS, "rings")

NUMERIC_OUTLIER_COUNTS = f"""
WITH cells AS (
    FROM ({render_per_feature("SELECT specimen_id AS id, '{f}' AS column_name, {f}::DOUBLE AS x FROM abalone_specimens",
                " UNION ALL ", _NUMERIC_COLUMNS)})
    WHERE isfinite(x)),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 9) AS upper_fence
    FROM cells GROUP BY column_name),
flags AS (
    SELECT *, x NOT BETWEEN lower_fence AND upper_fence AS outside, sum(outside::INT) OVER (PARTITION BY id) AS in_row
    FROM cells JOIN fences USING (column_name))
SELECT column_name, count(x) AS n, lower_fence, upper_fence, count(*) FILTER (outside) AS outliers,
       count(*) FILTER (outside AND in_row = 1) AS sole_outliers
FROM (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN flags USING (column_name) GROUP BY ALL"""

UNMAPPED_CATEGORIES = f"""
WITH codes AS ({LENS_ENCODE})
SELECT 'sex' AS column_name, sex AS raw_text, count(*) AS n, min(specimen_id) AS first_id
FROM abalone_specimens WHERE sex NOT IN ('M', 'F', 'I') GROUP BY sex""" + render_per_feature(
    """
UNION ALL SELECT '{f}', e.{f}, count(*), min(exam_id) FROM lens_exams e JOIN codes c USING (exam_id)
WHERE e.{f} IS NOT NULL AND c.{f} IS NULL GROUP BY e.{f}""",
    "",
    ("age_group", "prescription", "astigmatic", "tear_rate", "lens_label"),
)
