"""DuckDB reference queries for the abalone jobs: ring binning, preprocessing and root split information gain."""

from __future__ import annotations

from foldsmith.datasets.abalone import FEATURES, MEASUREMENT_COLUMNS
from foldsmith.jobs.cleaning_sql import render_per_feature
from foldsmith.jobs.preparation_sql import STANDARDISE_TEMPLATE, stratified_split_sql

_BASE_CTES = f"""
classes(class_order, ring_class, above, up_to) AS (
    VALUES (0, '1-7', 0, 7), (1, '8-9', 7, 9), (2, '10', 9, 10), (3, '11', 10, 11), (4, '12-13', 11, 13),
           (5, '14+', 13, 30)),
binned AS (FROM abalone_specimens JOIN classes ON trunc(rings) > above AND trunc(rings) <= up_to),
usable AS MATERIALIZED (
    SELECT * REPLACE ((list_position(['M', 'F', 'I'], sex) - 1)::DOUBLE AS sex) FROM binned
    WHERE binned.sex IN ('M', 'F', 'I') AND {render_per_feature("isfinite({f})", " AND ", MEASUREMENT_COLUMNS)})"""

RING_CLASS_COUNTS = f"""
WITH {_BASE_CTES}
SELECT class_order, ring_class, count(specimen_id) AS n, n / nullif(sum(n) OVER (), 0) AS row_share
FROM classes LEFT JOIN binned USING (class_order, ring_class) GROUP BY class_order, ring_class"""

SPLIT_SPECIMENS = f"WITH {_BASE_CTES} FROM {stratified_split_sql('usable', 'specimen_id', 'class_order')}"

ABALONE_PREPARE = f"""
WITH split AS MATERIALIZED ({SPLIT_SPECIMENS}), train AS (FROM split WHERE set_name = 'train')
SELECT specimen_id, set_name, ring_class, {render_per_feature(STANDARDISE_TEMPLATE, features=FEATURES)} FROM split"""


def _entropy_sql(counts: str) -> str:
    return f"list_sum([-c / list_sum({counts}) * log2(c / list_sum({counts})) FOR c IN {counts} IF c > 0])"


def _class_counts_sql(window: str) -> str:
    return (
        "["
        + ", ".join(
            f"sum(count(*) FILTER (class_order = {c})) OVER ({window})"
            for c in range(6)
        )
        + "]"
    )


SPLIT_GAIN_TABLE = f"""
WITH {_BASE_CTES},
sides AS (
    SELECT feature, threshold, {_class_counts_sql("PARTITION BY feature")} AS whole,
           {_class_counts_sql("PARTITION BY feature ORDER BY threshold")} AS below
    FROM ({render_per_feature("SELECT '{f}' AS feature, {f} AS threshold, class_order FROM usable", " UNION ALL ", FEATURES)})
    GROUP BY feature, threshold),
gains AS (
    SELECT feature, threshold, list_sum(below)::BIGINT AS left_rows, list_sum(above)::BIGINT AS right_rows,
           {_entropy_sql("whole")} - (left_rows * {_entropy_sql("below")} + right_rows * {_entropy_sql("above")})
               / list_sum(whole) AS gain
    FROM (SELECT *, [whole[c] - below[c] FOR c IN range(1, 7)] AS above FROM sides) WHERE list_sum(above) > 0)
SELECT * EXCLUDE (ties), threshold = min(threshold) FILTER (ties) OVER (PARTITION BY feature) AS is_best
FROM (SELECT *, gain >= max(gain) OVER (PARTITION BY feature) - 1e-12 AS ties FROM gains)"""
