"""DuckDB SQL for the jobs that audit, clean and preprocess the holdout set."""

from __future__ import annotations

from foldsmith.datasets.wine import SELECTED_FEATURES
from foldsmith.jobs.cleaning_sql import (
    FIRST_NULL_FEATURE,
    OUT_OF_RANGE_COUNT,
    FEATURE_COLUMNS_SQL,
    CLEANING_CTES,
    build_cleaning_ctes,
    render_per_feature,
    nullify_non_finite_sql,
    deduplicate_sql,
    null_count_sql,
    nullify_out_of_range_sql,
)
from foldsmith.jobs.preparation_sql import STANDARDISE_TEMPLATE

HOLDOUT = nullify_non_finite_sql("wine_holdout")

HOLDOUT_AUDIT = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (copy = 2 AND gaps = 0 AND quality IS NOT NULL) AS duplicate_groups,
       count(*) FILTER (copy > 1 AND gaps = 0 AND quality IS NOT NULL) AS surplus_rows,
       count(*) FILTER (copy = 1) AS distinct_rows,
       count(*) FILTER (impossible > 0) AS impossible_rows,
       count(*) FILTER (quality IS NULL) AS unlabelled_rows,
       count(*) FILTER (quality IS NOT NULL AND gaps + impossible > 0) AS incomplete_rows,
       count(*) FILTER (quality IS NOT NULL AND gaps + impossible = 0) AS usable_rows
FROM (SELECT quality, {null_count_sql()} AS gaps, {OUT_OF_RANGE_COUNT} AS impossible,
             row_number() OVER (PARTITION BY {FEATURE_COLUMNS_SQL}, quality) AS copy
      FROM {HOLDOUT})"""

HOLDOUT_MEDIAN_FILL = f"""
WITH {CLEANING_CTES}
SELECT sample_id, {render_per_feature("coalesce({f}, (SELECT median({f}) FROM clean)) AS {f}")}, quality,
       {FIRST_NULL_FEATURE} AS filled_feature
FROM {nullify_out_of_range_sql(HOLDOUT)} k WHERE quality IS NOT NULL AND {null_count_sql()} < 2"""

HOLDOUT_CLEAN = f"""
WITH {build_cleaning_ctes(deduplicate_sql(SELECTED_FEATURES), SELECTED_FEATURES)}
SELECT 'train' AS set_name, sample_id, {", ".join(SELECTED_FEATURES)}, good FROM clean
UNION ALL
SELECT 'test', sample_id, {", ".join(SELECTED_FEATURES)}, (quality >= 7)::INT
FROM {nullify_out_of_range_sql(HOLDOUT)} WHERE quality IS NOT NULL AND {null_count_sql(SELECTED_FEATURES)} = 0"""

HOLDOUT_PREPARE = f"""
WITH both_sets AS MATERIALIZED ({HOLDOUT_CLEAN}), train AS (FROM both_sets WHERE set_name = 'train')
SELECT set_name, sample_id, {render_per_feature(STANDARDISE_TEMPLATE, features=SELECTED_FEATURES)}, good FROM both_sets"""
