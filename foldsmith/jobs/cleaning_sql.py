"""DuckDB SQL for the cleaning jobs, and shared SQL fragments for downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from foldsmith.datasets.wine import FEATURES


def render_per_feature(
    template: str, separator: str = ", ", features: Sequence[str] = FEATURES
) -> str:
    """Render the template for each feature: ``{f}`` is its name, ``{i}`` its index, ``{low}`` its lower bound."""
    lower_bounds = {"ph": "2", "density": "'-inf'::DOUBLE"}
    return separator.join(
        template.format(f=name, i=i, low=lower_bounds.get(name, "0"))
        for i, name in enumerate(features)
    )


def nullify_non_finite_sql(table: str) -> str:
    """Build a subquery that replaces non-finite feature values with null."""
    return f"(SELECT * REPLACE ({render_per_feature('CASE WHEN isfinite({f}) THEN {f} END AS {f}')}) FROM {table})"


def nullify_out_of_range_sql(source: str) -> str:
    """Build a subquery that replaces out-of-range values with null. Expects non-finite values to be null already."""
    return f"(SELECT * REPLACE ({render_per_feature('CASE WHEN {f} >= {low} THEN {f} END AS {f}')}) FROM {source})"


def null_count_sql(features: Sequence[str] = FEATURES) -> str:
    """Build an expression that counts the null features in a row."""
    return f"({render_per_feature('({f} IS NULL)::INT', ' + ', features)})"


def deduplicate_sql(features: Sequence[str] = FEATURES, group: str = "0") -> str:
    """Build a subquery that deduplicates training samples within each ``grp``, keeping the lowest ``sample_id``."""
    return f"""(SELECT *, {group} AS grp FROM {nullify_non_finite_sql("wine_samples")}
        QUALIFY row_number() OVER (PARTITION BY grp, {", ".join(features)}, quality ORDER BY sample_id) = 1)"""


def build_cleaning_ctes(dedup_subquery: str, features: Sequence[str] = FEATURES) -> str:
    """Build the CTEs that transform deduplicated rows into ``clean``, computing statistics per ``grp``."""
    q1 = "quantile_cont({f}, 0.25)"
    q3 = "quantile_cont({f}, 0.75)"
    fences_template = f"round({q1} - 1.5 * ({q3} - {q1}), 9) AS lo_{{f}}, round({q3} + 1.5 * ({q3} - {q1}), 9) AS hi_{{f}}"
    return f"""
firsts AS MATERIALIZED {dedup_subquery},
possible AS MATERIALIZED {nullify_out_of_range_sql("firsts")},
fences AS MATERIALIZED (SELECT grp, {render_per_feature(fences_template, features=features)} FROM possible GROUP BY grp),
inliers AS MATERIALIZED (
    SELECT p.* FROM possible p JOIN fences s ON p.grp IS NOT DISTINCT FROM s.grp
    WHERE {render_per_feature("coalesce({f} BETWEEN lo_{f} AND hi_{f}, true)", " AND ", features)}),
kept AS MATERIALIZED (
    SELECT * FROM inliers WHERE quality IS NOT NULL AND {null_count_sql(features)} / {len(features) + 1} <= 0.15),
medians AS MATERIALIZED (SELECT grp, {render_per_feature("median({f}) AS mid_{f}", features=features)} FROM kept GROUP BY grp),
clean AS MATERIALIZED (
    SELECT k.grp, sample_id, winery_id, {render_per_feature("coalesce({f}, mid_{f}) AS {f}", features=features)},
           (quality >= 7)::INT AS good
    FROM kept k JOIN medians s ON k.grp IS NOT DISTINCT FROM s.grp)"""


FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
SAMPLES = nullify_non_finite_sql("wine_samples")
OUT_OF_RANGE_COUNT = (
    f"({render_per_feature('coalesce({f} < {low}, false)::INT', ' + ')})"
)
FIRST_NULL_FEATURE = (
    "CASE " + render_per_feature("WHEN k.{f} IS NULL THEN '{f}'", " ") + " END"
)
CLEANING_CTES = build_cleaning_ctes(deduplicate_sql())

DUPLICATE_CLASSES = f"""
SELECT min(sample_id) AS first_sample_id, count(*) AS copies, count(*) - 1 AS surplus,
       {null_count_sql()} = 0 AND quality IS NOT NULL AS is_complete
FROM {SAMPLES} GROUP BY {FEATURE_COLUMNS_SQL}, quality HAVING count(*) > 1"""

REMOVE_DUPLICATES = f"""
SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS row_no, {FEATURE_COLUMNS_SQL}, quality FROM {deduplicate_sql()}"""

NULL_IMPOSSIBLE_VALUES = f"""
SELECT sample_id, {FEATURE_COLUMNS_SQL}, quality, impossible_values
FROM {nullify_out_of_range_sql(f"(SELECT *, {OUT_OF_RANGE_COUNT} AS impossible_values FROM {SAMPLES})")}"""

OUTLIER_FENCES = f"WITH {CLEANING_CTES} " + render_per_feature(
    """
SELECT '{f}' AS feature, count({f}) AS n, quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3,
       min(lo_{f}) AS lower_fence, min(hi_{f}) AS upper_fence,
       count(*) FILTER ({f} < lo_{f}) AS low_outliers, count(*) FILTER ({f} > hi_{f}) AS high_outliers
FROM possible JOIN fences USING (grp)""",
    " UNION ALL ",
)

REMOVE_OUTLIERS = f"WITH {CLEANING_CTES} SELECT sample_id, {FEATURE_COLUMNS_SQL}, quality FROM inliers"

MISSING_ROW_TRIAGE = f"""
SELECT sample_id, ({null_count_sql()} + (quality IS NULL)::INT) / 12 AS missing_share,
       CASE WHEN quality IS NULL THEN 'unlabelled' WHEN missing_share > 0.15 THEN 'too_sparse'
            WHEN missing_share > 0 THEN 'fillable' ELSE 'complete' END AS verdict,
       verdict IN ('fillable', 'complete') AS kept_lenient, verdict = 'complete' AS kept_strict
FROM {SAMPLES}"""

MEDIAN_FILL = f"""
WITH kept AS (SELECT * FROM {SAMPLES} WHERE quality IS NOT NULL AND {null_count_sql()} < 2)
SELECT sample_id, {render_per_feature("coalesce({f}, (SELECT median({f}) FROM kept)) AS {f}")}, quality,
       {FIRST_NULL_FEATURE} AS filled_feature
FROM kept k"""

WINE_CLEAN = (
    f"WITH {CLEANING_CTES} SELECT sample_id, {FEATURE_COLUMNS_SQL}, good FROM clean"
)

CLEANING_REPORT = f"""
WITH {CLEANING_CTES},
fates AS (
    SELECT winery_id, quality, {OUT_OF_RANGE_COUNT} AS impossible, {null_count_sql()} AS gaps,
           CASE WHEN sample_id NOT IN (SELECT sample_id FROM firsts) THEN 'duplicate'
                WHEN sample_id NOT IN (SELECT sample_id FROM inliers) THEN 'outlier'
                WHEN quality IS NULL THEN 'unlabelled'
                WHEN sample_id NOT IN (SELECT sample_id FROM kept) THEN 'sparse' ELSE 'clean' END AS fate
    FROM {SAMPLES})
SELECT winery_id, count(*) AS raw_rows, count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'outlier') AS outlier_rows, count(*) FILTER (fate = 'unlabelled') AS unlabelled_rows,
       count(*) FILTER (fate = 'sparse') AS sparse_rows, count(*) FILTER (fate = 'clean') AS clean_rows,
       count(*) FILTER (fate <> 'duplicate' AND impossible > 0) AS impossible_rows,
       count(*) FILTER (fate = 'clean' AND impossible + gaps > 0) AS filled_rows,
       count(*) FILTER (fate = 'clean' AND quality >= 7) AS good_rows
FROM fates GROUP BY winery_id"""

CLEANING_GRADE_SHIFT = f"""
WITH {CLEANING_CTES},
stages(stage, quality, counted) AS (
    SELECT unnest(['raw', 'without_duplicates', 'without_outliers', 'clean']), quality, 0 FROM firsts
    UNION ALL SELECT 'raw', quality, 1 FROM wine_samples
    UNION ALL SELECT 'without_duplicates', quality, 1 FROM firsts
    UNION ALL SELECT 'without_outliers', quality, 1 FROM inliers
    UNION ALL SELECT 'clean', quality, 1 FROM kept)
SELECT stage, quality, sum(counted)::BIGINT AS n, n / nullif(sum(n) OVER (PARTITION BY stage), 0) AS row_share
FROM stages WHERE quality IS NOT NULL GROUP BY stage, quality"""

WINERY_CLEAN = f"""
WITH {build_cleaning_ctes(deduplicate_sql(group="winery_id"))} SELECT sample_id, winery_id, {FEATURE_COLUMNS_SQL}, good FROM clean"""
