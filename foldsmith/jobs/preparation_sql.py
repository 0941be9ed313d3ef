"""DuckDB SQL for the preparation jobs."""

from __future__ import annotations

from foldsmith.jobs.cleaning_sql import (
    CLEANING_CTES,
    build_cleaning_ctes,
    render_per_feature,
    deduplicate_sql,
)

# Standardise one feature using the mean and standard deviation from `train`.
STANDARDISE_TEMPLATE = """({f} - (SELECT CASE WHEN min({f}) = max({f}) THEN min({f}) ELSE avg({f}) END FROM train))
    / (SELECT CASE WHEN min({f}) = max({f}) THEN 1 ELSE stddev_pop({f}) END FROM train) AS {f}"""


def build_ranking_ctes(values_sql: str) -> str:
    """Build the ``ranking`` CTEs from a query returning ``grp``, ``feature``, ``place``, ``class`` and ``value``."""
    window_spec = "PARTITION BY grp ORDER BY f_score DESC, place DESC"
    return f"""
centred AS (
    SELECT *, avg(value) OVER (PARTITION BY grp, place) AS grand, min(value) OVER (PARTITION BY grp, place) AS lowest,
           avg(value) OVER own AS centre, min(value) OVER own = max(value) OVER own AS flat
    FROM ({values_sql}) WINDOW own AS (PARTITION BY grp, place, class)),
scores AS (
    SELECT grp, feature, place, min(value) + avg(value - lowest) AS mean_value,
           CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS deviation,
           coalesce(sum((centre - grand) ** 2) / nullif(count(DISTINCT class) - 1, 0)
                    * (count(value) - count(DISTINCT class))
                    / sum((value - centre) ** 2) FILTER (NOT flat), 0) AS f_score
    FROM centred GROUP BY grp, feature, place),
ranking AS MATERIALIZED (
    SELECT *, coalesce(lag(cumulative_share) OVER ({window_spec}) < 0.95, true) AS selected
    FROM (SELECT *, row_number() OVER ({window_spec})::INT AS score_rank,
                 f_score / nullif(sum(f_score) OVER (PARTITION BY grp), 0) AS score_share,
                 sum(f_score) OVER ({window_spec}) / nullif(sum(f_score) OVER (PARTITION BY grp), 0) AS cumulative_share
          FROM scores))"""


def assign_blocks_sql(
    source: str, id_column: str = "sample_id", n_blocks: int = 6
) -> str:
    """Build SQL that assigns each row a ``block_no`` in seeded random order."""
    order_by = f"md5('42' || {id_column}), {id_column}"
    return f"(SELECT *, (ntile({n_blocks}) OVER (ORDER BY {order_by}) - 1)::INT AS block_no FROM {source})"


def stratified_split_sql(source: str, id_column: str, label_column: str) -> str:
    """Build SQL that assigns each row a ``set_name`` using a seeded, stratified 85/15 train/test split."""
    return f"""(
WITH sizes AS (SELECT {label_column}, count(*) AS size, sum(count(*)) OVER () AS n FROM {source} GROUP BY {label_column}),
shares AS (SELECT *, (15 * n + 99) // 100 AS t, t * size // n AS places, t * size % n AS remainder FROM sizes),
quotas AS (
    SELECT {label_column},
           places + (row_number() OVER (ORDER BY remainder DESC, {label_column}) <= t - sum(places) OVER ())::INT AS quota
    FROM shares)
SELECT * EXCLUDE (quota),
       CASE WHEN row_number() OVER (PARTITION BY {label_column} ORDER BY md5('42' || {id_column})) <= quota
            THEN 'test' ELSE 'train' END AS set_name
FROM {source} JOIN quotas USING ({label_column}))"""


_RANKING_CTES = build_ranking_ctes(
    render_per_feature(
        "SELECT grp, '{f}' AS feature, {i} AS place, good AS class, {f} AS value FROM clean",
        " UNION ALL ",
    )
)
_FEATURE_LIST = render_per_feature(
    "SELECT '{f}' AS feature, {i} AS place", " UNION ALL "
)

FEATURE_RANKING = f"""
WITH {CLEANING_CTES}, {_RANKING_CTES}
SELECT feature, coalesce(f_score, 0) AS f_score, coalesce(score_rank, 11 - place) AS score_rank, score_share,
       cumulative_share, coalesce(selected, true) AS selected
FROM ({_FEATURE_LIST}) LEFT JOIN ranking USING (feature, place)"""

_SCALED_FEATURE_TEMPLATE = """({f} - (SELECT mean_value FROM ranking WHERE feature = '{f}' AND selected))
    / (SELECT coalesce(nullif(deviation, 0), 1) FROM ranking WHERE feature = '{f}') AS {f}"""

WINE_PREPARE = f"WITH {CLEANING_CTES}, {_RANKING_CTES} SELECT sample_id, {render_per_feature(_SCALED_FEATURE_TEMPLATE)}, good FROM clean"

WINE_BLOCKS = (
    f"WITH {CLEANING_CTES} SELECT sample_id, block_no FROM {assign_blocks_sql('clean')}"
)

BLOCK_UNION = f"""
WITH {CLEANING_CTES}
SELECT row_number() OVER (ORDER BY list_position, sample_id) - 1 AS row_no, list_position, block_no, sample_id, good
FROM {assign_blocks_sql("clean")}
JOIN (VALUES (0, 4), (1, 5), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)) listed(list_position, block_no) USING (block_no)"""

NESTED_FOLD_SETS = f"""
WITH {CLEANING_CTES},
outers(outer_split, tested, trained) AS (
    VALUES (0, [4, 5], [0, 1, 2, 3]), (1, [2, 3], [0, 1, 4, 5]), (2, [0, 1], [2, 3, 4, 5])),
inners AS (SELECT *, unnest([0, 1, 2, 3]) AS inner_split FROM outers),
plan(outer_split, inner_split, set_name, blocks) AS (
    SELECT outer_split, -1, 'test', tested FROM outers
    UNION ALL SELECT outer_split, -1, 'train', trained FROM outers
    UNION ALL SELECT outer_split, inner_split, 'validation', [trained[4 - inner_split]] FROM inners
    UNION ALL SELECT outer_split, inner_split, 'train', [b FOR b IN trained IF b <> trained[4 - inner_split]]
    FROM inners)
SELECT outer_split, inner_split, set_name, blocks, count(sample_id) AS n, count(*) FILTER (good = 1) AS good_rows,
       min(sample_id) AS first_sample_id
FROM (SELECT *, unnest(blocks) AS block_no FROM plan) LEFT JOIN {assign_blocks_sql("clean")} USING (block_no)
GROUP BY ALL"""

STRATIFIED_SPLIT = f"""
SELECT sample_id, quality, set_name
FROM {stratified_split_sql("(FROM wine_samples WHERE quality IS NOT NULL)", "sample_id", "quality")}"""

_OUTER_TRAINING_ROWS = f"""(
    FROM (SELECT * REPLACE (unnest([0, 1, 2]) AS grp) FROM {assign_blocks_sql(deduplicate_sql())})
    WHERE block_no // 2 <> 2 - grp)"""
_CLEANING_STATS = render_per_feature(
    """SELECT grp, '{f}' AS feature, lo_{f} AS lower_fence, hi_{f} AS upper_fence, mid_{f} AS fill_median
    FROM (SELECT unnest([0, 1, 2]) AS grp) LEFT JOIN fences USING (grp) LEFT JOIN medians USING (grp)""",
    " UNION ALL ",
)

FOLD_LOCAL_PREPARATION = f"""
WITH {build_cleaning_ctes(_OUTER_TRAINING_ROWS)}, {_RANKING_CTES}
SELECT grp AS outer_split, feature, (SELECT count(*) FROM clean WHERE clean.grp = used.grp) AS train_rows,
       lower_fence, upper_fence, fill_median, mean_value, deviation,
       coalesce(f_score, 0) AS f_score, coalesce(selected, true) AS selected
FROM ({_CLEANING_STATS}) used LEFT JOIN ranking USING (grp, feature)"""
