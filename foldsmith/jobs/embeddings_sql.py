"""DuckDB SQL for feature selection on embeddings."""

from __future__ import annotations

from foldsmith.jobs.preparation_sql import build_ranking_ctes

VALID_VECTORS = """(
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)"""

_FEATURE_VALUES = f"""
SELECT 0 AS grp, '' AS feature, unnest(range(64)) AS place, label AS class, unnest(embedding)::DOUBLE AS value
FROM {VALID_VECTORS}"""

EMBEDDING_FEATURE_SELECTION = f"""
WITH {build_ranking_ctes(_FEATURE_VALUES)}
SELECT vec_id, label, kept_positions, [embedding[place + 1] FOR place IN kept_positions] AS kept_values
FROM (SELECT *, (SELECT list(place::INT ORDER BY place) FROM ranking WHERE selected) AS kept_positions
      FROM {VALID_VECTORS})"""
