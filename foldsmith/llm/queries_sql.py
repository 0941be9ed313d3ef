"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BEST_MATCHES = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * part::DOUBLE) FOR part IN embedding] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id, list_inner_product(query.vector, item.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS item ON query.vec_id != item.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, lead(word, 4) OVER own
    ) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, root FROM reached JOIN links ON doc_id = one
)
SELECT doc_id, n_shingles, min(root) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
