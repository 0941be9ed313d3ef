import math

import numpy as np

from foldsmith.llm.embedding_dedup import cluster_embeddings
from foldsmith.llm.queries import best_matches, near_duplicate_vectors
from foldsmith.llm.queries_sql import BEST_MATCHES
from foldsmith.llm.top_k import quantise, top_k_inner_product
from foldsmith.sources.tables import create_literal_table
from tests.llm.support import classes, with_conflicting_columns
from tests.support.compare import assert_same_rows

EDGE_CASE_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [0.0, 0.0],
    [0.0, 0.0],
    [],
]


def embeddings(spark, vectors, labels=None):
    rows = [
        (vec_id, vector, labels[vec_id] if labels else 0)
        for vec_id, vector in enumerate(vectors)
    ]
    return with_conflicting_columns(
        create_literal_table(
            spark, rows, "vec_id bigint, embedding array<double>, topic int"
        )
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_links_match_brute_force_with_skewed_cluster_sizes(cramped_spark):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(120, 64)))
    valid_vectors = (
        centroids[[*[0] * 90, *range(120), *range(60)]]
        + rng.normal(size=(270, 64)) * 0.01
    )
    valid_vectors = [
        *valid_vectors.tolist(),
        *[valid_vectors[0].tolist()] * 5,
        (valid_vectors[100] * 1e200).tolist(),
        [1.0],
        [2.0, 0.0],
    ]
    labels = [None if i % 17 == 16 else i % 5 // 4 for i in range(len(valid_vectors))]
    padded = [
        normalize_vectors(np.pad(vector, (0, 64 - len(vector))) / max(vector))
        for vector in valid_vectors
    ]
    items = dict(
        enumerate([*zip(labels, padded), *[(None, None)] * len(EDGE_CASE_VECTORS)])
    )
    expected = classes(
        items, lambda a, b: a[0] is not None and a[0] == b[0] and a[1] @ b[1] >= 0.93
    )

    df = embeddings(
        cramped_spark,
        valid_vectors + EDGE_CASE_VECTORS,
        labels + [0] * len(EDGE_CASE_VECTORS),
    )
    assert_same_rows(
        cluster_embeddings(df.unionByName(df.limit(3)), within="topic"),
        [
            {"vec_id": i, "n_links": n, "component_id": root, "kept": i == root}
            for i, (n, root) in expected.items()
        ],
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    anchors, orthogonal = normalize_vectors(rng.normal(size=(2, 1_000, 64)))
    orthogonal = normalize_vectors(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9301, 0.9299], 500)[:, None]
    vectors = np.concatenate(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    expected_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    actual_counts = (
        cluster_embeddings(embeddings(spark, vectors.tolist()))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.97 * expected_counts.sum()


def test_dedup_job_returns_link_count_for_every_vector(supplied):
    link_counts_sql = """
        SELECT a.vec_id, count(b.vec_id) AS n_links FROM embeddings a LEFT JOIN embeddings b
        ON a.vec_id != b.vec_id AND a.label = b.label AND list_cosine_similarity(a.embedding, b.embedding) >= 0.93
        GROUP BY ALL
    """
    actual = [
        {name: row[name] for name in ("vec_id", "n_links")}
        for row in supplied.result(near_duplicate_vectors)
    ]
    assert_same_rows(actual, supplied.sql(link_counts_sql))


def brute_force_search(vectors, query_ids, k, scale):
    quantised = {
        vec_id: [math.floor(scale * value) for value in vector]
        for vec_id, vector in enumerate(vectors)
        if vector is not None
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    rows = []
    for query_id in quantised.keys() & set(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantised[query_id], vector))
            for vec_id, vector in quantised.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], start=1
        ):
            rows.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": scores[vec_id],
                }
            )
    return rows


def test_search_matches_brute_force_over_many_rings_with_ties_and_unequal_lengths(
    cramped_spark,
):
    rng = np.random.default_rng(3)
    clustered = (
        normalize_vectors(rng.normal(size=(12, 4)))[rng.integers(12, size=400)]
        + rng.normal(size=(400, 4)) * 0.05
    )
    vectors = [*EDGE_CASE_VECTORS, *clustered.tolist(), *[clustered[0].tolist()] * 200]
    vectors += [[-3.0], [0.0, 2e7 + 0.3], [0.0, 2e7 + 0.1]]
    df = quantise(embeddings(cramped_spark, vectors), 16)
    result_df = top_k_inner_product(
        df.unionByName(df.limit(9)), df.where("vec_id % 3 = 0"), 4
    )
    assert_same_rows(
        result_df, brute_force_search(vectors, range(0, len(vectors), 3), 4, 16)
    )


def test_search_returns_all_items_when_fewer_than_k(spark):
    vectors = [[1.0, 2.0], [-1.0, -0.5], [0.0, 0.0]]
    df = quantise(embeddings(spark, vectors), 256)
    assert_same_rows(
        top_k_inner_product(df, df, 5), brute_force_search(vectors, range(3), 5, 256)
    )


def test_search_job_matches_sql(supplied):
    assert_same_rows(supplied.result(best_matches), supplied.sql(BEST_MATCHES))


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = quantise(embeddings(spark, [[1.0]]), 1)
    assert cluster_embeddings(empty_df).count() == 0
    assert top_k_inner_product(quantise(empty_df, 1), single_row_df, 5).count() == 0
    assert top_k_inner_product(single_row_df, quantise(empty_df, 1), 5).count() == 0
