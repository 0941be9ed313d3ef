import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from foldsmith import limits
from foldsmith.jobs.embeddings import embedding_knn_cv
from foldsmith.models.examples import Examples
from foldsmith.models.neighbours import search as spatial_join
from foldsmith.models.neighbours.cells import PointIndex, build_kd_tree
from foldsmith.models.neighbours.search import nearest_neighbours
from foldsmith.models.neighbours.voting import KnnParams, predict_by_vote
from foldsmith.operators.folds import nested_folds
from foldsmith.sources.tables import create_literal_table
from tests.support.brute_force import Sample, find_nearest_neighbours
from tests.support.compare import collect_as_map
from tests.support.fixtures import with_shared_folder

COORDINATES = st.sampled_from(
    [0.0, 0.1, 0.2, 0.3, 1e-5, -1e-5, 1e6, -3e7, 1e30]
) | st.floats(-2, 2)


def search(spark, train, queries, k, exact=True):
    rows = [
        (i, *point, i < len(train), 0)
        for i, point in enumerate(np.vstack([train, queries]).tolist())
    ]
    feature_cols = [f"x{axis}" for axis in range(train.shape[1])]
    df = create_literal_table(
        spark,
        rows,
        f"id int, {' double, '.join(feature_cols)} double, is_train boolean, y int",
    )
    neighbours_by_id = collect_as_map(
        nearest_neighbours(Examples.of(df, "id", feature_cols, "y", [0]), k, exact),
        "row_id",
        "neighbour_ids",
    )
    return [neighbours_by_id[len(train) + i] for i in range(len(queries))]


def brute_force_neighbours(train, queries, k):
    return [
        find_nearest_neighbours(Sample(None, train, None), point, k)[0].tolist()
        for point in queries
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    points=arrays(
        float, st.tuples(st.integers(1, 1500), st.just(2)), elements=COORDINATES
    ),
    queries=arrays(float, (8, 2), elements=COORDINATES),
    k=st.integers(1, 12),
)
def test_search_within_a_task_is_exact(points, queries, k):
    ((query_indices, point_indices, _),) = PointIndex(points, k).nearest(
        queries, np.full(len(queries), np.inf)
    )
    assert [
        set(point_indices[query_indices == i]) for i in range(len(queries))
    ] == list(map(set, brute_force_neighbours(points, queries, k)))


def test_kd_tree_finds_closest_leaf_for_near_and_distant_points():
    rng = np.random.default_rng(5)
    tree, _ = build_kd_tree(rng.normal(size=(4_000, 4)), 40, 5)
    points = rng.normal(size=(300, 4)) * rng.choice([1, 10, 1e4], size=(300, 4))
    sq_distances = np.square(
        points[:, None] - points[:, None].clip(tree.low, tree.high)
    ).sum(axis=2)
    assert np.allclose(
        sq_distances[np.arange(300), tree.closest(points)],
        sq_distances[:, tree.leaves()].min(axis=1),
        rtol=1e-12,
    )
    assert (tree.closest(points) != tree.home(points)).any()


def test_search_handles_duplicates_grid_points_and_distant_queries(any_spark):
    rng = np.random.default_rng(2)
    train = rng.permutation(
        np.vstack([np.zeros((700, 3)), rng.normal(size=(1400, 3)).round(1)])
    )
    queries = np.vstack(
        [
            np.zeros((400, 3)),
            rng.normal(size=(200, 3)).round(1),
            rng.normal(size=(20, 3)) * 1e3,
        ]
    )
    assert search(any_spark, train, queries, 7) == brute_force_neighbours(
        train, queries, 7
    )


def test_search_is_exact_across_folds_with_few_cross_cell_probes(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(limits.CELL_ROWS.key, 400)
    probe_counts = []
    original_search_tiles = spatial_join._search_tiles

    def spy_search_tiles(cell_points, probes, *args):
        probe_counts.extend(probes.counts.values())
        return original_search_tiles(cell_points, probes, *args)

    monkeypatch.setattr(spatial_join, "_search_tiles", spy_search_tiles)
    points = np.random.default_rng(7).standard_t(3, size=(3_000, 3)).round(2)
    folds = nested_folds()
    rows = [(i, i % 6, *point, 0) for i, point in enumerate(points.tolist())]
    df = create_literal_table(
        session, rows, "id int, block_no int, a double, b double, c double, y int"
    )
    actual = nearest_neighbours(
        Examples.of(df, "id", list("abc"), "y", [0], folds), 9
    ).collect()
    expected = {}
    for model_id, fold in enumerate(folds):
        train_ids, query_ids = (
            np.flatnonzero(np.isin(np.arange(len(rows)) % 6, blocks))
            for blocks in (fold.train, fold.held_out)
        )
        for query_id, neighbour_indices in zip(
            query_ids, brute_force_neighbours(points[train_ids], points[query_ids], 9)
        ):
            expected[model_id, query_id] = train_ids[neighbour_indices].tolist()
    assert len(actual) == len(expected)
    assert {
        (row["model_id"], row["row_id"]): row["neighbour_ids"] for row in actual
    } == expected
    assert 0 < sum(probe_counts) < len(rows) / 2


def test_oversized_cell_is_searched_in_tiles(spark):
    session = spark.newSession()
    session.conf.set(limits.CELL_ROWS.key, 2)
    rng = np.random.default_rng(4)
    train = rng.normal(size=(200, 2))
    queries = rng.normal(size=(60, 2))
    assert search(session, train, queries, 20) == brute_force_neighbours(
        train, queries, 20
    )


def test_approximate_search_has_high_recall_with_many_cells(spark):
    session = spark.newSession()
    session.conf.set(limits.CELL_ROWS.key, 500)
    rng = np.random.default_rng(6)
    train = rng.normal(size=(30_000, 5))
    queries = rng.normal(size=(400, 5)) * 1.3
    pairs = zip(
        search(session, train, queries, 5, exact=False),
        brute_force_neighbours(train, queries, 5),
    )
    assert (
        np.mean([len(set(actual) & set(expected)) / 5 for actual, expected in pairs])
        >= 0.95
    )


def test_approximate_search_handles_heavily_duplicated_points_and_queries(tight_spark):
    train = np.vstack(
        [np.zeros((700, 2)), np.random.default_rng(3).normal(size=(700, 2))]
    )
    assert (
        search(tight_spark, train, np.zeros((500, 2)), 3, exact=False)
        == [[0, 1, 2]] * 500
    )


def test_voting_uses_all_rows_when_fewer_than_k_and_breaks_ties_by_lowest_class(spark):
    rows = [
        (1, 1, 0.0, True, 8),
        (1, 2, 1.0, True, 3),
        (1, 3, 0.1, False, 8),
        (2, 4, 0.1, False, 8),
    ]
    df = create_literal_table(
        spark, rows, "site int, id int, x double, is_train boolean, y int"
    )
    predictions_df = predict_by_vote(
        Examples.of(df, "id", ["x"], "y", cohort="site"), [KnnParams(1), KnnParams(5)]
    )
    assert sorted(
        map(tuple, predictions_df.select("row_id", "grid_order", "predicted").collect())
    ) == [(3, 0, 8), (3, 1, 3)]


def test_search_on_unclustered_vectors_is_exact_without_persisting_probes(
    spark, tmp_path
):
    for size in (500, 2_000):
        session = with_shared_folder(spark, tmp_path / str(size))
        session.conf.set(limits.CELL_ROWS.key, 100)
        train, queries = np.random.default_rng(size).normal(size=(2, size, 64))
        assert search(session, train, queries, 3) == brute_force_neighbours(
            train, queries, 3
        )
        # Each row is written once with its cell; training rows are written again after dropping excess duplicates.
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in (tmp_path / str(size)).rglob("*.parquet")
            )
            == 3 * size
        )


def test_voting_supports_high_cardinality_labels(spark, tmp_path):
    columns = (
        "id AS vec_id",
        "int(id % 1100) AS label",
        "array(float(label)) AS embedding",
    )
    spark.range(3_300).selectExpr(*columns).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        collect_as_map(
            embedding_knn_cv(spark, str(tmp_path), max_k=1, width=1),
            "k",
            "mean_accuracy",
        )[1]
        > 0.95
    )
