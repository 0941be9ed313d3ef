"""Check approximate jobs against their error bounds and iterative jobs against reference loops."""

import numpy as np
import pytest

from foldsmith.datasets.wine import FEATURES
from foldsmith.jobs import (
    cleaning,
    cleaning_sql,
    embeddings,
    embeddings_sql,
    exploration,
    preparation,
)
from foldsmith.jobs.preparation_sql import assign_blocks_sql
from tests.support.brute_force import (
    Sample,
    argmax_with_tolerance,
    knn_predictions,
    weighted_f1,
)
from tests.support.compare import assert_same_rows


def analyses(tables, source):
    return Sample.of(
        tables.sql(f"WITH {cleaning_sql.CLEANING_CTES} FROM {source}"),
        "sample_id",
        FEATURES,
        "quality",
    )


def quantile_bounds(values, quantile):
    """Return per-column lower and upper bounds for a quantile, allowing a relative rank error of 0.001."""
    lower_bound = np.nanquantile(values, quantile - 0.001, axis=0, method="lower")
    return lower_bound, np.nanquantile(
        values, quantile + 0.001, axis=0, method="higher"
    )


def is_within_bounds(estimates, low, high):
    """Return whether each estimate is within its bounds, or is NaN if its column has no values."""
    return np.where(
        np.isnan(low), np.isnan(estimates), (low <= estimates) & (estimates <= high)
    )


def is_iqr_outlier(values, q1, q3):
    return (
        (values < (q1 - 1.5 * (q3 - q1)).round(9))
        | (values > (q3 + 1.5 * (q3 - q1)).round(9))
    ).any(axis=1)


def test_approx_quartiles_are_within_rank_error_bounds(tables):
    tables.start(
        cleaning.approx_outlier_fences,
        cleaning.approx_wine_clean,
        cleaning.outlier_rounds,
    )
    tables.start(embeddings.embedding_knn_cv, exploration.approx_distinct_counts)
    values = analyses(
        tables, cleaning_sql.nullify_out_of_range_sql(cleaning_sql.SAMPLES)
    ).values
    rows = sorted(
        tables.result(cleaning.approx_outlier_fences),
        key=lambda row: FEATURES.index(row["feature"]),
    )
    assert [row["n"] for row in rows] == (~np.isnan(values)).sum(axis=0).tolist()
    for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert is_within_bounds(
            np.array([row[name] for row in rows], float),
            *quantile_bounds(values, quantile),
        ).all()
    q1, q3, upper_fence = (
        np.array([row[name] for row in rows], float)
        for name in ("q1", "q3", "upper_fence")
    )
    np.testing.assert_allclose(upper_fence, 2.5 * q3 - 1.5 * q1)


def test_approx_cleaning_filters_and_imputes_within_error_bounds(tables):
    sample = analyses(tables, "possible")
    clean = Sample.of(
        tables.result(cleaning.approx_wine_clean), "sample_id", FEATURES, "good"
    )
    (q1_low, q1_high), (q3_low, q3_high) = (
        quantile_bounds(sample.values, quantile) for quantile in (0.25, 0.75)
    )
    is_valid = np.not_equal(sample.labels, None) & (
        np.isnan(sample.values).sum(axis=1) < 2
    )
    is_retained = np.isin(sample.ids, clean.ids)
    assert is_retained[is_valid & ~is_iqr_outlier(sample.values, q1_high, q3_low)].all()
    assert not is_retained[
        ~is_valid | is_iqr_outlier(sample.values, q1_low, q3_high)
    ].any()
    original, (low, high) = sample.values[is_retained], quantile_bounds(
        sample.values[is_retained], 0.5
    )
    assert np.where(
        np.isnan(original),
        is_within_bounds(clean.values, low, high),
        clean.values == original,
    ).all()


def test_approx_distinct_counts_are_within_five_percent(tables):
    counts_sql = "SELECT winery_id, '{f}' AS feature, count({f}) AS n, count(DISTINCT {f}) AS exact FROM finite GROUP BY 1"
    exact = tables.sql(
        f"WITH finite AS {cleaning_sql.SAMPLES} {cleaning_sql.render_per_feature(counts_sql, ' UNION ALL ')}"
    )
    estimates = {
        (row["winery_id"], row["feature"]): row
        for row in tables.result(exploration.approx_distinct_counts)
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["winery_id"], row["feature"]]
        assert estimate["n"] == row["n"]
        assert estimate["distinct_values"] == pytest.approx(row["exact"], rel=0.05)


def test_hashed_blocks_are_balanced_overall_and_per_grade(tables):
    rows = tables.result(preparation.approx_equal_blocks)
    grades = {row["quality"] for row in rows}
    for selected_grades in [grades, *({grade} for grade in grades)]:
        sizes = np.bincount(
            [row["block_no"] for row in rows if row["quality"] in selected_grades],
            minlength=6,
        )
        assert (
            len(sizes) == 6
            and np.abs(sizes - sizes.mean()).max() <= 2 * np.sqrt(sizes.sum()) + 1
        )


def test_iterative_outlier_removal_matches_reference_loop(tables):
    values = analyses(tables, "possible").values
    expected = []
    while not expected or expected[-1]["rows_removed"]:
        rows_before = len(values)
        values = values[
            ~is_iqr_outlier(values, *np.nanquantile(values, [0.25, 0.75], axis=0))
        ]
        counts = {
            "rows_before": rows_before,
            "rows_removed": rows_before - len(values),
            "rows_after": len(values),
        }
        expected.append({"round_no": len(expected) + 1, **counts})
    assert_same_rows(tables.result(cleaning.outlier_rounds), expected)


def test_embedding_knn_cross_validation_matches_brute_force(tables):
    rows = tables.sql(
        f"FROM {assign_blocks_sql(embeddings_sql.VALID_VECTORS, 'vec_id')} ORDER BY vec_id"
    )
    sample = Sample(
        *(
            np.array([row[name] for row in rows])
            for name in ("vec_id", "embedding", "label")
        )
    )
    blocks = np.array([row["block_no"] for row in rows])
    ks = range(1, 20, 2)
    scores = []
    for block in range(6):
        test = sample.where(blocks == block)
        predictions = knn_predictions(sample.where(blocks != block), test, ks)
        scores.append(
            [
                (np.mean(test.labels == y_pred), weighted_f1(test.labels, y_pred))
                for y_pred in predictions
            ]
        )
    means = np.mean(scores, axis=0).tolist()
    best_k = ks[argmax_with_tolerance([f1 for _, f1 in means])]
    expected = [
        {"k": k, "mean_accuracy": acc, "mean_f1": f1, "is_best": k == best_k}
        for k, (acc, f1) in zip(ks, means)
    ]
    assert_same_rows(tables.result(embeddings.embedding_knn_cv), expected)
