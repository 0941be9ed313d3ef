"""Check that every job with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from foldsmith.jobs import (
    abalone,
    abalone_sql,
    cleaning,
    cleaning_sql,
    embeddings,
    embeddings_sql,
    exploration,
    exploration_sql,
    lenses,
    lenses_sql,
    logged_predictions,
    logged_predictions_sql,
    preparation,
    preparation_sql,
)
from tests.support.compare import assert_same_rows

SQL_BY_JOB = {
    exploration.table_preview: exploration_sql.TABLE_PREVIEW,
    exploration.quality_histogram: exploration_sql.QUALITY_HISTOGRAM,
    exploration.wine_box_report: exploration_sql.WINE_BOX_REPORT,
    exploration.prepared_box_report: exploration_sql.PREPARED_BOX_REPORT,
    exploration.class_scatter_cells: exploration_sql.CLASS_SCATTER_CELLS,
    exploration.winery_label_entropy: exploration_sql.WINERY_LABEL_ENTROPY,
    exploration.numeric_outlier_counts: exploration_sql.NUMERIC_OUTLIER_COUNTS,
    exploration.unmapped_categories: exploration_sql.UNMAPPED_CATEGORIES,
    cleaning.duplicate_classes: cleaning_sql.DUPLICATE_CLASSES,
    cleaning.remove_duplicates: cleaning_sql.REMOVE_DUPLICATES,
    cleaning.null_impossible_values: cleaning_sql.NULL_IMPOSSIBLE_VALUES,
    cleaning.outlier_fences: cleaning_sql.OUTLIER_FENCES,
    cleaning.remove_outliers: cleaning_sql.REMOVE_OUTLIERS,
    cleaning.missing_row_triage: cleaning_sql.MISSING_ROW_TRIAGE,
    cleaning.median_fill: cleaning_sql.MEDIAN_FILL,
    cleaning.wine_clean: cleaning_sql.WINE_CLEAN,
    cleaning.cleaning_report: cleaning_sql.CLEANING_REPORT,
    cleaning.cleaning_grade_shift: cleaning_sql.CLEANING_GRADE_SHIFT,
    cleaning.winery_clean: cleaning_sql.WINERY_CLEAN,
    preparation.feature_ranking: preparation_sql.FEATURE_RANKING,
    preparation.wine_prepare: preparation_sql.WINE_PREPARE,
    preparation.wine_blocks: preparation_sql.WINE_BLOCKS,
    preparation.block_union: preparation_sql.BLOCK_UNION,
    preparation.nested_fold_sets: preparation_sql.NESTED_FOLD_SETS,
    preparation.stratified_split: preparation_sql.STRATIFIED_SPLIT,
    preparation.fold_local_preparation: preparation_sql.FOLD_LOCAL_PREPARATION,
    lenses.lens_label_counts: lenses_sql.LENS_LABEL_COUNTS,
    lenses.lens_encode: lenses_sql.LENS_ENCODE,
    abalone.ring_class_counts: abalone_sql.RING_CLASS_COUNTS,
    abalone.abalone_prepare: abalone_sql.ABALONE_PREPARE,
    abalone.split_gain_table: abalone_sql.SPLIT_GAIN_TABLE,
    embeddings.embedding_feature_selection: embeddings_sql.EMBEDDING_FEATURE_SELECTION,
    logged_predictions.confusion_counts: logged_predictions_sql.CONFUSION_COUNTS,
    logged_predictions.class_metrics: logged_predictions_sql.CLASS_METRICS,
    logged_predictions.fold_metrics: logged_predictions_sql.FOLD_METRICS,
    logged_predictions.best_config_by_metric: logged_predictions_sql.BEST_CONFIG_BY_METRIC,
    logged_predictions.logged_nested_selection: logged_predictions_sql.LOGGED_NESTED_SELECTION,
    logged_predictions.majority_baseline_check: logged_predictions_sql.MAJORITY_BASELINE_CHECK,
    logged_predictions.winery_prediction_scores: logged_predictions_sql.WINERY_PREDICTION_SCORES,
}
JOBS = list(SQL_BY_JOB)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(tables, job):
    tables.start(*JOBS[JOBS.index(job) :][:8])
    expected = tables.sql(SQL_BY_JOB[job])
    assert expected
    assert_same_rows(tables.result(job), expected)
