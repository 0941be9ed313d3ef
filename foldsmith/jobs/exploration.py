"""Exploratory data analysis jobs that compute the summary statistics behind common plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from foldsmith.datasets import abalone, lenses, wine
from foldsmith.functions.values import grid_cell, binarise
from foldsmith.operators.encoding import count_unmapped_values
from foldsmith.operators.joins import union_all
from foldsmith.operators.outliers import (
    FENCE_DECIMALS,
    compute_boxplot_stats,
    fit_fences,
    outlier_counts,
)
from foldsmith.operators.profiles import (
    estimate_distinct_counts,
    label_counts,
    summarise_labels,
    preview,
    with_row_share,
)
from foldsmith.operators.quantiles import value_counts
from foldsmith.operators.validity import nullify_non_finite
from foldsmith.plans.cleaning import CleaningPipeline, normalise_missing
from foldsmith.plans.preparation import Preprocessor
from foldsmith.sources.tables import get_numeric_columns, read_table


def _read_train_and_holdout(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        wine.CLEANING_RULES.check(read_table(spark, data_dir, name), name)
        for name in (wine.SAMPLES_TABLE, wine.HOLDOUT_TABLE)
    ]


def _build_box_plot_report(stages: dict[str, DataFrame]) -> DataFrame:
    counts_df = union_all(
        value_counts(
            df, [name for name in df.columns if name in wine.FEATURES]
        ).withColumn("stage", lit(stage))
        for stage, df in stages.items()
    )
    return compute_boxplot_stats(counts_df, ["stage"]).selectExpr(
        "stage",
        "feature",
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "low_outliers + high_outliers AS fliers",
    )


def table_preview(spark: SparkSession, data_dir: str, *, size: int = 5) -> DataFrame:
    """Return the first and last rows of the training and holdout tables, with each table's shape."""
    previews = [
        normalise_missing(preview(df, wine.ID, size), wine.CLEANING_RULES)
        for df in _read_train_and_holdout(spark, data_dir)
    ]
    return wine.both_sets(*previews).select(
        "set_name",
        wine.ID,
        "row_no",
        "total_rows",
        "total_columns",
        *wine.CLEANING_RULES.values,
    )


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quality grade and binary class distributions of the training and holdout tables."""
    labels_df = wine.both_sets(
        *(df.select(wine.LABEL) for df in _read_train_and_holdout(spark, data_dir))
    )
    distribution_df = with_row_share(
        label_counts(labels_df, wine.LABEL, ["set_name"]), ["set_name"]
    )
    return distribution_df.selectExpr(
        "*", f"{binarise(wine.LABEL, wine.GOOD_QUALITY_THRESHOLD)} AS good"
    )


def wine_box_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per feature for the raw, outlier-filtered and holdout data."""
    samples_df, holdout_df = _read_train_and_holdout(spark, data_dir)
    inliers_df = CleaningPipeline.of(samples_df, wine.CLEANING_RULES).inliers
    return _build_box_plot_report(
        {"raw": samples_df, "inliers": inliers_df, "holdout": holdout_df}
    )


def prepared_box_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the scaled model inputs, to check that distributions match across sets.

    Stage 'selection' is the table used for cross-validation; 'train' and 'test' are used by the final models.
    """
    samples_df, holdout_df = _read_train_and_holdout(spark, data_dir)
    cv_preprocessor = Preprocessor.fit(
        CleaningPipeline.of(samples_df, wine.CLEANING_RULES)
    )
    final_preprocessor = wine.fit_final_preparation(samples_df)
    stages = {
        "selection": cv_preprocessor.rows,
        "train": final_preprocessor.rows,
        "test": final_preprocessor.prepare_unseen(holdout_df),
    }
    return _build_box_plot_report(
        {stage: _round_to_fence_precision(df) for stage, df in stages.items()}
    )


def _round_to_fence_precision(df: DataFrame) -> DataFrame:
    """Round features so that a scaled value equal to both quartiles does not fall outside the rounded fences."""
    return df.withColumns(
        {
            name: F.round(name, FENCE_DECIMALS)
            for name in df.columns
            if name in wine.FEATURES
        }
    )


def class_scatter_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("alcohol", "density"),
    cells_per_unit: Sequence[float] = (10, 5000),
) -> DataFrame:
    """Bin cleaned samples on a grid over ``features`` and count each class per cell, to assess class separation."""
    if len(features) != len(cells_per_unit) or not set(features) <= set(wine.FEATURES):
        raise ValueError(
            f"name features among {', '.join(wine.FEATURES)}, and the cells per unit of each"
        )
    cell_columns = [
        expr(f"{grid_cell(name, scale)} AS {name}_cell")
        for name, scale in zip(features, cells_per_unit)
    ]
    clean_df = CleaningPipeline.of(
        read_table(spark, data_dir, wine.SAMPLES_TABLE), wine.CLEANING_RULES
    ).rows
    return (
        clean_df.dropna(subset=list(features))
        .groupBy(*cell_columns)
        .agg(
            expr("count_if(good = 1) AS good_rows"),
            expr("count_if(good = 0) AS other_rows"),
        )
    )


def winery_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the quality grades for each winery."""
    summary_df = summarise_labels(
        read_table(spark, data_dir, wine.SAMPLES_TABLE),
        wine.ID,
        wine.LABEL,
        [wine.WINERY],
    )
    return summary_df.withColumnsRenamed(
        {"distinct_labels": "distinct_grades", "majority": "majority_grade"}
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality per winery, which determines the number of candidate tree splits."""
    return estimate_distinct_counts(
        read_table(spark, data_dir, wine.SAMPLES_TABLE), wine.FEATURES, [wine.WINERY]
    )


def numeric_outlier_counts(
    spark: SparkSession, data_dir: str, *, table: str = abalone.SPECIMENS
) -> DataFrame:
    """Count the outliers in each numeric column of the given table."""
    raw_df = read_table(spark, data_dir, table)
    finite_df = nullify_non_finite(raw_df, get_numeric_columns(raw_df))
    return outlier_counts(
        finite_df, fit_fences(finite_df, group_bound=raw_df.count())
    ).withColumnRenamed("feature", "column_name")


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category values missing from the lens and abalone mappings so that they can be fixed."""
    exams_df = read_table(spark, data_dir, lenses.EXAMS)
    specimens_df = read_table(spark, data_dir, abalone.SPECIMENS)
    lens_unmapped_df = count_unmapped_values(exams_df, lenses.ID, lenses.CATEGORY_CODES)
    return lens_unmapped_df.unionByName(
        count_unmapped_values(specimens_df, abalone.ID, {"sex": abalone.SEX_CODES})
    )
