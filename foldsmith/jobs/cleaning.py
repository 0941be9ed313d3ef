"""Cleaning jobs for wine samples: the individual steps and the full pipeline."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from foldsmith.datasets.wine import (
    FEATURES,
    GOOD_QUALITY_THRESHOLD,
    ID,
    LABEL,
    CLEANING_RULES,
    SAMPLES_TABLE,
    WINERY,
)
from foldsmith.operators.duplicates import duplicate_groups
from foldsmith.operators.gaps import (
    MAX_MISSING_FRACTION,
    COMPLETENESS_STATUSES,
    drop_unusable,
    impute_missing,
    fit_medians,
    classify_completeness,
)
from foldsmith.operators.joins import null_safe_join
from foldsmith.operators.ordering import add_row_numbers
from foldsmith.operators.outliers import (
    IQR_MULTIPLIER,
    compute_boxplot_stats,
    compute_fences,
    drop_outliers_iteratively,
)
from foldsmith.operators.profiles import with_row_share
from foldsmith.operators.quantiles import value_counts
from foldsmith.plans.cleaning import (
    CleaningPipeline,
    CleaningRules,
    deduplicate_readings,
    nullify_invalid_readings,
    normalise_missing,
)
from foldsmith.sources.runs import JobRun
from foldsmith.sources.tables import create_literal_table, read_table


def duplicate_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List duplicate groups and the number of rows deduplication would drop from each. Reports the totals."""
    run = JobRun(spark, "duplicate_classes", data_dir, output_dir)
    duplicates_df = duplicate_groups(
        deduplicate_readings(run.read(SAMPLES_TABLE), CLEANING_RULES),
        CLEANING_RULES.values,
    )
    groups_df = run.table(
        "groups",
        duplicates_df.selectExpr(
            f"{ID} AS first_sample_id", "copies", "surplus", "is_complete"
        ),
    )
    totals_df = groups_df.selectExpr(
        "count_if(is_complete) AS complete_groups",
        "coalesce(sum(if(is_complete, surplus, 0)), 0) AS complete_surplus_rows",
        "count(*) AS all_groups",
        "coalesce(sum(surplus), 0) AS all_surplus_rows",
    )
    run.report("report", totals_df)
    return groups_df


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples, keeping the first occurrence, and add zero-based row numbers."""
    deduplicated_df = deduplicate_readings(
        read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES
    ).drop("copies")
    return add_row_numbers(deduplicated_df, [ID]).select(
        ID, "row_no", *CLEANING_RULES.values
    )


def null_impossible_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set physically impossible readings to null without dropping rows. Reports how many rows changed."""
    run = JobRun(spark, "null_impossible_values", data_dir, output_dir)
    validated_df = nullify_invalid_readings(
        run.read(SAMPLES_TABLE), CLEANING_RULES
    ).select(ID, *CLEANING_RULES.values, "impossible_values")
    run.report(
        "report",
        validated_df.selectExpr("count_if(impossible_values > 0) AS changed_rows"),
    )
    return validated_df


def outlier_fences(
    spark: SparkSession, data_dir: str, *, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts per feature on the deduplicated samples."""
    validated_df = nullify_invalid_readings(
        deduplicate_readings(
            read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES
        ),
        CLEANING_RULES,
    )
    stats_df = compute_boxplot_stats(
        value_counts(validated_df, FEATURES), factor=factor
    )
    return stats_df.select(
        "feature",
        "n",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "low_outliers",
        "high_outliers",
    )


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, *, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Estimate quartiles and IQR fences of the raw features in one scan, shuffling only quantile sketches."""
    validated_df = nullify_invalid_readings(
        read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES
    )
    return compute_fences(validated_df, FEATURES, factor=factor, exact=False)


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Deduplicate samples, then drop those with an outlier in any feature in a single pass.

    Writes the dropped rows with one flag per feature to ``removed``, and reports the counts.
    """
    run = JobRun(spark, "remove_outliers", data_dir, output_dir, factor=factor)
    pipeline = CleaningPipeline.of(
        run.read(SAMPLES_TABLE), replace(CLEANING_RULES, fence_factor=factor)
    )
    removed_df = run.table(
        "removed",
        pipeline.assessed.where("outlier_values > 0").select(
            ID, *CLEANING_RULES.values, "outlier"
        ),
    )
    count_exprs = [f"count_if(outlier.{name}) AS {name}" for name in FEATURES]
    run.report(
        "report",
        removed_df.selectExpr(
            "count(*) AS removed_rows", f"struct({', '.join(count_exprs)}) AS outliers"
        ),
    )
    return pipeline.inliers.select(ID, *CLEANING_RULES.values)


def outlier_rounds(
    spark: SparkSession, data_dir: str, *, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Recompute fences and remove outliers until no rows are dropped, to measure what a single pass misses."""
    validated_df = CleaningPipeline.of(
        read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES
    ).screened
    round_counts = enumerate(
        drop_outliers_iteratively(validated_df, FEATURES, factor), start=1
    )
    return create_literal_table(
        spark,
        [
            (round_no, before, before - after, after)
            for round_no, (before, after) in round_counts
        ],
        "round_no int, rows_before bigint, rows_removed bigint, rows_after bigint",
    )


def missing_row_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_missing_share: float = MAX_MISSING_FRACTION,
) -> DataFrame:
    """Flag whether each raw sample is kept under the lenient and strict missing-value policies.

    Writes the rows that each policy keeps to ``kept_lenient`` and ``kept_strict``, and reports counts by status.
    """
    run = JobRun(
        spark,
        "missing_row_triage",
        data_dir,
        output_dir,
        max_missing_share=max_missing_share,
    )
    samples_df = normalise_missing(run.read(SAMPLES_TABLE), CLEANING_RULES)
    classified_df = classify_completeness(
        samples_df, FEATURES, LABEL, max_missing_share
    )
    run.tables(
        {
            policy: classified_df.where(policy).select(*samples_df.columns)
            for policy in ("kept_lenient", "kept_strict")
        }
    )
    run.report(
        "report",
        classified_df.selectExpr(
            *[
                f"count_if(verdict = '{status}') AS {status}"
                for status in COMPLETENESS_STATUSES
            ]
        ),
    )
    return classified_df.select(
        ID, "missing_share", "verdict", "kept_lenient", "kept_strict"
    )


def median_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    max_missing_share: float = MAX_MISSING_FRACTION,
) -> DataFrame:
    """Handle missing values only: drop unlabelled and sparse samples, and impute the rest with their medians."""
    raw_df = read_table(spark, data_dir, SAMPLES_TABLE)
    usable_df = drop_unusable(
        normalise_missing(raw_df, CLEANING_RULES).select(ID, *CLEANING_RULES.values),
        FEATURES,
        LABEL,
        max_missing_share,
    )
    return impute_missing(
        usable_df, fit_medians(usable_df, FEATURES, group_bound=raw_df.count())
    )


def _run_cleaning(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    output_dir: str | None,
    rules: CleaningRules,
) -> DataFrame:
    run = JobRun(spark, job_name, data_dir, output_dir, rules=rules)
    raw_df = rules.check(run.read(SAMPLES_TABLE), SAMPLES_TABLE)
    get_pipeline = cache(lambda: CleaningPipeline.of(raw_df, rules))
    clean_df = run.table("clean", lambda: get_pipeline().rows)
    run.document("statistics", lambda: get_pipeline().statistics())
    run.report("report", lambda: get_pipeline().ledger())
    return clean_df


def wine_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    label: str = LABEL,
    good_from: float = GOOD_QUALITY_THRESHOLD,
    gap_policy: str = "median",
) -> DataFrame:
    """Clean raw samples into a table with no duplicates, invalid values, outliers or missing values.

    Writes ``clean`` and the fitted fences and medians, and reports what each step removed or changed.
    """
    rules = replace(
        CLEANING_RULES, label=label, good_from=good_from, gap_policy=gap_policy
    )
    return _run_cleaning(spark, "wine_clean", data_dir, output_dir, rules)


def approx_wine_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean like ``wine_clean``, but estimate quartiles and medians with a fixed-size quantile sketch."""
    return _run_cleaning(
        spark,
        "approx_wine_clean",
        data_dir,
        output_dir,
        replace(CLEANING_RULES, exact=False),
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed or changed by table-wide cleaning, grouped by winery."""
    raw_df = read_table(spark, data_dir, SAMPLES_TABLE)
    audit_df = CleaningPipeline.of(raw_df, CLEANING_RULES, carry=[WINERY]).ledger(
        [WINERY]
    )
    # Duplicates can span wineries, so derive each winery's duplicate count as raw rows minus distinct rows.
    distinct_counts_df = audit_df.withColumn(
        "distinct_rows", expr("raw_rows - duplicate_rows")
    ).drop("raw_rows", "duplicate_rows")
    raw_counts_df = raw_df.groupBy(WINERY).agg(count("*").alias("raw_rows"))
    return (
        null_safe_join(raw_counts_df, distinct_counts_df, [WINERY], "left")
        .fillna(0, [name for name in distinct_counts_df.columns if name != WINERY])
        .withColumn("duplicate_rows", expr("raw_rows - distinct_rows"))
        .select(*audit_df.columns)
    )


def cleaning_grade_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality grade distribution after each filtering step, to check that cleaning does not bias it."""
    flagged_df = CleaningPipeline.of(
        read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES
    ).assessed.dropna(subset=[LABEL])
    counts_df = flagged_df.groupBy(LABEL).agg(
        expr("sum(copies) AS raw"),
        expr("count(*) AS without_duplicates"),
        expr("count_if(outlier_values = 0) AS without_outliers"),
        expr("count_if(outlier_values = 0 AND kept_lenient) AS clean"),
    )
    return with_row_share(
        counts_df.unpivot(LABEL, None, "stage", "n"), ["stage"]
    ).select("stage", LABEL, "n", "row_share")


def winery_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all samples in one job, with deduplication, fences and medians scoped to each winery."""
    return CleaningPipeline.of(
        read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES, by=[WINERY]
    ).rows
