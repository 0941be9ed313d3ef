"""Jobs that preprocess wine samples and assign them to blocks, folds and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr

from foldsmith.datasets.wine import (
    FEATURES,
    GOOD_QUALITY_THRESHOLD,
    ID,
    LABEL,
    CLEANING_RULES,
    SAMPLES_TABLE,
    both_sets,
)
from foldsmith.functions.values import hash_block
from foldsmith.operators.features import CUMULATIVE_SCORE_FRACTION
from foldsmith.operators.folds import (
    INNER_VALIDATION_FRACTION,
    OUTER_TEST_FRACTION,
    build_fold_plan,
    nested_folds,
    outer_folds,
)
from foldsmith.operators.splitting import (
    BLOCKS,
    SEED,
    TEST_FRACTION,
    validate_blocks,
    concatenate_blocks,
    assign_equal_blocks,
    split_by_class,
)
from foldsmith.plans.cleaning import GOOD, CleaningPipeline
from foldsmith.plans.preparation import FoldPreprocessor, Preprocessor, rank_features
from foldsmith.sources.runs import JobRun
from foldsmith.sources.tables import read_table


def feature_ranking(
    spark: SparkSession, data_dir: str, *, share: float = CUMULATIVE_SCORE_FRACTION
) -> DataFrame:
    """Rank features by F score on the binary quality label and flag those covering ``share`` of the total score."""
    ranking_df = rank_features(
        CleaningPipeline.of(read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES),
        share,
    )
    return ranking_df.select(
        "feature",
        "f_score",
        "score_rank",
        "score_share",
        "cumulative_share",
        "selected",
    )


def wine_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    label: str = LABEL,
    good_from: float = GOOD_QUALITY_THRESHOLD,
    share: float = CUMULATIVE_SCORE_FRACTION,
    scale: bool = True,
) -> DataFrame:
    """Clean the samples, select the top features covering ``share`` of the total score, and standardise them.

    Writes the selected features to ``prepared`` and their means and standard deviations to ``scaling``. The result
    includes unselected features as null columns so that its schema is stable.
    """
    rules = replace(CLEANING_RULES, label=label, good_from=good_from)
    run = JobRun(
        spark,
        "wine_prepare",
        data_dir,
        output_dir,
        rules=rules,
        share=share,
        scale=scale,
    )
    raw_df = rules.check(run.read(SAMPLES_TABLE), SAMPLES_TABLE)
    get_preprocessor = cache(
        lambda: Preprocessor.fit(CleaningPipeline.of(raw_df, rules), share, scale)
    )
    prepared_df, _ = run.tables(
        {
            "prepared": lambda: get_preprocessor().rows,
            "scaling": lambda: get_preprocessor().scaling_table(),
        }
    )
    feature_exprs = [
        name if name in prepared_df.columns else f"double(NULL) AS {name}"
        for name in FEATURES
    ]
    return prepared_df.selectExpr(ID, *feature_exprs, GOOD)


def wine_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    blocks: int = BLOCKS,
    seed: int = SEED,
) -> DataFrame:
    """Assign cleaned samples to equal-sized blocks in seeded random order and report the block sizes."""
    run = JobRun(spark, "wine_blocks", data_dir, output_dir, blocks=blocks, seed=seed)
    blocks_df = assign_equal_blocks(
        CleaningPipeline.of(run.read(SAMPLES_TABLE), CLEANING_RULES).classes.select(ID),
        ID,
        blocks,
        seed,
    )
    run.report(
        "report",
        blocks_df.selectExpr(
            *[
                f"count_if(block_no = {block_no}) AS block_{block_no}"
                for block_no in range(blocks)
            ]
        ),
    )
    return blocks_df


def approx_equal_blocks(
    spark: SparkSession, data_dir: str, *, blocks: int = BLOCKS, seed: int = SEED
) -> DataFrame:
    """Hash raw samples into roughly equal blocks without a shuffle. A row's block is independent of other rows."""
    return read_table(spark, data_dir, SAMPLES_TABLE).selectExpr(
        ID, LABEL, f"{hash_block(ID, blocks, seed)} AS block_no"
    )


def block_union(
    spark: SparkSession, data_dir: str, *, listed: Sequence[int] = (4, 5, 0, 1, 2, 3, 4)
) -> DataFrame:
    """Union the listed blocks and renumber the rows. A block listed twice appears twice."""
    validate_blocks(listed)
    blocks_df = assign_equal_blocks(
        CleaningPipeline.of(
            read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES
        ).classes,
        ID,
    )
    return concatenate_blocks(blocks_df, ID, listed).select(
        "row_no", "list_position", "block_no", ID, GOOD
    )


def nested_fold_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    blocks: int = BLOCKS,
    test_share: float = OUTER_TEST_FRACTION,
    validation_share: float = INNER_VALIDATION_FRACTION,
) -> DataFrame:
    """Return the blocks, row count and class balance of each nested cross-validation set.

    Writes ``plan`` and ``prepared``. The latter is partitioned by block so that
    :func:`foldsmith.operators.folds.select_fold_set` can read each set independently.
    """
    folds = nested_folds(blocks, test_share, validation_share)
    run = JobRun(spark, "nested_fold_sets", data_dir, output_dir, folds=folds)
    raw_df = run.read(SAMPLES_TABLE)
    plan_df = build_fold_plan(spark, folds)
    run.table("plan", plan_df)
    prepared_df = run.table(
        "prepared",
        lambda: assign_equal_blocks(
            Preprocessor.fit(CleaningPipeline.of(raw_df, CLEANING_RULES)).rows,
            ID,
            blocks,
        ),
        ["block_no"],
    )
    block_stats_df = prepared_df.groupBy("block_no").agg(
        count("*").alias("n"), F.sum(GOOD).alias(GOOD), F.min(ID).alias(ID)
    )
    return (
        plan_df.withColumn("block_no", explode("blocks"))
        .join(broadcast(block_stats_df), "block_no", "left")
        .groupBy(*plan_df.columns)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr(f"coalesce(sum({GOOD}), 0) AS good_rows"),
            F.min(ID).alias("first_sample_id"),
        )
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split labelled samples with an exact quota per quality label. Writes ``train`` and ``test``."""
    run = JobRun(
        spark,
        "stratified_split",
        data_dir,
        output_dir,
        test_share=test_share,
        seed=seed,
    )
    labelled_df = run.read(SAMPLES_TABLE).dropna(subset=[LABEL])
    get_split = cache(lambda: split_by_class(labelled_df, ID, LABEL, test_share, seed))
    train_df, test_df = run.tables(
        {
            "train": lambda: get_split().where("set_name = 'train'").drop("set_name"),
            "test": lambda: get_split().where("set_name = 'test'").drop("set_name"),
        }
    )
    return both_sets(train_df, test_df).select(ID, LABEL, "set_name")


def fold_local_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit cleaning, feature selection and scaling on each outer training set to assess their stability."""
    preprocessor = FoldPreprocessor(
        read_table(spark, data_dir, SAMPLES_TABLE), CLEANING_RULES, outer_folds()
    )
    return preprocessor.statistics().drop("inner_split")
