"""Structured Streaming jobs that update tables incrementally as files arrive.

For these jobs ``data_dir`` is the landing directory. Each job processes the files added since its last run with
the same ``output_dir``, in micro-batches of ``files_per_batch``, and returns the updated table. With ``follow``
it runs continuously instead. No watermark is set, because late data must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.types import StructType

from foldsmith.datasets import prediction_log, wine
from foldsmith.datasets.wine import (
    FEATURES,
    GOOD_QUALITY_THRESHOLD,
    LABEL,
    CLEANING_RULES,
    SAMPLE_SCHEMA,
)
from foldsmith.functions.values import count_below_bounds, count_nulls, binarise
from foldsmith.operators.features import class_moments, summarise_moments
from foldsmith.operators.metrics import mean_score, score_confusion
from foldsmith.operators.statistics import melt
from foldsmith.plans.cleaning import (
    GOOD,
    deduplicate_readings,
    nullify_invalid_readings,
    normalise_missing,
)
from foldsmith.plans.scoring import SavedClassifier
from foldsmith.sources.csv_files import file_ledger, load_lines
from foldsmith.sources.lines import number_file_lines, scan_lines
from foldsmith.sources.runs import JobRun
from foldsmith.sources.tables import create_literal_table
from foldsmith.streaming.queries import (
    foreach_batch_writer,
    read_parquet_stream,
    run_stream,
    with_state_partitions,
)
from foldsmith.streaming.sinks import BatchTable, KeyedTable

# The state is small (one row per day, or per feature and class), so two partitions are enough.
_STREAM_PARTITIONS = 2

_AUDIT_LOG_SCHEMA = "file_name string, accepted_lines bigint, rejected_lines bigint, complete_lines bigint"


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest laboratory CSV exports as they arrive and record per-file line counts in an audit log.

    Files must be moved into the directory atomically. Appends to ``analyses``, ``rejected`` and ``ledger``.
    """
    run = JobRun(spark, "stream_csv_ingest", data_dir, output_dir)
    analyses_table, rejected_table, audit_table = (
        BatchTable(run.folder / name) for name in ("analyses", "rejected", "ledger")
    )
    schema = StructType.fromDDL(wine.ANALYSIS_SCHEMA)

    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        batch_tables = analyses_table.batch(batch_id), rejected_table.batch(batch_id)
        if not all(table.exists() for table in batch_tables):
            load_lines(number_file_lines(lines_df), schema, run.folder, *batch_tables)
        audit_table.append(
            file_ledger(*(table.read_table() for table in batch_tables), schema),
            batch_id,
        )

    stream_df = scan_lines(
        spark, data_dir, streaming=True, files_per_batch=files_per_batch
    )
    run_stream(
        foreach_batch_writer(stream_df, "append", ingest_batch), run.folder, follow
    )
    return audit_table.read(_AUDIT_LOG_SCHEMA)


def stream_remove_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert deduplicated samples into ``distinct``, each with its minimum id and occurrence count."""
    run = JobRun(spark, "stream_remove_duplicates", data_dir, output_dir)
    deduplicated_df = deduplicate_readings(
        read_parquet_stream(spark, data_dir, SAMPLE_SCHEMA, files_per_batch),
        CLEANING_RULES,
    )
    table = KeyedTable(run.folder / "distinct", CLEANING_RULES.values)
    run_stream(
        foreach_batch_writer(deduplicated_df, "update", table.upsert),
        run.folder,
        follow,
    )
    return table.read(deduplicated_df.schema)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert class balance and counts of incomplete and invalid rows per UTC measurement date into ``daily``."""
    spark = with_state_partitions(spark, _STREAM_PARTITIONS)
    run = JobRun(spark, "stream_daily_quality", data_dir, output_dir)
    utc_date_expr = "date_from_unix_date(int(floor(unix_seconds(measured_at) / 86400))) AS measured_on"
    daily_df = (
        normalise_missing(
            read_parquet_stream(spark, data_dir, SAMPLE_SCHEMA, files_per_batch),
            CLEANING_RULES,
        )
        .groupBy(expr(utc_date_expr))
        .agg(
            expr("count(*) AS total_rows"),
            expr(f"count_if({LABEL} IS NULL) AS unlabelled_rows"),
            expr(f"count_if({LABEL} >= {GOOD_QUALITY_THRESHOLD}) AS good_rows"),
            expr(f"count_if({count_nulls(FEATURES)} > 0) AS gap_rows"),
            expr(
                f"count_if({count_below_bounds(CLEANING_RULES.feature_limits)} > 0) AS impossible_rows"
            ),
        )
    )
    table = KeyedTable(run.folder / "daily", ["measured_on"], small=True)
    run_stream(
        foreach_batch_writer(daily_df, "update", table.upsert), run.folder, follow
    )
    return table.read(daily_df.schema)


def stream_feature_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Write each feature's mean, standard deviation and F score to ``statistics`` after every micro-batch.

    The state holds running moments per feature and class, so earlier rows are never reprocessed.
    """
    spark = with_state_partitions(spark, _STREAM_PARTITIONS)
    run = JobRun(spark, "stream_feature_statistics", data_dir, output_dir)
    stream_df = read_parquet_stream(
        spark, data_dir, SAMPLE_SCHEMA, files_per_batch
    ).dropna(subset=[LABEL])
    labelled_df = nullify_invalid_readings(stream_df, CLEANING_RULES).withColumn(
        GOOD, expr(binarise(LABEL, GOOD_QUALITY_THRESHOLD))
    )
    moments_df = class_moments(melt(labelled_df, FEATURES, [GOOD]), GOOD)

    def compute_statistics(batch_df: DataFrame) -> DataFrame:
        features_df = create_literal_table(
            batch_df.sparkSession, enumerate(FEATURES), "position int, feature string"
        )
        summary_df = features_df.join(
            broadcast(summarise_moments(batch_df)), "position", "left"
        )
        return summary_df.selectExpr(
            "feature", "coalesce(n, 0) AS n", "mean_value", "deviation", "f_score"
        )

    table = BatchTable(run.folder / "statistics")
    writer = foreach_batch_writer(
        moments_df,
        "complete",
        lambda batch_df, batch_id: table.append(compute_statistics(batch_df), batch_id),
    )
    run_stream(writer, run.folder, follow)
    return table.latest() or compute_statistics(
        create_literal_table(spark, [], moments_df.schema)
    )


def stream_holdout_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score incoming samples with the classifier saved in ``model_dir``. Appends to ``scored``."""
    run = JobRun(
        spark, "stream_holdout_scoring", data_dir, output_dir, model_dir=model_dir
    )
    classifier = SavedClassifier(spark, model_dir)
    table = BatchTable(run.folder / "scored")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(classifier.score(batch_df, wine.ID), batch_id)

    stream_df = read_parquet_stream(spark, data_dir, SAMPLE_SCHEMA, files_per_batch)
    run_stream(
        foreach_batch_writer(stream_df, "append", score_batch), run.folder, follow
    )
    return (
        table.read()
        if table.latest()
        else classifier.score(create_literal_table(spark, [], SAMPLE_SCHEMA), wine.ID)
    )


def stream_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert the mean validation F1 per configuration and outer split of running studies into ``scores``.

    Retried predictions are deduplicated before being aggregated into ``confusion``. Each micro-batch rescores
    only the configurations whose counts changed, and reads and writes only the buckets of their studies.
    """
    run = JobRun(spark, "stream_score_upsert", data_dir, output_dir)
    fold_keys = prediction_log.FOLD_KEYS
    split_keys = [*prediction_log.CONFIG_KEYS, "outer_split"]
    predictions_df = read_parquet_stream(
        spark, data_dir, prediction_log.SCHEMA, files_per_batch
    ).where(prediction_log.VALIDATION_FILTER)
    confusion_df = (
        prediction_log.deduplicate_predictions(
            predictions_df, [*fold_keys, "logged_at"]
        )
        .groupBy(*fold_keys, "actual", "predicted")
        .agg(count("*").alias("n"), F.max("logged_at").alias("logged_at"))
    )
    confusion_table = KeyedTable(
        run.folder / "confusion",
        [*fold_keys, "actual", "predicted"],
        bucket_by="study_id",
    )
    score_table = KeyedTable(run.folder / "scores", split_keys, bucket_by="study_id")

    def compute_scores(counts_df: DataFrame) -> DataFrame:
        timestamped_df = counts_df.withColumn(
            "last_logged_at", F.max("logged_at").over(Window.partitionBy(*split_keys))
        )
        return (
            score_confusion(timestamped_df, [*fold_keys, "last_logged_at"])
            .groupBy(*split_keys)
            .agg(
                expr("sum(n) AS n"),
                expr("int(count(*)) AS folds"),
                expr(f"{mean_score('weighted_f1')} AS mean_f1"),
                expr("max(last_logged_at) AS last_logged_at"),
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys_df = confusion_table.upsert(batch_df, batch_id).select(*split_keys)
        score_table.upsert(
            compute_scores(
                confusion_table.read_buckets_of(batch_id).join(
                    changed_keys_df, split_keys, "semi"
                )
            ),
            batch_id,
        )

    run_stream(
        foreach_batch_writer(confusion_df, "update", upsert_batch), run.folder, follow
    )
    return score_table.read(
        compute_scores(create_literal_table(spark, [], confusion_df.schema)).schema
    )
