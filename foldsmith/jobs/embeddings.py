"""Feature selection and multiclass k-NN classification on high-dimensional embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldsmith.functions.sql import array_literal, array_expr
from foldsmith.models.examples import Examples
from foldsmith.models.families import KNN
from foldsmith.models.neighbours.voting import KnnParams
from foldsmith.operators.features import (
    CUMULATIVE_SCORE_FRACTION,
    class_moments,
    rank_by_score,
    summarise_moments,
)
from foldsmith.operators.folds import outer_folds
from foldsmith.operators.metrics import mean_score, score_confusion
from foldsmith.operators.ordering import mark_first_best
from foldsmith.operators.splitting import BLOCKS, assign_equal_blocks
from foldsmith.sources.tables import read_table

EMBEDDINGS_TABLE = "embeddings"
EMBEDDING_DIM = 64


def _read_valid_vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    valid_condition = f"size(embedding) = {width} AND forall(embedding, value -> abs(value) < float('inf'))"
    return read_table(spark, data_dir, EMBEDDINGS_TABLE).where(
        f"label IS NOT NULL AND {valid_condition}"
    )


def embedding_feature_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = CUMULATIVE_SCORE_FRACTION,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Reduce labelled vectors to the top dimensions that account for ``share`` of the class-separation score."""
    vectors_df = _read_valid_vectors(spark, data_dir, width)
    values_df = vectors_df.selectExpr(
        "label", "posexplode(CAST(embedding AS ARRAY<DOUBLE>)) AS (position, value)"
    )
    ranking_df = rank_by_score(
        summarise_moments(class_moments(values_df, "label")), share
    )
    selected_positions = sorted(
        position
        for (position,) in ranking_df.where("selected").select("position").collect()
    ) or range(width)
    return vectors_df.selectExpr(
        "vec_id",
        "label",
        f"{array_literal(selected_positions, 'int')} AS kept_positions",
        f"{array_expr(f'embedding[{position}]' for position in selected_positions)} AS kept_values",
    )


def embedding_knn_cv(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 19,
    blocks: int = BLOCKS,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Select the best odd ``k`` by cross-validation, using each block once as the test fold."""
    param_grid = [KnnParams(k) for k in range(1, max_k + 1, 2)]
    blocked_df = assign_equal_blocks(
        _read_valid_vectors(spark, data_dir, width), "vec_id", blocks
    )
    df = blocked_df.selectExpr(
        "0L AS cohort",
        "block_no",
        "vec_id AS row_id",
        "label",
        "CAST(embedding AS ARRAY<DOUBLE>) AS vector",
    )
    examples = Examples(
        df, tuple(map(str, range(width))), (), tuple(outer_folds(blocks, 1 / blocks))
    )
    mean_scores_df = (
        score_confusion(KNN.confusion(examples, param_grid), ["model_id", "grid_order"])
        .groupBy("grid_order")
        .agg(
            expr(f"{mean_score('accuracy')} AS mean_accuracy"),
            expr(f"{mean_score('weighted_f1')} AS mean_f1"),
        )
    )
    df = KNN.grid(spark, param_grid).join(mean_scores_df, "grid_order", "left")
    return mark_first_best(df, [], "mean_f1", ["k"]).drop("grid_order")
