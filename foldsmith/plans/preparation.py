"""Feature selection and scaling of cleaned data, fitted on training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sql import quoted
from foldsmith.operators.features import (
    CUMULATIVE_SCORE_FRACTION,
    describe_features,
    fit_scaling,
    rank_by_score,
    standardise,
)
from foldsmith.operators.folds import Fold, block_count, assign_to_folds, label_folds
from foldsmith.operators.ordering import over
from foldsmith.operators.splitting import SEED, assign_equal_blocks
from foldsmith.operators.statistics import FeatureStatistics
from foldsmith.plans.cleaning import (
    GOOD,
    CleaningPipeline,
    CleaningRules,
    deduplicate_readings,
    screen_readings,
)
from foldsmith.sources.scratch import materialise_with_metrics
from foldsmith.sources.tables import create_literal_table


def rank_features(
    cleaning: CleaningPipeline, share: float = CUMULATIVE_SCORE_FRACTION
) -> DataFrame:
    """Return the mean, standard deviation, F score, rank and ``selected`` flag of each cleaned feature, per group."""
    summary_df = describe_features(
        cleaning.rows, cleaning.rules.features, GOOD, cleaning.by
    )
    return rank_by_score(summary_df, share, cleaning.by)


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessing pipeline: cleaning, feature selection and scaling."""

    cleaning: CleaningPipeline
    scaling: FeatureStatistics
    scale: bool = True

    @classmethod
    def fit(
        cls,
        cleaning: CleaningPipeline,
        share: float | None = CUMULATIVE_SCORE_FRACTION,
        scale: bool = True,
    ) -> Preprocessor:
        """Select the top features that account for ``share`` of the total score, or all features if it is ``None``."""
        features = cleaning.rules.features
        if share is None:
            return cls(cleaning, fit_scaling(cleaning.rows, features), scale)
        ranking = FeatureStatistics(rank_features(cleaning, share), features)
        return cls(
            cleaning,
            ranking.only([name for name in features if ranking.of(name)["selected"]]),
            scale,
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The selected features in column order."""
        return self.scaling.features

    @property
    def rows(self) -> DataFrame:
        """The preprocessed training rows: id, selected features and ``good``."""
        return self._finish(self.cleaning.rows)

    def prepare_unseen(self, raw: DataFrame) -> DataFrame:
        """Preprocess unseen raw rows without refitting any statistics."""
        return self._finish(self.cleaning.clean_unseen(raw))

    def scaling_table(self) -> DataFrame:
        """Return the mean and standard deviation of each selected feature."""
        return self.scaling.table.select("feature", "mean_value", "deviation")

    def _finish(self, clean_df: DataFrame) -> DataFrame:
        selected_df = clean_df.selectExpr(
            *map(quoted, [self.cleaning.rules.id_column, *self.features, GOOD])
        )
        return standardise(selected_df, self.scaling) if self.scale else selected_df


class FoldPreprocessor:
    """Cleaning, feature selection and scaling refitted on the training blocks of every fold.

    Only duplicates are removed before block assignment, so that no copy of a held-out row leaks into training.
    All folds are fitted in the same few passes by grouping on ``model_id``, the fold's index in the list.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: CleaningRules,
        folds: Sequence[Fold],
        share: float = CUMULATIVE_SCORE_FRACTION,
        seed: int = SEED,
    ):
        screened_df, row_count = materialise_with_metrics(
            screen_readings(deduplicate_readings(raw, rules), rules), "count(*)"
        )
        assigned_df = assign_to_folds(
            assign_equal_blocks(screened_df, rules.id_column, block_count(folds), seed),
            folds,
        )
        self._folds = tuple(folds)
        self._held_out = assigned_df.where("NOT is_train")
        self.cleaning = CleaningPipeline(
            assigned_df.where("is_train"),
            row_count,
            rules,
            by=["model_id"],
            carry=["is_train"],
        )
        self.ranking = FeatureStatistics(
            rank_features(self.cleaning, share), rules.features, ["model_id"]
        )

    def statistics(self) -> DataFrame:
        """Return the fitted statistics per fold and feature. A fold without training rows has nulls."""
        fences_df = self.cleaning.fences.table
        medians_df = self.cleaning.medians.table
        ranking_df = self.ranking.table
        pairs = product(range(len(self._folds)), self.ranking.features)
        keys = ("model_id", "feature")
        stat_columns = (
            "lower_fence",
            "upper_fence",
            "fill_median",
            "mean_value",
            "deviation",
        )
        stats_df = (
            create_literal_table(
                ranking_df.sparkSession, pairs, "model_id bigint, feature string"
            )
            .unionByName(ranking_df, allowMissingColumns=True)
            .unionByName(fences_df.drop("n"), allowMissingColumns=True)
            .unionByName(
                medians_df.selectExpr(*keys, "median AS fill_median"),
                allowMissingColumns=True,
            )
            .groupBy(*keys)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in (*stat_columns, "n", "f_score", "selected")
                ]
            )
        )
        return label_folds(
            stats_df.selectExpr(
                *keys,
                f"coalesce(max(n) {over(['model_id'])}, 0) AS train_rows",
                *stat_columns,
                "coalesce(f_score, 0) AS f_score",
                "coalesce(selected, true) AS selected",
            ),
            self._folds,
        )

    @property
    def rows(self) -> DataFrame:
        """Training and held-out rows of all folds, each scaled by its own fold's statistics.

        A feature that a fold did not select is set to 0 in that fold's rows, so no model can use it.
        Features that no fold selected are dropped.
        """
        selected_features = {
            name
            for (name,) in self.ranking.table.where("selected")
            .select("feature")
            .distinct()
            .collect()
        }
        masked_exprs = [
            f"coalesce(if({self.ranking.sql('selected', name)}, {quoted(name)}, NULL), 0D) AS {quoted(name)}"
            for name in self.ranking.features
            if name in selected_features or not selected_features
        ]
        scaled_df = standardise(
            self.cleaning.finish(self.cleaning.inliers.unionByName(self._held_out)),
            self.ranking,
        )
        keys = ("model_id", "is_train", quoted(self.cleaning.rules.id_column))
        return self.ranking.onto(scaled_df, "selected").selectExpr(
            *keys, *masked_exprs, GOOD
        )
