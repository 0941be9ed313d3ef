"""Transform raw measurements into a clean table with a binary label.

The order matters, because each statistic is computed on the output of the preceding steps:

1. deduplicate rows, keeping the first occurrence;
2. nullify invalid values;
3. drop rows with an outlier, in a single pass;
4. drop unlabelled rows and rows with too many missing values;
5. impute the remaining missing values with medians, and binarise the label as ``good``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from foldsmith.functions.sql import literal, quoted
from foldsmith.functions.values import binarise
from foldsmith.operators.duplicates import collapse_copies
from foldsmith.operators.gaps import (
    MAX_MISSING_FRACTION,
    impute_missing,
    fit_medians,
    classify_completeness,
)
from foldsmith.operators.outliers import (
    IQR_MULTIPLIER,
    drop_outliers,
    fit_fences,
    flag_outliers,
)
from foldsmith.operators.statistics import FeatureStatistics
from foldsmith.operators.validity import nullify_below_limits, nullify_non_finite
from foldsmith.sources.scratch import materialise_with_metrics
from foldsmith.sources.tables import require_columns, require_numeric

GOOD = "good"
MISSING_VALUE_POLICIES = ("median", "drop", "keep")

# Rules that can change without invalidating the deduplicated rows or the fitted fences.
_POST_SCREENING_RULES = {"keep_outliers", "gap_policy", "max_missing_share"}


@dataclass(frozen=True)
class CleaningRules:
    """Column roles and cleaning settings for a table.

    ``gap_policy`` handles rows with few missing values: impute the 'median', 'drop' the row or 'keep' the
    nulls. If ``exact`` is false, quartiles and medians are approximated with a sketch. ``keep_duplicates`` and
    ``keep_outliers`` skip deduplication and outlier removal respectively.
    """

    id_column: str
    features: tuple[str, ...]
    label: str
    good_from: float
    lower_limits: Mapping[str, float] = field(default_factory=dict)
    fence_factor: float = IQR_MULTIPLIER
    max_missing_share: float = MAX_MISSING_FRACTION
    gap_policy: str = "median"
    exact: bool = True
    keep_duplicates: bool = False
    keep_outliers: bool = False

    def __post_init__(self):
        if not self.features or self.label in self.features:
            raise ValueError("name at least one feature, and not the label among them")
        if self.gap_policy not in MISSING_VALUE_POLICIES:
            raise ValueError(
                f"unknown gap policy {self.gap_policy!r}; choose one of {', '.join(MISSING_VALUE_POLICIES)}"
            )

    @property
    def values(self) -> tuple[str, ...]:
        """The feature and label columns, which form the deduplication key."""
        return (*self.features, self.label)

    @property
    def feature_limits(self) -> dict[str, float]:
        """The lower limits that apply to the configured features."""
        return {
            name: limit
            for name, limit in self.lower_limits.items()
            if name in self.features
        }

    @property
    def tolerated_share(self) -> float:
        """The maximum fraction of missing values a row can have without being dropped."""
        return 0.0 if self.gap_policy == "drop" else self.max_missing_share

    @property
    def fills_gaps(self) -> bool:
        """Whether a retained row can have missing values that need imputation."""
        return (
            self.gap_policy == "median"
            and 1 / len(self.values) <= self.max_missing_share
        )

    def check(self, raw: DataFrame, table_name: str = "the table") -> DataFrame:
        """Validate that the required columns exist and the features and label are numeric, then return ``raw``."""
        require_columns(raw, [self.id_column], table_name)
        require_numeric(raw, self.values, table_name)
        return raw


def normalise_missing(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Validate the schema and replace NaN and infinite feature and label values with null."""
    is_integral_label = isinstance(
        rules.check(raw).schema[rules.label].dataType, IntegralType
    )
    return nullify_non_finite(
        raw, rules.features if is_integral_label else rules.values
    )


def nullify_invalid_readings(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply :func:`normalise_missing`, then nullify invalid values and count them in ``impossible_values``."""
    return nullify_below_limits(normalise_missing(raw, rules), rules.feature_limits)


def deduplicate_readings(
    raw: DataFrame,
    rules: CleaningRules,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`normalise_missing` and deduplicate per group, keeping the first row and a count in ``copies``."""
    return collapse_copies(
        normalise_missing(raw, rules), rules.id_column, [*by, *rules.values], carry
    )


def screen_readings(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Run row-level checks on :func:`normalise_missing` output: nullify invalid values and classify completeness."""
    return classify_completeness(
        nullify_below_limits(df, rules.feature_limits),
        rules.features,
        rules.label,
        rules.tolerated_share,
    )


class CleaningPipeline:
    """Apply the cleaning steps that need fitted statistics to screened rows. Each stage is built lazily and reused.

    With ``by``, every group is cleaned against its own fences and medians, all in the same passes.
    ``carry`` lists passthrough columns to keep in the clean table. No group may exceed ``group_bound`` rows.
    """

    def __init__(
        self,
        screened_df: DataFrame,
        group_bound: int,
        rules: CleaningRules,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
    ):
        self._group_bound = group_bound
        self.screened = screened_df
        self.rules = rules
        self.by = tuple(by)
        self._carry = tuple(carry)

    @classmethod
    def of(
        cls,
        raw: DataFrame,
        rules: CleaningRules,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> CleaningPipeline:
        """Create a pipeline from a raw table. Rows are shuffled once, for deduplication; later steps only scan."""
        if rules.keep_duplicates:
            columns = map(quoted, [rules.id_column, *by, *carry, *rules.values])
            df = normalise_missing(raw, rules).selectExpr(*columns, "1L AS copies")
        else:
            df = deduplicate_readings(raw, rules, by, carry)
        return cls(
            *materialise_with_metrics(screen_readings(df, rules), "count(*)"),
            rules,
            by,
            carry,
        )

    def varied(self, raw: DataFrame, **overrides) -> CleaningPipeline:
        """Return a pipeline for the same raw table with the given rules overridden.

        If only outlier removal or missing value handling changes, the deduplicated rows and their fences are reused.
        """
        rules = replace(self.rules, **overrides)
        screened_df = self.screened
        if rules == self.rules:
            return self
        if overrides.keys() - _POST_SCREENING_RULES:
            return CleaningPipeline.of(raw, rules, self.by, self._carry)
        if rules.tolerated_share != self.rules.tolerated_share:
            unclassified_df = screened_df.drop(
                "missing_share", "verdict", "kept_lenient", "kept_strict"
            )
            screened_df = classify_completeness(
                unclassified_df, rules.features, rules.label, rules.tolerated_share
            )
        pipeline = CleaningPipeline(
            screened_df, self._group_bound, rules, self.by, self._carry
        )
        pipeline.fences = self.fences
        return pipeline

    @cached_property
    def fences(self) -> FeatureStatistics:
        """Quartiles and outlier fences, fitted on all screened rows, including unlabelled ones."""
        rules = self.rules
        return fit_fences(
            self.screened,
            rules.features,
            self.by,
            rules.fence_factor,
            rules.exact,
            self._group_bound,
        )

    @cached_property
    def assessed(self) -> DataFrame:
        """All deduplicated rows with their outlier flags and completeness status."""
        return flag_outliers(self.screened, self.fences)

    @cached_property
    def inliers(self) -> DataFrame:
        """The deduplicated rows, with outliers removed unless ``keep_outliers`` is set."""
        return (
            self.screened
            if self.rules.keep_outliers
            else drop_outliers(self.screened, self.fences)
        )

    @cached_property
    def medians(self) -> FeatureStatistics:
        """The medians of the retained rows. Median imputation leaves them unchanged."""
        retained_df = self.inliers.where("kept_lenient")
        return fit_medians(
            retained_df,
            self.rules.features,
            self.by,
            self.rules.exact,
            self._group_bound,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The clean table: the id, any group and passthrough columns, the features and ``good``."""
        return self.finish(self.inliers)

    @property
    def classes(self) -> DataFrame:
        """Only the id and ``good`` columns of the clean rows, which avoids the pass that computes the medians."""
        return self.inliers.where("kept_lenient").selectExpr(
            quoted(self.rules.id_column), self._good
        )

    def statistics(self) -> dict[str, dict]:
        """Return the quartiles, fences and imputation value for each feature of an ungrouped pipeline."""
        return {
            name: {
                **{
                    stat_name: self.fences.of(name)[stat_name]
                    for stat_name in ("q1", "q3", "lower_fence", "upper_fence")
                },
                "fill_median": (
                    self.medians.of(name)["median"] if self.rules.fills_gaps else None
                ),
            }
            for name in self.rules.features
        }

    def finish(self, screened_df: DataFrame) -> DataFrame:
        """Filter any screened rows, impute with the training medians and binarise the label (steps 4 and 5)."""
        rules = self.rules
        retained_df = screened_df.where("kept_lenient")
        imputed_df = (
            impute_missing(retained_df, self.medians)
            if rules.fills_gaps
            else retained_df
        )
        return imputed_df.selectExpr(
            *map(quoted, [rules.id_column, *self.by, *self._carry, *rules.features]),
            self._good,
        )

    def clean_unseen(self, raw: DataFrame) -> DataFrame:
        """Clean unseen data, keeping duplicates and outliers and imputing missing values with the training medians."""
        return self.finish(
            screen_readings(normalise_missing(raw, self.rules), self.rules)
        )

    def ledger(self, by: Sequence[str] = ()) -> DataFrame:
        """Count the rows each step removed or changed. A removed row is attributed to the first step that drops it.

        Duplicates are counted in the group of their first occurrence.
        """
        is_inlier = "true" if self.rules.keep_outliers else "outlier_values = 0"
        is_clean = f"{is_inlier} AND kept_lenient"
        aggregates = (
            "coalesce(sum(copies), 0) AS raw_rows",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
            f"count_if(NOT {is_inlier}) AS outlier_rows",
            f"count_if({is_inlier} AND verdict = 'unlabelled') AS unlabelled_rows",
            f"count_if({is_inlier} AND verdict = 'too_sparse') AS sparse_rows",
            f"count_if({is_clean}) AS clean_rows",
            "count_if(impossible_values > 0) AS impossible_rows",
            f"count_if({is_inlier} AND verdict = 'fillable' AND {self.rules.fills_gaps}) AS filled_rows",
            f"count_if({is_clean} AND {quoted(self.rules.label)} >= {literal(self.rules.good_from)}) AS good_rows",
        )
        return self.assessed.groupBy(*by).agg(*map(expr, aggregates))

    @property
    def _good(self) -> str:
        return f"{binarise(self.rules.label, self.rules.good_from)} AS {GOOD}"


def audit_unseen_cleaning(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count the rows that each step of :meth:`CleaningPipeline.clean_unseen` removes or changes."""
    return screen_readings(normalise_missing(raw, rules), rules).selectExpr(
        "count(*) AS raw_rows",
        "count_if(verdict = 'unlabelled') AS unlabelled_rows",
        "count_if(verdict = 'too_sparse') AS sparse_rows",
        "count_if(kept_lenient) AS clean_rows",
        "count_if(impossible_values > 0) AS impossible_rows",
    )


def audit_data_quality(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return a single row of duplicate, invalid and incomplete row counts for the whole raw table."""
    distinct_df = classify_completeness(
        deduplicate_readings(raw, rules), rules.features, rules.label
    )
    distinct_df = distinct_df.selectExpr(
        *map(quoted, rules.values), "copies", "kept_strict AS arrived_complete"
    )
    classified_df = classify_completeness(
        nullify_below_limits(distinct_df, rules.feature_limits),
        rules.features,
        rules.label,
        0,
    )

    def sum_if(condition: str, value_expr: str = "copies") -> str:
        return f"coalesce(sum(if({condition}, {value_expr}, 0)), 0)"

    return classified_df.selectExpr(
        f"{sum_if('true')} AS total_rows",
        "count_if(arrived_complete AND copies > 1) AS duplicate_groups",
        f"{sum_if('arrived_complete', 'copies - 1')} AS surplus_rows",
        "count(*) AS distinct_rows",
        f"{sum_if('impossible_values > 0')} AS impossible_rows",
        sum_if("verdict = 'unlabelled'") + " AS unlabelled_rows",
        sum_if("verdict = 'too_sparse'") + " AS incomplete_rows",
        sum_if("verdict = 'complete'") + " AS usable_rows",
    )
