"""Tests for ablation variants, which recompute only the steps affected by their changed settings."""

from dataclasses import replace

import pytest

from foldsmith.datasets import wine
from foldsmith.plans import cleaning
from foldsmith.plans.cleaning import CleaningPipeline
from foldsmith.sources.tables import read_table


@pytest.mark.parametrize(
    "changes",
    [{"keep_outliers": True}, {"gap_policy": "drop"}, {"lower_limits": {}}],
    ids=str,
)
def test_pipeline_variant_matches_full_refit(spark, odd_dir, changes):
    raw_df = read_table(spark, odd_dir, wine.SAMPLES_TABLE)
    variant = CleaningPipeline.of(raw_df, wine.CLEANING_RULES).varied(raw_df, **changes)
    refitted = CleaningPipeline.of(raw_df, replace(wine.CLEANING_RULES, **changes))
    assert variant.statistics() == refitted.statistics()
    assert sorted(variant.rows.collect(), key=str) == sorted(
        refitted.rows.collect(), key=str
    )
