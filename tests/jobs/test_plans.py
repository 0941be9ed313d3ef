"""Check that physical plans keep the properties needed to scale to large tables."""

import re

import pytest

from foldsmith.jobs import lenses, logged_predictions, preparation


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job):
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(logged_predictions.winery_prediction_scores)
    assert "EqualTo(inner_split,-1)" in plan
    predictions_schema, samples_schema = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "logged_at" not in predictions_schema
        and samples_schema == "struct<sample_id:bigint,winery_id:bigint>"
    )


@pytest.mark.parametrize("job", [lenses.lens_encode, preparation.approx_equal_blocks])
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job))


def test_block_assignment_avoids_windows_sorts_and_shuffles(plan_of):
    assert not re.search("Window|Sort|Exchange", plan_of(preparation.wine_blocks))
