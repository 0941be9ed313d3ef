from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from foldsmith import limits
from foldsmith.models import shards
from foldsmith.models.examples import Examples
from foldsmith.models.families import KNN, LOGISTIC, get_single_model
from foldsmith.models.logistic import NotConvergedError, Penalty, fit_logistic
from foldsmith.models.neighbours.voting import KnnParams
from foldsmith.models.network import NetworkParams, TrainingSchedule, fit_networks
from foldsmith.sources.tables import create_literal_table
from tests.support.compare import assert_same_rows


def make_examples(spark, points, labels, held_out=0):
    rows = [
        (i, *point, label, i >= held_out)
        for i, (point, label) in enumerate(zip(points.tolist(), labels.tolist()))
    ]
    return Examples.of(
        create_literal_table(
            spark, rows, "id int, a double, b double, y int, is_train boolean"
        ),
        "id",
        "ab",
        "y",
    )


def make_noisy_examples(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 2)) * [1, 30] + [4, 0]
    return make_examples(
        spark, points, (points @ [1, 0.05] + rng.logistic(size=900) > 4).astype(int)
    )


@pytest.mark.parametrize("c", [0.01, None])
def test_logistic_regression_matches_spark_ml(tight_spark, c):
    examples = make_noisy_examples(tight_spark)
    estimator = LogisticRegression(
        regParam=1 / (c * 900) if c else 0.0, standardization=False, tol=1e-12
    )
    expected = estimator.fit(
        examples.table.select(
            array_to_vector("vector").alias("features"), "label"
        ).coalesce(1)
    )
    model = get_single_model(fit_logistic(examples, [Penalty(c)]))
    assert [model.intercept, *model.weights] == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-5
    )


def test_distributed_aggregation_matches_driver_aggregation(tight_spark, monkeypatch):
    examples = make_noisy_examples(tight_spark)
    baseline = get_single_model(fit_logistic(examples, [Penalty()]))
    monkeypatch.setattr(shards, "_COLLECTED_TASKS", 0)
    assert get_single_model(
        fit_logistic(examples, [Penalty()])
    ).weights == pytest.approx(baseline.weights, rel=1e-10)


def test_training_recovers_from_cache_eviction_before_every_pass(
    tight_spark, monkeypatch
):
    examples = make_noisy_examples(tight_spark)
    original_total = shards.TrainingShards.total
    baseline = get_single_model(fit_logistic(examples, [Penalty()]))
    jvm_spark = tight_spark._jvm.org.apache.spark
    block_manager = jvm_spark.SparkEnv.get().blockManager()
    evictions = []

    def evict_then_aggregate(self, measure_fn):
        for rdd_id in tight_spark._jsc.getPersistentRDDs():
            first_block = jvm_spark.storage.RDDBlockId(rdd_id, 0)
            was_cached = block_manager.getStatus(first_block).isDefined()
            block_manager.removeRdd(rdd_id)
            evictions.append(
                was_cached and block_manager.getStatus(first_block).isEmpty()
            )
        return original_total(self, measure_fn)

    monkeypatch.setattr(shards.TrainingShards, "total", evict_then_aggregate)
    assert get_single_model(fit_logistic(examples, [Penalty()])) == baseline
    assert any(evictions)


def test_logistic_regression_handles_separable_classes_and_all_zero_feature(spark):
    points = np.column_stack([np.arange(-20.0, 20.0), np.zeros(40)])
    model = get_single_model(
        fit_logistic(
            make_examples(spark, points, (points[:, 0] > 3).astype(int)),
            [Penalty(None)],
        )
    )
    assert (
        model.classify(points).tolist() == (points[:, 0] > 3).tolist()
        and model.weights[1] == 0
    )


def test_logistic_regression_requires_two_classes(spark):
    with pytest.raises(ValueError, match="exactly two classes"):
        fit_logistic(make_examples(spark, np.eye(2), np.ones(2, int)), [Penalty()])


def test_shard_averaged_network_learns_nonlinear_boundary_from_training_rows_only(
    tight_spark,
):
    points = np.random.default_rng(7).normal(size=(1300, 2))
    labels = np.array([3, 5, 9])[np.digitize(np.hypot(*points.T), [0.9, 1.5])]
    examples = make_examples(tight_spark, points, labels, held_out=300)
    param_grid = [NetworkParams((12, 6), 0.01)]
    network = get_single_model(fit_networks(examples, param_grid))

    predictions = (
        network.predict(examples.held_out_columns()).orderBy("row_id").collect()
    )
    assert np.mean([row["predicted"] == row["actual"] for row in predictions]) > 0.9
    assert [row["predicted"] for row in predictions] == np.take(
        network.classes, network.classify(points[:300])
    ).tolist()
    assert all(sum(row["probabilities"]) == pytest.approx(1) for row in predictions)
    assert (
        get_single_model(
            fit_networks(
                replace(examples, table=examples.training.repartition(3)), param_grid
            )
        )
        == network
    )


def test_logistic_regression_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError, match="after 2 passes"):
        fit_logistic(make_noisy_examples(spark), [Penalty()], max_passes=2)


def test_network_depends_on_training_schedule_but_not_memory_limits(spark, tight_spark):
    def train_network(session, **schedule_kwargs):
        return get_single_model(
            fit_networks(
                make_noisy_examples(session),
                [NetworkParams((3,), 0.01)],
                TrainingSchedule(**schedule_kwargs),
            )
        )

    assert limits.SHARD_ROWS.of(spark) != limits.SHARD_ROWS.of(tight_spark)
    baseline = train_network(spark, max_passes=150)
    assert baseline == train_network(tight_spark, max_passes=150)
    assert (
        baseline
        != train_network(spark, max_passes=1)
        != train_network(spark, max_passes=1, seed=1)
    )


def test_diverging_network_keeps_best_weights(spark):
    param_grid = [NetworkParams((3,), 1e6), NetworkParams((3,), 1e-30)]
    ((high_lr_model, low_lr_model),) = fit_networks(
        make_noisy_examples(spark), param_grid
    ).values()
    assert high_lr_model == low_lr_model


@pytest.mark.parametrize(
    ("family", "setting"),
    [(LOGISTIC, Penalty()), (KNN, KnnParams(3))],
    ids=["logistic", "knn"],
)
def test_models_are_batched_above_shared_models_limit(spark, family, setting):
    def make_cohort_examples(session):
        column_exprs = (
            "id",
            "id % 3 * 7 - 7 AS site",
            "sin(id) AS a",
            "int(sin(id) > cos(3 * id)) AS y",
        )
        df = session.range(120).selectExpr(*column_exprs, "id < 90 AS is_train")
        return Examples.of(df, "id", "a", "y", [0, 1], cohort="site")

    session = spark.newSession()
    session.conf.set(limits.SHARED_MODELS.key, 2)
    batched_examples = make_cohort_examples(session)
    assert [list(batch.block_sizes) for batch in batched_examples.batches] == [
        [-7, 0],
        [7],
    ]
    assert_same_rows(
        family.confusion(batched_examples, [setting]),
        family.confusion(make_cohort_examples(spark), [setting]),
    )
