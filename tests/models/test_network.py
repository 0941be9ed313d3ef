import numpy as np
import pytest

from foldsmith.models import network
from foldsmith.models.examples import Examples
from foldsmith.models.shards import Shard


def groups(*sizes, n_folds=3):
    rng = np.random.default_rng(2)
    train_indices = [
        {
            fold: np.flatnonzero(np.arange(size) % n_folds != fold)
            for fold in range(n_folds)
        }
        for size in sizes
    ]
    return [
        Shard(rng.normal(size=(size, 2)), rng.integers(0, 2, size), indices, 0, 1)
        for size, indices in zip(sizes, train_indices)
    ]


@pytest.fixture
def trainees():
    param_grid = [((2, 4, 2), 0.01), ((2, 4, 2), 0.1), ((2, 3, 2, 2), 0.01)]
    return {
        fold: {
            grid_order: network._TrainingState(*params, 42)
            for grid_order, params in enumerate(param_grid)
        }
        for fold in range(3)
    }


def run_sweep(training_states, shards):
    results = network._run_sweep(
        training_states, network.TrainingSchedule(steps_per_sweep=1), 1, shards
    )
    return [
        (model_id, grid_order, values.tolist())
        for model_id, grid_order, values in results
    ]


def test_shards_in_a_task_are_batched_and_match_individual_results(
    trainees, monkeypatch
):
    shards = groups(900, 1_300, 900, 1_300)
    expected = [result for shard in shards for result in run_sweep(trainees, [shard])]
    step_counts = []
    original_descend = network._descend
    monkeypatch.setattr(
        network,
        "_descend",
        lambda *args: step_counts.append(len(args[1])) or original_descend(*args),
    )
    assert run_sweep(trainees, shards) == expected
    # Each of the two architectures runs only the seven steps required by the largest shard.
    assert sum(step_counts) == 2 * 7


def test_binary_softmax_exactly_matches_full_softmax():
    logits = (
        np.random.default_rng(4).normal(size=(5, 2, 128)).round(1) ** 3 * 9
    ).astype(np.float32)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    network._softmax(logits)
    assert np.array_equal(logits, exp_logits / exp_logits.sum(axis=1, keepdims=True))


def test_converged_networks_skip_final_sweep_without_changing_results(
    spark, monkeypatch
):
    df = spark.range(600).selectExpr(
        "id", "id % 7 / 4 AS a", "id % 11 / 4 AS b", "id % 7 + id % 5 > 5 AS y"
    )
    examples = Examples.of(df, "id", "ab", "y", (0, 1))
    schedule = network.TrainingSchedule(steps_per_sweep=40, tolerance=0.02)
    param_grid = [
        network.NetworkParams((3,), learning_rate) for learning_rate in (0.01, 0.1)
    ]
    sweep_counts = []
    original_total_by_task = network.TrainingShards.total_by_task

    def spy_total_by_task(shards, compute_stats):
        sums = original_total_by_task(shards, compute_stats)
        sweep_counts[-1] += sum(len(stats) > 1 for stats in sums.values())
        return sums

    def fit(eval_row_threshold):
        sweep_counts.append(0)
        monkeypatch.setattr(network, "_JUDGED_ROWS", eval_row_threshold)
        return network.fit_networks(examples, param_grid, schedule)

    monkeypatch.setattr(network.TrainingShards, "total_by_task", spy_total_by_task)
    monkeypatch.setattr(network, "_JUDGED_COPIES", 0)
    assert fit(10**9) == fit(0)
    assert sweep_counts[1] == sweep_counts[0] - len(param_grid)
