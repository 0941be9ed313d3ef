"""Train small fully connected networks for all folds, architectures and learning rates at once.

Training is data-parallel local gradient descent with model averaging (McMahan et al., 2017). The training rows are
split into shards by a seeded hash. In each sweep (one averaging round), every shard updates the current weights with
mini-batch Adam on its own rows, and Spark averages the weights and Adam's moments. One sweep is one Spark job for
all models.

Spark ML's multilayer perceptron is unsuitable here: it runs one job per gradient step and model, and its default
solver has no learning rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldsmith.functions.sql import array_expr, literal, quoted
from foldsmith.models.examples import Examples
from foldsmith.models.shards import Shard, TrainingShards, compute_confusion_counts

# Adam's decay rates and its epsilon, which prevents division by zero (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.999
_GUARD = 1e-8

_MIN_GROUPS = 2

# A task buffers about this many bytes of mini-batches and trains up to this many networks on them at once. With fewer
# networks call overhead would dominate, and more would not fit in the CPU cache.
_LINED_UP_BYTES, _STACKED_NETWORKS = 32 << 20, 48

# Check convergence in a separate pass only if it may save more training than it costs. The cost is estimated as
# training on this many rows, plus this multiple of the stored row count.
_JUDGED_ROWS, _JUDGED_COPIES = 5_000_000, 2

# Overfitting to noise lowers the loss per sweep by about this much, times the number of weights per row. Below this
# learning rate threshold, the reduction is proportional to the rate.
_NOISE_GAIN, _BRISK_RATE = 0.1, 0.001


@dataclass(frozen=True)
class NetworkParams:
    """The widths of the hidden layers, which use tanh, and Adam's learning rate."""

    hidden_layers: tuple[int, ...]
    learning_rate: float

    def __post_init__(self):
        object.__setattr__(self, "hidden_layers", tuple(self.hidden_layers))
        if any(units < 1 for units in self.hidden_layers) or not self.learning_rate > 0:
            raise ValueError(
                f"layers need at least one unit and the learning rate must be positive: {self}"
            )


@dataclass(frozen=True)
class TrainingSchedule:
    """Training configuration. Together with the hyperparameters and the data, it fully determines the result.

    ``seed`` splits the rows into at least two shards of about ``group_rows`` rows. In each sweep a shard runs full
    passes (epochs) over its rows, totalling about ``steps_per_sweep`` steps but at least one pass. A network has
    converged when ``patience`` consecutive sweeps improve its best loss on all training rows by less than
    ``tolerance`` times the loss of uniform guessing, or by less than the expected gain from overfitting to noise.
    Training stops at convergence or after ``max_passes`` passes, and keeps the weights with the best loss.
    """

    seed: int = 42
    max_passes: int = 10_000
    batch_rows: int = 128
    group_rows: int = 50_000
    steps_per_sweep: int = 400
    tolerance: float = 8e-4
    patience: int = 2

    def __post_init__(self):
        if (
            min(
                self.max_passes,
                self.batch_rows,
                self.group_rows,
                self.steps_per_sweep,
                self.patience,
            )
            < 1
        ):
            raise ValueError(
                f"passes, rows, steps and patience must number at least 1: {self}"
            )


@dataclass(frozen=True)
class Network:
    """A fitted network. Each layer has one row of weights per unit, with the bias last."""

    features: Sequence[str]
    classes: Sequence[int]
    layers: Sequence[Sequence[Sequence[float]]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add per-class ``probabilities`` and the ``predicted`` class to a batch or streaming DataFrame."""
        original_cols = list(map(quoted, rows.columns))
        activation_cols = list(map(quoted, self.features))
        for depth, layer in enumerate(self.layers):
            sums = [
                " + ".join(
                    f"{literal(w)} * {x}" for w, x in zip(unit, [*activation_cols, "1"])
                )
                for unit in layer
            ]
            activation_cols = [f"_unit_{depth}_{unit}" for unit in range(len(layer))]
            activation_fn = "" if depth == len(self.layers) - 1 else "tanh"
            rows = rows.selectExpr(
                *original_cols,
                *[
                    f"{activation_fn}({total}) AS {name}"
                    for total, name in zip(sums, activation_cols)
                ],
            )
        softmax_expr = array_expr(
            f"1 / ({' + '.join(f'exp({other} - {logit})' for other in activation_cols)})"
            for logit in activation_cols
        )
        argmax_expr = "int(array_position(probabilities, array_max(probabilities)))"
        return rows.selectExpr(
            *original_cols, f"{softmax_expr} AS probabilities"
        ).selectExpr(
            "*",
            f"element_at({array_expr(map(str, self.classes))}, {argmax_expr}) AS predicted",
        )

    def classify(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted index into ``classes`` for each row of a matrix."""
        return _forward_pass([np.array(layer) for layer in self.layers], inputs.T)[
            -1
        ].argmax(axis=0)


def _unflatten_weights(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Return per-layer matrix views of the flat weights of one network or a stack of networks."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(widths):
        end = start + fan_out * (fan_in + 1)
        layers.append(
            weights[..., start:end].reshape(*weights.shape[:-1], fan_out, fan_in + 1)
        )
        start = end
    return layers


def _initialise_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Sample flat weights using Glorot uniform initialisation (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    layer_weights = [
        rng.uniform(-1, 1, fan_out * (fan_in + 1)) * math.sqrt(6 / (fan_in + fan_out))
        for fan_in, fan_out in pairwise(widths)
    ]
    return np.concatenate(layer_weights).astype(np.float32)


def _forward_pass(layers: Sequence[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs, each hidden layer's activations and the logits, with one column per example."""
    activations = [inputs]
    for depth, layer in enumerate(layers, start=1):
        weighted_sum = layer[..., :-1] @ activations[-1]
        weighted_sum += layer[..., -1:]
        activations.append(
            weighted_sum
            if depth == len(layers)
            else np.tanh(weighted_sum, out=weighted_sum)
        )
    return activations


def _log_loss(
    weights: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    target_indices: np.ndarray,
) -> float:
    """Compute the mean log loss. ``target_indices`` locates each row's true class in the flattened logits."""
    logits = _forward_pass(_unflatten_weights(weights, widths), inputs.T)[-1]
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    exp_sums = (
        np.exp(logits.min(axis=0)) + 1
        if len(logits) == 2
        else np.exp(logits, out=logits).sum(axis=0)
    )
    return np.mean(np.log(exp_sums) - target_logits, dtype=float)


def _softmax(logits: np.ndarray) -> None:
    """Convert stacked logits to probabilities in place. With two classes, only the smaller needs exponentiating."""
    if logits.shape[1] == 2:
        by_class = np.ascontiguousarray(logits.swapaxes(0, 1))
        margin = by_class[1] - by_class[0]
        smaller_exp = np.exp(-np.abs(margin))
        by_class[0], by_class[1] = margin <= 0, margin >= 0
        np.maximum(by_class, smaller_exp, out=by_class)
        by_class /= smaller_exp + 1
        logits[...] = by_class.swapaxes(0, 1)
    else:
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)


def _make_minibatches(
    shard: Shard,
    schedule: TrainingSchedule,
    sweep: int,
    passes_left: int,
    model_id: int,
) -> np.ndarray:
    """Return a model's mini-batch row indices for one sweep, indexed by pass and step.

    All models in a shard get the same batch count and batch size.
    """
    sizes = [len(row_indices) for row_indices in shard.members.values()]
    batch_size = min(schedule.batch_rows, *sizes)
    steps_per_pass = math.ceil(max(sizes) / batch_size)
    num_samples = (
        batch_size
        * steps_per_pass
        * min(max(1, round(schedule.steps_per_sweep / steps_per_pass)), passes_left)
    )
    rng = np.random.default_rng([schedule.seed, sweep])
    row_indices = shard.members[model_id]
    permutations = [
        rng.permutation(row_indices)
        for _ in range(math.ceil(num_samples / len(row_indices)))
    ]
    return np.concatenate(permutations)[:num_samples].reshape(
        -1, steps_per_pass, batch_size
    )


def _descend(
    states: np.ndarray,
    ages: np.ndarray,
    rates: np.ndarray,
    widths: Sequence[int],
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> None:
    """Run Adam in place on the weights and moments of a stack of networks with the same architecture.

    Each network trains on its own batches. ``ages`` holds the Adam timesteps used for bias correction.
    """
    weights, first_moment, second_moment = states
    gradient = np.zeros_like(weights)
    layers = _unflatten_weights(weights, widths)
    layer_gradients = _unflatten_weights(gradient, widths)
    step_sizes = (
        rates * np.sqrt(1 - _SCALE_DECAY**ages) / (1 - _MOMENTUM_DECAY**ages)
    ).astype(np.float32)
    for (inputs, is_target), step_size in zip(batches, step_sizes):
        *activations, error = _forward_pass(layers, inputs.swapaxes(1, 2))
        _softmax(error)
        error -= is_target
        error /= inputs.shape[1]
        for depth in reversed(range(len(layers))):
            layer_gradients[depth][..., :-1] = error @ activations[depth].swapaxes(
                -1, -2
            )
            layer_gradients[depth][..., -1] = error.sum(axis=2)
            if depth:
                error = layers[depth][..., :-1].swapaxes(1, 2) @ error
                squares = np.square(activations[depth], out=activations[depth])
                error *= np.subtract(1, squares, out=squares)

        first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        weights -= step_size[:, None] * first_moment / (np.sqrt(second_moment) + _GUARD)


class _TrainingState:
    """One network's training progress between sweeps. ``state`` holds its weights and Adam's two moments."""

    def __init__(self, widths: tuple[int, ...], learning_rate: float, seed: int):
        self.widths, self.rate = widths, learning_rate
        self.best_weights = _initialise_weights(widths, seed)
        self.best_loss = math.inf
        self.state = np.pad(self.best_weights[None], ((0, 2), (0, 0)))
        self.steps = self.passes = self.idle_sweeps = 0
        self.done = self.is_judged = False

    def may_stop(self, schedule: TrainingSchedule) -> bool:
        """Return whether evaluating the current weights could end training."""
        return (
            self.idle_sweeps + 1 >= schedule.patience
            or self.passes >= schedule.max_passes
        )

    def judge(self, loss: float, rows: int, schedule: TrainingSchedule) -> None:
        """Save the current weights if their loss is the best so far, and check the stopping criteria."""
        noise_gain = (
            _NOISE_GAIN
            * self.best_weights.size
            / rows
            * min(self.rate / _BRISK_RATE, 1)
        )
        min_improvement = max(
            schedule.tolerance * math.log(self.widths[-1]), noise_gain
        )
        self.idle_sweeps = (
            0 if loss < self.best_loss - min_improvement else self.idle_sweeps + 1
        )
        if loss < self.best_loss:
            self.best_weights, self.best_loss = self.state[0], loss
        self.done = (
            self.idle_sweeps >= schedule.patience or self.passes >= schedule.max_passes
        )
        self.is_judged = True

    def advance(self, sums: np.ndarray, rows: int, schedule: TrainingSchedule) -> None:
        """Update from the shards' row-weighted averages of the loss before the sweep and the state after it."""
        means = sums / rows
        loss, steps, passes = means[:3]
        if not self.is_judged:
            self.judge(loss, rows, schedule)
        self.state, self.is_judged = means[3:].reshape(3, -1).astype(np.float32), False
        self.steps, self.passes = self.steps + round(steps), self.passes + round(passes)


class _BatchPlan(NamedTuple):
    """One model's mini-batches for a sweep over one shard, by step, and the initial loss of each setting to train."""

    model_id: int
    inputs: np.ndarray
    is_target: np.ndarray
    rows: int
    passes: int
    losses: dict[int, float]


def _compute_losses(
    grid: dict[int, _TrainingState], inputs: np.ndarray, targets: np.ndarray
) -> dict[int, float]:
    """Return each setting's loss, or 0 if it was already evaluated. Identical networks are evaluated only once."""
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    loss_cache = {}
    losses = {}
    for setting, network in grid.items():
        key = (network.widths, network.state[0].tobytes())
        if not network.is_judged and key not in loss_cache:
            loss_cache[key] = _log_loss(
                network.state[0], network.widths, inputs, target_indices
            )
        losses[setting] = 0.0 if network.is_judged else loss_cache[key]
    return losses


def _evaluate_shard(
    current: dict[int, dict[int, _TrainingState]], shard: Shard
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Run an evaluation-only pass on an executor, yielding each network's loss times its row count in the shard."""
    inputs = shard.inputs.astype(np.float32)
    for model_id in shard.share_of(
        [model_id for model_id in shard.members if current[model_id]]
    ):
        row_indices = shard.members[model_id]
        for setting, loss in _compute_losses(
            current[model_id],
            inputs.take(row_indices, axis=0),
            shard.targets[row_indices],
        ).items():
            yield model_id, setting, len(row_indices) * np.array([loss])


def _build_batch_plans(
    current: dict[int, dict[int, _TrainingState]],
    schedule: TrainingSchedule,
    sweep: int,
    shard: Shard,
) -> Iterator[_BatchPlan]:
    inputs = shard.inputs.astype(np.float32)
    work_items = [
        (network, model, setting)
        for model in shard.members
        for setting, network in current[model].items()
    ]
    work_items.sort(key=lambda item: item[0].widths)
    passes_left = max(
        schedule.max_passes
        - max((network.passes for network, _, _ in work_items), default=0),
        1,
    )
    by_model = {}
    for network, model_id, setting in shard.share_of(
        [item for item in work_items if not item[0].done]
    ):
        by_model.setdefault(model_id, {})[setting] = network
    for model_id, grid in by_model.items():
        row_indices = shard.members[model_id]
        classes = np.arange(work_items[0][0].widths[-1], dtype=np.int32)
        losses = _compute_losses(
            grid, inputs.take(row_indices, axis=0), shard.targets[row_indices]
        )
        passes = _make_minibatches(shard, schedule, sweep, passes_left, model_id)
        batches = passes.reshape(-1, passes.shape[-1])
        is_target = shard.targets.take(batches)[:, None] == classes[:, None]
        yield _BatchPlan(
            model_id,
            inputs.take(batches, axis=0),
            is_target,
            len(row_indices),
            len(passes),
            losses,
        )


def _run_batch_plans(
    current: dict[int, dict[int, _TrainingState]], plans: Sequence[_BatchPlan]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Train networks on their batch plans, stacking those with the same architecture across shards and models."""
    inputs, is_target = (
        np.concatenate(arrays)
        for arrays in zip(*[(plan.inputs, plan.is_target) for plan in plans])
    )
    lengths = np.array([len(plan.inputs) for plan in plans])
    offsets = lengths.cumsum() - lengths
    by_architecture = {}
    updated_states = {}
    for plan_index in np.argsort(-lengths):
        for setting in plans[plan_index].losses:
            network = current[plans[plan_index].model_id][setting]
            by_architecture.setdefault(network.widths, []).append(
                (network, plan_index, setting)
            )
    for widths, work_items in by_architecture.items():
        num_stacks = math.ceil(len(work_items) / _STACKED_NETWORKS)
        for stack in range(num_stacks):
            networks, plan_indices, settings = zip(*work_items[stack::num_stacks])
            states = np.stack([network.state for network in networks], axis=1)
            steps, rates = np.array(
                [(network.steps, network.rate) for network in networks]
            ).T
            # The stack is sorted by descending plan length, so the active prefix shrinks as shorter plans finish.
            for start, end in pairwise([0, *np.unique(lengths.take(plan_indices))]):
                num_active = np.count_nonzero(lengths.take(plan_indices) >= end)
                step_indices = np.arange(start, end)[:, None]
                batch_indices = offsets.take(plan_indices[:num_active]) + step_indices
                batches = (
                    (inputs.take(indices, axis=0), is_target.take(indices, axis=0))
                    for indices in batch_indices
                )
                _descend(
                    states[:, :num_active],
                    steps[:num_active] + step_indices + 1,
                    rates[:num_active],
                    widths,
                    batches,
                )
            updated_states.update(
                zip(zip(plan_indices, settings), states.swapaxes(0, 1))
            )
    for plan_index, plan in enumerate(plans):
        for setting, loss in plan.losses.items():
            result = np.concatenate(
                [
                    [loss, lengths[plan_index], plan.passes],
                    updated_states[plan_index, setting].ravel(),
                ]
            )
            yield plan.model_id, setting, plan.rows * result


def _run_sweep(
    current: dict[int, dict[int, _TrainingState]],
    schedule: TrainingSchedule,
    sweep: int,
    shards: Iterable[Shard],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Run one sweep on an executor.

    Yields each active network's loss, steps, passes and state, multiplied by its row count in the shard.
    """
    plans = (
        plan
        for shard in shards
        for plan in _build_batch_plans(current, schedule, sweep, shard)
    )
    for _, plan_group in groupby(plans, key=lambda plan: plan.inputs.shape[1]):
        buffer = []
        for plan in plan_group:
            if (
                sum(
                    buffered.inputs.nbytes + buffered.is_target.nbytes
                    for buffered in buffer
                )
                >= _LINED_UP_BYTES
            ):
                yield from _run_batch_plans(current, buffer)
                buffer = []
            buffer.append(plan)
        yield from _run_batch_plans(current, buffer)


def fit_networks(
    examples: Examples,
    settings: Sequence[NetworkParams],
    schedule: TrainingSchedule = TrainingSchedule(),
) -> dict[int, list[Network]]:
    """Fit one network per ``model_id`` and setting. Held-out rows are never used, even for early stopping."""
    return {
        model_id: [
            Network(
                batch.features,
                batch.classes,
                [
                    layer.tolist()
                    for layer in _unflatten_weights(
                        network.best_weights, network.widths
                    )
                ],
            )
            for network in grid
        ]
        for batch in examples.batches
        for model_id, grid in _train(batch, settings, schedule).items()
    }


def _train(
    examples: Examples, settings: Sequence[NetworkParams], schedule: TrainingSchedule
) -> dict[int, list[_TrainingState]]:
    architectures = [
        (len(examples.features), *params.hidden_layers, len(examples.classes))
        for params in settings
    ]
    networks = {
        model_id: [
            _TrainingState(widths, params.learning_rate, schedule.seed)
            for widths, params in zip(architectures, settings)
        ]
        for model_id in examples.training_sizes
    }

    def get_shard_count(rows: int) -> int:
        return max(math.ceil(rows / schedule.group_rows), _MIN_GROUPS)

    with TrainingShards(
        examples, get_shard_count, schedule.seed, chores=len(set(architectures))
    ) as shards:
        for sweep in count(1):
            current = {
                model_id: {
                    setting: network
                    for setting, network in enumerate(grid)
                    if not network.done
                }
                for model_id, grid in networks.items()
            }
            _check_early_stopping(examples, shards, current, schedule)
            if all(
                network.done for grid in current.values() for network in grid.values()
            ):
                return networks
            for (model_id, setting), sums in shards.total_by_task(
                partial(_run_sweep, current, schedule, sweep)
            ).items():
                networks[model_id][setting].advance(
                    sums, examples.training_sizes[model_id], schedule
                )


def _check_early_stopping(
    examples: Examples,
    shards: TrainingShards,
    current: dict[int, dict[int, _TrainingState]],
    schedule: TrainingSchedule,
) -> None:
    """Evaluate networks that may stop before running their next sweep, whose updates would be discarded if they do."""
    sizes = examples.training_sizes
    stored_rows = sum(map(np.sum, examples.block_sizes.values()))
    candidates = {
        model_id: {
            setting: network
            for setting, network in grid.items()
            if network.may_stop(schedule)
        }
        for model_id, grid in current.items()
    }
    skippable_rows = sum(
        sizes[model_id] * len(grid) for model_id, grid in candidates.items()
    )
    if skippable_rows > _JUDGED_ROWS + _JUDGED_COPIES * stored_rows:
        for (model_id, setting), (total_loss,) in shards.total(
            partial(_evaluate_shard, candidates)
        ).items():
            candidates[model_id][setting].judge(
                total_loss / sizes[model_id], sizes[model_id], schedule
            )


def network_confusion(
    examples: Examples,
    settings: Sequence[NetworkParams],
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Return held-out confusion counts per model and ``grid_order``."""
    return compute_confusion_counts(
        examples, lambda batch: fit_networks(batch, settings, schedule)
    )
