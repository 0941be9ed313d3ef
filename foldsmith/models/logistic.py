"""Binary logistic regression, fitted for all folds and penalties at once.

Newton's method needs about six passes over the data, and each pass is shared by all models. Fitting the
models one by one with Spark ML would take tens of passes per model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldsmith.functions.sql import literal, quoted
from foldsmith.limits import SHARD_ROWS
from foldsmith.models.examples import Examples
from foldsmith.models.shards import (
    ShardAggregator,
    Shard,
    TrainingShards,
    compute_confusion_counts,
)

MAX_NEWTON_PASSES = 200

# A table too small to fill this many shards uses smaller ones, down to 1 / _FEW_SHARDS of the usual size.
_FEW_SHARDS = 4

# Newton's method converges quadratically: after a step this small, the remaining error is about its square.
_STEP_TOLERANCE = 1e-4

# An unpenalised fit of separable classes has no optimum, so stop once the expected improvement is below this.
_GAIN_TOLERANCE = 1e-9


class NotConvergedError(ValueError):
    """Raised when a fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Penalty:
    """L2 regularisation: minimise ``c`` times the summed log loss plus half the squared weights.

    ``c=None`` disables regularisation. The intercept is never penalised.
    """

    c: float | None = 1.0

    def __post_init__(self):
        if self.c is not None and not self.c > 0:
            raise ValueError(f"the penalty's c must be positive, not {self.c}")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model. Predicted probabilities refer to the second class."""

    features: Sequence[str]
    classes: Sequence[int]
    intercept: float
    weights: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the ``predicted`` class to a batch or streaming DataFrame."""
        terms = [
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in zip(self.features, self.weights)
        ]
        logit_sql = " + ".join([literal(self.intercept), *terms])
        negative, positive = self.classes
        return df.selectExpr(
            "*", f"1 / (1 + exp(-({logit_sql}))) AS probability"
        ).selectExpr(
            "*",
            f"CASE WHEN probability > 0.5 THEN {positive} WHEN probability <= 0.5 THEN {negative} END AS predicted",
        )

    def classify(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted index into ``classes`` for each row of a feature matrix."""
        return (inputs @ np.array(self.weights) + self.intercept > 0).astype(np.intp)


class _NewtonSolver:
    """Damped Newton solver for one model. A step that increases the objective is halved and retried."""

    def __init__(self, width: int, penalty: Penalty):
        self.ridge = np.r_[0.0, np.full(width, 1 / penalty.c if penalty.c else 0.0)]
        self.trial = self.accepted = np.zeros(width + 1)
        self.objective = np.inf
        self.done = False

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration, given the log loss, its gradient and its Hessian at ``trial``."""
        size = len(self.trial)
        objective = sums[0] + self.ridge @ self.trial**2 / 2
        if objective > self.objective * (1 + 1e-10):
            self.trial = (self.trial + self.accepted) / 2
            return
        gradient = sums[1 : size + 1] + self.ridge * self.trial
        hessian = sums[size + 1 :].reshape(size, size) + np.diag(self.ridge)
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-14)[0]
        self.accepted = self.trial
        self.objective = objective
        self.trial = self.trial - step
        self.done = (
            np.abs(step).max() < _STEP_TOLERANCE or gradient @ step < _GAIN_TOLERANCE
        )


def _loss_and_derivatives(
    design_matrix: np.ndarray, targets: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    logits = coefficients @ design_matrix
    softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    probs = np.exp(logits - softplus)
    hessian = (design_matrix * (probs * (1 - probs))) @ design_matrix.T
    return np.r_[
        softplus.sum() - logits @ targets,
        design_matrix @ (probs - targets),
        hessian.ravel(),
    ]


def _make_newton_pass(
    trial_coefficients: dict[int, dict[int, np.ndarray]],
) -> ShardAggregator:
    def aggregate_shard(shard: Shard) -> Iterator[tuple[int, int, np.ndarray]]:
        for model_id, rows in shard.share_of(list(shard.members.items())):
            design_matrix = np.ones((shard.inputs.shape[1] + 1, len(rows)))
            design_matrix[1:] = shard.inputs.take(rows, axis=0).T
            targets = shard.targets[rows].astype(float)
            for setting_idx, coefficients in trial_coefficients[model_id].items():
                yield model_id, setting_idx, _loss_and_derivatives(
                    design_matrix, targets, coefficients
                )

    return aggregate_shard


def fit_logistic(
    examples: Examples, settings: Sequence[Penalty], max_passes: int = MAX_NEWTON_PASSES
) -> dict[int, list[LogisticModel]]:
    """Fit one model per setting for each ``model_id``. Raise if any has not converged after ``max_passes``."""
    if len(examples.classes) != 2:
        raise ValueError(
            f"logistic regression needs exactly two classes, but found {list(examples.classes)}"
        )
    return {
        model_id: [
            LogisticModel(
                examples.features,
                examples.classes,
                float(solver.trial[0]),
                solver.trial[1:].tolist(),
            )
            for solver in solvers
        ]
        for batch in examples.batches
        for model_id, solvers in _descend(batch, settings, max_passes).items()
    }


def _descend(
    examples: Examples, settings: Sequence[Penalty], max_passes: int
) -> dict[int, list[_NewtonSolver]]:
    solvers_by_model = {
        model_id: [
            _NewtonSolver(len(examples.features), penalty) for penalty in settings
        ]
        for model_id in examples.training_sizes
    }
    shard_rows = SHARD_ROWS.of(examples.table.sparkSession)

    def get_shard_count(n_rows: int) -> int:
        return math.ceil(
            max(
                n_rows / shard_rows, min(_FEW_SHARDS * n_rows / shard_rows, _FEW_SHARDS)
            )
        )

    with TrainingShards(
        examples, get_shard_count, chores=len(examples.folds)
    ) as shards:
        for _ in range(max_passes):
            trial_coefficients = {
                model_id: {
                    setting_idx: solver.trial
                    for setting_idx, solver in enumerate(solvers)
                    if not solver.done
                }
                for model_id, solvers in solvers_by_model.items()
            }
            for (model_id, setting_idx), sums in shards.total(
                _make_newton_pass(trial_coefficients)
            ).items():
                solvers_by_model[model_id][setting_idx].advance(sums)
            if all(
                solver.done
                for solvers in solvers_by_model.values()
                for solver in solvers
            ):
                return solvers_by_model
    raise NotConvergedError(
        f"logistic regression has not converged after {max_passes} passes; allow more"
    )


def logistic_confusion(
    examples: Examples, settings: Sequence[Penalty], max_passes: int = MAX_NEWTON_PASSES
) -> DataFrame:
    """Return held-out confusion counts per model and ``grid_order``."""
    return compute_confusion_counts(
        examples, lambda batch: fit_logistic(batch, settings, max_passes)
    )
