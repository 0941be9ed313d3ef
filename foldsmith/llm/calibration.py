"""Platt scaling for converting classifier margins to calibrated probabilities (Platt, 1999)."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and intercept so that ``sigmoid(slope * margin + intercept)`` is the positive-class probability.

    Margins are weighted by their row ``counts``. Targets are smoothed so that separable classes give a finite slope.
    """
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    while True:
        probabilities = sigmoid(design @ params)
        hessian = (
            design.T * counts * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, (counts * (targets - probabilities)) @ design)
        next_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if log_loss(next_params) >= log_loss(params) - 1e-9:
            return float(params[0]), float(params[1])
        params = next_params
