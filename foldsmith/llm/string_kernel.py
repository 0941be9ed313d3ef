"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002) and a support vector machine that uses it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from foldsmith.llm.ragged import lengths_to_offsets, concat_ranges, runs
from foldsmith.llm.texts import flatten_code_points

_SUBSEQUENCE_BATCH_SIZE = 1 << 16
_WORD_BATCH_SIZE = 1 << 10
_GAP_BITS = 3


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``order`` characters, including both word boundary markers.

    An occurrence may skip up to ``max_gaps`` characters, and each skip multiplies its weight by ``decay``. The
    kernel is normalised, so every word has a self-similarity of 1.
    """

    order: int = 3
    decay: float = 0.7
    max_gaps: int = 2

    def __post_init__(self):
        if (
            self.order < 1
            or not 0 < self.decay <= 1
            or not 0 <= self.max_gaps < 1 << _GAP_BITS
        ):
            raise ValueError(
                "order must be positive, decay above 0 and at most 1, and max_gaps from 0 to 7"
            )

    def embed(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Embed words as sparse unit vectors whose inner products equal the kernel.

        Yields batches of (word index, subsequence hash, weight). A word's entries are contiguous within one batch.
        """
        code_points, lengths = flatten_code_points(words)
        offsets = lengths_to_offsets(lengths)
        by_length = np.argsort(lengths)
        gap_weights = self.decay ** np.arange(1 << _GAP_BITS)
        for start, n_words in zip(*runs(lengths[by_length])):
            length = lengths[by_length[start]]
            positions = self._places(max(length + 2, self.order))
            gaps = positions[-1] - positions[0] - self.order + 1
            n_batches = -(-n_words * len(gaps) // _SUBSEQUENCE_BATCH_SIZE)
            for rows in np.array_split(by_length[start : start + n_words], n_batches):
                padded = np.zeros((len(rows), positions.max() + 1), np.int64)
                padded[:, 1 : length + 1] = code_points[
                    offsets[rows, None] + np.arange(length)
                ]
                codes = gaps
                for factor, pos in zip(self._factors(), positions):
                    codes = codes + (padded * factor).take(pos, axis=1)
                codes.sort(axis=1)
                hashes = codes >> _GAP_BITS
                is_first = np.ones(codes.shape, bool)
                is_first[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
                weights = np.bincount(
                    np.cumsum(is_first),
                    gap_weights[codes.ravel() & (1 << _GAP_BITS) - 1],
                )[1:]
                counts = is_first.sum(axis=1)
                norms = np.sqrt(
                    np.add.reduceat(weights**2, lengths_to_offsets(counts)[:-1])
                )
                yield np.repeat(rows, counts), hashes[is_first], weights / np.repeat(
                    norms, counts
                )

    def _places(self, length: int) -> np.ndarray:
        max_span = self.order + self.max_gaps
        return np.transpose(
            [
                (first, *rest)
                for first in range(length)
                for rest in combinations(
                    range(first + 1, min(first + max_span, length)), self.order - 1
                )
            ]
        )

    def _factors(self) -> np.ndarray:
        """Return the multipliers for a 61-bit linear subsequence hash. The low bits are reserved for the gap count."""
        return np.cumprod(np.full(self.order, 0x2545F4914F6CDD1D)) << _GAP_BITS


class Landmarks:
    """Landmark words whose span approximates the kernel's feature space (the Nyström method)."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array):
        self.kernel, self._size = kernel, len(words)
        landmark_idx, hashes, weights = map(np.concatenate, zip(*kernel.embed(words)))
        order = np.argsort(hashes, kind="stable")
        self._starts, self._holders = runs(hashes[order])
        self._names = pd.Index(hashes[order][self._starts])
        self._landmark = landmark_idx[order]
        self._weights = weights[order]
        eigenvalues, eigenvectors = np.linalg.eigh(self.likeness(words))
        self._whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )

    def likeness(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between the words and the landmarks."""
        matrix = np.zeros((len(words), self._size))
        for rows, hashes, weights in self.kernel.embed(words):
            feature_idx = self._names.get_indexer(hashes)
            match_counts = np.where(feature_idx >= 0, self._holders[feature_idx], 0)
            entries = concat_ranges(self._starts[feature_idx], match_counts)
            flat_idx = (
                np.repeat(rows * self._size, match_counts) + self._landmark[entries]
            )
            np.add.at(
                matrix.ravel(),
                flat_idx,
                np.repeat(weights, match_counts) * self._weights[entries],
            )
        return matrix

    def fit(
        self, words: pa.Array, labels: np.ndarray, costs: np.ndarray
    ) -> KernelMachine:
        """Train an SVM on the words' Nyström features, with +1/-1 labels and per-word misclassification costs."""
        features = np.ones((len(words), self._whitening.shape[1] + 1))
        for rows in _iter_batch_slices(len(words)):
            features[rows, :-1] = self.likeness(words[rows]) @ self._whitening
        coef = _fit_linear_svm(features, labels, costs)
        contributions = (self._whitening @ coef[:-1])[self._landmark] * self._weights
        return KernelMachine(
            self.kernel,
            self._names,
            np.append(np.add.reduceat(contributions, self._starts), 0),
            coef[-1],
        )


@dataclass(frozen=True)
class KernelMachine:
    """A weighted sum of landmark kernels, stored as one weight per landmark subsequence plus a trailing zero.

    This makes the cost of scoring a word independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    names: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision function value for each word."""
        margins = np.full(len(words), self.bias)
        for rows, hashes, weights in self.kernel.embed(words):
            starts, _ = runs(rows)
            margins[rows[starts]] += np.add.reduceat(
                weights * self.weights[self.names.get_indexer(hashes)], starts
            )
        return margins


def _iter_batch_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _WORD_BATCH_SIZE)
        for start in range(0, size, _WORD_BATCH_SIZE)
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised squared hinge loss using Newton steps over the support vectors."""

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - labels * (features @ coef), 0) ** 2

    coef = np.zeros(features.shape[1])
    while True:
        is_support = labels * (features @ coef) < 1
        support_idx = np.flatnonzero(is_support)
        hessian = np.eye(len(coef))
        for rows in _iter_batch_slices(len(support_idx)):
            scaled = features[support_idx[rows]] * np.sqrt(
                costs[support_idx[rows], None]
            )
            hessian += scaled.T @ scaled
        optimum = np.linalg.solve(hessian, (costs * labels * is_support) @ features)
        next_coef = min(
            (coef + (optimum - coef) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(next_coef) > objective(coef) * (1 - 1e-4):
            return next_coef
        coef = next_coef
