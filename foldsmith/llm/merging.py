"""Vectorised byte-pair encoding (BPE) merges over batches of sequences, shared by both tokenizers."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from foldsmith.llm.ragged import lengths_to_offsets, segment_sum

_NO_MERGE_RANK = 2**31 - 1

# Each round is linear in sequence length, so the rare sequences that need more rounds fall back to a heap-based merge.
_MAX_MERGE_ROUNDS = 128


class MergeRules:
    """BPE merge rules ``(left, right, rank, merged)``. The adjacent pair with the lowest rank is merged first."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, rank, merged = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._rank = np.append(rank, _NO_MERGE_RANK)
        self._merged = merged.copy()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies, and return the remaining symbols and the new sequence lengths.

        Each round finds the lowest rank per sequence with a segmented minimum and merges the leftmost pair with
        that rank. Consumed symbols and finished sequences are then removed from the working arrays.
        """
        symbols = symbols.astype(np.int64)
        active_lengths = lengths[lengths > 0]
        positions = np.arange(len(symbols))
        ranks = self._rank[self._find(symbols, np.roll(symbols, -1))]
        ranks[np.cumsum(active_lengths) - 1] = _NO_MERGE_RANK
        for _ in range(_MAX_MERGE_ROUNDS):
            if not len(active_lengths):
                break
            offsets = lengths_to_offsets(active_lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE_RANK
            merge_idx = best_pairs[has_merge] & 0xFFFFFFFF
            left = positions[merge_idx]
            right = positions[merge_idx + 1]
            symbols[left] = self._merged[self._find(symbols[left], symbols[right])]
            symbols[right] = -1

            idx_with_prev = merge_idx[merge_idx > offsets[:-1][has_merge]]
            idx_with_next = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
            ranks[merge_idx] = _NO_MERGE_RANK
            ranks[idx_with_prev - 1] = self._rank[
                self._find(
                    symbols[positions[idx_with_prev - 1]],
                    symbols[positions[idx_with_prev]],
                )
            ]
            ranks[idx_with_next] = self._rank[
                self._find(
                    symbols[positions[idx_with_next]],
                    symbols[positions[idx_with_next + 2]],
                )
            ]
            is_active = np.repeat(has_merge, active_lengths)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            active_lengths = active_lengths[has_merge] - 1
        if len(active_lengths):
            rules = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._rank.tolist(), self._merged.tolist()),
                )
            )
            for sequence_positions in np.split(
                positions, np.cumsum(active_lengths)[:-1]
            ):
                symbols[sequence_positions] = _merge_from_heap(
                    symbols[sequence_positions].tolist(), rules
                )
        keep_mask = symbols >= 0
        return symbols[keep_mask], segment_sum(keep_mask, lengths)


def _merge_from_heap(
    symbols: list[int], rules: dict[int, tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to one long sequence in O(n log n) time. Consumed symbols are set to -1."""
    n_symbols = len(symbols)
    prev_idx = list(range(-1, n_symbols))
    next_idx = list(range(1, n_symbols + 1))

    def get_rule(idx: int) -> tuple[int, int] | None:
        if idx < 0 or symbols[idx] < 0 or next_idx[idx] == n_symbols:
            return None
        return rules.get(symbols[idx] << 32 | symbols[next_idx[idx]])

    heap = [(rule[0], idx) for idx in range(n_symbols) if (rule := get_rule(idx))]
    heapq.heapify(heap)
    while heap:
        rank, idx = heapq.heappop(heap)
        if (rule := get_rule(idx)) and rule[0] == rank:
            symbols[idx], symbols[next_idx[idx]] = rule[1], -1
            next_idx[idx] = next_idx[next_idx[idx]]
            prev_idx[next_idx[idx]] = idx
            for changed_idx in (prev_idx[idx], idx):
                if rule := get_rule(changed_idx):
                    heapq.heappush(heap, (rule[0], changed_idx))
    return symbols
