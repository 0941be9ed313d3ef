"""Suffix merge sort that compares prefix hashes and verifies the result against the raw bytes."""

from __future__ import annotations

from itertools import count

import numpy as np

from foldsmith.llm.ragged import concat_ranges, runs, splitmix64


def sort_suffixes(
    suffixes: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array, in bytes, for each group.

    ``suffixes`` has one row of bytes per suffix, zero-padded to a multiple of 8. Rows in a group must be contiguous,
    and the first suffix of each group gets an LCP of -1. Adjacent suffixes are verified against their bytes; if a
    hash collision produced the wrong order, the sort is retried with a new seed.
    """
    words = suffixes.view(">u8").astype(np.uint64)
    group_starts, group_sizes = runs(groups)
    non_first_idx = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for attempt in count():
        hashed = HashedSuffixes(words, lengths, attempt)
        order = _merge_sort(hashed, group_starts, group_sizes)
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        mismatches = suffixes[previous] != suffixes[current]
        prefix_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
        )
        if hashed.precedes(previous, current, prefix_lengths // 8).all():
            lcp = np.full(len(order), -1)
            lcp[non_first_idx] = np.minimum(
                prefix_lengths, np.minimum(lengths[previous], lengths[current])
            )
            return order, lcp


class HashedSuffixes:
    """Suffixes stored as rows of 8-byte words, with the polynomial hash of every prefix."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, seed: int):
        self.words, self.lengths = words, lengths
        base, salt = (
            np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
        )
        self.hashes = np.zeros((words.shape[1] + 1, len(words)), np.uint64)
        for pos in range(words.shape[1]):
            self.hashes[pos + 1] = self.hashes[pos] * base + splitmix64(
                words[:, pos] ^ salt
            )

    def common_words(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, in 8-byte words, using binary search on the prefix hashes."""
        width = self.words.shape[1]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(width.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), width)
            lcp = np.where(
                self.hashes[candidate, left] == self.hashes[candidate, right],
                candidate,
                lcp,
            )
        return lcp

    def precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether each left suffix sorts first, by the word after the LCP, then length, then row index."""
        pos = np.minimum(lcp, self.words.shape[1] - 1)
        left_word = self.words[left, pos]
        right_word = self.words[right, pos]
        tiebreak = self.lengths[left] << 32 | left < self.lengths[right] << 32 | right
        return np.where(left_word != right_word, left_word < right_word, tiebreak)


def _merge_sort(
    suffixes: HashedSuffixes, group_starts: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorised across all groups.

    Each suffix in a left run is ranked within the right run by binary search; the right run fills the remaining slots.
    """
    order = np.arange(group_sizes.sum())
    pos = concat_ranges(0, group_sizes)
    group_end = np.repeat(group_starts + group_sizes, group_sizes)
    width = 1
    while width < group_sizes.max(initial=0):
        right_start = np.arange(len(order)) - pos % width + width
        left_idx = np.flatnonzero((pos // width % 2 == 0) & (right_start < group_end))
        low = right_start[left_idx]
        high = np.minimum(right_start[left_idx] + width, group_end[left_idx])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            pair = order[middle], order[left_idx[active]]
            is_before = suffixes.precedes(*pair, suffixes.common_words(*pair))
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
        targets = left_idx + low - right_start[left_idx]
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[targets], order[is_free] = order[left_idx], np.delete(order, left_idx)
        width *= 2
    return order
