"""Content-defined sampling with minimisers, to reduce the number of suffixes that need sorting.

A window is a substring of the minimum duplicate length. Its anchor is the position of its lowest-hashing seed
(the minimiser), where a seed is a substring a quarter as long. Identical windows have the same seed at the same
offset, and adjacent windows usually share an anchor, so about 1 in 150 suffixes is an anchor for 400-byte windows.
"""

from __future__ import annotations

import numpy as np

from foldsmith.llm.ragged import lengths_to_offsets, concat_ranges, runs

_HASH_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Polynomial rolling hash of fixed-length substrings, for byte arrays of at most ``max_length`` bytes."""

    def __init__(self, max_length: int):
        self._powers = np.cumprod(np.full(max_length, _HASH_BASE, np.uint64))
        self._inverses = (
            np.cumprod(np.full(max_length, pow(_HASH_BASE, -1, 2**64), np.uint64))
            * _HASH_BASE
        )

    def of(self, data: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of every substring of ``length`` bytes, indexed by start offset."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def find_anchored_runs(
    data: np.ndarray, lengths: np.ndarray, window: int, hasher: RollingHash
) -> dict[str, np.ndarray]:
    """Group consecutive windows that share an anchor into runs. Each text must be at least one window long.

    Returns, per run, the text index (``row``), first window offset (``start``), window count (``windows``),
    distance from ``start`` to the anchor (``lead``) and seed hash (``key``).
    """
    seed_length = max(window // 4, 1)
    seeds_per_window = window - seed_length + 1
    seed_hashes = hasher.of(data, seed_length)
    minimisers = seed_hashes & 0xFFFFFFFF00000000 | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    span = 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        span = span + step

    offsets = lengths_to_offsets(lengths)[:-1]
    window_starts = concat_ranges(offsets, lengths - window + 1)
    first_window_indices, run_lengths = runs(minimisers[window_starts])
    run_starts = window_starts[first_window_indices]
    anchors = (minimisers[run_starts] & 0xFFFFFFFF).astype(np.int64)
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    return {
        "row": row_indices,
        "start": run_starts - offsets[row_indices],
        "windows": run_lengths,
        "lead": anchors - run_starts,
        "key": seed_hashes[anchors].view(np.int64),
    }
