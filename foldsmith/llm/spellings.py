"""Word extraction for the toxicity model, with normalisation of common obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_reduce,
    runs,
    segment_sum,
)
from foldsmith.llm.texts import (
    flatten_code_points,
    split_bytes,
    distinct,
    flatten_bytes,
    split_words,
)

# Longer words are split into sliding windows of this many letters with 50% overlap.
_MAX_WORD_LENGTH = 24


@dataclass(frozen=True)
class WordIndex:
    """Index of the distinct ``words`` in a batch of texts and their occurrences.

    Tokens are split on whitespace, and consecutive single characters ("i d i o t") are merged into one token. Each
    token yields its lowercase form with non-letters removed ("i.d.i.o.t" becomes "idiot"), plus each run of letters
    if it has more than one.
    """

    words: pa.Array
    word_of_spelling: np.ndarray
    spellings_per_token: np.ndarray
    token_of_occurrence: np.ndarray
    occurrences_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordIndex:
        """Build an index from full texts."""
        occurrences, tokens_per_text = _tokenize(texts)
        unique_tokens, token_idx = distinct(occurrences)
        variants, variants_per_token = _normalise_tokens(unique_tokens)
        return cls(*distinct(variants), variants_per_token, token_idx, tokens_per_text)

    def highest(self, values: np.ndarray, lower_bound: float) -> np.ndarray:
        """Return the maximum word value in each text, floored at ``lower_bound``."""
        variant_values = np.maximum(values, lower_bound)[self.word_of_spelling]
        token_max = segment_reduce(
            np.maximum,
            variant_values,
            self.spellings_per_token,
            np.float64(lower_bound),
        )
        return segment_reduce(
            np.maximum,
            token_max[self.token_of_occurrence],
            self.occurrences_per_text,
            np.float64(lower_bound),
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word index of every word occurrence."""
        counts = self.spellings_per_token[self.token_of_occurrence]
        variant_idx = concat_ranges(
            lengths_to_offsets(self.spellings_per_token)[self.token_of_occurrence],
            counts,
        )
        return (
            segment_ids(segment_sum(counts, self.occurrences_per_text)),
            self.word_of_spelling[variant_idx],
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens, counts = split_words(texts)
    data, lengths = flatten_bytes(tokens)
    is_token_start = (lengths > 1) | (np.roll(lengths, 1) > 1)
    is_token_start[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    return split_bytes(
        data, lengths_to_offsets(lengths)[:-1][is_token_start]
    ), segment_sum(is_token_start, counts)


def _normalise_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    code_points, lengths = flatten_code_points(
        pc.utf8_lower(tokens.cast(pa.large_string()))
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    letters = code_points[is_letter]
    token_idx = segment_ids(lengths)[is_letter]
    token_starts, token_sizes = runs(token_idx)
    run_starts, run_sizes = runs(token_idx, np.cumsum(~is_letter)[is_letter])
    is_partial = run_sizes < segment_sum(is_letter, lengths)[token_idx[run_starts]]
    starts = np.append(token_starts, run_starts[is_partial])
    sizes = np.append(token_sizes, run_sizes[is_partial])

    stride = _MAX_WORD_LENGTH // 2
    n_windows = np.maximum((sizes - 1) // stride, 1)
    shifts = concat_ranges(0, n_windows) * stride
    starts = np.repeat(starts, n_windows) + shifts
    sizes = np.minimum(np.repeat(sizes, n_windows) - shifts, _MAX_WORD_LENGTH)
    order = np.argsort(starts, kind="stable")
    starts, sizes = starts[order], sizes[order]

    data = np.frombuffer(
        str(letters[concat_ranges(starts, sizes)], "utf-32-le").encode(), np.uint8
    )
    variants = split_bytes(
        data, np.flatnonzero(data & 0xC0 != 0x80)[lengths_to_offsets(sizes)[:-1]]
    )
    return variants.cast(pa.large_string()), np.bincount(
        token_idx[starts], minlength=len(tokens)
    )
