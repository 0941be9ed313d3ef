"""Token counting for byte-level BPE vocabularies, using vectorised merges over batches of pre-tokens."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from foldsmith.llm.merging import MergeRules
from foldsmith.llm.ragged import lengths_to_offsets, segment_sum
from foldsmith.llm.sentence_pieces import SentencePieceModel
from foldsmith.llm.texts import (
    split_bytes,
    decode_utf8,
    distinct,
    flatten_bytes,
    map_texts,
)

# One example of each character class in the pre-tokenizer pattern: letter, number, other, whitespace.
_CHAR_CLASS_EXAMPLES = "a1!\t"
_WHITESPACE_CLASS = _CHAR_CLASS_EXAMPLES.index("\t")
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the tokenizer library's count for the full text, adding no special tokens.

    ``tokenizer_file`` is a byte-level BPE in ``tokenizers`` format (.json) or a SentencePiece BPE model (.model),
    and is only read on the driver. A special token string in the text counts as one token with the former and as
    plain text with the latter. Null and empty texts have 0 tokens. Rows are counted independently without a shuffle,
    so duplicates are preserved and empty input produces empty output.
    """
    model = (
        SentencePieceModel(tokenizer_file)
        if str(tokenizer_file).endswith(".model")
        else BytePairModel(tokenizer_file)
    )
    return docs.withColumn("n_tokens", map_texts(text_column, model.count, "bigint"))


class BytePairModel:
    """Merge rules and special tokens for a byte-level BPE vocabulary."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        vocab = spec["model"]["vocab"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._rules = MergeRules(
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(merges)
        )
        # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
        alphabet = set(ByteLevel.alphabet())
        remapped_chars = iter(sorted(char for char in alphabet if ord(char) > 255))
        self._byte_ids = np.array(
            [
                vocab[chr(byte) if chr(byte) in alphabet else next(remapped_chars)]
                for byte in range(256)
            ]
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special_pattern = "|".join(map(re.escape, special_tokens))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self._special_pattern:
            return pa.array(self._count_plain(texts))
        parts = pc.split_pattern_regex(texts, self._special_pattern)
        n_parts = parts.value_lengths().to_numpy()
        return pa.array(
            segment_sum(self._count_plain(parts.flatten()), n_parts) + n_parts - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, lengths = flatten_bytes(texts)
        offsets = lengths_to_offsets(lengths)
        starts = _find_pre_token_starts(data, offsets)
        pre_tokens, inverse = distinct(split_bytes(data, starts))
        symbols, sizes = flatten_bytes(pre_tokens)
        _, token_counts = self._rules.apply(self._byte_ids[symbols], sizes)
        return segment_sum(
            token_counts[inverse], np.diff(np.searchsorted(starts, offsets))
        )


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = [
        next(
            class_id
            for class_id, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(pre_tokenize(example + chr(code_point))) == 1
        )
        for code_point in unique_code_points.tolist()
    ]
    return np.array(char_classes, np.uint8)[inverse]


def _find_pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offsets of the byte-level pre-tokens in the texts delimited by ``offsets``.

    A pre-token is an English contraction, a run of one character class with an optional leading space, or a run of
    whitespace, excluding its last character if more text follows.
    """
    char_classes = _classify_code_points(np.arange(256))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    char_classes[non_ascii] = _classify_code_points(decode_utf8(data[non_ascii]))[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]

    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[1 : len(data)] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1 : len(data)]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return np.flatnonzero(is_start[: len(data)])
