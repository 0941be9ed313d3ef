"""SentencePiece BPE encoding and decoding using vectorised merge rounds over flat symbol arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from foldsmith.functions.sql import quoted
from foldsmith.llm.merging import MergeRules
from foldsmith.llm.ragged import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    segment_sum,
)
from foldsmith.llm.texts import (
    flatten_code_points,
    split_bytes,
    distinct,
    flatten_bytes,
    map_texts,
)

_SPACE_MARKER = "▁"
_IDS_PER_SLICE = 1 << 20

# Encoded and compared with the library's output to check that a model is BPE and does not normalise or strip spaces.
_PROBE_TEXT = "  Unbelievably,   2024's ﬁnest\tcafé\nＡ \U0001f9ff <s> "

# Maps Python's surrogate escapes for invalid UTF-8 bytes to U+FFFD, one replacement per byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, matching ``sentencepiece`` without BOS or EOS.

    Null and empty texts produce an empty array. Rows are encoded independently without a shuffle, so duplicates
    are preserved and empty input produces empty output.
    """
    return docs.withColumn(
        "ids", map_texts(text_column, model.encode, "array<int>", once=True)
    )


def round_trip_pieces(
    docs: DataFrame, model: SentencePieceModel, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one UDF, avoiding serialisation between them."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    result_df = docs.withColumn(
        "ids",
        map_texts(
            text_column, encode_and_decode, "ids array<int>, decoded string", once=True
        ),
    )
    return result_df.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids, matching ``sentencepiece``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are treated as the unknown piece.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                model.decode(ids[rows])
                for rows in iter_bounded_slices(lengths, _IDS_PER_SLICE)
            ]
        )

    return df.withColumn(
        "decoded", arrow_udf(decode_batch, "string")(col(quoted(ids_column)))
    )


class SentencePieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no input normalisation.

    ``sentencepiece`` is only used on the driver to load the model file. Tasks work from the lookup tables alone.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=str(path))
        ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(_SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        self._size = len(ids)
        self._unknown_id = processor.unk_id()
        self._byte_ids = np.flatnonzero(is_byte)
        is_text = ~is_byte & ~self._is_control & ~np.array(processor.is_unknown(ids))
        vocab = {
            pieces[piece_id]: piece_id for piece_id in np.flatnonzero(is_text).tolist()
        }

        chars = [piece for piece in vocab if len(piece) == 1]
        self._letters = pd.Index(np.array([ord(piece) for piece in chars], np.int32))
        self._letter_ids = np.array([vocab[piece] for piece in chars])
        ranks = np.unique(np.negative(processor.get_score(ids)), return_inverse=True)[
            1
        ].tolist()
        self._rules = MergeRules(
            (vocab[piece[:split]], vocab[piece[split:]], ranks[piece_id], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )

        surfaces = [
            piece.encode() if is_text_piece else b""
            for piece, is_text_piece in zip(pieces, is_text)
        ]
        surfaces[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        # The second half holds each piece's start-of-text form, without the leading space added during encoding.
        stripped = [
            surface.removeprefix(b" ") if is_text_piece else surface
            for surface, is_text_piece in zip(surfaces, is_text)
        ]
        self._surfaces = pa.array(surfaces + stripped, pa.binary())

        if len(self._byte_ids) != 256 or self.encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != [processor.encode(_PROBE_TEXT)]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. No piece spans the start of a run of spaces, so words merge independently."""
        prepared = pc.replace_substring(texts, _SPACE_MARKER, " ")
        prepared = pc.if_else(
            pc.equal(prepared, ""),
            prepared,
            pc.binary_replace_slice(prepared, 0, 0, " "),
        )
        data, lengths = flatten_bytes(prepared)
        offsets = lengths_to_offsets(lengths)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        is_word_start[offsets[:-1][lengths > 0]] = True
        starts = np.flatnonzero(is_word_start)

        unique_words, inverse = distinct(split_bytes(data, starts))
        ids, sizes = self._encode_words(unique_words)
        ordered_ids = ids.astype(np.int32)[
            concat_ranges(lengths_to_offsets(sizes)[inverse], sizes[inverse])
        ]
        return to_list_array(
            ordered_ids,
            segment_sum(sizes[inverse], np.diff(np.searchsorted(starts, offsets))),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, lengths = flatten_code_points(words)
        char_idx = self._letters.get_indexer(code_points)
        # Out-of-vocabulary characters get temporary ids past the vocabulary size and fall back to bytes after merging.
        symbols = np.where(
            char_idx >= 0, self._letter_ids[char_idx], code_points + self._size
        )
        symbols, lengths = self._rules.apply(symbols, lengths)
        is_oov = symbols >= self._size
        code_points = (symbols[is_oov] - self._size).astype("<i4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = np.repeat(symbols, widths)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
        ]
        return ids, segment_sum(widths, lengths)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return self.encode(texts).value_lengths().cast(pa.int64())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping control tokens."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id).astype(
            np.int32
        )
        is_content = ~self._is_control[ids]
        ids = ids[is_content]
        lengths = segment_sum(
            is_content, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids[lengths_to_offsets(lengths)[:-1][lengths > 0]] += self._size
        joined = pc.binary_join(to_list_array(self._surfaces.take(ids), lengths), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                data.decode(errors="surrogateescape") for data in joined.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts],
                pa.string(),
            )
