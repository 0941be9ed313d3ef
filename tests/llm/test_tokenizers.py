import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldsmith.llm.queries import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    sentencepiece_round_trip,
    token_counts,
    resolve_tokenizer_path,
)
from foldsmith.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from foldsmith.llm.token_counts import BytePairModel, count_tokens
from foldsmith.sources.tables import create_literal_table
from tests.llm.support import documents, generate_text, read_supplied_texts
from tests.support.compare import assert_same_rows, collect_records

FRAGMENTS = [
    "'s",
    "'",
    "re",
    "'ll",
    "d",
    "a",
    "the",
    "1",
    "23",
    "!",
    "é",
    "漢",
    "\U0001f9ff",
    "<|endoftext|>",
    "<s>",
]
FRAGMENTS += [" ", "  ", "▁", "\n", "\t", "\0", "\x1c", "\x85", "\xa0"]
FRAGMENTS += ["\N{IDEOGRAPHIC SPACE}", "\N{ZERO WIDTH NO-BREAK SPACE}"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    min_size=1,
)

# The long words need far more merges than there are vectorised rounds.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "same",
    "same",
    "a" * 20_000,
    " " * 3_000 + "x",
    generate_text(1, 50_000),
]
EDGE_CASE_TEXTS += [
    "".join(random.Random(1).choices("aeinrst", k=5_000)),
    "one<|endoftext|> two",
]


@pytest.fixture(scope="module")
def byte_pairs():
    return BytePairModel(resolve_tokenizer_path(BYTE_BPE_FILE)), Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_BPE_FILE)
    )


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceModel(
        resolve_tokenizer_path(SENTENCEPIECE_FILE)
    ), SentencePieceProcessor(model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE))


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_bpe_token_counts_match_reference(byte_pairs, texts):
    model, reference = byte_pairs
    assert model.count(pa.array(texts)).to_pylist() == [
        len(reference.encode(text)) for text in texts
    ]


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_sentencepiece_matches_reference(pieces, texts):
    model, reference = pieces
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, database=None)
@given(ids=st.lists(st.sampled_from([0, 28_705]) | st.integers(3, 400), min_size=1))
def test_decoding_ids_between_bos_and_eos_matches_reference(pieces, ids):
    model, reference = pieces
    assert model.decode(pa.array([[1, *ids, 2]])).to_pylist() == [
        reference.decode([1, *ids, 2])
    ]


def test_counts_tokens_in_edge_case_texts_with_both_tokenizer_formats(
    spark, byte_pairs, pieces
):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr("*", "'old' AS n_tokens")
    for filename, (_, reference) in {
        BYTE_BPE_FILE: byte_pairs,
        SENTENCEPIECE_FILE: pieces,
    }.items():
        rows = collect_records(
            count_tokens(docs_df.unionByName(docs_df), resolve_tokenizer_path(filename))
        )
        assert [row["n_tokens"] for row in rows] == [
            len(reference.encode(text or "")) for text in EDGE_CASE_TEXTS
        ] * 2
        assert {row["size"] for row in rows} == {"extra"}


def test_edge_case_texts_round_trip(spark, pieces):
    model, reference = pieces
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    expected = [(reference.encode(text or ""), text or "") for text in EDGE_CASE_TEXTS]
    for result_df in (
        decode_pieces(encode_pieces(docs_df, model), model),
        round_trip_pieces(docs_df, model),
    ):
        assert [
            (row["ids"], row["decoded"]) for row in collect_records(result_df)
        ] == expected


def test_null_and_out_of_vocabulary_ids_decode_to_unknown_token(spark, pieces):
    model, reference = pieces
    decoded_df = decode_pieces(
        create_literal_table(
            spark, [(None,), ([None, 99_999, -1],)], "ids array<bigint>"
        ),
        model,
    )
    assert [row["decoded"] for row in collect_records(decoded_df)] == [
        "",
        reference.decode([0, 0, 0]),
    ]


def test_empty_table(spark, pieces):
    empty_df = documents(spark, [])
    assert (
        collect_records(count_tokens(empty_df, resolve_tokenizer_path(BYTE_BPE_FILE)))
        == []
    )
    assert (
        collect_records(decode_pieces(encode_pieces(empty_df, pieces[0]), pieces[0]))
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel(resolve_tokenizer_path("word_bpe_49k.json"))


def test_jobs_match_reference_tokenizers(supplied, byte_pairs, pieces):
    def compute_sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_counts, expected_round_trips = [], []
    for doc_id, text in read_supplied_texts(supplied).items():
        n_tokens = len(byte_pairs[1].encode(text))
        ids = pieces[1].encode(text)
        sizes = {"n_bytes": len(text.encode()), "n_tokens": n_tokens}
        expected_counts.append(
            {"doc_id": doc_id, **sizes, "over_limit": n_tokens > 1024}
        )
        digests = {
            "ids_sha256": compute_sha256(",".join(map(str, ids))),
            "decoded_sha256": compute_sha256(pieces[1].decode(ids)),
        }
        expected_round_trips.append({"doc_id": doc_id, "n_tokens": len(ids), **digests})
    assert_same_rows(supplied.result(token_counts), expected_counts)
    assert_same_rows(supplied.result(sentencepiece_round_trip), expected_round_trips)
