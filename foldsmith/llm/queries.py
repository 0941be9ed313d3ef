"""Jobs that apply the corpus operators to full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from foldsmith.llm.chat import format_chats
from foldsmith.llm.embedding_dedup import cluster_embeddings
from foldsmith.llm.jaccard import cluster_by_jaccard
from foldsmith.llm.mixing import round_robin_weights, mix_sources
from foldsmith.llm.pii import find_personal_data, train_span_model
from foldsmith.llm.pii_examples import generate_synthetic_examples
from foldsmith.llm.repeats import remove_repeated_substrings
from foldsmith.llm.sentence_pieces import SentencePieceModel, round_trip_pieces
from foldsmith.llm.token_counts import count_tokens
from foldsmith.llm.top_k import quantise, top_k_inner_product
from foldsmith.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from foldsmith.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7

# Hold out a third of the documents from training to evaluate the toxicity model.
_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"


def resolve_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` relative to ``TOKENIZER_DIR``. Absolute paths are used as is."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), filename)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"there is no tokenizer {path}; set TOKENIZER_DIR or give an absolute path"
        )
    return path


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_BPE_FILE,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more tokens than ``limit``."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer)
    )
    return counts_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = SENTENCEPIECE_FILE
) -> DataFrame:
    """Encode and decode every document; return its token count and hashes of the token ids and decoded text."""
    model = SentencePieceModel(resolve_tokenizer_path(tokenizer))
    return round_trip_pieces(
        read_table(spark, data_dir, "documents"), model
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: int = 3, seed: int = 42
) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3; return each document's target and sampled word count."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), max_epochs=max_epochs, seed=seed
    ).documents


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Cluster documents by Jaccard similarity of word shingles; return each document's shingle count and cluster."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), threshold, width
    )


def repeated_strings(
    spark: SparkSession, data_dir: str, window: int = 400
) -> DataFrame:
    """Remove all long repeated substrings; return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents labelled in the ``labels`` table, excluding the holdout set."""
    return train_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(
            f"NOT {_HOLDOUT_FILTER}"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holdout flag and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document; return counts and a hash of the rule-based spans, and a list of all spans."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    annotated_df = find_personal_data(
        read_table(spark, data_dir, "documents"),
        train_span_model(generate_synthetic_examples(spark)),
    )
    count_exprs = [
        f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{pii_type}'))) AS n_{pii_type}"
        for pii_type in ("email", "ip", "card", "phone")
    ]
    hash_expr = f"sha2({format_spans_sql('filter(spans, span -> span.certain)')}, 256) AS base_sha256"
    return annotated_df.selectExpr(
        "doc_id", *count_exprs, hash_expr, f"{format_spans_sql('spans')} AS spans"
    )


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster embeddings by cosine similarity within each label, and keep the first in each cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold, within="label"
    )


def best_matches(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), 256)
    return top_k_inner_product(vectors, vectors.where(f"vec_id % {query_every} = 0"), k)


def chat_transcripts(
    spark: SparkSession, data_dir: str, table: str = "chat_events"
) -> DataFrame:
    """Convert a chat event log into training text with loss spans."""
    return format_chats(read_table(spark, data_dir, table))
