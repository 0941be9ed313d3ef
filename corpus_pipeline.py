"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, PII redaction, source mixing, tokenisation.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the
input columns, including any extra ones. Every stage treats null and empty texts as containing no words, and an
empty input produces an empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct

from foldsmith.limits import BROADCAST_ROWS
from foldsmith.llm.jaccard import cluster_by_jaccard
from foldsmith.llm.mixing import round_robin_weights, mix_sources
from foldsmith.llm.pii import find_personal_data, redact, train_span_model
from foldsmith.llm.pii_examples import generate_synthetic_examples
from foldsmith.llm.queries import (
    SENTENCEPIECE_FILE,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    resolve_tokenizer_path,
    fit_toxicity_model,
)
from foldsmith.llm.sentence_pieces import SentencePieceModel, round_trip_pieces
from foldsmith.llm.tables import deduplicate_by_id
from foldsmith.llm.toxicity import score_toxicity
from foldsmith.sources.runs import JobRun
from foldsmith.sources.scratch import ScratchScope


def _packed(docs: DataFrame, column: str) -> DataFrame:
    """Select ``column`` and nest the full record in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(column, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Duplicate rows are kept or dropped together."""
    scored = score_toxicity(_packed(docs, "text"), fit_toxicity_model(docs, sf_dir))
    return scored.where(col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact or near duplicates. Deduplicates by id and drops null ids."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    duplicate_ids = (
        cluster_by_jaccard(docs).where("doc_id != component_id").select("doc_id")
    )
    if duplicate_ids.count() <= BROADCAST_ROWS.of(spark):
        duplicate_ids = broadcast(duplicate_ids)
    return docs.join(duplicate_ids, "doc_id", "anti").select(docs["*"])


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    redacted = redact(
        find_personal_data(
            _packed(docs, "text"), train_span_model(generate_synthetic_examples(spark))
        )
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(text <=> row.text, row.n_chars, length(text))")
        )
    return redacted.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero to three times."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    sampled_ids = mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS)
    ).schedule.select("doc_id")
    return docs.join(sampled_ids, "doc_id").select(docs["*"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``source``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    model = SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    return round_trip_pieces(docs, model).selectExpr(
        "doc_id",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage's output to Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    job = JobRun(spark, "corpus_pipeline", sf_dir, output_dir)
    docs = job.read("documents")
    job.read("labels")
    for name, stage in STAGES:
        with ScratchScope():
            docs = job.table(name, partial(stage, spark, docs, sf_dir))
    return docs
