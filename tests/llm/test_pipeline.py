"""All documents in these tests, including their insults and addresses, are synthetic."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from foldsmith.llm.queries import SENTENCEPIECE_FILE, resolve_tokenizer_path
from foldsmith.sources.filesystem import Location
from foldsmith.sources.tables import create_literal_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import collect_as_map, collect_records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TEXTS = {n: generate_text(n, 40) + " you blockhead" * (n % 4 == 0) for n in range(120)}
TEXTS |= {
    200: TEXTS[1],
    201: TEXTS[2].upper() + " more",
    202: None,
    203: "",
    204: "mail kim@example.org now",
}
TEXTS |= {205: f"{generate_text(3, 30)} " * 2_000}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (n, text, None, ("web", "books", None)[n % 3], len(text) if text else None)
        for n, text in texts.items()
    ]
    rows += [*rows[1:2], *[(None, *row[1:]) for row in rows[3:4]]]
    with_conflicting_columns(create_literal_table(spark, rows, SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n % 4 == 0)) for n in texts if n < 100]
    create_literal_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(spark, corpus_dir, TEXTS)
    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out"))
    stage_outputs = {
        name: collect_records(Location(spark, corpus_dir / "out" / name).read_table())
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "input": collect_records(spark.read.parquet(f"{corpus_dir}/documents.parquet")),
        **stage_outputs,
    }


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(rows[0]) for rows in list(stages.values())[:-1]}) == 1
    assert {row["score"] for row in stages["source_mix"]} == {"extra"}


def test_toxicity_filter_drops_only_toxic_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(range(0, 120, 4))


def test_deduplication_keeps_one_document_per_cluster(stages):
    assert ids(stages["toxicity"]) - ids(stages["near_duplicates"]) == Counter(
        [1, None, 200, 201]
    )


def test_redaction_modifies_only_pii(stages):
    changed_rows = [
        row for row in stages["personal_data"] if row not in stages["near_duplicates"]
    ]
    assert ids(stages["personal_data"]) == ids(stages["near_duplicates"])
    assert [(row["text"], row["n_chars"]) for row in changed_rows] == [
        ("mail [EMAIL] now", 16)
    ]


def test_small_sources_are_upsampled(stages):
    doc_counts = ids(stages["source_mix"])
    assert doc_counts[205] == 1 and {
        doc_counts[n] for n in ids(stages["personal_data"]) if n % 3 != 1
    } == {3}


def test_every_mixed_row_is_encoded(stages):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )
    texts = collect_as_map(stages["source_mix"], "doc_id", "text")
    assert ids(stages["sentencepiece"]) == ids(stages["source_mix"])
    for row in stages["sentencepiece"]:
        assert row["lossless"] and row["ids"] == reference.encode(
            texts[row["doc_id"]] or ""
        )


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
