import random
from collections import Counter
from itertools import accumulate

import pytest

from foldsmith.llm.mixing import round_robin_weights, mix_sources, weights_by_name
from foldsmith.llm.queries import source_mix
from foldsmith.sources.tables import create_literal_table, read_table
from tests.llm.support import with_conflicting_columns, split_words
from tests.support.compare import assert_same_rows, collect_records

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = {}
    while True:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            name
            for name, weight in uncapped_weights.items()
            if weight * budget_per_weight > 3 * source_sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * budget_per_weight
                for name, weight in uncapped_weights.items()
            }
        for name in capped:
            targets[name] = 3 * source_sizes[name]
            del uncapped_weights[name]


def assert_mix_matches_targets(mixed_rows, docs):
    """Assert that sizes and targets are correct and each source is within one maximum document length of its target."""
    doc_sources = {row[0]: row[2] for row in docs}
    doc_sizes = {row[0]: len(split_words(row[1])) for row in docs}
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        source_sizes[doc_sources[row["doc_id"]]] += doc_sizes[row["doc_id"]]
        sampled_sizes[doc_sources[row["doc_id"]]] += row["taken"]
    targets = compute_expected_targets(source_sizes)
    assert sorted(row["doc_id"] for row in mixed_rows) == sorted(doc_sizes)
    for row in mixed_rows:
        source = doc_sources[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            doc_sizes[row["doc_id"]],
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source]) and row["taken"] in [
            n * row["size"] for n in range(4)
        ]
    assert max(
        abs(sampled_sizes[source] - targets[source]) for source in source_sizes
    ) <= max(doc_sizes.values())
    assert (
        abs(sampled_sizes.total() - source_sizes.total()) <= max(doc_sizes.values()) / 2
    )


def test_mixes_skewed_tiny_empty_and_null_sources(spark, cramped_spark):
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["Z", "é", "😀", "\N{FULLWIDTH TILDE}", None]
    docs = [(n, "word " * rng.randint(0, 30), rng.choice(sources)) for n in range(400)]
    docs += [
        (400, "two words", "tiny"),
        (401, None, "wordless"),
        (402, " \n", "wordless"),
    ]
    df = with_conflicting_columns(
        create_literal_table(
            cramped_spark,
            [*docs, docs[0], (None, "lost", "hot")],
            SOURCE_DOCUMENTS_SCHEMA,
        )
    )
    mix = mix_sources(df, round_robin_weights([1, 2, 3]))
    assert_mix_matches_targets(collect_records(mix.documents), docs)

    reversed_input_mix = mix_sources(
        create_literal_table(spark, docs[::-1], SOURCE_DOCUMENTS_SCHEMA),
        round_robin_weights([1, 2, 3]),
    )
    assert_same_rows(reversed_input_mix.schedule, mix.schedule)
    scheduled_rows = [
        row
        for row in collect_records(mix.schedule.orderBy("offset"))
        if split_words(docs[row["doc_id"]][1])
    ]
    sizes = [len(split_words(docs[row["doc_id"]][1])) for row in scheduled_rows]
    assert [row["offset"] for row in scheduled_rows] == list(
        accumulate(sizes, initial=0)
    )[:-1]
    assert [row["finish_time"] for row in scheduled_rows] == sorted(
        row["finish_time"] for row in scheduled_rows
    )


def test_applies_named_weights_with_reduced_budget(spark):
    docs = [(n, "word", "ab"[n % 2]) for n in range(40)] + [
        (40, "long " * 99_960, "unnamed")
    ]
    mix = mix_sources(
        create_literal_table(spark, docs, SOURCE_DOCUMENTS_SCHEMA),
        weights_by_name({"a": 0.75, "b": 0.25}),
        budget_share=0.0004,
    )
    assert Counter(docs[row["doc_id"]][2] for row in collect_records(mix.schedule)) == {
        "a": 30,
        "b": 10,
    }


def test_empty_table(spark):
    assert (
        collect_records(
            mix_sources(
                create_literal_table(spark, [], SOURCE_DOCUMENTS_SCHEMA),
                round_robin_weights([1]),
            ).documents
        )
        == []
    )


def test_job_meets_source_targets(supplied):
    docs = (
        read_table(supplied.spark, supplied.folder, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_mix_matches_targets(supplied.result(source_mix), docs)
