import hashlib
import random
import re
from collections import Counter

import numpy as np

from foldsmith.llm import suffix_sort
from foldsmith.llm.queries import repeated_strings
from foldsmith.llm.repeats import remove_repeated_substrings
from foldsmith.sources.tables import create_literal_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_supplied_texts,
)
from tests.support.compare import assert_same_rows


def brute_force_repeats(texts, window=400):
    encoded_docs = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        doc[i : i + window]
        for doc in encoded_docs.values()
        for i in range(len(doc) - window + 1)
    )
    rows = []
    for doc_id, doc in encoded_docs.items():
        repeat_mask = bytearray(len(doc))
        for i in range(len(doc) - window + 1):
            if window_counts[doc[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(doc, repeat_mask) if not is_repeated
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(doc),
                "removed": removed_spans,
                "kept": retained_bytes,
            }
        )
    return rows


def test_handles_boundaries_overlaps_and_edge_case_texts(spark):
    full_window = generate_text(1, 200)[:400]
    below_window = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:500]
    long_text = generate_text(4, 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"1{full_window}2",
        f"3{full_window}",
        f"1{below_window}2",
        f"3{below_window}4",
        "a" * 400,
        "b" * 401,
    ]
    texts += [
        split_text[:250],
        split_text[250:],
        split_text,
        "é" + "ab" * 40_000,
        "\0" * 450,
        long_text,
        long_text[65_300:65_900],
    ]
    texts += [
        f"é{generate_text(5, 90)}é",
        f"è{generate_text(5, 90)}è",
        f"{generate_text(6, 90)} between {generate_text(6, 90)}",
    ]
    texts += [full_window + long_text[:400]]
    assert_same_rows(
        remove_repeated_substrings(documents(spark, texts)),
        brute_force_repeats(dict(enumerate(texts))),
    )


def test_finds_all_repeats_when_seed_bucket_overflows(cramped_spark):
    rng = random.Random(5)

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 9)))

    passages = ["a common passage", "a passage that is longer than the window"]
    texts = [
        generate_noise() + rng.choice(passages) + generate_noise() for _ in range(130)
    ]
    result_df = remove_repeated_substrings(documents(cramped_spark, texts), window=22)
    assert_same_rows(result_df, brute_force_repeats(dict(enumerate(texts)), 22))


def test_job_matches_brute_force(supplied):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_repeats(read_supplied_texts(supplied))
    ]
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(supplied.result(repeated_strings), expected)


def test_duplicate_row_does_not_count_as_repeat(spark):
    text = generate_text(1, 100)
    result_df = remove_repeated_substrings(
        create_literal_table(
            spark, [(7, text), (7, text), (None, text)], DOCUMENTS_SCHEMA
        )
    )
    assert_same_rows(result_df, brute_force_repeats({7: text}))


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_suffix_sort_recovers_from_hash_collisions(monkeypatch):
    attempts = []

    class CollidingHashedSuffixes(suffix_sort.HashedSuffixes):
        def __init__(self, words, lengths, seed):
            super().__init__(words, lengths, seed)
            attempts.append(seed)
            if len(attempts) == 1:
                self.hashes[:] = 0

    monkeypatch.setattr(suffix_sort, "HashedSuffixes", CollidingHashedSuffixes)
    rng = np.random.default_rng(2)
    lengths = rng.integers(0, 41, 300)
    groups = np.sort(rng.integers(0, 4, 300))
    suffixes = (
        (rng.random((300, 40)) < 0.05) & (np.arange(40) < lengths[:, None])
    ).astype(np.uint8)
    order, _ = suffix_sort.sort_suffixes(suffixes, lengths, groups)
    assert len(attempts) == 2
    assert order.tolist() == sorted(
        range(300), key=lambda i: (groups[i], suffixes[i, : lengths[i]].tobytes())
    )
