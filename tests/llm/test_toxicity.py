"""The insulting sentences in these tests are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from foldsmith.llm.queries import toxicity_scores
from foldsmith.llm.string_kernel import Landmarks, SubsequenceKernel
from foldsmith.llm.toxicity import (
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity,
)
from foldsmith.sources.tables import create_literal_table, read_table
from tests.llm.support import documents, generate_text
from tests.support.compare import collect_as_map, collect_records

INSULTS = ("nitwit", "blockhead", "scoundrel", "buffoon")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, model, texts):
    return [
        row["score"]
        for row in collect_records(score_toxicity(documents(spark, texts), model))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 6)} {rng.choice(INSULTS) if n % 5 == 0 else 'and'} {generate_text(-n - 1.5, 4)}."
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 1),
        (600, 1),
        (601, None),
        (None, 1),
        (9_999, 1),
    ]
    return train_toxicity(
        documents(spark, [*texts, None, "text"]),
        create_literal_table(spark, labels, LABELS_SCHEMA),
    )


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (gaps := indices[2] - indices[0] - 2) <= 2:
                weights[tuple(f" {word} "[i] for i in indices)] += 0.7**gaps
        return {
            feature: weight / math.hypot(*weights.values())
            for feature, weight in weights.items()
        }

    words = ["a", "aaaaaa", "banana", "bandana", "été", "cat", "cart"]
    expected = [
        [
            sum(
                w * extract_features(b).get(feature, 0)
                for feature, w in extract_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    assert np.allclose(
        Landmarks(SubsequenceKernel(3, 0.7, 2), pa.array(words)).likeness(
            pa.array(words)
        ),
        expected,
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = ["NITWIT!", "n.i.t.w.i.t", "n i t w i t", "so,buffoon"]
    obfuscated += ["blockxhead", "bl*ckhead", "scooundrel", "buff0on"]
    assert (
        min(
            scores(
                spark,
                model,
                [
                    f"{generate_text(1, 5)} {word} {generate_text(2, 5)}"
                    for word in obfuscated
                ],
            )
        )
        >= 0.7
    )
    assert (
        max(scores(spark, model, [generate_text(f"new {n}", 12) for n in range(100)]))
        < 0.7
    )


def test_long_texts_are_not_truncated_and_texts_without_letters_score_lowest(
    spark, model
):
    long_text = f"{generate_text(1, 6)} " * 40_000
    actual = scores(
        spark,
        model,
        [
            None,
            "",
            "12 ?!",
            long_text,
            "z" * 100_000,
            long_text + "nitwit",
            "nitwit",
            "nitwit",
        ],
    )
    assert (
        0 <= actual[0] == actual[1] == actual[2] <= min(actual)
        and max(actual[:5]) < 0.7
    )
    assert 0.7 <= actual[5] == actual[6] == actual[7] <= 1


def test_scores_are_constant_with_empty_or_single_class_training_data(spark, model):
    empty_df = documents(spark, [])
    assert collect_records(score_toxicity(empty_df, model)) == []
    assert scores(
        spark,
        train_toxicity(empty_df, create_literal_table(spark, [], LABELS_SCHEMA)),
        ["nitwit", None],
    ) == [0.5, 0.5]
    docs_df = documents(spark, ["fine"] * 9)
    labels_df = create_literal_table(spark, [(n, 0) for n in range(9)], LABELS_SCHEMA)
    subsampled_model = train_toxicity(
        docs_df, labels_df, ToxicityTrainingConfig(sample_rows=5, sample_bytes=12)
    )
    assert scores(spark, subsampled_model, ["nitwit"]) == pytest.approx([1 / (3 + 2)])


def test_job_is_accurate_on_held_out_documents(supplied):
    data_dir = str(Path(supplied.folder).with_name("sf0.1"))
    rows = collect_records(toxicity_scores(supplied.spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    labels = collect_as_map(
        read_table(supplied.spark, data_dir, "labels"), "doc_id", "toxic"
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
