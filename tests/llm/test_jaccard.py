import random
import string

import numpy as np
import pytest

from foldsmith.llm.components import connected_components
from foldsmith.llm.jaccard import cluster_by_jaccard
from foldsmith.llm.overlaps import count_overlaps
from foldsmith.llm.queries import near_duplicate_classes
from foldsmith.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from foldsmith.sources.tables import create_literal_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    classes,
    documents,
    generate_text,
    read_supplied_texts,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_as_map

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(texts, count_links=False):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = classes(
        shingles, lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        {"doc_id": node, "n_shingles": len(shingles[node]), "component_id": root}
        | ({"n_links": degree} if count_links else {})
        for node, (degree, root) in components.items()
    ]


def make_edge_case_texts():
    """Build edge-case texts, including pairs at and just below the threshold, a long chain and a cluster with outliers."""
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "One",
        "one ",
        "ÉTÉ",
        "été",
        "a b c d",
        "A\tb c\nd",
        "a b c d e",
    ]
    texts += ["x " * 5_000, "x " * 9]
    boundary_words = generate_text("tie", 24).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[5:]),
    ]
    chain_words = generate_text("chain", 300).split()
    texts += [" ".join(chain_words[start : start + 54]) for start in range(0, 240, 5)]
    for i in range(110):
        cluster_words = generate_text("crowd", 120).split()
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 4])):
            cluster_words[rng.randrange(120)] = rng.choice([f"edit{i}", "shared"])
        texts.append(" ".join(cluster_words))
    texts += [
        generate_text("template", 80) + " " + generate_text(i, rng.randint(5, 16))
        for i in range(40)
    ]
    texts += [generate_text("long", 30_000), generate_text("long", 27_000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_match_brute_force_when_groups_span_many_blocks(
    cramped_spark, count_links
):
    texts = make_edge_case_texts()
    result_df = cluster_by_jaccard(
        documents(cramped_spark, texts), count_links=count_links
    )
    assert_same_rows(
        result_df, brute_force_components(dict(enumerate(texts)), count_links)
    )


def test_job_matches_brute_force(supplied):
    assert_same_rows(
        supplied.result(near_duplicate_classes),
        brute_force_components(read_supplied_texts(supplied)),
    )


def test_job_matches_sql(supplied):
    assert_same_rows(
        supplied.result(near_duplicate_classes), supplied.sql(NEAR_DUPLICATE_CLASSES)
    )


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    rows = [(1, "b"), (1, "b"), (2, "a"), (2, "b"), (None, "b"), (-(2**63), "b")]
    result_df = cluster_by_jaccard(create_literal_table(spark, rows, DOCUMENTS_SCHEMA))
    assert_same_rows(result_df, brute_force_components({1: "b", 2: "b", -(2**63): "b"}))


def test_empty_table(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0


def test_overlap_counts_match_dense_matrix_product():
    matrix = (
        np.random.default_rng(1).random((200, 300)) < np.linspace(0.002, 0.3, 300) ** 2
    )
    overlaps = count_overlaps(np.nonzero(matrix)[1], matrix.sum(axis=1))
    assert np.array_equal(overlaps, np.triu(matrix.astype(int) @ matrix.T, 1))


def test_connected_components_of_shuffled_chain_and_star(cramped_spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (1000, 1000),
    ]
    random.Random(2).shuffle(edges)
    result_df = connected_components(
        create_literal_table(cramped_spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 700), 900], 500
    )
    assert (
        result_df.count() == len(expected)
        and collect_as_map(result_df, "id", "component_id") == expected
    )
