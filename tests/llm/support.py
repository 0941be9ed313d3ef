"""Data builders and pure-Python reference implementations for the corpus tests. All generated text is synthetic."""

import random
import re
from itertools import combinations

from foldsmith.sources.tables import create_literal_table, read_table
from tests.support.compare import collect_as_map

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# The operators' internal and output column names, added as unrelated input columns to catch name collisions.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "score",
    "data",
    "label",
    "key",
    "row",
    "vector",
    "digest",
    "spans",
    "ids",
    "whole",
    "at",
)


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        create_literal_table(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).coalesce(3)


def read_supplied_texts(supplied):
    return collect_as_map(
        read_table(supplied.spark, supplied.folder, "documents"), "doc_id", "text"
    )


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def classes(items, is_linked):
    """Return each item's degree and the smallest ID in its connected component, by comparing all pairs."""
    adjacency = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            adjacency[left].add(right)
            adjacency[right].add(left)
    roots = {}
    for root in sorted(items):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(adjacency[node] for node in frontier)) - roots.keys()
            )
    return {node: (len(adjacency[node]), roots[node]) for node in items}
