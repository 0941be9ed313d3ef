"""Lenses dataset: eye examinations labelled with the recommended contact lens type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldsmith.functions.categories import encode_category
from foldsmith.models.examples import Examples
from foldsmith.models.trees.rules import TreeLimits
from foldsmith.operators.encoding import encode_categories
from foldsmith.sources.tables import require_columns

EXAMS = "lens_exams"
ID = "exam_id"
LABEL = "lens_label"

# Category-to-code mapping for each column.
CATEGORY_CODES = {
    "age_group": {"young": 0, "pre-presbyopic": 1, "presbyopic": 2},
    "prescription": {"myope": 0, "hypermetrope": 1},
    "astigmatic": {"no": 0, "yes": 1},
    "tear_rate": {"reduced": 0, "normal": 1},
    LABEL: {"no lenses": 0, "soft": 1, "hard": 2},
}
FEATURES = tuple(name for name in CATEGORY_CODES if name != LABEL)

# Maps alternative source column names to canonical names.
COLUMN_ALIASES = {"age": "age_group", "tearrate": "tear_rate", "label": LABEL}

# The two trees to compare: one fully grown, and one regularised to reduce overfitting.
TREE_CONFIGS = {
    "unlimited": TreeLimits(),
    "limited": TreeLimits(max_depth=10, min_leaf=2, leaf_budget=10),
}


def encode(exams: DataFrame) -> DataFrame:
    """Encode the categorical columns and add a per-row ``unmapped_values`` count."""
    require_columns(exams, [ID, *CATEGORY_CODES], EXAMS)
    return encode_categories(exams.select(ID, *CATEGORY_CODES), CATEGORY_CODES)


def build_examples(exams: DataFrame) -> Examples:
    """Build examples from the rows with no null or unmapped values."""
    return Examples.of(
        encode(exams).dropna(),
        ID,
        FEATURES,
        LABEL,
        classes=list(CATEGORY_CODES[LABEL].values()),
    )


def get_invalid_rows(exams: DataFrame) -> DataFrame:
    """Return the raw rows with a null or unknown category, with a ``reason`` naming the first invalid column."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'no {name}' WHEN {encode_category(name, codes)} IS NULL THEN 'unknown {name}'"
        for name, codes in CATEGORY_CODES.items()
    )
    return exams.selectExpr("*", f"CASE {when_clauses} END AS reason").where(
        "reason IS NOT NULL"
    )
