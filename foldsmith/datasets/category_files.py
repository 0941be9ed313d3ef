"""Layouts of the two headerless categorical datasets: car evaluations and mushroom descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldsmith.sources.headerless import CategoryFileLayout

CODES_TABLE = "category_codes"

CARS = CategoryFileLayout(
    "car",
    ("price", "upkeep", "doors", "seats", "boot", "safety", "verdict"),
    class_field="verdict",
)
MUSHROOMS = CategoryFileLayout(
    "mushroom",
    (
        "edibility",
        "cap_form",
        "cap_texture",
        "cap_tint",
        "stains",
        "smell",
        "gill_joint",
        "gill_gap",
        "gill_width",
        "gill_tint",
        "stem_form",
        "stem_base",
        "upper_stem_texture",
        "lower_stem_texture",
        "upper_stem_tint",
        "lower_stem_tint",
        "veil_kind",
        "veil_tint",
        "collars",
        "collar_form",
        "spore_tint",
        "growth",
        "ground",
    ),
    class_field="edibility",
)


def get_lines_table_name(layout: CategoryFileLayout) -> str:
    """Return the name of the table that holds the dataset's raw lines."""
    return f"{layout.dataset}_lines"


def get_labelled_rows(encoded: DataFrame, layout: CategoryFileLayout) -> DataFrame:
    """Drop unlabelled rows and expand ``feature_codes`` into one column per feature."""
    feature_exprs = [
        f"feature_codes[{index}] AS {name}"
        for index, name in enumerate(layout.features)
    ]
    return encoded.where("class_code IS NOT NULL").selectExpr(
        "line_id", "class_code", *feature_exprs
    )
