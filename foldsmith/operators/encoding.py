"""Encode categorical strings as integer codes using a fixed mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from foldsmith.functions.categories import encode_category
from foldsmith.functions.sql import (
    array_expr,
    count_true,
    literal,
    quoted,
    struct_expr,
    with_columns,
)

CategoryMapping = Mapping[str, Mapping[str, int]]


def _is_unmapped_sql(name: str, codes: Mapping[str, int]) -> str:
    return f"{quoted(name)} NOT IN ({', '.join(map(literal, codes))})"


def encode_categories(df: DataFrame, mapping: CategoryMapping) -> DataFrame:
    """Encode each mapped column by exact match. Unmapped values become null and are counted in ``unmapped_values``."""
    encoded_exprs = {
        name: encode_category(name, codes) for name, codes in mapping.items()
    }
    unmapped_count = count_true(
        _is_unmapped_sql(name, codes) for name, codes in mapping.items()
    )
    return with_columns(df, {**encoded_exprs, "unmapped_values": unmapped_count})


def count_unmapped_values(
    df: DataFrame, id_column: str, mapping: CategoryMapping
) -> DataFrame:
    """Return the row count ``n`` and smallest id ``first_id`` per ``column_name`` and unmapped ``raw_text``."""
    unmapped_structs = array_expr(
        struct_expr(
            {
                "column_name": literal(name),
                "raw_text": f"if({_is_unmapped_sql(name, codes)}, {quoted(name)}, NULL)",
            }
        )
        for name, codes in mapping.items()
    )
    return (
        df.selectExpr(quoted(id_column), f"inline({unmapped_structs})")
        .where("raw_text IS NOT NULL")
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("n"), F.min(id_column).alias("first_id"))
    )
