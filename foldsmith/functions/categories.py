"""SQL expressions for encoding and decoding categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from foldsmith.functions.sql import array_expr, literal, quoted


def encode_category(name: str, codes: Mapping[str, int]) -> str:
    """Map the column's categories to codes by exact match. Null and unknown categories map to null."""
    when_clauses = " ".join(
        f"WHEN {literal(category)} THEN {code}" for category, code in codes.items()
    )
    return f"CASE {quoted(name)} {when_clauses} END"


def decode_category(name: str, categories: Sequence[str]) -> str:
    """Map the column's zero-based codes to ``categories``, preserving nulls."""
    return f"get({array_expr(map(literal, categories))}, {quoted(name)})"
