"""Helpers for building safely quoted and escaped SQL fragments."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | float | None) -> str:
    """Render a value as a SQL literal. ``None`` becomes a null double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_literal(values: Iterable, element_type: str) -> str:
    """Render an array of any length or nesting depth that Spark constant-folds into a single literal."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def array_expr(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_expr(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true in each row, treating null as false."""
    return (
        "("
        + (" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def with_columns(
    df: DataFrame, expressions: Mapping[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Like ``withColumns``, but takes SQL strings. If ``keep`` is given, only those input columns are retained."""
    columns = {
        **{name: quoted(name) for name in (df.columns if keep is None else keep)},
        **expressions,
    }
    return df.selectExpr(
        *[
            f"{expr} AS {quoted(name)}" if name in expressions else expr
            for name, expr in columns.items()
        ]
    )
