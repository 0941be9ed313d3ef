"""Parse headerless CSV files of categorical data and encode them with a dictionary table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldsmith.functions.sql import array_literal, array_expr, count_true, literal
from foldsmith.functions.text import split_fields
from foldsmith.limits import LITERAL_ROWS
from foldsmith.operators.joins import skew_safe_join

# Strings that represent a missing category.
MISSING_MARKERS = ("?", "")


@dataclass(frozen=True)
class CategoryFileLayout:
    """A file's declared ``fields``, including the class label, and its ``dataset`` name in the dictionary."""

    dataset: str
    fields: tuple[str, ...]
    class_field: str

    @property
    def features(self) -> tuple[str, ...]:
        """All fields except the class label, in field order."""
        return tuple(name for name in self.fields if name != self.class_field)


_FIELD_COUNT_SQL = (
    "octet_length(line_text) - octet_length(replace(line_text, ',', '')) + 1"
)


def find_malformed_lines(lines_df: DataFrame, layout: CategoryFileLayout) -> DataFrame:
    """Return ``line_id``, ``line_text`` and ``reason`` for lines that are null or have the wrong field count."""
    width = len(layout.fields)
    reason_expr = f"coalesce(concat('expected {width} fields, found ', {_FIELD_COUNT_SQL}), 'no text') AS reason"
    return lines_df.where(f"NOT ({_FIELD_COUNT_SQL} <=> {width})").selectExpr(
        "line_id", "line_text", reason_expr
    )


def encode_lines(
    lines_df: DataFrame, dictionary_df: DataFrame, layout: CategoryFileLayout
) -> DataFrame:
    """Return well-formed lines with ``class_code``, ``feature_codes``, ``missing_fields`` and ``unmapped_fields``.

    The dictionary has one ``code`` per ``dataset``, ``field_no`` (1-based) and exact ``category`` string. Missing
    markers and unmapped categories are encoded as null.
    """
    width = len(layout.fields)
    class_index = layout.fields.index(layout.class_field)
    entries_df = (
        dictionary_df.where(
            (col("dataset") == layout.dataset) & ~col("category").isin(*MISSING_MARKERS)
        )
        .selectExpr("field_no - 1 AS place", "category", "code")
        .where(f"place BETWEEN 0 AND {width - 1}")
    )
    valid_df = lines_df.where(f"{_FIELD_COUNT_SQL} = {width}")
    parsed_df = valid_df.selectExpr(
        "line_id", "line_text", f"{split_fields('line_text')} AS fields"
    )
    missing_count_expr = count_true(
        f"fields[{i}] IN ({', '.join(map(literal, MISSING_MARKERS))})"
        for i in range(width)
    )
    return _with_codes(parsed_df, entries_df, width).selectExpr(
        "line_id",
        "line_text",
        f"codes[{class_index}] AS class_code",
        f"{array_expr(f'codes[{i}]' for i in range(width) if i != class_index)} AS feature_codes",
        f"{missing_count_expr} AS missing_fields",
        f"{width} - size(array_compact(codes)) - missing_fields AS unmapped_fields",
    )


def _with_codes(lines_df: DataFrame, entries_df: DataFrame, width: int) -> DataFrame:
    """Add ``codes``, one per field, using map literals for a small dictionary and a join for a large one."""
    limit = LITERAL_ROWS.of(lines_df.sparkSession)
    entries = entries_df.limit(limit + 1).collect()
    if len(entries) <= limit:
        code_maps = [
            {category: code for position, category, code in entries if position == i}
            for i in range(width)
        ]
        lookup_expr = f"zip_with(fields, {array_literal(code_maps, 'map<string, int>')}, (field, book) -> book[field])"
        return lines_df.selectExpr("*", f"{lookup_expr} AS codes")
    exploded_df = lines_df.selectExpr(
        "line_id", "posexplode(fields) AS (place, category)"
    )
    codes_df = (
        skew_safe_join(exploded_df, entries_df, ["place", "category"], "left")
        .groupBy("line_id")
        .agg(expr("sort_array(collect_list(struct(place, code))).code AS codes"))
    )
    return lines_df.join(codes_df, "line_id")
