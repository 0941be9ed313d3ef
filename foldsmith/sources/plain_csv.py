"""Read well-formed CSV files with identical headers using Spark's built-in CSV source."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.sql import quoted, with_columns
from foldsmith.functions.text import FIELD_TYPES, is_gap, narrowest_type, trimmed
from foldsmith.operators.ordering import add_presorted_row_numbers


def normalise_column_name(header: str) -> str:
    """Trim and lowercase a header, replacing whitespace with underscores."""
    return re.sub(r"\s+", "_", header.strip().lower())


def _narrowest_type(field: str) -> str:
    """Build SQL that infers a field's type. Infinities count as doubles; cleaning treats them as missing later."""
    is_infinite = f"{field} RLIKE '(?i)^[+-]?inf(inity)?$'"
    return f"if({is_infinite}, {FIELD_TYPES.index('double')}, {narrowest_type(field)})"


def read_numbered_csv(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read a CSV file or folder with inferred types, normalised column names and 0-based row ids in file order.

    DataFrames are unordered, so downstream steps use the id to determine which row comes first.
    """
    raw_df = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    ).csv(str(path))
    fields = {
        normalise_column_name(name): trimmed(f"coalesce({quoted(name)}, '')")
        for name in raw_df.columns
    }
    split_columns = {
        "_file": "_metadata.file_path",
        "_start": "_metadata.file_block_start",
    }
    numbered_df = add_presorted_row_numbers(
        with_columns(raw_df, fields | split_columns, keep=()), list(split_columns)
    )

    # Spark's schema inference supports only one null marker and would infer string for a column that uses another.
    type_indices = numbered_df.selectExpr(
        *[f"max({_narrowest_type(quoted(name))})" for name in fields]
    ).first()
    cast_exprs = [
        f"CAST(if({is_gap(column)}, NULL, {column}) AS {FIELD_TYPES[type_index] if type_index else 'double'}) AS {column}"
        for column, type_index in zip(map(quoted, fields), type_indices)
    ]
    return numbered_df.selectExpr(f"row_no AS {quoted(id_column)}", *cast_exprs)
