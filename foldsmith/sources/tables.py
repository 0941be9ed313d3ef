"""Input table readers, schema validation and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from foldsmith.sources.filesystem import Location


class SchemaError(ValueError):
    """A required column is missing or has an unsupported type."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    path = get_table_path(data_dir, name)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no table {path}")
    return spark.read.parquet(path)


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise :class:`SchemaError` if any of the columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def require_numeric(
    df: DataFrame, columns: Sequence[str], table_name: str = "the table"
) -> None:
    """Raise :class:`SchemaError` if any of the columns is missing or non-numeric."""
    require_columns(df, columns, table_name)
    numeric = get_numeric_columns(df)
    non_numeric = [
        f"{name} ({df.schema[name].dataType.simpleString()})"
        for name in columns
        if name not in numeric
    ]
    if non_numeric:
        raise SchemaError(f"{table_name} must hold numbers in {', '.join(non_numeric)}")


def create_literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a table of constants, such as a parameter grid, as a local relation that needs no task to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
