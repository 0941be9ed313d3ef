"""Path utilities for any Hadoop file system available to the Spark session. Existing data is never overwritten."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldsmith.functions.sql import quoted

_SCHEMA_FILE = "_schema.json"


class Location:
    """A file or folder that holds a table or a JSON document.

    Both are written to a hidden staging path and committed by rename, so partial output is never visible.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def uri_path(self) -> str:
        """Return the absolute path without scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def children(self) -> list[str]:
        """Return the sorted names of this folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def signature(self) -> dict[str, int]:
        """Count the non-hidden files and hash their paths, lengths and modification times. No content is read."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        agg_exprs = (
            "count(*) AS files",
            "bit_xor(xxhash64(path, length, modificationTime)) AS digest",
        )
        return reader.load(self.path).selectExpr(*agg_exprs).first().asDict()

    def read_document(self):
        """Read the JSON document at this path."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_document(self, content) -> None:
        """Write a new JSON document."""
        staging = self._draft()
        staging._write_json(content)
        self._adopt(staging)

    def table_schema(self) -> StructType:
        """Read the schema saved by :meth:`write_table`."""
        if not (self / _SCHEMA_FILE).exists():
            raise FileNotFoundError(f"{self} does not hold a finished table")
        return StructType.fromJson((self / _SCHEMA_FILE).read_document())

    def read_table(self) -> DataFrame:
        """Read a table written by :meth:`write_table`, preserving column order and types even when it is empty."""
        return self._scan(self.table_schema())

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads from it."""
        staging = self._draft()
        df.write.partitionBy(*partition_by).parquet(staging.path)
        (staging / _SCHEMA_FILE)._write_json(df.schema.jsonValue())
        self._adopt(staging)
        return self._scan(df.schema)

    def write_tables(
        self,
        df: DataFrame,
        by: str,
        targets: Mapping[str, tuple[Location, Sequence[str]]],
    ) -> None:
        """Split ``df`` on column ``by`` and write it to several tables in this folder in a single pass.

        ``targets`` maps each value of ``by`` to its output location and columns. Existing tables are skipped.
        """
        staging = ManagedFolder(self, ".draft")
        df.write.partitionBy(by).parquet(staging.path)
        for value, (target, columns) in targets.items():
            if not target.exists():
                partition = staging / f"{by}={value}"
                (partition / _SCHEMA_FILE)._write_json(
                    df.selectExpr(*map(quoted, columns)).schema.jsonValue()
                )
                self._file_system.mkdirs(target._hadoop_path.getParent())
                target._adopt(partition)
        staging.remove()

    def _scan(self, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, schema.names))
        )

    def _draft(self) -> Location:
        parent, separator, name = self.path.rpartition("/")
        return Location(self.spark, f"{parent}{separator}.{name}.{uuid.uuid4().hex}")

    def _write_json(self, content) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def _adopt(self, staging: Location) -> None:
        if self.exists() or not self._file_system.rename(
            staging._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"cannot publish {self}: the path is taken")


class ManagedFolder(Location):
    """A new, uniquely named folder. Only managed folders support deletion, so external data is never deleted."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> ManagedFolder:
        """Create the folder and mark it for deletion when the application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
        return self
