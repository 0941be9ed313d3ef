"""Idempotent Parquet sinks for micro-batches that may be replayed after a restart.

Each batch is committed atomically under its batch id, so a replay skips the write. Nothing is rewritten
in place or deleted, and readers never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from foldsmith.operators.ordering import over
from foldsmith.sources.filesystem import Location
from foldsmith.sources.tables import create_literal_table

_BATCH, _SNAPSHOT = "batch", "snapshot"
_MIN_BATCHES_TO_COMPACT = 10
_BUCKET, _BUCKETS = "key_bucket", 64


class BatchTable:
    """An append-only table stored as one folder per batch."""

    def __init__(self, folder: Location):
        self._folder = folder

    def batch(self, batch_id: int) -> Location:
        """Return the location of a batch."""
        return self._location(_BATCH, batch_id)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        location = self.batch(batch_id)
        if not location.exists():
            return self._write(location, df)
        # Evaluate the replayed batch anyway: a stateful query commits its state only when the batch is computed.
        df.write.format("noop").mode("append").save()
        return location.read_table()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all batches. ``schema`` is required if no batch has been written yet."""
        return self._scan(
            [self._location(_BATCH, batch_id) for batch_id in self._numbers(_BATCH)],
            schema,
        )

    def latest(self) -> DataFrame | None:
        """Read the latest batch, if any. Intended for queries that emit their complete result in every batch."""
        batch_ids = self._numbers(_BATCH)
        return self._location(_BATCH, batch_ids[-1]).read_table() if batch_ids else None

    def _write(self, location: Location, df: DataFrame) -> DataFrame:
        return location.write_table(df)

    def _location(self, prefix: str, batch_id: int) -> Location:
        return self._folder / f"{prefix}-{batch_id:010d}"

    def _numbers(self, prefix: str) -> list[int]:
        return [
            int(name.split("-")[1])
            for name in self._folder.children()
            if name.startswith(prefix)
        ]

    def _scan(
        self, locations: Sequence[Location], schema: StructType | str | None
    ) -> DataFrame:
        spark = self._folder.spark
        if not locations and schema is None:
            raise FileNotFoundError(f"{self._folder} holds no batch yet")
        if not locations:
            return create_literal_table(spark, [], schema)
        reader = spark.read.schema(locations[-1].table_schema()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(str, locations))


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch writes a delta of changed rows.

    Reads keep the latest row per key. Deltas are periodically compacted into a snapshot, after which older
    folders are no longer read. A ``small`` table is compacted on every batch. Other tables wait until enough
    deltas have accumulated and their total size reaches that of the last snapshot, which bounds write amplification.
    With ``bucket_by``, one of the keys, rows are hash-partitioned by that key, so reads can be pruned to the
    buckets that a batch changed.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        small: bool = False,
        bucket_by: str | None = None,
    ):
        super().__init__(folder)
        self._keys = tuple(keys)
        self._small = small
        self._bucket_by = bucket_by

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, which must have at most one row per key, and return the stored rows."""
        stored_df = self.append(
            changes_df.withColumn("_batch", lit(batch_id).cast("bigint")), batch_id
        )
        snapshot, deltas = self._current_parts()
        if deltas and (
            self._small
            or (
                len(deltas) >= _MIN_BATCHES_TO_COMPACT
                and _total_size_bytes(deltas) >= _total_size_bytes(snapshot)
            )
        ):
            self._write(
                self._location(_SNAPSHOT, batch_id),
                self._merged([*snapshot, *deltas], stored_df.schema),
            )
        return stored_df.drop("_batch", _BUCKET)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest row for each key. ``schema`` is required if no batch has been written yet."""
        snapshot, deltas = self._current_parts()
        return self._merged([*snapshot, *deltas], schema).drop("_batch", _BUCKET)

    def read_buckets_of(self, batch_id: int) -> DataFrame:
        """Read the latest rows in the buckets that a batch changed, without opening files in other buckets."""
        changed_buckets = set(self.batch(batch_id).children())
        locations = sum(self._current_parts(), [])
        paths = [
            (location / bucket).path
            for location in locations
            for bucket in location.children()
            if bucket in changed_buckets
        ]
        reader = self._folder.spark.read.schema(
            self.batch(batch_id).table_schema()
        ).option("recursiveFileLookup", True)
        return self._latest_rows(reader.parquet(*paths)).drop("_batch", _BUCKET)

    def _write(self, location: Location, df: DataFrame) -> DataFrame:
        if self._bucket_by is None:
            return location.write_table(df)
        bucketed_df = df.withColumn(
            _BUCKET, pmod(xxhash64(self._bucket_by), lit(_BUCKETS))
        )
        return location.write_table(bucketed_df.hint("rebalance", _BUCKET), [_BUCKET])

    def _current_parts(self) -> tuple[list[Location], list[Location]]:
        snapshot_ids = self._numbers(_SNAPSHOT)[-1:]
        delta_ids = [
            batch_id
            for batch_id in self._numbers(_BATCH)
            if batch_id > max(snapshot_ids, default=-1)
        ]
        return [self._location(_SNAPSHOT, n) for n in snapshot_ids], [
            self._location(_BATCH, n) for n in delta_ids
        ]

    def _merged(
        self, locations: Sequence[Location], schema: StructType | str | None
    ) -> DataFrame:
        df = self._scan(locations, schema)
        return df if len(locations) < 2 else self._latest_rows(df)

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        ranked_df = df.selectExpr(
            "*", f"row_number() {over(self._keys, '_batch DESC')} AS _age"
        )
        return ranked_df.where("_age = 1").drop("_age")


def _total_size_bytes(locations: Sequence[Location]) -> int:
    return sum(location.size() for location in locations)
