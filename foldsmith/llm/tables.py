"""DataFrame utilities shared by the corpus-level operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, struct
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from foldsmith.functions.sql import array_literal, quoted
from foldsmith.llm.memory import release_unused_memory
from foldsmith.llm.ragged import lengths_to_offsets, runs
from foldsmith.sources.scratch import ScratchScope, materialise
from foldsmith.sources.tables import SchemaError, require_columns

_OUTPUT_BATCH_ROWS = 50_000
_OUTPUT_BATCH_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

GroupFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


@contextmanager
def operator_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope in which Spark deletes each step's shuffle files as soon as its output is written.

    Otherwise the files remain until the next JVM garbage collection and accumulate on disk across steps.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with ScratchScope() as scope:
            yield scope
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``order_by`` values.

    The uniqueness check scans only the id column. If there are no duplicates, the rows are not shuffled.
    """
    key = quoted(id_column)
    non_null_df = df.where(f"{key} IS NOT NULL")
    if non_null_df.selectExpr(f"count(*) = count(DISTINCT {key})").first()[0]:
        return non_null_df
    sort_key = struct(*map(quoted, order_by))
    packed_df = non_null_df.select(
        col(key).alias("id"), struct("*").alias("row"), sort_key.alias("rank")
    )
    return (
        packed_df.groupBy("id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def select_unique_by_id(df: DataFrame, id_column: str, **exprs: str) -> DataFrame:
    """Return one row per ``id`` with the given SQL expressions, dropping other columns to avoid name collisions."""
    require_columns(df, [id_column])
    if not isinstance(df.schema[id_column].dataType, IntegralType):
        raise SchemaError(f"{id_column} must hold integers")
    columns = [f"{expr} AS {name}" for name, expr in exprs.items()]
    return deduplicate_by_id(
        df.selectExpr(f"bigint({quoted(id_column)}) AS id", *columns), "id", list(exprs)
    )


def estimate_task_count(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Return the number of tasks needed to use every core and stay within ``work_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Group rows by integer keys and apply ``func`` to each group. The caller must bound the group size.

    Unlike ``applyInArrow``, this transfers many small groups per batch. It also prevents adaptive query execution,
    which coalesces partitions by byte size, from putting small but compute-heavy input into a single task.
    """
    return _map_partitioned_groups(
        df.repartition(n_partitions, *keys), keys, func, schema
    )


def map_buckets(
    df: DataFrame, func: GroupFunction, schema: str, buckets: int
) -> DataFrame:
    """Like :func:`map_groups`, with one task per zero-based ``bucket`` to avoid hash partitioning collisions."""
    return _map_partitioned_groups(
        df.repartitionById(buckets, col("bucket").cast("int")), ["bucket"], func, schema
    )


def _map_partitioned_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, schema: str
) -> DataFrame:
    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, length in zip(*runs(*columns)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, length
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            pa.concat_batches([chunk for _, chunk in chunks])
            for _, chunks in groupby(split_by_key(batches), itemgetter(0))
        )
        yield from coalesce_batches(
            result for group in groups for result in func(group)
        )
        release_unused_memory()

    return df.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = _OUTPUT_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about ``target_rows`` rows, flushing early at the byte limit."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows = buffered_rows + len(batch)
        buffered_bytes = buffered_bytes + batch.get_total_buffer_size()
        if buffered_rows >= target_rows or buffered_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def add_running_sum(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the inclusive running sum of an integer column. ``order_by`` must order the rows without ties.

    The data is range-partitioned and sorted, and each partition is summed independently. Only one total per
    partition is collected to the driver.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            sums = running_total + lengths_to_offsets(batch[value_column].to_numpy())
            running_total = sums[-1]
            yield batch.append_column(output_column, pa.array(sums[1:]))

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    summed_df = sorted_df.mapInArrow(
        accumulate, StructType([*df.schema, StructField(output_column, LongType())])
    )
    local_sums_df = materialise(summed_df.withColumn("_range", spark_partition_id()))
    sums = dict(local_sums_df.groupBy("_range").sum(value_column).collect())
    offsets = lengths_to_offsets(
        np.array(
            [sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))],
            np.int64,
        )
    )
    return local_sums_df.withColumn(
        output_column,
        F.expr(
            f"{output_column} + {array_literal(offsets.tolist(), 'bigint')}[_range]"
        ),
    ).drop("_range")
