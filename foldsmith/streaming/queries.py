"""Read file streams and run checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.sources.filesystem import Location
from foldsmith.sources.scratch import ScratchScope


def with_state_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with the given number of shuffle partitions, for a stream whose state stays small.

    A query keeps one state store per shuffle partition and commits each one in every micro-batch.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def run_stream(
    writer: DataStreamWriter, folder: Location, follow: bool = False
) -> None:
    """Process all available data, resuming from the checkpoint in ``folder``. With ``follow``, run indefinitely."""
    writer = writer.option("checkpointLocation", (folder / "_progress").path)
    if not follow:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def foreach_batch_writer(
    stream_df: DataFrame, output_mode: str, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its id to ``handler``, which must be idempotent on replay.

    Scratch tables created during a batch are deleted when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
