"""Output folder management for resumable job runs."""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldsmith.concurrency import run_concurrently
from foldsmith.sources.filesystem import Location
from foldsmith.sources.scratch import shared_folder
from foldsmith.sources.tables import read_table, get_table_path

log = logging.getLogger(__name__)

# A DataFrame, or a factory for one when just building it triggers work that a resumed job should skip.
DeferredDataFrame = DataFrame | Callable[[], DataFrame]


class StaleOutputError(FileExistsError):
    """The output folder contains results from a different job, options or input."""


class JobRun:
    """Reads a job's inputs and persists its results.

    Existing results are read back instead of being recomputed. Rerunning a job on the same folder
    is therefore idempotent: it writes the missing results without duplicating or deleting anything.
    The job name, options and input signatures are recorded, and a mismatch raises :class:`StaleOutputError`.
    Without ``output_dir`` the results go to a new folder inside ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        data_dir: str,
        output_dir: str | None,
        **options,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._resumable = output_dir is not None
        if output_dir is None:
            output_dir = (
                shared_folder(spark) / "foldsmith-results" / f"{job}-{uuid.uuid4().hex}"
            )
        self.folder = Location(spark, output_dir)
        self._remember("job", lambda: {"job": job, "options": options})
        log.info("%s writes to %s", job, self.folder)

    def part(self, name: str) -> JobRun:
        """Return a copy of this run that writes to a subfolder."""
        child_run = copy.copy(self)
        child_run.folder = self.folder / name
        return child_run

    def read(self, name: str) -> DataFrame:
        """Read an input table and register it as a dependency."""
        df = read_table(self.spark, self.data_dir, name)
        self.depend_on(name, get_table_path(self.data_dir, name))
        return df

    def depend_on(self, name: str, path: str) -> None:
        """Register a path as an input dependency, so that resuming fails if its files have changed."""
        self._remember(f"input-{name}", Location(self.spark, path).signature)

    def table(
        self, name: str, df: DeferredDataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table unless it already exists, and return the stored table."""
        location = self.folder / name
        if location.exists():
            log.info("%s is finished already", location)
            return location.read_table()
        return location.write_table(_resolve_dataframe(df), partition_by)

    def tables(self, outputs: Mapping[str, DeferredDataFrame]) -> list[DataFrame]:
        """Call :meth:`table` for each output, building the DataFrames sequentially and writing them concurrently."""
        resolved = {
            name: df if (self.folder / name).exists() else _resolve_dataframe(df)
            for name, df in outputs.items()
        }
        return run_concurrently(
            self.spark,
            *[partial(self.table, name, df) for name, df in resolved.items()],
        )

    def document(self, name: str, build_content: Callable[[], dict]) -> dict:
        """Write ``name.json`` unless it already exists, and return the stored content."""
        location = self.folder / f"{name}.json"
        if not location.exists():
            location.write_document(build_content())
        return location.read_document()

    def report(self, name: str, metrics_df: DeferredDataFrame) -> dict:
        """Save and log a single-row DataFrame of job metrics."""
        metrics = self.document(
            name, lambda: _resolve_dataframe(metrics_df).first().asDict(recursive=True)
        )
        log.info("%s: %s", name, metrics)
        return metrics

    def _remember(self, name: str, get_metadata: Callable[[], dict]) -> None:
        if not self._resumable:
            return
        current = json.loads(json.dumps(get_metadata(), default=repr))
        recorded = self.document(f"_run/{name}", lambda: current)
        if recorded != current:
            raise StaleOutputError(
                f"{self.folder} holds results for {recorded}, not {current}; name another output folder"
            )


def _resolve_dataframe(df: DeferredDataFrame) -> DataFrame:
    return df if isinstance(df, DataFrame) else df()
