"""Helpers for running independent stages of a job concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foldsmith.limits import MAX_CONCURRENT_ROWS

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *stages: Callable[[], Result]
) -> list[Result]:
    """Run the stages concurrently and return their results in argument order.

    Iterative training leaves cores idle between passes, which Spark jobs from the other stages can use.
    If one stage fails, the others still finish, so a resumed run can reuse their results.
    """
    return _run_stages(spark, stages, len(stages))


def run_disk_heavy_stages(df: DataFrame, *stages: Callable[[], Result]) -> list[Result]:
    """Like :func:`run_concurrently`, for stages that each write temporary copies of a stored table.

    Above ``MAX_CONCURRENT_ROWS`` they run sequentially, so only one stage's copies are on disk at a time.
    """
    spark = df.sparkSession
    return _run_stages(
        spark, stages, len(stages) if df.count() <= MAX_CONCURRENT_ROWS.of(spark) else 1
    )


def _run_stages(
    spark: SparkSession, stages: Sequence[Callable[[], Result]], max_workers: int
) -> list[Result]:
    with ThreadPoolExecutor(max(max_workers, 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(stage))
            for stage in stages
        ]
    return [future.result() for future in futures]
