"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldsmith.sources.filesystem import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_local_default: str | None = None
_scratch_folders: dict[tuple[str, str], str] = {}
_folder_by_df: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_active_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_shuffle_cleanup_scopes: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def set_local_default(folder: str) -> None:
    """Name the folder for single-machine sessions that leave ``spark.checkpoint.dir`` unset."""
    global _local_default
    _local_default = folder


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset. It then gets the local default, or a folder in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Location(
        spark,
        checkpoint_dir
        or _local_default
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/foldsmith",
    )


def _scratch_folder(spark: SparkSession) -> Location:
    root = shared_folder(spark)
    key = (spark.sparkContext.applicationId, root.path)
    if key not in _scratch_folders:
        _scratch_folders[key] = (
            ManagedFolder(root, "foldsmith-scratch").remove_at_exit().path
        )
    return Location(spark, _scratch_folders[key])


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    return (_scratch_folder(spark) / uuid.uuid4().hex).path


def materialise(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage.

    Parquet is used rather than ``checkpoint()`` because it allows column pruning, gives the optimiser
    accurate sizes, and lets row counts read only file footers. The table exists until it is released,
    its :class:`ScratchScope` closes or the application exits. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = ManagedFolder(_scratch_folder(spark), "table")
    _register_in_scope(folder)
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(folder.path)
    materialised_df = spark.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[materialised_df] = folder
    return materialised_df


def materialise_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Materialise the DataFrame and return it with the value of each SQL aggregate, observed during the write."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(
            observation,
            *[F.expr(expr).alias(f"_{i}") for i, expr in enumerate(agg_exprs)],
        )
    )
    # Spark reports no metrics if it detects empty input upstream of the observation.
    if observation._jo.getRow().length():
        return materialised_df, *observation.get.values()
    return materialised_df, *materialised_df.selectExpr(*agg_exprs).first()


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialise`, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _folder_by_df:
            _folder_by_df.pop(df).remove()


def _register_in_scope(folder: ManagedFolder) -> None:
    folders = _active_scope.get()
    if folders is not None:
        folders.append(folder)


class ScratchScope:
    """A context manager that deletes the tables materialised inside it, except those passed to :meth:`keep`."""

    def __enter__(self) -> ScratchScope:
        self._made: list[ManagedFolder] = []
        self._kept: list[ManagedFolder] = []
        self._token = _active_scope.set(self._made)
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise the DataFrame if needed and retain it on exit, transferring ownership to the enclosing scope."""
        materialised_df = df if df in _folder_by_df else materialise(df)
        self._kept.append(_folder_by_df[materialised_df])
        return materialised_df

    def __exit__(self, *_) -> None:
        _active_scope.reset(self._token)
        for folder in self._made:
            if folder in self._kept:
                _register_in_scope(folder)
            else:
                folder.remove()


@contextmanager
def lean_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a :class:`ScratchScope` in which Spark also deletes each query's shuffle files as soon as it finishes.

    Otherwise shuffle files from all stages accumulate on disk until the next JVM garbage collection. Scopes may
    overlap across threads; the session's original setting is restored when the last one closes.
    """
    with _shuffle_cleanup_lock:
        overrides_setting = (
            spark in _shuffle_cleanup_scopes
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        )
        if overrides_setting:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
            _shuffle_cleanup_scopes[spark] += 1
    try:
        with ScratchScope() as scope:
            yield scope
    finally:
        if overrides_setting:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_scopes[spark] -= 1
                if not _shuffle_cleanup_scopes[spark]:
                    del _shuffle_cleanup_scopes[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)
