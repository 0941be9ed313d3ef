"""Pytest fixtures for Spark sessions and test data.

``TEST_DATA_DIR`` holds the supplied tables, one subdirectory per scale factor. ``TEST_SCALE`` selects the scale factor.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pytest

from foldsmith import limits
from foldsmith.session import build_session
from foldsmith.sources.scratch import SHARED_FOLDER_SETTING
from tests.support.odd_tables import write_edge_case_tables

# Limits low enough that a few hundred rows exercise every large-table code path.
TIGHT_LIMITS = {
    limits.BROADCAST_ROWS: 20,
    limits.LITERAL_ROWS: 100,
    limits.GROUP_VALUES: 200,
    limits.SUBTREE_ROWS: 250,
    limits.CELL_ROWS: 40,
    limits.SHARD_ROWS: 200,
}


class Tables:
    """A test data directory, with cached job results and a DuckDB view of each table."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self._threads = ThreadPoolExecutor(4)
        self._results = {}

    def start(self, *jobs):
        """Submit jobs to run concurrently, since a single job on small tables leaves most cores idle."""
        for job in jobs:
            if job not in self._results:
                self._results[job] = self._threads.submit(
                    lambda job: job(self.spark, self.folder).toArrow(), job
                )

    def result(self, job):
        """Return a job's output rows as dictionaries. Results are cached, so each job runs once."""
        self.start(job)
        return self._results[job].result().to_pylist()

    def sql(self, query):
        """Run a DuckDB query and return its rows as dictionaries."""
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            column_names = [
                column[0] for column in connection.execute(query).description
            ]
            return [dict(zip(column_names, row)) for row in connection.fetchall()]


def with_shared_folder(spark, folder):
    """Return a new session that writes its intermediate tables to ``folder``."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_FOLDER_SETTING, str(folder))
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with very low size limits, automatic broadcast joins disabled and a time zone far from UTC."""
    session = spark.newSession()
    for limit, value in TIGHT_LIMITS.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


_get_cached_tables = cache(Tables)


def _get_supplied_tables(spark, scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return _get_cached_tables(spark, Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def supplied(spark):
    return _get_supplied_tables(spark, os.environ.get("TEST_SCALE", "sf0.001"))


@pytest.fixture(scope="session")
def sizeable(spark):
    """Return supplied tables with over a thousand test rows, enough to evaluate a model."""
    return _get_supplied_tables(spark, "sf0.01")


@pytest.fixture(params=["supplied", "odd"])
def tables(request):
    """Return the supplied tables with default limits, or the edge-case tables with ``TIGHT_LIMITS``."""
    if request.param == "supplied":
        return request.getfixturevalue("supplied")
    return _get_cached_tables(
        request.getfixturevalue("tight_spark"), request.getfixturevalue("odd_dir")
    )
