"""Check that model selection keeps intermediate data on disk for only one stage at a time."""

import threading

from foldsmith import limits
from foldsmith.concurrency import run_disk_heavy_stages
from foldsmith.sources import scratch


def test_stages_run_sequentially_only_for_large_tables(spark):
    session = spark.newSession()
    session.conf.set(limits.MAX_CONCURRENT_ROWS.key, 100)
    for size, timeout, concurrent in ((100, 30, True), (101, 0.3, False)):
        started = threading.Event()
        assert run_disk_heavy_stages(
            session.range(size), lambda: started.wait(timeout), started.set
        ) == [concurrent, None]


def test_session_config_is_restored_when_last_scope_exits(spark):
    session = spark.newSession()
    session.conf.set(scratch._SHUFFLE_CLEANUP_SETTING, False)
    with scratch.lean_scope(session):
        with scratch.lean_scope(session):
            pass
        assert session.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "false"
