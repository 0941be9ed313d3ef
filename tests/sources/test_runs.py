from pathlib import Path
from types import SimpleNamespace

import pytest

from foldsmith.concurrency import run_concurrently
from foldsmith.sources.runs import JobRun, StaleOutputError
from foldsmith.sources.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchScope,
    release,
    shared_folder,
    materialise,
)
from tests.support.fixtures import with_shared_folder
from tests.support.odd_tables import write_table


def test_failed_write_leaves_no_output_and_completed_table_is_reused(spark, tmp_path):
    def start_run():
        return JobRun(spark, "job", tmp_path, str(tmp_path / "out"))

    with pytest.raises(Exception, match="made-up failure"):
        start_run().table(
            "numbers",
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('made-up failure'), id) AS id"
            ),
        )
    assert start_run().folder.children() == []
    assert (
        start_run()
        .table("numbers", spark.range(8).selectExpr("id % 2 AS odd", "id"), ["odd"])
        .count()
        == 8
    )
    resumed_df = start_run().table(
        "numbers", lambda: pytest.fail("the table was made again")
    )
    assert (resumed_df.count(), resumed_df.dtypes) == (
        8,
        [("odd", "bigint"), ("id", "bigint")],
    )


def test_rejects_stale_output_when_options_or_input_change(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_table(tmp_path, "numbers", [{"x": 1}])
    JobRun(spark, "job", tmp_path, output_dir, metric="f1").read("numbers")
    with pytest.raises(StaleOutputError, match="kappa"):
        JobRun(spark, "job", tmp_path, output_dir, metric="kappa")
    write_table(tmp_path, "numbers", [{"x": 1}, {"x": 2}])
    with pytest.raises(StaleOutputError):
        JobRun(spark, "job", tmp_path, output_dir, metric="f1").read("numbers")


def test_unmanaged_directory_is_not_reused_or_modified(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("mine")
    with pytest.raises(FileNotFoundError, match="finished table"):
        JobRun(spark, "job", tmp_path, str(tmp_path)).table("numbers", spark.range(1))
    assert [path.name for path in (tmp_path / "numbers").iterdir()] == ["notes.txt"]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (file_uri,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri())


def test_cluster_session_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)


def test_scratch_scope_deletes_only_its_own_unretained_tables(spark, tmp_path):
    session = with_shared_folder(spark, tmp_path)
    unscoped_df = materialise(session.range(1))
    with ScratchScope():
        with ScratchScope() as inner_scope:
            (scoped_df,) = run_concurrently(
                session, lambda: materialise(session.range(2))
            )
            retained_df = inner_scope.keep(scoped_df.union(unscoped_df))
        assert retained_df.count() == 3 and len(list(tmp_path.glob("*/table-*"))) == 2
    release(unscoped_df.select("id"))
    assert unscoped_df.count() == 1 and len(list(tmp_path.glob("*/table-*"))) == 1
    release(unscoped_df)
    assert not list(tmp_path.glob("*/table-*"))
