"""Check that streaming jobs match a single-pass run regardless of batching, restarts and replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from foldsmith.jobs import streams
from foldsmith.jobs.cleaning_sql import REMOVE_DUPLICATES
from foldsmith.sources.filesystem import Location
from foldsmith.sources.tables import create_literal_table, read_table
from foldsmith.streaming.sinks import BatchTable, KeyedTable
from tests.support.compare import assert_same_rows, collect_as_map, collect_records
from tests.support.fixtures import Tables, with_shared_folder


def copy_without_last_commit(output: Path) -> Path:
    """Copy the output directory, simulating a failure just before the last batch was committed."""
    commits_dir = output / "_progress" / "commits"
    last_batch_id = str(max(int(path.name) for path in commits_dir.glob("[0-9]*")))
    excluded = {last_batch_id, f".{last_batch_id}.crc"}
    return shutil.copytree(
        output,
        output.with_name("stopped"),
        ignore=lambda src_dir, _: excluded if Path(src_dir) == commits_dir else (),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_remove_duplicates, "wine_samples"),
        (streams.stream_daily_quality, "wine_samples"),
        (streams.stream_feature_statistics, "wine_samples"),
        (streams.stream_score_upsert, "fold_predictions"),
    ],
)
def test_restart_and_replay_give_exactly_once_results(
    spark, tight_spark, odd_dir, tmp_path, job, table
):
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    pq.write_table(rows[:200], input_dir / "first.parquet")
    pq.write_table(rows[200:500], input_dir / "second.parquet")
    job(spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1)
    pq.write_table(rows[500:], input_dir / "third.parquet")
    resumed = collect_records(
        job(spark, str(input_dir), str(copy_without_last_commit(tmp_path / "out")))
    )

    assert resumed
    assert_same_rows(resumed, job(tight_spark, str(input_dir)))
    if job is streams.stream_remove_duplicates:
        assert sum(row["copies"] for row in resumed) == len(rows)
        assert collect_as_map(resumed, "sample_id", "ph") == collect_as_map(
            Tables(spark, odd_dir).sql(REMOVE_DUPLICATES), "sample_id", "ph"
        )


def test_each_csv_file_is_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    (input_dir / "a.csv").write_text("pH,quality\n3.1,5\n3.1,5\nsour,5\n")
    streams.stream_csv_ingest(spark, str(input_dir), str(tmp_path / "out"))
    (input_dir / "b.csv").write_text("quality\n8\n")
    (input_dir / "c.csv").write_text("quality\n")
    output = Location(spark, copy_without_last_commit(tmp_path / "out"))
    ledger_df = streams.stream_csv_ingest(spark, str(input_dir), output.path)

    assert sorted(map(tuple, ledger_df.collect())) == [
        ("a.csv", 2, 1, 0),
        ("b.csv", 1, 0, 0),
    ]
    assert sorted(
        row["quality"] for row in BatchTable(output / "analyses").read().collect()
    ) == [5, 5, 8]
    assert list(map(tuple, BatchTable(output / "rejected").read().collect())) == [
        ("a.csv", 2, "sour,5", "invalid ph")
    ]


@pytest.mark.parametrize(
    ("small", "batches", "snapshots"), [(True, 3, 3), (False, 12, 1)]
)
def test_keyed_table_keeps_latest_row_across_snapshots_and_replays(
    spark, tmp_path, small, batches, snapshots
):
    table = KeyedTable(Location(spark, tmp_path), ["key"], small)
    expected = {}
    for batch_id in (0, 1, *range(1, batches)):
        changes = {None: batch_id, batch_id % 5: batch_id}
        table.upsert(
            create_literal_table(spark, changes.items(), "key int, value int"), batch_id
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.glob("snapshot*"))) == snapshots


def test_intermediate_tables_are_cleaned_up_after_each_batch(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    for i in range(5):
        (tmp_path / "in" / f"{i}.csv").write_text("quality\n8\n")
    table_counts = []
    original_file_ledger = streams.file_ledger

    def record_table_count(*args):
        table_counts.append(len(list(tmp_path.glob("shared/*/table-*"))))
        return original_file_ledger(*args)

    monkeypatch.setattr(streams, "file_ledger", record_table_count)
    session = with_shared_folder(spark, tmp_path / "shared")
    assert (
        streams.stream_csv_ingest(
            session, str(tmp_path / "in"), files_per_batch=1
        ).count()
        == 5
    )
    assert (
        table_counts == [table_counts[0]] * 5
        and table_counts[0] > 0
        and not list(tmp_path.glob("shared/*/table-*"))
    )


def test_bucketed_table_reads_and_writes_only_changed_buckets(spark, tmp_path):
    table = KeyedTable(Location(spark, tmp_path), ["study", "key"], bucket_by="study")
    table.upsert(
        spark.range(8).selectExpr("id DIV 2 AS study", "id AS key", "'old' AS value"), 0
    )
    table.upsert(
        create_literal_table(
            spark, [(1, 3, "new")], "study bigint, key bigint, value string"
        ),
        1,
    )
    changed_df = table.read_buckets_of(1)
    assert sorted(map(tuple, changed_df.collect())) == [(1, 2, "old"), (1, 3, "new")]
    assert (
        len(changed_df.inputFiles()) == 2
        and len(list(tmp_path.rglob("*.parquet"))) == 5
    )
    assert (
        table.upsert(changed_df.limit(0), 2).count()
        == table.read_buckets_of(2).count()
        == 0
    )
    assert table.read().count() == 8
