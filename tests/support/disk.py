"""Helpers for setting up a small study and detecting leaked scratch tables and shuffle files."""

import json
import time
from contextlib import contextmanager
from pathlib import Path

from foldsmith import limits
from foldsmith.datasets import wine
from tests.support.fixtures import with_shared_folder

_PARAM_GRIDS = {"knn": [{"k": 3}], "logistic": [{"c": 1.0}], "cart": [{"max_depth": 2}]}


def set_up_small_study(spark, folder):
    """Write synthetic wine samples. Return a session that treats them as a large table, and the job options."""
    session = with_shared_folder(spark, folder / "shared")
    session.conf.set(limits.MAX_CONCURRENT_ROWS.key, 100)
    feature_exprs = [
        f"3 + pmod(xxhash64(id, '{name}'), 1000) / 100 AS {name}"
        for name in wine.FEATURES
    ]
    samples_df = session.range(300, numPartitions=1).selectExpr(
        "id AS sample_id", *feature_exprs, "int(alcohol) AS quality"
    )
    for name in (wine.SAMPLES_TABLE, wine.HOLDOUT_TABLE):
        samples_df.write.parquet(str(folder / f"{name}.parquet"))
    (folder / "grids.json").write_text(json.dumps(_PARAM_GRIDS))
    return session, {"grids_file": str(folder / "grids.json")}


@contextmanager
def leaving_no_copies(spark, folder):
    """Fail if the block leaks a :func:`set_up_small_study` scratch table, or a shuffle file as large as its dataset."""
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()

    def find_large_shuffle_files():
        try:
            files = [
                file
                for local_dir in local_dirs
                for file in Path(local_dir.toString()).glob("*/shuffle_*.data")
            ]
            return {file for file in files if file.stat().st_size > 4_000}
        except FileNotFoundError:
            return find_large_shuffle_files()

    existing_files = find_large_shuffle_files()
    yield
    assert not list(folder.glob("shared/foldsmith-scratch-*/table-*"))
    deadline = time.monotonic() + 10
    while find_large_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not find_large_shuffle_files() - existing_files
