import pyarrow.parquet as pq
import pytest

from foldsmith import limits
from foldsmith.models.examples import Examples
from foldsmith.models.neighbours.voting import KnnParams, predict_by_vote
from foldsmith.operators.folds import outer_folds
from tests.support.fixtures import with_shared_folder


@pytest.mark.parametrize("size", [3_000, 24_000])
def test_materialises_few_cell_probes_regardless_of_cell_count(spark, tmp_path, size):
    session = with_shared_folder(spark, tmp_path)
    session.conf.set(limits.CELL_ROWS.key, 500)
    feature_exprs = [f"pmod(xxhash64(id, '{name}'), 1000) AS {name}" for name in "abc"]
    df = session.range(size).selectExpr(
        "id", "int(id % 4) AS block_no", "id % 3 = 0 AS y", *feature_exprs
    )
    assert (
        predict_by_vote(
            Examples.of(df, "id", "abc", "y", (0, 1), outer_folds(4, 1 / 4)),
            [KnnParams(5)],
        ).count()
        == size
    )
    scratch_tables = map(pq.read_table, tmp_path.rglob("*.parquet"))
    assert (
        sum(
            len(table["reach"].drop_null())
            for table in scratch_tables
            if "reach" in table.column_names
        )
        < size / 3
    )
