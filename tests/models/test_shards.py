import numpy as np

from foldsmith.models.examples import Examples
from foldsmith.models.shards import TrainingShards


def test_cached_shards_are_compressed_losslessly(spark):
    df = spark.range(20_000).selectExpr(
        "id", "id % 5 AS site", "id % 7 / 4 AS a", "id % 11 / 4 AS b", "id % 2 AS y"
    )
    with TrainingShards(
        Examples.of(df, "id", "ab", "y", cohort="site"), lambda size: 2
    ) as shards:
        sums = shards.total(lambda shard: [(0, 0, shard.inputs.sum(axis=0))])
        (stored_bytes,) = shards._packed.selectExpr("sum(length(inputs))").first()
    assert np.array_equal(sums[0, 0], df.selectExpr("sum(a)", "sum(b)").first())
    assert stored_bytes < 20_000 * 2 * 8 / 2
