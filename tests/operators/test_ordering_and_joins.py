import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from foldsmith.operators.joins import skew_safe_join
from foldsmith.operators.ordering import (
    mark_first_best,
    add_presorted_row_numbers,
    add_row_numbers,
    running_totals,
)
from foldsmith.sources.tables import create_literal_table
from tests.support.compare import assert_same_rows, collect_as_map, collect_records


def make_skewed_df(spark, num_rows=1500):
    """Return rows and a randomly ordered DataFrame of them. About 1/3 share a hot key and 1/6 have a null key."""
    rng = random.Random(5)
    rows = [
        (rng.choice((7, 7, None, *rng.sample(range(60), 3))), i, i % 5)
        for i in range(num_rows)
    ]
    return rows, create_literal_table(
        spark, rng.sample(rows, num_rows), "key int, place int, amount int"
    )


def test_row_numbers_are_consecutive(any_spark):
    rows, df = make_skewed_df(any_spark)
    numbered_rows = collect_records(add_row_numbers(df, ["place"]))
    assert len(numbered_rows) == len(rows)
    assert all(
        (row["row_no"], row["total_rows"]) == (row["place"], len(rows))
        for row in numbered_rows
    )


def test_groups_spanning_partitions_are_numbered_independently(any_spark):
    rows, df = make_skewed_df(any_spark)
    key_counts, expected = Counter(), {}
    for key, position, _ in rows:
        expected[position] = key_counts[key]
        key_counts[key] += 1
    sorted_df = df.repartitionByRange(9, "key", "place").sortWithinPartitions(
        "key", "place"
    )
    numbered_df = add_presorted_row_numbers(
        sorted_df.withColumn("piece", spark_partition_id()), ["piece"], by=["key"]
    )
    assert collect_as_map(numbered_df, "place", "row_no") == expected


def test_running_totals_are_independent_of_partitioning(any_spark):
    rows, df = make_skewed_df(any_spark)
    null_position_row = (7, None, 100)
    df = df.union(create_literal_table(any_spark, [null_position_row], df.schema))
    expected = []
    for key in {row[0] for row in rows}:
        _, positions, amounts = zip(
            *(row for row in [*rows, null_position_row] if row[0] == key)
        )
        expected += [
            {
                "key": key,
                "place": position,
                "next_place": next_position,
                "running_amount": total,
                "total_amount": sum(amounts),
            }
            for position, next_position, total in zip(
                positions, [*positions[1:], None], accumulate(amounts)
            )
        ]
    assert_same_rows(
        running_totals(df, ["key"], "place", ["amount"]).select(*expected[0]), expected
    )


def test_running_totals_split_hot_key_into_multiple_slices(tight_spark):
    totals_df = running_totals(
        make_skewed_df(tight_spark)[1], ["key"], "place", ["amount"]
    )
    assert (
        totals_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] <= 250
    )


def test_skew_safe_join_matches_null_keys_and_left_join_keeps_unmatched_rows(any_spark):
    rows, df = make_skewed_df(any_spark)
    lookup = {None: "none", **{key: str(key) for key in range(40)}}
    lookup_df = create_literal_table(any_spark, lookup.items(), "key int, fact string")
    expected = [
        {"key": key, "place": position, "amount": amount, "fact": lookup.get(key)}
        for key, position, amount in rows
    ]
    assert_same_rows(skew_safe_join(df, lookup_df, ["key"], "left"), expected)
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"]), [row for row in expected if row["fact"]]
    )


def test_skew_safe_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    tight_spark,
):
    df = tight_spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = skew_safe_join(
        df,
        tight_spark.range(-1, 30_000).selectExpr("id AS key", "id * 2 AS fact"),
        ["key"],
    )
    partition_sizes = Counter(
        row["task"]
        for row in collect_records(joined_df.withColumn("task", spark_partition_id()))
    )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 10_000


def test_mark_first_best_ignores_floating_point_error_and_null_scores(spark):
    scores = [
        ("a", 0, None),
        ("a", 1, 0.5),
        ("a", 2, 0.5 + 1e-13),
        ("b", 0, 0.5),
        ("b", 1, 0.5 + 1e-9),
        ("c", 0, None),
    ]
    marked_df = mark_first_best(
        create_literal_table(spark, scores, "key string, place int, score double"),
        ["key"],
        "score",
        ["place"],
    )
    assert collect_as_map(marked_df.where("is_best"), "key", "place") == {
        "a": 1,
        "b": 1,
    }
