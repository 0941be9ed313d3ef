"""Join lookup tables to large DataFrames whose join keys may be skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from foldsmith.functions.sql import quoted
from foldsmith.limits import BROADCAST_ROWS
from foldsmith.sources.scratch import materialise, materialise_with_metrics

# Only this many of the most frequent keys are salted; any other key holds under 0.01% of the rows.
_HOT_KEYS = 10_000
_MAX_SALTS = 4_096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality. Each join key appears once in the result."""
    aliases = {key: f"_fact_key_{i}" for i, key in enumerate(join_keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    fact_bound: int | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` (``inner`` or ``left``) without sending a hot key to a single task.

    The lookup table is counted unless ``fact_bound`` gives a guaranteed upper bound on its row count.
    A small lookup table is broadcast. Otherwise both sides are shuffled, and each hot key is salted
    in proportion to its row count.
    """
    if fact_bound is None:
        lookup_df, fact_bound = materialise_with_metrics(lookup_df, "count(*)")
    broadcast_threshold = BROADCAST_ROWS.of(df.sparkSession)
    if fact_bound <= broadcast_threshold:
        return null_safe_join(df, broadcast(lookup_df), join_keys, how)
    return _salted_join(
        df, lookup_df, join_keys, how, rows_per_salt=broadcast_threshold
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    hot_keys_df = materialise(
        df.groupBy(*join_keys)
        .agg(expr(f"least(ceil(count(*) / {rows_per_salt}), {_MAX_SALTS}) AS _salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = null_safe_join(input_df, broadcast(hot_keys_df), join_keys, "left")
        return joined_df.withColumn("_salt", expr(salt_sql)).drop("_salts")

    # Derive the salt from a hash of the row so that it is deterministic across task retries.
    hash_columns = ", ".join(map(quoted, df.columns))
    salted_df = add_salt(
        df, f"if(_salts IS NULL, 0, pmod(xxhash64({hash_columns}), _salts))"
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
