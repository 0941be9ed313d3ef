"""Size thresholds that control how work is partitioned. They affect query plans, never which rows are processed.

Each is read from the Spark session config and can be tuned with, e.g., ``--conf spark.foldsmith.subtreeRows=500000``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer Spark config setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Lookup tables up to this size are broadcast; larger ones are joined with hot keys salted.
BROADCAST_ROWS = ConfigLimit("spark.foldsmith.broadcastRows", 200_000)

# Trees and dictionaries up to this size are inlined in the query as literals; larger ones are joined.
LITERAL_ROWS = ConfigLimit("spark.foldsmith.literalRows", 5_000)

# Maximum values per group that one task ranks or aggregates; larger groups are range-partitioned.
GROUP_VALUES = ConfigLimit("spark.foldsmith.groupValues", 2_000_000)

# A tree node up to this size has its subtree built in one task; larger nodes use distributed splitting.
SUBTREE_ROWS = ConfigLimit("spark.foldsmith.subtreeRows", 250_000)

# Target training rows per cell in the neighbour search. Exact search replicates wider boundary regions, so it
# needs larger cells to limit the relative overhead.
CELL_ROWS = ConfigLimit("spark.foldsmith.cellRows", 16_000)
EXACT_CELL_ROWS = ConfigLimit(CELL_ROWS.key, 256_000)

# Target training rows per shard for logistic regression. The aggregated sums do not depend on the sharding.
SHARD_ROWS = ConfigLimit("spark.foldsmith.shardRows", 200_000)

# Stages that each copy a table run concurrently up to this table size, and sequentially above it.
MAX_CONCURRENT_ROWS = ConfigLimit("spark.foldsmith.sideBySideRows", 1_000_000)

# Maximum models whose weights or cell trees are sent to every task at once; more are processed in batches.
SHARED_MODELS = ConfigLimit("spark.foldsmith.sharedModels", 10_000)
