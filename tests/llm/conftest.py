import pytest

from foldsmith.limits import BROADCAST_ROWS
from foldsmith.llm.embedding_dedup import POSTING_LIST_ROWS
from foldsmith.llm.jaccard import BLOCK_ROWS
from foldsmith.llm.repeats import BUCKET_ANCHORS
from foldsmith.llm.top_k import CELL_VALUES


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with limits low enough for a few hundred rows to exercise every hot-key code path."""
    session = spark.newSession()
    overrides = {
        BROADCAST_ROWS: 20,
        BLOCK_ROWS: 12,
        BUCKET_ANCHORS: 40,
        POSTING_LIST_ROWS: 25,
        CELL_VALUES: 160,
    }
    for limit, value in overrides.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session
