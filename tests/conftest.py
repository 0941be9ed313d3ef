from tests.support.fixtures import (
    any_spark,
    odd_dir,
    sizeable,
    spark,
    supplied,
    tables,
    tight_spark,
)

__all__ = [
    "any_spark",
    "odd_dir",
    "sizeable",
    "spark",
    "supplied",
    "tables",
    "tight_spark",
]
