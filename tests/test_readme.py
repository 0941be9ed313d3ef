"""Check that the README example runs and that the README lists every job."""

import re
from pathlib import Path

from foldsmith.cli import discover_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_job_is_listed():
    listed_names = re.findall(
        r"`(\w+)`",
        README[README.index("| Module | Jobs |") : README.index("### Input tables")],
    )
    assert set(discover_jobs()) <= set(listed_names)


def test_custom_tables_example_runs(spark):
    example = re.search(
        r"## Your own tables\n\n```python\n(.*?)```", README, re.DOTALL
    )[1]
    columns = (
        "id AS batch_id",
        "id % 17 - 1 AS moisture",
        "id % 23 AS protein",
        "id % 23 DIV 5 AS grade",
    )
    namespace = {"raw": spark.range(300).selectExpr(*columns)}
    exec(example, namespace)
    assert namespace["choice"].where("chosen").first()["mean_outer_score"] == 1
