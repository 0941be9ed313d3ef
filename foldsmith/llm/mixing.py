"""Mix data sources to target weights using weighted fair queueing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, explode, expr, lit, sequence, xxhash64

from foldsmith.functions.sql import array_literal, literal, quoted
from foldsmith.llm.tables import select_unique_by_id, add_running_sum
from foldsmith.llm.texts import text_sql
from foldsmith.operators.joins import skew_safe_join
from foldsmith.sources.scratch import materialise, materialise_with_metrics
from foldsmith.sources.tables import create_literal_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SourceMix:
    """Result of :func:`mix_sources`.

    ``schedule`` has one row per sampled copy of a document: its id, ``epoch`` (zero-based), ``finish_time`` and
    ``offset`` (the number of preceding words in the mixed stream). ``documents`` has one row per document: its id,
    ``size``, its source's ``source_size`` and ``target``, ``taken`` (words sampled) and ``copies`` (times sampled).
    """

    schedule: DataFrame
    documents: DataFrame


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up weights by source name. Unlisted sources get a weight of 0."""
    if not all(weight >= 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = create_literal_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return skew_safe_join(
            sources, weight_lookup, ["source"], "left", len(weights)
        ).fillna(0.0, "weight")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order (nulls last)."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_running_sum(
            sources.withColumn("one", lit(1)), [asc_nulls_last("source")], "one", "rank"
        )
        weight_sql = f"{array_literal(weights, 'double')}[int((rank - 1) % {len(weights)})] AS weight"
        return ranked.selectExpr(*sources.columns, weight_sql)

    return add_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> SourceMix:
    """Sample, repeat and order documents so that each source contributes its target share of words.

    The budget is ``budget_share`` of the total word count. Each source's target is proportional to its weight, capped
    at ``max_epochs`` times its size; any excess is redistributed to the other sources by weight. Each source queues
    its documents in a seeded random order, repeated ``max_epochs`` times. A document's virtual finish time is its
    queue's cumulative word count divided by the target. All queues are range-sorted by finish time, with ties broken
    by the random order, and truncated at the document boundary nearest the budget. No source has to fit in a single
    task, and the result does not depend on partitioning.

    A null source is treated as a regular source. Null and blank texts have size 0, and sources without words are
    never sampled. Documents are never truncated, and identical texts with different ids are not deduplicated.
    Rows with a null id are dropped, duplicate ids keep only the greatest row, other columns are not read, and
    empty input gives an empty result.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    word_count_sql = (
        f"bigint(regexp_count({text_sql(text_column)}, {literal(_WORD_PATTERN)}))"
    )
    doc_sizes = materialise(
        select_unique_by_id(
            docs,
            id_column,
            source=f"string({quoted(source_column)})",
            size=word_count_sql,
        )
    )
    with_sort_key = doc_sizes.withColumn("draw", xxhash64("id", lit(seed)))
    queued = add_running_sum(with_sort_key, ["source", "draw", "id"], "size", "end")
    sources = queued.groupBy("source").agg(
        expr("sum(size) AS source_size"), expr("min(end - size) AS start")
    )
    sources, n_sources, total_words = materialise_with_metrics(
        sources, "count(*)", "coalesce(sum(source_size), 0)"
    )
    budget = float(budget_share * total_words)
    queued = skew_safe_join(
        queued,
        _allocate_budget(weight_fn(sources), budget, max_epochs),
        ["source"],
        fact_bound=n_sources,
    )

    with_finish_time = (
        queued.where("target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .selectExpr(
            "id",
            "epoch",
            "size",
            "draw",
            "(epoch * source_size + end - start) / target AS finish_time",
        )
    )
    scheduled = add_running_sum(
        with_finish_time, ["finish_time", "draw", "id", "epoch"], "size", "end"
    )
    sampled = scheduled.where(f"end - size / 2 <= {literal(budget)}")
    copy_counts = sampled.groupBy("id").agg(expr("count(*) AS copies"))
    id_alias_sql = f"id AS {quoted(id_column)}"
    return SourceMix(
        sampled.selectExpr(
            id_alias_sql, "epoch", "finish_time", "end - size AS offset"
        ),
        queued.join(copy_counts, "id", "left")
        .fillna(0, "copies")
        .selectExpr(
            id_alias_sql,
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        ),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    cap_sql = f"{max_epochs} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped_sql = f"{cap_sql} <= weight * {literal(words_per_weight)}"
        # Sum the weights as decimals so the result does not depend on summation order.
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped_sql}, {cap_sql}, 0))",
            f"double(sum(CAST(if({is_capped_sql}, 0, weight) AS DECIMAL(38, 18))))",
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target",
                expr(f"least(double({cap_sql}), weight * {literal(words_per_weight)})"),
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
