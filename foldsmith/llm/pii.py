"""PII detection and redaction using gradient-boosted trees over candidate spans.

Generators produce overlapping candidate spans, boosted trees score each one on format and context features, and a
calibrated threshold per PII type filters them. The trees are compiled to SQL, so a corpus is scanned once without
Python UDFs or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.sql import array_expr, literal, quoted, struct_expr
from foldsmith.llm.boosting import SplitNode, fit_boosted_trees, margin_sql, margins
from foldsmith.llm.calibration import fit_sigmoid, sigmoid
from foldsmith.llm.expressions import (
    slice_fixed_width,
    encode_fixed_width,
    exclusive_scan,
    let,
)
from foldsmith.llm.pii_candidates import PII_TYPES, candidates_sql
from foldsmith.llm.texts import text_sql

# One in this many examples is held out of training for calibration and threshold selection.
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with sigmoid calibration parameters and a probability threshold for each PII type."""

    trees: tuple[SplitNode | float, ...]
    slope: float
    offset: float
    thresholds: tuple[float, ...]


def train_span_model(
    examples: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 100_000,
    n_trees: int = 24,
    depth: int = 5,
    learning_rate: float = 0.5,
) -> SpanModel:
    """Train on ``text`` annotated with ``spans`` (kind, start, end); candidates matching an annotation are positive.

    Uses a hash-based sample of at most ``max_candidates`` candidates. The threshold for each PII type is the lowest
    probability, starting at 0.5, at which its held-out candidates reach ``target_precision``.
    """
    pii_type = f"{array_expr(map(literal, PII_TYPES))}[kind]"
    labelled_df = examples.selectExpr(
        "spans", "xxhash64(text) AS draw", f"inline({candidates_sql(text_sql('text'))})"
    ).selectExpr(
        "xxhash64(draw, start, features) AS draw",
        f"pmod(draw, {_CALIBRATION_STRIDE}) = 0 AS held_out",
        f"exists(spans, span -> span.kind = {pii_type} AND span.start = start AND span.end = end) IS TRUE AS label",
        "kind",
        "features",
    )
    sample_df = (
        labelled_df.orderBy("draw")
        .limit(max_candidates)
        .groupBy("held_out", "label", "kind", "features")
        .count()
    )
    rows = sorted(sample_df.collect())
    if len({row[:2] for row in rows}) < 4:
        raise ValueError(
            "the examples give too few true and false candidates to train and calibrate on"
        )
    held_out, labels, type_ids, features, counts = map(np.array, zip(*rows))

    trees = fit_boosted_trees(
        features[~held_out],
        labels[~held_out],
        counts[~held_out],
        n_trees,
        depth,
        learning_rate,
    )
    labels, type_ids, counts = labels[held_out], type_ids[held_out], counts[held_out]
    scores = margins(trees, features[held_out])
    slope, offset = fit_sigmoid(scores, labels, counts)
    probabilities = sigmoid(slope * scores + offset)
    thresholds = (
        _find_precision_threshold(
            probabilities, labels, counts * (type_ids == type_id), target_precision
        )
        for type_id in range(len(PII_TYPES))
    )
    return SpanModel(tuple(trees), slope, offset, tuple(thresholds))


def _find_precision_threshold(
    probabilities: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    target_precision: float,
) -> float:
    thresholds = np.arange(50, 100) / 100
    precision_surplus = (probabilities >= thresholds[:, None]) @ (
        counts * (labels - target_precision)
    )
    return float(thresholds[precision_surplus >= 0].min(initial=thresholds[-1]))


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in the full text, sorted by start, then by ``PII_TYPES`` order.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and the model's ``probability``. It is
    ``certain`` if it is a rule-based match: an e-mail address, an IPv4 address, 14 to 19 digits that pass the Luhn
    check, or an international phone number. These are always included, whatever the model's score. Spans may overlap.

    Null and empty texts have no spans. Rows are processed independently, so duplicate rows are preserved and empty
    input produces empty output.
    """
    margin = margin_sql(model.trees, "one.features")
    probability = (
        f"1 / (1 + exp(-({literal(model.slope)} * {margin} + {literal(model.offset)})))"
    )
    scored_candidate = struct_expr(
        {
            "start": "one.start",
            "kind": "one.kind",
            "end": "one.end",
            "open": "NOT one.certain",
            "chance": probability,
        }
    )
    candidates = (
        f"transform({candidates_sql(text_sql(text_column))}, one -> {scored_candidate})"
    )
    is_selected = f"NOT one.open OR one.chance >= {array_expr(map(literal, model.thresholds))}[one.kind]"
    is_duplicate = " AND ".join(
        f"one.{field} <=> get(selected, at - 1).{field}"
        for field in ("start", "kind", "end")
    )
    span = struct_expr(
        {
            "kind": f"{array_expr(map(literal, PII_TYPES))}[one.kind]",
            "start": "one.start",
            "end": "one.end",
            "certain": "NOT one.open",
            "probability": "one.chance",
        }
    )
    spans = let(
        f"transform(filter(selected, (one, at) -> NOT ({is_duplicate})), one -> {span})",
        selected=f"sort_array(filter({candidates}, one -> {is_selected}))",
    )
    return docs.withColumn("spans", expr(spans))


def redact(annotated_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span in ``spans`` with a tag such as ``[EMAIL]``; overlapping spans share the first span's tag.

    Texts without spans, including nulls, are left unchanged.
    """
    tagged_segment = f"concat({slice_fixed_width('fixed', 'reached[at]', 'span.start')}, '[', upper(span.kind), ']')"
    trailing_text = slice_fixed_width(
        "fixed", "array_max(spans.end)", "int(length(fixed) DIV 4)"
    )
    redacted = let(
        f"concat(array_join(transform(spans, (span, at) -> if(span.start < reached[at], '', {tagged_segment})), ''), {trailing_text})",
        fixed=encode_fixed_width(text_sql(text_column)),
        reached=exclusive_scan("spans.end", "greatest(so_far, item)"),
    )
    return annotated_df.withColumn(
        text_column, expr(f"if(size(spans) = 0, {quoted(text_column)}, {redacted})")
    )
