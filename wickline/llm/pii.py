"""Detect and redact PII by classifying candidate spans with boosted trees.

Generators produce candidate spans, which may overlap. Well-formed email addresses, IPv4 addresses,
card numbers and international phone numbers are always treated as PII. Other candidates are scored
on format and context, then filtered by a per-kind threshold. The trees compile to one SQL
expression, so a corpus is scanned in a single pass in the JVM, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.boosting import Classifier, BoostingParams, fit_classifier
from wickline.llm.frames import bounded_sample, sql_let, save
from wickline.llm.pii_candidates import (
    KINDS,
    N_FEATURES,
    candidates_sql,
    prefix_scan_sql,
)

MAX_TRAINING_SPANS = 50_000

_FOLDS = 3
_BOOSTING_PARAMS = BoostingParams(n_trees=24, depth=4)
_UNREACHABLE_THRESHOLD = 2.0

# Maximum end offset of the spans preceding each ``selected`` span, followed by the overall maximum.
_COVERED_END_SQL = (
    f"concat(array(0L), {prefix_scan_sql('selected.byte_end', 'greatest(a, b)')})"
)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier and its probability threshold for each of ``KINDS``."""

    classifier: Classifier
    thresholds: tuple[float, ...]


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``precision`` on held-out spans."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return threshold
    return _UNREACHABLE_THRESHOLD


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.95,
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> SpanModel:
    """Train a span model on at most ``max_training_spans`` candidates from annotated texts.

    ``examples`` has ``text`` and ``spans``, each span with ``start`` and ``end`` in code points. A
    candidate is labelled positive if it lies within an annotated span. A kind with no positive
    candidates is never selected.
    """
    span = F.col("span")
    is_positive = F.exists(
        "spans", lambda s: (s.start <= span.start) & (span.end <= s.end)
    )
    candidates = save(
        examples.select(
            "text", "spans", F.explode(F.expr(candidates_sql("text"))).alias("span")
        )
        .filter(~span.certain)
        .select(
            span.features.alias("features"),
            F.coalesce(is_positive.cast("int"), F.lit(0)).alias("label"),
            span.rank.alias("rank"),
            F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold"),
            F.xxhash64("text", span.start, span.rank).alias("draw"),
        )
    )
    sample = bounded_sample(
        candidates, F.col("draw"), max_training_spans, candidates.count()
    )
    rows = sample.collect()
    features = np.array([row["features"] for row in rows]).reshape(-1, N_FEATURES)
    labels, ranks, folds = np.array([row[1:4] for row in rows], int).reshape(-1, 3).T
    classifier, held_out = fit_classifier(features, labels, folds, _BOOSTING_PARAMS)
    kind_masks = (ranks == rank for rank in range(len(KINDS)))
    thresholds = tuple(
        _threshold(held_out[mask], labels[mask], precision) for mask in kind_masks
    )
    return SpanModel(classifier, thresholds)


def _selection_sql(candidates: str, model: SpanModel) -> str:
    inputs = [f"features[{index}]" for index in range(N_FEATURES)]
    probability = sql_let(
        model.classifier.probability_sql("margin"),
        features="span.features",
        margin=model.classifier.margin_sql(inputs),
    )
    scored = f"""transform({candidates}, span -> named_struct(
        'start', span.start, 'rank', span.rank, 'end', span.end, 'kind', span.kind,
        'byte_start', span.byte_start, 'byte_end', span.byte_end, 'certain', span.certain,
        'probability', if(span.certain, 1D, {probability})))"""
    thresholds = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    is_selected = f"span.certain OR span.probability >= array({thresholds})[span.rank]"
    return sql_let(
        "filter(selected, (span, i) -> span.certain OR span.byte_end > covered[i])",
        selected=f"sort_array(filter({scored}, span -> {is_selected}))",
        covered=_COVERED_END_SQL,
    )


def with_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of the PII detected in the full ``text``, sorted by start and kind.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``byte_start``,
    ``byte_end``, ``probability`` and ``certain`` (true if selected on format alone). Spans may
    overlap, but an uncertain span contained in an earlier one is dropped. A null or empty text has
    no spans. An existing ``spans`` column is replaced; other columns and duplicate rows are kept.
    """
    with_candidates = documents.withColumn("spans", F.expr(candidates_sql("text")))
    return with_candidates.withColumn("spans", F.expr(_selection_sql("spans", model)))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Spans come from ``with_personal_data``. Overlapping spans are merged and use the first span's
    placeholder. A null text stays null, and other columns are unchanged.
    """
    prefix = (
        "string(substr(bytes, int(covered[i]) + 1, int(span.byte_start - covered[i])))"
    )
    segment = f"if(span.byte_start < covered[i], '', concat({prefix}, '[', upper(span.kind), ']'))"
    suffix = "string(substr(bytes, int(element_at(covered, -1)) + 1))"
    redaction_sql = sql_let(
        f"concat(array_join(transform(selected, (span, i) -> {segment}), ''), {suffix})",
        bytes="binary(text)",
        covered=_COVERED_END_SQL,
    )
    redacted = F.expr(
        sql_let(f"if(size(selected) = 0, text, {redaction_sql})", selected="spans")
    )
    with_spans = with_personal_data(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return with_spans.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")
