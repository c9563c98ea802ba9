"""PII detection and redaction. The corpus is processed with built-in Spark functions only, without a shuffle.

Strict patterns with checksums produce the base spans, which are always reported. Loose patterns generate
many more, overlapping candidates. Boosted trees score the candidates on format and context, and a per-kind
threshold, calibrated on held-out examples, selects the ones to add.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    exists,
    expr,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from curarium.functions.sql import quote, unique_column_name
from curarium.llm.boosting import BoostedTrees
from curarium.llm.personal_candidates import (
    KINDS,
    find_base_spans,
    find_candidate_spans,
)
from curarium.llm.spans import (
    let,
    null_as_empty,
    replace_spans,
    prefix_scan,
    sort_spans,
    span,
)


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and the minimum probability for selecting a candidate of each kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the threshold with the best F1 among those meeting ``min_precision``, taking the middle one on ties."""
    thresholds = np.arange(1, 100) / 100
    selected = probabilities >= thresholds[:, None]
    true_positives = (selected & labels).sum(axis=1)
    n_selected = selected.sum(axis=1)
    scores = np.where(
        true_positives >= min_precision * n_selected,
        true_positives / np.maximum(n_selected + labels.sum(), 1),
        0,
    )
    best = thresholds[scores == scores.max()]
    return float(best[len(best) // 2]) if scores.any() else float("inf")


def train_span_model(
    labelled_df: DataFrame, min_precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Train a span model on rows of ``text`` and ground-truth ``spans``, each ``(start, end, kind)``.

    A candidate is labelled positive if it exactly matches a ground-truth span. The trees are fitted on two
    thirds of the texts, and the rest are held out to calibrate probabilities and thresholds. A kind that never
    reaches ``min_precision`` on the held-out set is never selected, so empty training data yields only base spans.

    Args:
        max_candidates: Maximum size of the training sample, which is selected by hash.
    """
    text = null_as_empty("text")
    candidates_df = labelled_df.select(
        "spans", xxhash64(text).alias("draw"), inline(find_candidate_spans(text))
    )
    span_cols = [col(name) for name in ("start", "end", "kind")]
    is_match = exists(
        "spans", lambda s: struct(s["start"], s["end"], s["kind"]) == struct(*span_cols)
    )
    examples_df = candidates_df.select(
        "draw", *span_cols, "features", is_match.alias("label")
    )
    sample = examples_df.orderBy("draw", *span_cols).take(max_candidates)
    if not sample:
        return SpanModel(BoostedTrees((0.0,)), dict.fromkeys(KINDS, float("inf")))

    text_hashes, _, _, kinds, features, labels = map(
        np.array, zip(*sample, strict=True)
    )
    labels, held_out = labels.astype(bool), text_hashes % 3 == 0
    trees = BoostedTrees.fit(
        features[~held_out], labels[~held_out], tree_count=60, depth=5
    )
    trees = trees.calibrated(features[held_out], labels[held_out])
    probabilities = trees.probabilities(features)
    masks_by_kind = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], min_precision)
        for kind, mask in masks_by_kind.items()
    }
    return SpanModel(trees, thresholds)


def _kind_index(span_col: Column) -> Column:
    return array_position(lit(KINDS), span_col["kind"]).cast("int") - 1


def _drop_covered_spans(spans: Column) -> Column:
    """Drop non-base spans contained in a base span, a longer span or a higher-scoring span with the same bounds."""

    def filter_uncovered(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda s, i: s["is_base"] | (i == 0) | (s["end"] > get(max_ends, i - 1)),
        )

    outermost_first = sort_spans(
        spans, lambda s: [s["start"], -s["end"], ~s["is_base"], -s["score"]]
    )
    return let(
        outermost_first,
        lambda sorted_spans: let(
            prefix_scan(greatest, sorted_spans["end"]),
            lambda max_ends: filter_uncovered(sorted_spans, max_ends),
        ),
    )


def find_personal_data(
    documents: DataFrame,
    model: SpanModel,
    text_col: str = "text",
    output_col: str = "personal_data",
) -> DataFrame:
    """Add a column of spans ``(start, end, kind, score, is_base)``, ordered by kind and then by start.

    Base spans have score 1 and are always kept, even if they overlap. Each input row produces one output row,
    including duplicates, and null or empty text has no spans. An existing ``output_col`` is overwritten, and
    empty input gives empty output. Very long texts are scanned whole, using a few times their size in memory.
    """
    text = null_as_empty(col(quote(text_col)))
    thresholds = lit([model.thresholds[kind] for kind in KINDS])

    def with_score(span_col: Column, score: Column, is_base: bool) -> Column:
        return span(
            span_col["start"],
            span_col["end"],
            span_col["kind"],
            score=score,
            is_base=lit(is_base),
        )

    candidates_col = unique_column_name(
        "_candidate_spans", [*documents.columns, output_col]
    )
    scores = expr(
        f"transform({candidates_col}.features, features -> {model.trees.as_sql('features')})"
    )
    candidates = zip_with(
        candidates_col, scores, lambda s, score: with_score(s, score, False)
    )
    selected = F.filter(candidates, lambda s: s["score"] >= thresholds[_kind_index(s)])
    base_spans = transform(
        find_base_spans(text), lambda s: with_score(s, lit(1.0), True)
    )
    spans = sort_spans(
        _drop_covered_spans(concat(base_spans, selected)),
        lambda s: [_kind_index(s), s["start"]],
    )
    return (
        documents.withColumn(candidates_col, find_candidate_spans(text))
        .withColumn(output_col, spans)
        .drop(candidates_col)
    )


def redact_personal_data(
    documents: DataFrame,
    model: SpanModel,
    text_col: str = "text",
    mask: str = "<PERSONAL>",
) -> DataFrame:
    """Replace spans found by :func:`find_personal_data` with ``mask``. Null texts and other columns are unchanged."""
    spans_col = unique_column_name("_personal_spans", documents.columns)
    annotated_df = find_personal_data(documents, model, text_col, spans_col)
    return annotated_df.withColumn(
        text_col, replace_spans(col(quote(text_col)), col(spans_col), mask)
    ).drop(spans_col)
