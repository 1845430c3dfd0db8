"""Detect and redact PII using only native Spark expressions, without a shuffle.

Strict rules find unambiguous PII. High-recall patterns generate additional candidate spans, which
boosted trees score on format and context features. A candidate is accepted if its calibrated
probability reaches the threshold for its kind. The trees are trained on a bounded sample and then
compiled to SQL.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.llm.boosting import BoostedTrees, fit_boosted_trees
from afterdesk.llm.columns import bind_once, prefix_scan, unique_column_name
from afterdesk.llm.fitting import sigmoid
from afterdesk.llm.pii_examples import generate_synthetic_annotations
from afterdesk.llm.pii_spans import (
    CANDIDATE_KINDS,
    KINDS,
    find_candidate_spans,
    find_rule_spans,
)

DEFAULT_MAX_CANDIDATES = 20_000

_NUM_SYNTHETIC_SENTENCES = 8_000
_MAX_TREES, _TREE_DEPTH = 60, 5
_CALIBRATION_FOLDS = 3
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
_FALSE_NEGATIVE_COST = 2


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling coefficients and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps the coefficients finite."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return coefficients


def _find_min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""

    def compute_cost(threshold: float) -> tuple[int, float]:
        predictions = probabilities >= threshold
        cost = (
            _FALSE_NEGATIVE_COST * (labels & ~predictions).sum()
            + (predictions & ~labels).sum()
        )
        return cost, abs(threshold - 1 / (1 + _FALSE_NEGATIVE_COST))

    return min((step / 20 for step in range(2, 19)), key=compute_cost)


def train_detector(
    annotated_df: DataFrame, max_candidates: int = DEFAULT_MAX_CANDIDATES
) -> PiiDetector:
    """Train on up to ``max_candidates`` candidates from rows of ``text`` and labelled ``spans``.

    A candidate is positive if a labelled span has the same kind and offsets. Candidates from a
    third of the texts are held out from training and used for calibration and threshold selection.
    """
    is_positive = F.array_contains(
        "spans", F.struct("kind", "start", "end")
    ).eqNullSafe(True)
    rows = (
        annotated_df.select(
            "spans", "text", F.inline(find_candidate_spans(F.col("text")))
        )
        .select(
            F.xxhash64("text").alias("place"), "start", "kind", "features", is_positive
        )
        .orderBy("place", "start", "kind", "features")
        .limit(max_candidates)
        .collect()
    )
    is_holdout = np.array([row.place % _CALIBRATION_FOLDS == 0 for row in rows])
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("the annotated texts hold too few candidates")
    _, _, kinds, features, labels = map(np.array, zip(*rows))
    train_labels = labels[~is_holdout].astype(float)
    trees = fit_boosted_trees(
        features[~is_holdout],
        train_labels,
        np.ones_like(train_labels),
        _MAX_TREES,
        _TREE_DEPTH,
    )
    kinds, labels = kinds[is_holdout], labels[is_holdout]
    margins = trees.margins(features[is_holdout])
    slope, intercept = _calibrate(margins, labels).tolist()
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind]
        )
        for kind in CANDIDATE_KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def default_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on synthetic sentences, for corpora without annotations."""
    return train_detector(
        generate_synthetic_annotations(spark, _NUM_SYNTHETIC_SENTENCES)
    )


def _sortable_span(span: Column, probability: Column, certain: bool) -> Column:
    """Wrap a span in sort keys: start, then longest, certain and most probable first."""
    fields = [span[name].alias(name) for name in ("kind", "start", "end")]
    scored_span = F.struct(
        *fields, probability.alias("probability"), F.lit(certain).alias("certain")
    )
    return F.struct(
        span["start"],
        -span["end"],
        F.lit(not certain),
        -probability,
        scored_span.alias("it"),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    return bind_once(_running_max_end(spans), filter_spans)


def _with_spans(documents: DataFrame, detector: PiiDetector, name: str) -> DataFrame:
    margin_sql = detector.trees.margin_sql("x")
    log_odds_sql = f"{detector.slope!r}D * ({margin_sql}) + {detector.intercept!r}D"
    probabilities = F.expr(
        f"transform({name}.features, x -> 1 / (1 + exp(-({log_odds_sql}))))"
    )
    kinds, threshold_values = map(list, zip(*detector.thresholds.items()))
    thresholds = F.map_from_arrays(F.lit(kinds), F.lit(threshold_values))
    accepted_spans = F.filter(
        F.zip_with(
            name,
            probabilities,
            lambda span, probability: _sortable_span(span, probability, certain=False),
        ),
        lambda span: span["it"]["probability"] >= thresholds[span["it"]["kind"]],
    )
    text = F.col("text")
    rule_spans = F.transform(
        find_rule_spans(text),
        lambda span: _sortable_span(span, F.lit(1.0), certain=True),
    )
    spans = bind_once(
        F.sort_array(F.concat(rule_spans, accepted_spans))["it"], _drop_nested_spans
    )
    return documents.withColumn(name, find_candidate_spans(text)).withColumn(
        name, spans
    )


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, ordered by position.

    Each span includes a ``probability`` and a ``certain`` flag that marks rule matches. Rule
    matches are always kept; a candidate is kept if it meets its threshold and is not nested in
    another span. A null or empty text has no spans. Rows are processed independently, so null IDs
    and duplicate rows are preserved. Other columns are ignored, and empty input produces empty
    output.
    """
    return _with_spans(documents.select("doc_id", "text"), detector, "spans").drop(
        "text"
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    # Use fixed-width UTF-32: each UTF-8 slice scans from the start, which is quadratic overall.
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")

    def build_redacted_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(context["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(byte_order_mark, segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string(
                "[%s]", F.upper(F.replace(span["kind"], F.lit("other_")))
            )
            prev_end = context["covered"][i]
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(context["covered"][F.size(spans)], F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    context = F.struct(
        utf32_text.alias("wide"), _running_max_end(spans).alias("covered")
    )
    return F.when(F.size(spans) > 0, bind_once(context, build_redacted_text)).otherwise(
        text
    )


def redact_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Everything else is
    preserved, including null texts and duplicate rows. Empty input produces empty output.
    """
    spans_col = unique_column_name(documents, "spans")
    redacted_text = bind_once(
        F.col(spans_col), lambda spans: _redact_spans(F.col("text"), spans)
    )
    return (
        _with_spans(documents, detector, spans_col)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by ``KINDS`` order, then start."""

    def build_entry(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(rank, span["start"], label.alias("label"))

    return F.array_join(F.sort_array(F.transform(spans, build_entry))["label"], ",")
