"""PII detection and redaction using gradient boosting over candidate spans.

Candidate generators produce overlapping spans, boosted trees score each on its format and context,
and a calibrated threshold per kind selects the spans to redact. Base spans are always redacted.

Detection is a single projection of Spark SQL expressions: no Python runs on the executors and
nothing is shuffled. Training collects counts of feature vectors from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.text import let, literal, quoted
from ledgerkit.llm.boosting import BoostedTrees, fit_platt_scaling
from ledgerkit.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    find_candidates,
    feature_vector,
    prefix_scan,
)
from ledgerkit.llm.training import sigmoid
from ledgerkit.operators.columns import with_column_evaluated_once
from ledgerkit.session import unique_name

_KIND_NAMES = f"array({', '.join(map(literal, PII_KINDS))})"


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with their calibration (slope, offset) and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``pii_spans``, and ``redacted_text`` with spans replaced by tags such as ``[EMAIL]``.

        Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``base``
        flag and a ``probability``. Spans are sorted by kind, in ``PII_KINDS`` order, then by start.
        They may overlap, but a non-base span is dropped if another span covers it. Ties between
        spans with the same range go to a base span, then to the higher probability.

        Null and empty texts have no spans and are returned unchanged. Long texts are not truncated.
        Duplicate rows are preserved, existing columns with the same names are overwritten, and
        empty input returns no rows.
        """
        text = f"make_valid_utf8(string({quoted(text_column)}))"
        spans_column = unique_name("spans")
        fields = "span.start, span.end, span.base, span.probability"
        sorted_spans = f"sort_array(transform({spans_column}, span -> struct(span.kind, {fields})))"
        output_span = f"struct({_KIND_NAMES}[span.kind] AS kind, {fields})"
        return (
            with_column_evaluated_once(
                docs, self._spans(f"coalesce({text}, '')"), spans_column
            )
            .withColumns(
                {
                    "pii_spans": F.expr(
                        f"transform({sorted_spans}, span -> {output_span})"
                    ),
                    "redacted_text": F.expr(
                        f"if(size({spans_column}) = 0, {text}, {_redact_spans(text, spans_column)})"
                    ),
                }
            )
            .drop(spans_column)
        )

    def _spans(self, text: str) -> str:
        """Build the SQL expression for the accepted spans, sorted by start.

        Each span's ``covered`` field is the maximum end offset of the preceding spans.
        """
        slope, offset = self.calibration
        log_odds = let(
            "features", feature_vector(), self.trees.log_odds_sql("features")
        )
        calibrated = f"1 / (1 + exp(-({slope!r}D * {log_odds} + {offset!r}D)))"
        scored = let(
            "probability",
            f"if(candidate.base, 1D, {calibrated})",
            """struct(candidate.start, -candidate.end AS longest_first,
                NOT candidate.base AS base_first, -probability AS likeliest_first,
                candidate.kind, candidate.end, candidate.base, probability)""",
        )
        thresholds = ", ".join(f"{self.thresholds[kind]!r}D" for kind in PII_KINDS)
        accepted = (
            f"sort_array(filter(transform({find_candidates(text)}, candidate -> {scored}),"
            f" span -> span.base OR span.probability > array({thresholds})[span.kind]))"
        )
        with_coverage = """transform(accepted, (span, place) -> struct(
            span.kind, span.start, span.end, span.base, span.probability,
            if(place = 0, 0, reach[place - 1]) AS covered))"""
        uncovered = (
            f"filter({with_coverage}, span -> span.base OR span.end > span.covered)"
        )
        running_max_end = prefix_scan(
            "transform(accepted, span -> span.end)", "greatest({}, {})"
        )
        return let("accepted", accepted, let("reach", running_max_end, uncovered))


def train_detector(
    examples: DataFrame, *, max_rows: int = 20_000, precision: float = 0.98
) -> PiiDetector:
    """Fit a detector on at most ``max_rows`` texts with ground-truth ``spans`` (kind, start, end).

    A candidate is a positive example if it exactly matches a ground-truth span. A quarter of the
    texts is held out to calibrate the scores and to find, per kind, the lowest threshold of at
    least 0.5 that achieves ``precision``. A kind that never achieves it, for instance for lack of
    examples, yields only base spans. Null texts and null span lists are treated as empty.
    """
    texts = examples.selectExpr("coalesce(text, '') AS text", "spans")
    sample = (
        texts.orderBy(F.xxhash64("text")).limit(max_rows).repartition(F.col("text"))
    )
    is_positive = (
        f"exists(spans, span -> span.kind = {_KIND_NAMES}[candidate.kind]"
        " AND span.start = candidate.start AND span.end = candidate.end)"
    )
    feature_counts = (
        sample.selectExpr("*", f"explode({find_candidates('text')}) AS candidate")
        .filter("NOT candidate.base")
        .selectExpr(
            "int(pmod(hash(text), 4) = 0) AS held_out",
            f"int(coalesce({is_positive}, false)) AS truth",
            f"{feature_vector()} AS features",
        )
        .groupBy("held_out", "truth", "features")
        .count()
    )
    dataset = sorted(
        [split, label, count, *vector]
        for split, label, vector, count in feature_counts.collect()
    )
    dataset = np.array(dataset, int).reshape(-1, 3 + len(FEATURES))
    train = dataset[dataset[:, 0] == 0]
    held_out = dataset[dataset[:, 0] == 1]
    trees = BoostedTrees.fit(train[:, 3:], train[:, 1], train[:, 2])

    labels = held_out[:, 1]
    counts = held_out[:, 2]
    features = held_out[:, 3:]
    slope, offset = fit_platt_scaling(trees.log_odds(features), labels, counts)
    probabilities = sigmoid(slope * trees.log_odds(features) + offset)
    kinds = features[:, list(FEATURES).index("kind")]
    thresholds = {
        kind: _select_threshold(
            probabilities, labels, counts * (kinds == kind_index), precision
        )
        for kind_index, kind in enumerate(PII_KINDS)
    }
    return PiiDetector(trees, (slope, offset), thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, counts: np.ndarray, precision: float
) -> float:
    for threshold in (percent / 100 for percent in range(50, 100)):
        accepted = counts * (probabilities > threshold)
        if accepted.any() and accepted @ labels >= precision * accepted.sum():
            return threshold
    return 1.0


def _redact_spans(text: str, spans: str) -> str:
    """Build SQL that replaces spans with their tags, using UTF-32 for constant-time indexing."""

    def slice_text(start: str, length: str) -> str:
        # Prepend a byte order mark so the decoder does not strip one at the start of the slice.
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, {length})), 'UTF-32')"

    gap = slice_text("span.covered", "4 * greatest(span.start - span.covered, 0)")
    tag = f"'[' || upper({_KIND_NAMES}[span.kind]) || ']'"
    tagged = f"if(span.end > span.covered, {gap} || {tag}, '')"
    suffix = slice_text(f"array_max({spans}.end)", "length(wide)")
    joined = f"array_join(transform({spans}, span -> {tagged}), '') || {suffix}"
    return let("wide", f"encode({text}, 'UTF-32')", joined)
