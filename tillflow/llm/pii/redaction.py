"""PII candidate scoring, span selection and redaction, all within the scan stage (no shuffle)."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillflow.llm.batches import with_computed_columns
from tillflow.llm.pii.boosting import Tree, fit_calibration, fit_trees
from tillflow.llm.pii.examples import LabelledText, generate_synthetic_examples
from tillflow.llm.pii.features import features
from tillflow.llm.pii.patterns import (
    CERTAIN_KINDS,
    CANDIDATE_KINDS,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    find_candidate_lines,
)

_KIND_ORDER = {
    kind: index for index, kind in enumerate((*CERTAIN_KINDS, *CANDIDATE_KINDS))
}
_CANDIDATES_PER_BATCH = 4096
_SYNTHETIC_EXAMPLES = 9000


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted ``trees``, their margin ``calibration``, and per-kind probability ``thresholds``."""

    trees: list[Tree]
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[LabelledText], precision: float = 0.95
    ) -> SpanModel:
        """Fit the trees on two thirds of the examples, and calibrate them on the rest.

        Each kind's threshold is the lowest score, at least 0.5, at which the held-out candidates reach the
        target ``precision``. Kinds that never reach the target are not redacted.
        """
        train_features, train_labels, _ = _labelled_candidates(
            example for index, example in enumerate(examples) if index % 3
        )
        holdout_features, holdout_labels, kinds = _labelled_candidates(examples[::3])
        if not len(train_features) or not len(holdout_features):
            raise ValueError("the labelled texts hold too few candidates to learn from")
        trees = fit_trees(train_features, train_labels)
        margins = sum(tree.predict(holdout_features) for tree in trees)
        calibration = fit_calibration(margins, holdout_labels)
        scores = np.interp(margins, *calibration)
        thresholds = {
            kind: _threshold_for_precision(
                scores[kinds == kind], holdout_labels[kinds == kind], precision
            )
            for kind in CANDIDATE_KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans in each text, sorted by kind and then by position."""
        lines = [
            (index, *line)
            for index, text in enumerate(texts)
            for line in find_candidate_lines(text)
        ]
        rule_based: list[list[Span]] = [[] for _ in texts]
        accepted: list[list[Span]] = [[] for _ in texts]
        for index, start, end in lines:
            rule_based[index] += find_rule_based_spans(texts[index], start, end)
        candidates = (
            (index, candidate)
            for index, start, end in lines
            for candidate in find_candidate_spans(texts[index], start, end)
        )
        for index, span in self._accept(texts, candidates):
            accepted[index].append(span)
        return list(map(_select_spans, texts, rule_based, accepted))

    def _accept(
        self, texts: Sequence[str], candidates: Iterator[tuple[int, Span]]
    ) -> Iterator[tuple[int, Span]]:
        while batch := list(itertools.islice(candidates, _CANDIDATES_PER_BATCH)):
            feature_matrix = np.array(
                [features(texts[index], span) for index, span in batch], float
            )
            scores = np.interp(
                sum(tree.predict(feature_matrix) for tree in self.trees),
                *self.calibration,
            )
            for (index, span), score in zip(batch, scores.tolist(), strict=True):
                if score >= self.thresholds[span.kind]:
                    yield index, span._replace(score=score)


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``pii_spans``, sorted by kind and position, and ``redacted``, with spans replaced by tags like [EMAIL].

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
    detected. The ``model`` adds obfuscated emails, local phone numbers, national IDs, account numbers, IPv6
    addresses, birth dates and secrets; by default, it is trained on synthetic examples. Offsets are in code
    points, with the end exclusive. Spans of different kinds may overlap, in which case they share one tag.

    Null or empty text yields no spans and an empty ``redacted``. Rows are processed independently.
    """
    model = model or default_model()

    def redact_batch(batch: pa.Array) -> list[list]:
        texts = batch.fill_null("").to_pylist()
        spans = model.find(texts)
        return [spans, list(map(_redact_spans, texts, spans))]

    output_schema = "pii_spans array<struct<kind: string, start: long, end: long, score: double>>, redacted string"
    return with_computed_columns(docs, text_col, redact_batch, output_schema)


def fit_span_model(
    labelled_docs: DataFrame, precision: float = 0.95, max_texts: int = 20_000
) -> SpanModel:
    """Fit a model on up to ``max_texts`` rows of ``text`` and ``spans`` (structs of ``kind``, ``start``, ``end``)."""
    valid_docs = labelled_docs.filter("text IS NOT NULL AND spans IS NOT NULL").select(
        "text", "spans"
    )
    num_buckets = max(valid_docs.count() // (2 * max_texts), 1)
    sample = (
        valid_docs.filter(pmod(F.hash("text"), lit(num_buckets)) == 0)
        .orderBy(xxhash64("text"))
        .limit(max_texts)
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample.collect()
    ]
    return SpanModel.fit(examples, precision)


@functools.cache
def default_model() -> SpanModel:
    """Return the model trained on synthetic examples. It is deterministic and independent of the corpus."""
    return SpanModel.fit(list(generate_synthetic_examples(_SYNTHETIC_EXAMPLES)))


def _labelled_candidates(
    examples: Iterable[LabelledText],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and kinds of all candidates. Only exact matches of a labelled span are positive."""
    feature_vectors, labels, kinds = [], [], []
    for text, spans in examples:
        for span in (
            candidate
            for line in find_candidate_lines(text)
            for candidate in find_candidate_spans(text, *line)
        ):
            feature_vectors.append(features(text, span))
            labels.append(span in spans)
            kinds.append(span.kind)
    return np.array(feature_vectors, float), np.array(labels, float), np.array(kinds)


def _threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    thresholds = (
        np.unique(np.append(scores[scores > 0.5], 0.5)) if (scores > 0.5).any() else ()
    )
    return next(
        (
            float(threshold)
            for threshold in thresholds
            if labels[scores >= threshold].mean() >= precision
        ),
        np.inf,
    )


def _select_spans(text: str, certain: list[Span], accepted: list[Span]) -> list[Span]:
    """Keep all rule-based spans, then add accepted spans by descending score, skipping any already fully covered."""
    selected = []
    covered = bytearray(len(text) if accepted else 0)
    for span in [
        *certain,
        *sorted(accepted, key=lambda s: (-s.score, s.start - s.end)),
    ]:
        if span.kind in CERTAIN_KINDS or covered.find(0, span.start, span.end) >= 0:
            selected.append(span)
            if accepted:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(selected, key=lambda s: (_KIND_ORDER[s.kind], s.start))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
