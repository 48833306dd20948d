"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Spans that match a strict format are always redacted. Looser patterns generate many more candidates,
such as spelled-out addresses or phone numbers without a country code. Boosted trees score these by
format and context, and candidates that meet the calibrated threshold for their kind are also
redacted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallywatch.llm.batches import slice_batches, to_strings
from tallywatch.llm.boosting import BoostedTrees
from tallywatch.llm.fitting import minimise, sigmoid
from tallywatch.llm.frames import pack_row, unpack_row
from tallywatch.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    extract_span_features,
    strict_spans,
)
from tallywatch.llm.text import text_or_empty

CANDIDATE_BATCH_SIZE = 20_000
CALIBRATION_FOLDS = 4
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "strict": pa.bool_(),
    }
)
REDACTION_TYPE = pa.struct({"spans": pa.list_(SPAN_TYPE), "redacted": pa.string()})
EXAMPLE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "label": pa.bool_(),
        "row": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with Platt scaling and a decision threshold per PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))

    def accepted(self, texts: Sequence[str]) -> list[dict[Span, float]]:
        """Return each text's candidates that meet their threshold, with their probabilities."""
        accepted: list[dict[Span, float]] = [{} for _ in texts]
        candidates = (
            (n, span)
            for n, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(itertools.islice(candidates, CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_span_features(texts[n], span) for n, span in batch], np.float32
            )
            for (n, span), probability in zip(
                batch, self.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[n][span] = probability
        return accepted


def fit_detector(
    annotated_docs: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 50_000,
) -> PiiDetector:
    """Train a detector on texts whose ``spans`` (``kind``, ``start``, ``end``) label all their PII.

    ``generate_synthetic_examples`` produces such texts. Training uses at most ``max_candidates``
    candidates, sampled by text hash. A quarter of the texts are held out to calibrate the
    probabilities (Platt, 1999) and to select, for each kind, the lowest threshold of at least 0.5
    that meets ``target_precision``. Null ``spans`` are treated as empty. Raises ``ValueError`` if
    there is too little data to train and calibrate.
    """
    texts_df = annotated_docs.select(
        F.xxhash64("text").alias("draw"), text_or_empty().alias("text"), "spans"
    )
    examples_df = texts_df.mapInArrow(
        _label_candidates, from_arrow_schema(EXAMPLE_SCHEMA)
    )
    sample = examples_df.sort(*EXAMPLE_SCHEMA.names).limit(max_candidates).toArrow()
    is_holdout = sample["draw"].to_numpy() % CALIBRATION_FOLDS == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "the annotated texts have too few candidates to fit and calibrate on"
        )
    features = pc.list_flatten(sample["row"]).to_numpy().reshape(len(sample), -1)
    labels, kinds = sample["label"].to_numpy().astype(float), sample["kind"].to_numpy()

    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = _calibrate(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in each ``text`` with ``<KIND>`` placeholders, and add the detected ``spans``.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets into the original text, a
    ``probability``, and a ``strict`` flag that is true if it matched on format alone. Spans are
    sorted by kind, then by start, and overlapping spans are merged into one placeholder. A null
    text stays null and has no spans. Detection depends only on the text, so duplicate rows get
    the same result.
    """

    @F.arrow_udf(from_arrow_type(REDACTION_TYPE))
    def redact_texts(column: pa.Array) -> pa.Array:
        redactions = []
        for batch in slice_batches([pa.record_batch({"text": column})]):
            texts = to_strings(batch["text"])
            redactions += map(_build_redaction, texts, detector.accepted(texts))
        return pa.array(redactions, REDACTION_TYPE)

    rows_df = pack_row(docs, redact_texts(text_or_empty()).alias("finding"))
    redacted_text = F.coalesce("finding.redacted", "row.text")
    return unpack_row(rows_df, {"text": redacted_text, "spans": F.col("finding.spans")})


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        examples = []
        records = zip(
            batch["draw"].to_pylist(),
            to_strings(batch["text"]),
            batch["spans"].to_pylist(),
        )
        for text_hash, text, annotations in records:
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in annotations or ()
            }
            true_spans.update(strict_spans(text))
            for span in find_candidate_spans(text):
                features = np.array(extract_span_features(text, span), np.float32)
                examples.append(
                    dict(
                        zip(
                            EXAMPLE_SCHEMA.names,
                            (text_hash, span.kind, span in true_spans, features),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(examples, EXAMPLE_SCHEMA)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, using label smoothing to keep them finite."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    initial_params = np.array([1.0, 0.0])
    return minimise(
        lambda params: (sigmoid(design_matrix @ params) - targets) @ design_matrix,
        initial_params,
        300,
        0.05,
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold that meets ``target_precision`` on the held-out candidates."""
    thresholds = sigmoid(np.arange(0, 12, 0.25))
    predictions = probabilities >= thresholds[:, None]
    return float(
        thresholds[
            predictions @ labels >= target_precision * predictions.sum(axis=1)
        ].min(initial=1.0)
    )


def _build_redaction(text: str, accepted: Mapping[Span, float]) -> dict:
    """Combine strict spans with accepted candidates, and return the spans and the redacted text.

    Overlapping candidates are resolved in favour of the highest probability. Candidates that are
    fully covered by strict spans are skipped.
    """
    strict_matches = strict_spans(text)
    if not strict_matches and not accepted:
        return {"spans": [], "redacted": None}
    spans = [
        {**span._asdict(), "probability": 1.0, "strict": True}
        for span in strict_matches
    ]
    strict_mask, model_mask = np.zeros((2, len(text)), bool)
    for span in strict_matches:
        strict_mask[span.start : span.end] = True
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span.start - span.end, span)
    ):
        span_slice = slice(span.start, span.end)
        if not model_mask[span_slice].any() and not strict_mask[span_slice].all():
            model_mask[span_slice] = True
            spans.append(
                {**span._asdict(), "probability": accepted[span], "strict": False}
            )
    spans.sort(
        key=lambda span: (PII_KINDS.index(span["kind"]), span["start"], span["end"])
    )
    return {"spans": spans, "redacted": _redact_spans(text, spans)}


def _redact_spans(text: str, spans: Iterable[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
