"""Toxicity scoring for documents, using ordinal regression on word and stem features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import (
    TokenizedTexts,
    to_list_array,
    find_run_starts,
    slice_batches,
    rolling_hashes,
)
from tallywatch.llm.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    pack_row,
    store,
    unpack_row,
)
from tallywatch.llm.ordinal import OrdinalRegression
from tallywatch.llm.text import text_or_empty

STEM_LENGTHS = (3, 5, 7)
# Each term has three binary features: present, repeated, and frequency above 1 / DENSE_WORDS.
LEVELS, DENSE_WORDS = 3, 200
# Chi-squared critical value for p = 0.001 with one degree of freedom.
CHI2_CRITICAL_VALUE = 10.83
# Minimum ratio of a feature's rate in toxic texts to its rate in clean texts.
MIN_LIFT = 4
SIGNATURE_WORDS = 5
PREDICTION_SCHEMA = "severity double, toxic_probability double, grade int"


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression over a vocabulary of ``terms``: lowercase words and ``*``-suffixed stems."""

    terms: pa.Array
    regression: OrdinalRegression

    def judge(self, texts: pa.Array) -> pa.StructArray:
        probs = self.regression.probabilities(
            *_build_incidence_matrix(texts, self.terms)[:2], len(texts)
        )
        grades = self.regression.grades
        median_idx = (np.cumsum(probs, axis=1) < 0.5).sum(axis=1)
        return pa.StructArray.from_arrays(
            [probs @ grades, probs @ (grades > 0), grades[median_idx].astype(np.int32)],
            ["severity", "toxic_probability", "grade"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    num_toxic_grades: int = 3,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train a model on ``labels``, which map ``doc_id`` to ``grade`` (0 is clean, higher is worse).

    Binary labels carry no severity, so an initial fit ranks the toxic documents by score and bins
    them into ``num_toxic_grades`` quantiles, which become the grades for a second fit. Pass 1 to
    keep the binary labels.

    Training uses at most ``max_examples`` labels, sampled by hash, and the ``max_features``
    features most significantly associated with toxic texts. ``penalty`` shrinks weak weights to
    zero. Exact and near duplicates with the same grade are deduplicated, so that their unrelated
    words are not learned as toxic.

    Labels containing nulls are ignored, and the highest grade is used if an id has several. If the
    labels contain only one grade, the model always predicts it; with no labels, it predicts 0.
    """
    max_grades = (
        labels.dropna(subset=["doc_id", "grade"]).groupBy("doc_id").agg(F.max("grade"))
    )
    sample = (
        max_grades.toDF("doc_id", "grade")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    if max_examples * ROW_BYTES <= BROADCAST_BYTES:
        sample = F.broadcast(sample)
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.select(
        F.col("grade").cast("int"), _strip_punctuation().alias("text")
    )
    signature = F.arrow_udf(_minhash_signatures, "long")("text")
    duplicate_groups = examples.withColumn("signature", signature).groupBy(
        "grade", "signature"
    )
    examples = store(duplicate_groups.agg(F.min("text").alias("text")), "examples")
    terms, selected_features = _select_features(examples, max_features)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, features, _ = _build_incidence_matrix(batch["text"], terms)
            mask = np.isin(features, selected_features)
            features = to_list_array(
                features[mask].astype(np.int32), rows[mask], len(batch)
            )
            yield pa.record_batch({"grade": batch["grade"], "features": features})

    train_data = examples.mapInArrow(extract_features, "grade int, features array<int>")
    train_data = train_data.orderBy("grade", "features").limit(max_examples).toArrow()
    rows = pc.list_parent_indices(train_data["features"]).to_numpy()
    features = pc.list_flatten(train_data["features"]).to_numpy()
    grades = train_data["grade"].to_numpy()
    num_features = LEVELS * len(terms)
    regression = OrdinalRegression.fit(rows, features, grades, num_features, penalty)
    if num_toxic_grades > 1 and regression.grades.tolist() == [0, 1]:
        scores = np.bincount(rows, regression.weights[features], len(grades))
        bin_edges = np.quantile(
            scores[grades == 1], np.arange(1, num_toxic_grades) / num_toxic_grades
        )
        grades = grades * (1 + np.searchsorted(bin_edges, scores))
        regression = OrdinalRegression.fit(
            rows, features, grades, num_features, penalty
        )
    return ToxicityModel(terms, regression)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median), ``toxic_probability`` and ``toxic``.

    ``toxic_probability`` is the probability of a grade above 0, and ``toxic`` is true when it
    exceeds ``threshold``. Scores depend only on the text, so duplicate rows get the same score.
    Null text is treated as an empty string.
    """
    packed = pack_row(docs, _predict_toxicity(model).alias("verdict"))
    results = {
        name: F.col("verdict")[name]
        for name in ("severity", "grade", "toxic_probability")
    }
    return unpack_row(
        packed, results | {"toxic": results["toxic_probability"] > threshold}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(_predict_toxicity(model)["toxic_probability"] <= threshold)


def _strip_punctuation() -> Column:
    return F.regexp_replace(text_or_empty(), r"[^a-z \p{L}\p{M}\p{N}]+", " ")


def _predict_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([model.judge(batch["text"]) for batch in batches])

    return predict(_strip_punctuation())


def _build_incidence_matrix(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted row and feature indices of a sparse text-feature matrix, and its terms.

    ``terms`` defaults to every term that occurs in ``texts``.
    """
    tokens = TokenizedTexts.of(texts)
    lower = pc.utf8_lower(tokens.vocabulary)
    stems = (pc.utf8_slice_codeunits(lower, 0, length) for length in STEM_LENGTHS)
    forms = [lower, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
    forms = pa.concat_arrays(
        pc.if_else(pc.greater_equal(pc.utf8_length(lower), length), form, None)
        for form, length in zip(forms, (0, *STEM_LENGTHS))
    )
    terms = forms.unique().drop_null() if terms is None else terms
    term_lookup = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )
    token_terms = term_lookup.take(tokens.codes, axis=1)
    text_ids = np.broadcast_to(tokens.owners, token_terms.shape)[token_terms >= 0]
    pairs = np.sort(text_ids.astype(np.int64) << 32 | token_terms[token_terms >= 0])
    starts = find_run_starts(pairs)
    (rows, term_ids), counts = np.divmod(pairs[starts], 1 << 32), np.diff(
        starts, append=len(pairs)
    )
    is_dense = counts * DENSE_WORDS > tokens.per_text()[rows]
    pair_idx, level = np.column_stack([counts > 0, counts > 1, is_dense]).nonzero()
    return rows[pair_idx], term_ids[pair_idx] * LEVELS + level, terms


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash. Duplicates always match; near duplicates usually do."""
    signatures = []
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        tokens = TokenizedTexts.of(batch["text"])
        for hashes in np.split(tokens.hashes(), np.cumsum(tokens.per_text())[:-1]):
            shingles = rolling_hashes(hashes, min(len(hashes), SIGNATURE_WORDS)).view(
                np.int64
            )
            signatures.append(shingles.min() if len(hashes) else 0)
    return pa.array(signatures, pa.int64())


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and feature indices that a likelihood-ratio test (G-test) links to toxicity."""
    num_texts, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    if not 0 < num_toxic < num_texts:
        return pa.array([], pa.string()), np.empty(0, int)
    doc_freq = F.col("toxic") + F.col("clean")
    toxic_share = num_toxic / num_texts

    def g_test_term(column: str, share: float) -> Column:
        observed = F.col(column)
        return (
            2
            * observed
            * (F.log(F.greatest(observed, F.lit(1)) / doc_freq) - math.log(share))
        )

    has_min_lift = F.col("toxic") / num_toxic >= MIN_LIFT * F.col("clean") / (
        num_texts - num_toxic
    )
    selected = (
        examples.mapInArrow(
            _count_features, "term string, level long, toxic long, clean long"
        )
        .groupBy("term", "level")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "ratio",
            g_test_term("toxic", toxic_share) + g_test_term("clean", 1 - toxic_share),
        )
        .filter((F.col("ratio") >= CHI2_CRITICAL_VALUE) & has_min_lift)
        .orderBy(F.desc("ratio"), "term", "level")
        .limit(max_features)
        .toArrow()
    )
    terms = selected["term"].combine_chunks().dictionary_encode()
    return (
        terms.dictionary,
        terms.indices.to_numpy() * LEVELS + selected["level"].to_numpy(),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, features, terms = _build_incidence_matrix(batch["text"])
        doc_freq = np.bincount(features)
        toxic_freq = np.bincount(
            features[batch["grade"].to_numpy()[rows] > 0], None, len(doc_freq)
        )
        feature_ids = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {
                "term": terms.take(feature_ids // LEVELS),
                "level": feature_ids % LEVELS,
                "toxic": toxic_freq[feature_ids],
                "clean": (doc_freq - toxic_freq)[feature_ids],
            }
        )
