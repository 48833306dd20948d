"""Score documents by their probability under a subword language model."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import TokenizedTexts, to_list_array, slice_batches
from tallywatch.llm.frames import BROADCAST_BYTES, store
from tallywatch.llm.lattice import LATTICE_BYTES, PieceTrie
from tallywatch.llm.text import text_or_empty

SMOOTHING = 0.5
# Size of one (word, count) entry in an Arrow table, excluding the word's own bytes.
ENTRY_BYTES = 12


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model over subword ``pieces``, with end-of-text probability ``end`` at each step.

    ``word_counts`` (``word``, ``count``) covers all training ``texts`` and is persisted in shared
    storage. ``tokens`` and ``types`` are the total and distinct token counts, where a token is a
    word or an end-of-text marker.
    """

    pieces: PieceTrie
    end: float
    word_counts: DataFrame
    texts: int
    tokens: int
    types: int


def fit_language_model(
    docs: DataFrame,
    vocabulary: PieceTrie,
    passes: int = 2,
    prior_weight: float = 10_000,
) -> LanguageModel:
    """Re-estimate the scores of an existing ``vocabulary`` on ``docs``, keeping its pieces fixed.

    Runs ``passes`` iterations of expectation maximisation, each scanning the distinct words once.
    The original scores act as a prior worth ``prior_weight`` observed pieces, and are used as is
    if there are no passes or no texts. Duplicate rows all count, and null text is treated as empty.
    """
    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_batch_words, "word string, count long"
    )
    word_counts_df = store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    num_words, num_types = word_counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    num_texts = docs.count()

    pieces = vocabulary
    total_pieces = float(num_words)
    for _ in range(passes):
        expected_counts = _compute_expected_counts(word_counts_df, pieces)
        total_pieces = expected_counts.sum()
        weights = expected_counts + prior_weight * np.exp(vocabulary.scores)
        with np.errstate(divide="ignore"):
            pieces = dataclasses.replace(pieces, scores=np.log(weights / weights.sum()))
    end_prob = (num_texts + 1) / (total_pieces + num_texts + 2)
    pieces = dataclasses.replace(pieces, scores=pieces.scores + math.log1p(-end_prob))
    return LanguageModel(
        pieces,
        end_prob,
        word_counts_df,
        num_texts,
        num_words + num_texts,
        num_types + (num_texts > 0),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute each row's ``score``: its text's log10 probability, summed over all segmentations.

    Texts are tokenised into ASCII-lowercased words plus an end-of-text marker. ``base_score`` is a
    baseline from a word-level unigram model with add-0.5 smoothing. ``n_known`` is how many of the
    ``n_tokens`` were seen in training. A null or empty text has only the end-of-text marker. Rows
    are scored independently, even if ``doc_id`` is null or duplicated.

    Counts for the most frequent words, up to ``broadcast_bytes``, are shipped in the task closure.
    Only the remaining words are joined, so the join has no hot keys.
    """
    entry_bytes = F.octet_length("word") + ENTRY_BYTES
    is_common = F.col("count") / max(model.tokens, 1) * broadcast_bytes >= entry_bytes
    common_counts = model.word_counts.filter(is_common).toArrow().combine_chunks()
    pieces, end_prob = model.pieces, model.end

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _score_batch(batch, pieces, end_prob, common_counts)

    scored_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        score_batches,
        "doc_id long, score double, words long, known long, log_counts double, rare array<string>",
    )
    scored_df = store(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare_stats_df = (
        scored_df.select("row", F.explode("rare").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + SMOOTHING)))
        .toDF("row", "rare_known", "rare_log_counts")
    )
    num_tokens = F.col("words") + 1
    num_known = F.col("known") + F.col("rare_known")
    base_score = (
        F.col("log_counts")
        + F.col("rare_log_counts")
        + (F.col("words") - num_known) * math.log10(SMOOTHING)
        + math.log10(model.texts + SMOOTHING)
        - num_tokens * math.log10(model.tokens + SMOOTHING * (model.types + 1))
    )
    return (
        scored_df.join(rare_stats_df, "row", "left")
        .fillna(0, ["rare_known", "rare_log_counts"])
        .select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            (num_known + int(model.texts > 0)).alias("n_known"),
            base_score.alias("base_score"),
            "score",
        )
    )


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _compute_expected_counts(
    word_counts_df: DataFrame, pieces: PieceTrie
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.scores))
        for batch in slice_batches(batches, LATTICE_BYTES, "word"):
            counts += pieces.expected_uses(batch["word"], batch["count"].to_numpy())
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "node long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["node"].to_numpy(), totals["uses"].to_numpy(), len(pieces.scores)
    )


def _score_batch(
    batch: pa.RecordBatch, pieces: PieceTrie, end_prob: float, common_counts: pa.Table
) -> pa.RecordBatch:
    words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    log_probs = words.per_text(pieces.log_probabilities(words.vocabulary)[words.codes])
    counts = (
        common_counts["count"]
        .take(pc.index_in(words.vocabulary, common_counts["word"]))
        .fill_null(0)
    )
    counts = counts.to_numpy()
    is_rare = (counts == 0)[words.codes]
    rare_words = words.vocabulary.take(words.codes[is_rare])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "score": (log_probs + math.log(end_prob)) / math.log(10),
            "words": words.per_text(),
            "known": words.per_text(~is_rare),
            "log_counts": words.per_text(
                np.log10(counts + SMOOTHING)[words.codes] * ~is_rare
            ),
            "rare": to_list_array(rare_words, words.owners[is_rare], words.texts),
        }
    )
