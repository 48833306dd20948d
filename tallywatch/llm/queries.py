"""Predefined corpus queries that each run one operator on full tables with production settings.

Each query takes a Spark session and the data directory, and returns digests instead of long texts
so that runs can be compared. Each ``*_SQL`` constant is a DuckDB reference implementation of the
query above it; the tests check that their results match.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.corpus import Corpus
from tallywatch.llm.decontamination import find_contamination
from tallywatch.llm.jaccard import jaccard_join
from tallywatch.llm.lattice import PieceTrie
from tallywatch.llm.line_dedup import drop_common_lines
from tallywatch.llm.lm_scoring import fit_language_model, score_documents
from tallywatch.llm.mixing import MixConfig, plan_mix
from tallywatch.llm.neighbours import build_index, nearest_neighbours, tune_probes
from tallywatch.llm.pii import fit_detector, redact_personal_data
from tallywatch.llm.pii_candidates import PII_KINDS
from tallywatch.llm.pii_examples import generate_synthetic_examples
from tallywatch.llm.substring_dedup import remove_repeated_passages
from tallywatch.llm.text import WORD_PATTERN, text_or_empty
from tallywatch.llm.token_counts import count_tokens
from tallywatch.llm.toxicity import fit_toxicity, score_toxicity

RECIPE = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
CONTEXT_TOKENS = 512

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, and its expected severity from 0 to 3."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity(corpus.documents, corpus.toxicity_labels)
    scored_df = score_toxicity(corpus.documents, model)
    return scored_df.select("doc_id", "toxic", "severity", "grade", "toxic_probability")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the strict matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = Corpus(spark, data_dir).documents
    strict_spans = F.filter("spans", lambda span: span.strict)
    return redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours of every 20th vector, with recall against brute force."""
    vectors = Corpus(spark, data_dir).embeddings
    index = build_index(vectors)
    query_vectors = vectors.filter(F.col("vec_id") % 20 == 0)
    tuning_result = tune_probes(index, query_vectors, k)
    neighbours_df = nearest_neighbours(index, query_vectors, k, tuning_result.probes)
    return neighbours_df.withColumn("measured_recall", F.lit(tuning_result.recall))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise matched items."""
    corpus = Corpus(spark, data_dir)
    item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return find_contamination(corpus.documents, corpus.benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
passages AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM passages) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM windows JOIN passages USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY ALL"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens; flag those over the context limit."""
    tokenizer_path = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts_df = count_tokens(Corpus(spark, data_dir).documents, tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        Corpus(spark, data_dir).documents, window=13
    )
    return deduplicated_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT}, '{WORD_PATTERN}') AS words FROM documents),
starts AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS n, len(words) AS size,
           unnest([array_to_string(words[n + 1:n + 13], ' ') FOR n IN range(len(words))]) AS passage
    FROM split),
judged AS (
    SELECT *, n + 13 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM starts),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY n ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return plan_mix(Corpus(spark, data_dir).documents, RECIPE).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree (4-word shingles, Jaccard >= 0.85)."""
    return jaccard_join(
        Corpus(spark, data_dir).documents, shingle_words=4, threshold=0.85
    )


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 3], ' ')
        FOR n IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]) AS shingles
    FROM split),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = Corpus(spark, data_dir).documents
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    vocabulary = PieceTrie.read(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    model = fit_language_model(docs.filter(~is_held_out), vocabulary)
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and hash the remaining text."""
    deduplicated_df = drop_common_lines(
        Corpus(spark, data_dir).documents, min_documents=10
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS text, unnest(range(len(lines))) AS n FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER_TEXT}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM numbered),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY n) FILTER (NOT dropped), ''))
       AS kept_sha256
FROM judged GROUP BY doc_id"""
