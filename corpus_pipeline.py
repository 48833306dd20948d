"""Build a training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.corpus import Corpus
from tallywatch.llm.decontamination import drop_contaminated
from tallywatch.llm.frames import store, unpack_row
from tallywatch.llm.jaccard import drop_near_duplicates
from tallywatch.llm.line_dedup import drop_common_lines
from tallywatch.llm.mixing import mix_sources
from tallywatch.llm.queries import RECIPE
from tallywatch.llm.text import WORD_PATTERN
from tallywatch.llm.toxicity import drop_toxic, fit_toxicity
from tallywatch.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus documents."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(docs, fit_toxicity(corpus.documents, corpus.toxicity_labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``.

    Documents left without any words are dropped, unless they had no words to begin with.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", row_struct), min_documents=10
    )
    is_changed = F.col("n_dropped") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    filtered_df = cleaned_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
    return unpack_row(filtered_df, {"text": F.col("text"), "n_chars": n_chars})


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark, window=10)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixing recipe, numbering the copies in ``epoch``."""
    return mix_sources(docs, RECIPE)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output to shared storage."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
