"""Readers for the input tables of a corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """A directory of ``<table>.parquet`` datasets on any file system that Spark can read."""

    spark: SparkSession
    root: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._scan("documents")

    @property
    def toxicity_labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id`` and ``grade`` (from ``labels.toxic``)."""
        return self._scan("labels").select("doc_id", "toxic").toDF("doc_id", "grade")

    @property
    def benchmark(self) -> DataFrame:
        """Test items (``item_id``, ``text``) that must be excluded from the training data."""
        return self._scan("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns ``vec_id`` and ``embedding``."""
        return self._scan("embeddings")

    def _scan(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
