"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import SPARK_TYPES, assert_rows_equal

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus two that always need special handling.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "salt",
        "hash",
        "block",
        "size",
        "key",
        "words",
        "lines",
        "spans",
    ),
    *("grade", "copy", "origin", "version", "score", "EPOCH", "N_LINES", "a.b"),
)
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgaeiouklmn", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(ASCII_LOWERCASE_MAP if lower else {}),
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicate rows and IDs, and long texts."""
    duplicate_text = " ".join(generate_words(901, 30))
    long_text = " ".join(generate_words(902, 30_000))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c \n"),
        (9004, "É É é x   İ 🦩 \x00 \x1c"),
        *[(9005, duplicate_text)] * 2,
        (9006, "one id"),
        (9006, "two texts"),
        (9007, long_text),
        (9008, long_text + " again"),
        (9009, "x" * 70_000),
        (-(2**63), "least"),
        (None, duplicate_text),
        (None, None),
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    records_with_length = [
        row | {"n_chars": len(row["text"]) if row["text"] else None} for row in records
    ]
    return pa.Table.from_pylist(records_with_length, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a multi-partition DataFrame of ``rows``, with extra columns to test name collisions."""
    docs = spark.createDataFrame(make_documents_table(rows)).repartition(3, "text")
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual_rows = result.collect()
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        expected_types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual_rows, expected.fetchall())
