"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    keyed,
    skew_safe_join,
    store,
    unpack_row,
)
from tallywatch.llm.text import (
    ASCII_WHITESPACE,
    ascii_lower,
    hash128,
    evaluate_once,
    text_or_empty,
)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from every ``text``.

    Lines are split on ``\\n`` and compared after trimming whitespace and ASCII lowercasing. Lines
    shorter than ``min_length`` after trimming are never removed. Retained lines keep their
    original content and order. Adds ``n_lines`` (the count before removal) and ``n_dropped``.

    A null or empty text counts as one empty line and is left unchanged. Document frequency is based
    on distinct ``doc_id``: duplicate rows count once, and rows with a null id have common lines
    removed but do not contribute to the counts.
    """
    rows_df = keyed(docs)
    positions_df = _find_common_line_positions(
        _hash_lines(rows_df, min_length), min_documents, broadcast_bytes
    )
    rows_df = rows_df.join(positions_df, "document", "left").select(
        "row",
        F.coalesce("dropped", F.array()).alias("dropped"),
        _split_lines(F.coalesce("row.text", F.lit(""))).alias("lines"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    retained_lines = evaluate_once(
        F.col("lines"),
        lambda lines: F.transform(retained_positions, lambda position: lines[position]),
    )
    is_changed = F.size("dropped") > 0
    return unpack_row(
        rows_df,
        {
            "text": F.when(is_changed, F.array_join(retained_lines, "\n")).otherwise(
                F.col("row.text")
            ),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.size("dropped").cast("long"),
        },
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``document``, ``position`` and ``hash`` for each line that meets ``min_length``."""
    trimmed_lines = F.transform(
        _split_lines(text_or_empty()),
        lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)),
    )
    return store(
        docs.select("document", trimmed_lines.alias("lines"))
        .select("document", F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length("line") >= min_length)
        .select(
            "document", "position", hash128(ascii_lower(F.col("line"))).alias("hash")
        ),
        "lines",
    )


def _find_common_line_positions(
    lines_df: DataFrame, min_documents: int, broadcast_bytes: int
) -> DataFrame:
    """Return the ``dropped`` line positions for each ``document`` that contains common lines.

    The distinct count shuffles by line and document, which avoids skew: only partial counts of a
    common line reach a single task. The common lines are broadcast if their estimated size fits
    in ``broadcast_bytes``; otherwise the join is salted.
    """
    doc_counts_df = lines_df.groupBy("hash").agg(
        F.count_distinct("document.doc_id").alias("documents")
    )
    common_df = store(
        doc_counts_df.filter(F.col("documents") >= min_documents).select("hash"),
        "common",
    )
    can_broadcast = common_df.count() * 2 * ROW_BYTES <= broadcast_bytes
    dropped_df = skew_safe_join(
        lines_df, common_df, "hash", "document", can_broadcast, "left_semi"
    )
    return dropped_df.groupBy("document").agg(
        F.collect_set("position").alias("dropped")
    )
