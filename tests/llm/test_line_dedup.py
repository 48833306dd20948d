import random
from collections import defaultdict

import pytest

from tallywatch.llm.line_dedup import drop_common_lines
from tests.llm.support import ASCII_LOWERCASE_MAP, documents, make_edge_case_rows
from tests.support import assert_rows_equal


def corpus():
    rng, rows = random.Random(3), []
    for doc_id in range(60):
        lines = [
            f"own line {doc_id}",
            "",
            "  ",
            rng.choice(["Menu", " menu\r", "\tMENU \x0b"]),
        ]
        lines += ["in three"] * (doc_id < 3) + ["in two, often"] * 5 * (doc_id < 2)
        lines += (
            ["Été"] * (doc_id < 2) + ["été"] * (doc_id == 2) + ["menu "] * (doc_id == 3)
        )
        rng.shuffle(lines)
        rows.append((doc_id, "\n".join(lines)))
    return [
        *rows,
        (70, "menu"),
        (None, "menu\nrest\n"),
        (71, "menu\nx\n" * 50_000),
        *make_edge_case_rows(),
    ]


def brute_force(rows, min_documents):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_matches_brute_force_and_preserves_other_columns(spark, broadcast_bytes):
    docs_df = documents(spark, corpus())
    cleaned_df = drop_common_lines(
        docs_df, min_documents=3, broadcast_bytes=broadcast_bytes
    )
    assert [*map(str.lower, cleaned_df.columns)] == [
        *map(str.lower, docs_df.columns),
        "n_dropped",
    ]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped", "row", "`a.b`"),
        [(*row, "extra", "extra") for row in brute_force(corpus(), 3)],
    )


def test_downstream_filter_does_not_resplit_long_text_per_line(spark):
    unique_text = "\n".join(map(str, range(200_000)))
    cleaned_df = drop_common_lines(
        documents(spark, [(1, f"menu\n{unique_text}"), (2, "menu")]), 2
    )
    assert_rows_equal(
        cleaned_df.filter("text != ''").select("doc_id", "text"), [(1, unique_text)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark)).collect() == []
