import random
import re
from collections import defaultdict

import pytest

from tallywatch.llm.decontamination import (
    SECTION_WORDS,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    documents,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows_equal

BENCHMARK_ITEMS = [
    *(
        (length, " ".join(generate_words(700 + length, length)))
        for length in (*range(1, 12), 40)
    ),
    (100, "Which is it? " + " ".join(generate_words(740, 15))),
    *[(101, "ha " * 14)] * 2,
    (102, "Größe 42"),
    (None, " ".join(generate_words(750, 12))),
    (103, None),
    (104, "?!"),
]


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def corpus():
    rng, rows = random.Random(4), []
    for doc_id in range(200):
        words = generate_words(doc_id, rng.randint(0, 30))
        item_words = (rng.choice(BENCHMARK_ITEMS)[1] or "").split()
        start = rng.choice([0, 0, 1, 5])
        insert_at = rng.randint(0, len(words))
        words[insert_at:insert_at] = item_words[
            start : start + rng.choice([9, 10, 11, 60])
        ]
        text = rng.choice([" ", ", ", "-\n", "_"]).join(words)
        rows.append((doc_id, rng.choice([str, str.title, str.upper])(text)))
    for doc_id in range(300, 312):
        rows.append(
            (
                doc_id,
                " ".join(
                    generate_words(1, SECTION_WORDS + 300 - doc_id)
                    + generate_words(710, 10)
                ),
            )
        )
    return [*rows, (None, "ha " * 30), *[(400, "GRößE 42")] * 2, *make_edge_case_rows()]


def brute_force(rows, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            item_ids_by_ngram[tuple(tokenize(text)[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in range(1, 11):
            for start in range(len(doc_words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_ids)


@pytest.mark.parametrize(
    "settings", [{}, {"gram": 3, "broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_find_contamination_matches_brute_force(spark, settings):
    result = find_contamination(
        documents(spark, corpus()), benchmark(spark, BENCHMARK_ITEMS), **settings
    )
    actual_rows = [
        (
            *row[:3],
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in result.collect()
    ]
    assert_rows_equal(actual_rows, brute_force(corpus(), BENCHMARK_ITEMS))


def test_drops_only_contaminated_documents(spark):
    clean_rows = [
        row
        for row, expected in zip(corpus(), brute_force(corpus(), BENCHMARK_ITEMS))
        if not expected[2]
    ]
    result = drop_contaminated(
        documents(spark, corpus()), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_rows_equal(result, documents(spark, clean_rows))


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS[-5:]), ([(1, "some words")], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(result, brute_force(rows, items))
