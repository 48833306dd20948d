"""Data skew tests: duplicates of one row, with or without an id, must not all go to one task."""

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.blocks import TextBlocks, BlockConfig
from tallywatch.llm.decontamination import drop_contaminated, find_contamination
from tallywatch.llm.frames import MAX_SALT_BUCKETS, keyed, unpack_row
from tallywatch.llm.jaccard import drop_near_duplicates, jaccard_join
from tallywatch.llm.line_dedup import drop_common_lines
from tallywatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import documents, generate_words
from tests.support import assert_rows_equal

NUM_REPEATS = 5 * MAX_SALT_BUCKETS
TEXT = " ".join(generate_words(0, 40))
OTHER_ROWS = [
    (doc_id, " ".join(generate_words(doc_id, 40)))
    for doc_id in range(10, 10 + NUM_REPEATS)
]
ROWS = [
    *[(1, TEXT)] * NUM_REPEATS,
    (2, TEXT),
    *[(None, TEXT)] * NUM_REPEATS,
    *OTHER_ROWS,
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


def test_duplicate_rows_are_distributed_evenly_across_blocks(docs):
    keyed_df = keyed(docs)
    assert_rows_equal(unpack_row(keyed_df), docs)
    blocks = TextBlocks.deal(keyed_df, BlockConfig(block_bytes=30_000))
    max_block_rows = blocks.rows.groupBy("block").count().agg(F.max("count")).first()[0]
    assert max_block_rows < 1.5 * len(ROWS) / blocks.count < NUM_REPEATS


def test_duplicate_rows_are_linked_and_deduplicated(docs):
    def make_expected_row(doc_id):
        return (
            (doc_id, 36, 1, NUM_REPEATS)
            if doc_id in (1, 2)
            else (doc_id, 36, doc_id, 0)
        )

    assert_rows_equal(
        jaccard_join(docs), [make_expected_row(doc_id) for doc_id, _ in ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df, [(1, TEXT), *[(None, TEXT)] * NUM_REPEATS, *OTHER_ROWS]
    )


def test_duplicate_rows_with_lowest_id_keep_repeated_passage(docs):
    removed_counts_df = remove_repeated_passages(docs).select("doc_id", "n_removed")
    assert_rows_equal(
        removed_counts_df, [(doc_id, 40 * (doc_id in (2, None))) for doc_id, _ in ROWS]
    )


@pytest.mark.parametrize("min_documents, dropped", [(2, 1), (3, 0)])
def test_duplicate_rows_count_once_toward_line_document_frequency(
    docs, min_documents, dropped
):
    cleaned_df = drop_common_lines(docs, min_documents).select("doc_id", "n_dropped")
    assert_rows_equal(
        cleaned_df, [(doc_id, dropped * (text == TEXT)) for doc_id, text in ROWS]
    )


def test_every_duplicate_row_is_flagged_as_contaminated(spark, docs):
    benchmark_df = spark.createDataFrame([(7, TEXT)], "item_id long, text string")
    contamination_df = find_contamination(docs, benchmark_df).select("doc_id", "n_hit")
    assert_rows_equal(
        contamination_df, [(doc_id, 40 * (text == TEXT)) for doc_id, text in ROWS]
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df).select("doc_id", "text"), OTHER_ROWS
    )
