"""Tests for the predefined queries, run against the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest

from tallywatch.llm import queries
from tests.llm.support import assert_matches_sql, split_words
from tests.llm.test_neighbours import brute_force
from tests.llm.test_pii import by_definition
from tests.llm.test_token_counts import count_whole_text_tokens
from tests.support import assert_rows_equal, read_table, collect_sorted_rows

SQL_QUERY_NAMES = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, getattr(queries, f"{name.upper()}_SQL"), sample_dir)


def test_token_counts(spark, sample_dir, texts):
    counts = count_whole_text_tokens(list(texts.items()), "byte_bpe_50k.json")
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in counts],
    )


def test_personal_data_includes_strict_spans_with_low_false_positive_rate(
    spark, sample_dir, texts
):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        strict_spans = [
            ":".join(map(str, span)) for span in by_definition(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(strict_spans) and set(strict_spans) <= set(
            row.spans.split(",")
        )
    assert np.mean([bool(row.spans) for row in rows if not sum(row[1:5])]) < 0.005


def test_embedding_neighbours_achieve_reported_recall(spark, sample_dir):
    rows = sorted(read_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    ground_truth = {
        (row[0], *row[2:]) for row in brute_force(points, range(0, len(rows), 20), 20)
    }
    neighbours = collect_sorted_rows(
        queries.embedding_neighbours(spark, sample_dir).drop("rank")
    )
    recall = np.mean([row[:3] in ground_truth for row in neighbours])
    assert len(neighbours) == len(ground_truth) and recall >= 0.9
    assert recall == pytest.approx(neighbours[0][3], abs=0.03)


def test_language_model_trains_on_four_of_five_folds(spark, sample_dir, texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    token_counts = {
        doc_id: len(split_words(text)) + 1 for doc_id, text in texts.items()
    }
    num_train_tokens = sum(
        count for doc_id, count in token_counts.items() if not is_held_out[doc_id]
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_rows_equal(
        scores_df.selectExpr(
            "doc_id", "held_out", "n_tokens", "train_tokens", "score < 0"
        ),
        [
            (doc_id, is_held_out[doc_id], token_counts[doc_id], num_train_tokens, True)
            for doc_id in texts
        ],
    )


def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir):
    spark_env = spark._jsc.sc().env()
    cleaned_df = queries.substring_dedup(spark, sample_dir)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            assert_matches_sql, cleaned_df, queries.SUBSTRING_DEDUP_SQL, sample_dir
        )
        for _ in range(3):
            wait([future], timeout=1)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    future.result()
