import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.llm.batches import TokenizedTexts
from tallywatch.llm.blocks import TextBlocks, CountMinSketch, BlockConfig
from tallywatch.llm.frames import keyed
from tallywatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan

MULTI_LEVEL_LAYOUT = BlockConfig(block_bytes=40_000, fan_in=3)


def corpus():
    rng = random.Random(1)
    passage = generate_words(0, 60)
    rows = []
    for doc_id in range(150):
        words = generate_words(doc_id + 1, rng.randint(0, 40))
        insert_pos = rng.randint(0, len(words))
        start = rng.randint(0, 50)
        words[insert_pos:insert_pos] = passage[
            start : start + rng.choice([0, 12, 13, 14, 55])
        ]
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(words)))
    duplicates = [
        (doc_id, " ".join(generate_words(500, 20))) for doc_id in range(200, 280)
    ]
    return [
        *rows,
        *duplicates,
        (300, "la " * 40),
        (301, "La " * 40),
        (302, "la " * 13),
        *make_edge_case_rows(),
    ]


def brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank_by_ngram = {}
    for rank, (_, text) in zip(ranks, rows):
        for ngram in get_ngrams(text):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for rank, (doc_id, text) in zip(ranks, rows):
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, " ".join(kept_words), len(kept_words) + len(
            removed_positions
        ), len(removed_positions)


@pytest.mark.parametrize(
    "window, settings",
    [(13, {}), (13, {"layout": MULTI_LEVEL_LAYOUT}), (1, {"counters_per_byte": 1e-5})],
    ids=["defaults", "merged in several levels", "full sketch"],
)
def test_matches_brute_force(spark, window, settings):
    cleaned_df = remove_repeated_passages(
        documents(spark, corpus()), window, **settings
    )
    assert_rows_equal(cleaned_df, brute_force(corpus(), window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)), brute_force(rows, 13)
    )


def test_reuses_one_text_shuffle_across_all_three_passes(spark, sample_dir):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    cleaned_df.collect()
    assert (
        get_executed_plan(cleaned_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_sketch_never_undercounts_and_is_exact_for_most_singletons(spark):
    def estimate_counts(block, counters):
        words = TokenizedTexts.of(block["text"])
        estimates = sketch.estimates(words.hashes(), counters)
        return pa.table(
            {"word": words.vocabulary.take(words.codes), "estimate": estimates}
        )

    blocks = TextBlocks.deal(
        keyed(documents(spark, corpus())), BlockConfig(block_bytes=40_000)
    )
    sketch = CountMinSketch.over(blocks, depth=2, counters_per_byte=0.3)
    counters = sketch.counters(
        blocks, lambda block: TokenizedTexts.of(block["text"]).hashes()
    )
    estimated_counts = dict(
        blocks.apply_with(
            counters, estimate_counts, "word string, estimate long"
        ).collect()
    )
    exact_counts = Counter(word for _, text in corpus() for word in split_words(text))
    assert all(estimated_counts[word] >= count for word, count in exact_counts.items())
    assert (
        np.mean(
            [
                estimated_counts[word] == 1
                for word, count in exact_counts.items()
                if count == 1
            ]
        )
        > 0.95
    )
