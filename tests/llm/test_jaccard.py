import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.blocks import BlockConfig
from tallywatch.llm.jaccard import TileConfig, drop_near_duplicates, jaccard_join
from tallywatch.llm.sparse_product import overlap_counts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal

SMALL_TILES = TileConfig(
    rows=64, entries=8000, texts=BlockConfig(block_bytes=50_000), broadcast_bytes=0
)


def corpus():
    """Build rows with near and exact duplicates, a similarity chain, boilerplate and borderline pairs."""
    rng, texts = random.Random(2), []
    for _ in range(120):
        words = generate_words(1, 100)
        for _ in range(rng.choice([1, 1, 2, 3])):
            words[rng.choice([0, 10, 11, 50, 70, 99])] = f"edit{rng.randrange(400)}"
        texts.append(words)
    texts += [generate_words(2, 30)] * 40 + [
        [word.upper() for word in generate_words(2, 30)]
    ]
    texts += [generate_words(3, 400)[start : start + 100] for start in range(0, 200, 5)]
    texts += [
        generate_words(4, 60) + generate_words(100 + n, rng.randint(1, 40))
        for n in range(100)
    ]
    texts += [generate_words(5, 23)[:length] for length in (23, 20, 19)]
    texts += [generate_words(6, 24)[:length] for length in (24, 20, 16)]
    texts += [
        ["a"],
        ["A"],
        ["a", "b"],
        ["b", "a"],
        ["a"] * 3,
        ["a"] * 4,
        ["a"] * 9,
        ["é"],
        ["É"],
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *make_edge_case_rows()]


def brute_force(rows, width, threshold):
    def get_shingles(text):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        return {" ".join(words[start : start + width]) for start in starts}

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    components, degrees = list(ids), [0] * len(rows)
    valid_indices = [
        n for n in range(len(rows)) if shingle_sets[n] and ids[n] is not None
    ]
    for i, j in itertools.combinations(valid_indices, 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[i] | shingle_sets[j])
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(ids, map(len, shingle_sets), components, degrees))


@pytest.mark.parametrize(
    "width, threshold, tiling",
    [(4, 0.85, TileConfig()), (5, 0.8, SMALL_TILES)],
    ids=["whole", "tiled"],
)
def test_jaccard_join_matches_brute_force(spark, width, threshold, tiling):
    joined_df = jaccard_join(documents(spark, corpus()), width, threshold, tiling)
    assert_rows_equal(joined_df, brute_force(corpus(), width, threshold))


def test_keeps_one_unmodified_document_per_component(spark):
    docs_df, expected = documents(spark, corpus()), []
    for row, (doc_id, _, component, degree) in zip(
        corpus(), brute_force(corpus(), 5, 0.8)
    ):
        if not degree or (doc_id == component and row not in expected):
            expected.append(row)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df, documents(spark, expected))


def test_empty_input_has_no_components(spark):
    assert jaccard_join(documents(spark)).collect() == []


@settings(max_examples=30, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(5, 3000))
def test_overlap_counts_match_set_intersection_sizes(seed, height, width):
    rng = random.Random(seed)
    left, right = (
        [
            list({0, *rng.choices(range(width), k=rng.randint(0, 30))})
            for _ in range(num_rows)
        ]
        for num_rows in (height, 40)
    )
    expected = [
        [len(set(left_row) & set(right_row)) for right_row in right]
        for left_row in left
    ]
    assert overlap_counts(pa.array(left), pa.array(right)).tolist() == expected
