import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.llm.lattice import PieceTrie
from tallywatch.llm.lm_scoring import fit_language_model, score_documents
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    get_tokenizer_path,
    split_words,
)
from tests.support import assert_rows_equal

BYTE_WEIGHTS = {bytes([byte]): 1 for byte in range(256)}
WEIGHTS = BYTE_WEIGHTS | {
    b" a": 40,
    b"a": 30,
    b"b": 20,
    b"ab": 25,
    b"aba": 9,
    b"bbbb": 7,
    "é".encode(): 5,
}
PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece in filter(text.startswith, PROBABILITIES):
        yield from (
            (piece, *rest) for rest in enumerate_segmentations(text[len(piece) :])
        )


def chance_of(pieces):
    return math.prod(PROBABILITIES[piece] for piece in pieces)


def plain_forward(word):
    text, log_probs = f" {word}".encode(), [0.0]
    for end in range(1, len(text) + 1):
        pieces = {
            text[start:end] for start in range(max(end - 4, 0), end)
        } & PROBABILITIES.keys()
        path_log_probs = [
            log_probs[-len(piece)] + math.log(PROBABILITIES[piece]) for piece in pieces
        ]
        log_probs.append(np.logaddexp.reduce(path_log_probs))
    return log_probs[-1]


def test_word_probability_sums_over_all_segmentations():
    words = ["a", "abab", "bbbbbaba", "éa", "🦩", "zz"]
    expected_probs = [
        sum(map(chance_of, enumerate_segmentations(f" {word}".encode())))
        for word in words
    ]
    assert PieceTrie.of(WEIGHTS).log_probabilities(pa.array(words)) == pytest.approx(
        np.log(expected_probs)
    )


def test_long_words_are_scored_exactly():
    rng = random.Random(7)
    words = [
        "".join(rng.choices("ab", k=length))
        for length in (254, 255, 256, 3, 399, 20_011)
    ]
    scores = PieceTrie.of(WEIGHTS).log_probabilities(pa.array(words))
    assert scores == pytest.approx([*map(plain_forward, words)], rel=1e-11)


def test_expected_uses_weights_segmentations_by_posterior_probability():
    counts = {"abab": 3, "bbbbba": 2}
    expected = Counter()
    for word, count in counts.items():
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for segmentation in segmentations:
            for piece in segmentation:
                expected[piece] += (
                    count * chance_of(segmentation) / sum(map(chance_of, segmentations))
                )
    piece_counts = PieceTrie.of(WEIGHTS).expected_uses(
        pa.array(list(counts)), np.array([*counts.values()])
    )
    assert sorted(piece_counts[piece_counts > 0]) == pytest.approx(
        sorted(expected.values())
    )


def test_scores_match_brute_force_across_broadcast_thresholds(spark):
    rows = [
        (
            n,
            " ".join(
                generate_words(n % 20, 30) + ["The", "the"] + generate_words(n, 5)
            ),
        )
        for n in range(60)
    ]
    train_rows = rows[:40] + make_edge_case_rows()[:8]
    rows = rows + make_edge_case_rows()
    model = fit_language_model(
        documents(spark, train_rows), PieceTrie.of(WEIGHTS), passes=1
    )
    assert np.exp(model.pieces.scores).sum() + model.end == pytest.approx(1)

    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text, True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        token_counts = [counts[token] for token in [*words, None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        log_prob = model.pieces.log_probabilities(pa.array(words, pa.string())).sum()
        log_prob += math.log(model.end)
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                base_score,
                log_prob / math.log(10),
            )
        )
    for broadcast_bytes in (1 << 20, 1000, 0):
        assert_rows_equal(
            score_documents(documents(spark, rows), model, broadcast_bytes), expected
        )


def test_adaptation_improves_held_out_score_only_for_in_domain_text(spark):
    vocabulary = PieceTrie.read(get_tokenizer_path("piece_bpe_32k.model"))
    train_df = documents(
        spark, [(n, " ".join(generate_words(n, 200))) for n in range(100)]
    )
    adapted = fit_language_model(train_df, vocabulary).pieces
    held_out = generate_words(1000, 300)
    to_cyrillic = str.maketrans("bdfgaeiouklmn", "бдфгаеиоуклмн")
    out_of_domain = [word.translate(to_cyrillic) for word in held_out]
    for words, should_improve in ((held_out, True), (out_of_domain, False)):
        before, after = (
            trie.log_probabilities(pa.array(words)) for trie in (vocabulary, adapted)
        )
        assert (after.sum() > before.sum()) == should_improve


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = fit_language_model(documents(spark), PieceTrie.of(WEIGHTS), passes=1)
    score = (plain_forward("z") + 3 * math.log(0.5)) / math.log(10)
    assert_rows_equal(
        score_documents(documents(spark, [(1, "z")]), model), [(1, 2, 0, 0.0, score)]
    )
    assert score_documents(documents(spark), model).collect() == []
