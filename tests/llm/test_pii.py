"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tallywatch.llm.pii import fit_detector, redact_personal_data
from tallywatch.llm.pii_candidates import find_candidate_spans, strict_spans
from tallywatch.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import documents, make_edge_case_rows, generate_words
from tests.support import assert_rows_equal

REDACTIONS = {
    "🦩 kim.lee@example.org, 203.0.113.9": "🦩 <EMAIL>, <IP>",
    "+1 (212) 555-0142 and 4111 1111 1111 1111.": "<PHONE> and <CARD>.",
    "ask kim [at] example [dot] org today": "ask <EMAIL> today",
    "ask zoë.lee@example.org today": "ask <EMAIL> today",
    "we are on (212) 555-0142 all day": "we are on <PHONE> all day",
    "my phone is 2125550142, thanks": "my phone is <PHONE>, thanks",
    "seen from 2001:db8::8a2e and 203[.]0[.]113[.]9": "seen from <IP> and <IP>",
    "my card number 4111 1111 1111 1112 failed": "my card number <CARD> failed",
}
NON_PII_TEXTS = (
    "order number 2125550142 left on 2024-01-30 at 12:30:45",
    "Licensed under CC BY-NC 4.0. See version 10.0.300.1 or ISBN 978-3-161-48410-1",
    "we met at home. Between 1990-2020 it cost 1 250 000",
)


def by_definition(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        doubled_digits = extract_digits(
            "".join(str(2 * digit) for digit in reversed_digits[1::2])
        )
        return (
            13 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled_digits) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    docs_df = documents(
        spark,
        [(n, " ".join(generate_words(n, 40))) for n in range(50)]
        + make_edge_case_rows(),
    )
    return fit_detector(generate_synthetic_examples(docs_df))


def test_strict_spans_match_reference_implementation():
    rng = random.Random(9)
    fragments = [
        *"..--  @+_()\né٣",
        *"a b.c @x.y 1 25. 256 0007. 1.2.3 4111 1111".split(),
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(5000)]
    assert [*map(strict_spans, texts)] == [*map(by_definition, texts)]
    assert len({span.kind for text in texts for span in strict_spans(text)}) == 4


@pytest.mark.parametrize("unit", ["a", "7", "a.", "+1 ", "a@", "1:", " at", "(1"])
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    text = unit * 100_000 + " @ 1"
    assert strict_spans(text) == [] and sum(1 for _ in find_candidate_spans(text)) < 10


def test_redacts_nonstandard_formats_and_preserves_non_pii_and_edge_cases(
    spark, detector
):
    rows = [*enumerate([*REDACTIONS, *NON_PII_TEXTS]), *make_edge_case_rows()]
    redacted_rows = redact_personal_data(documents(spark, rows), detector).collect()
    assert_rows_equal(
        [row[:2] for row in redacted_rows],
        [(n, REDACTIONS.get(text, text)) for n, text in rows],
    )
    for row in redacted_rows:
        strict_matches = [span[:3] for span in row.spans if span.strict]
        assert strict_matches == (
            by_definition(dict(rows)[row.doc_id]) if row.spans else []
        )


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(
        documents(spark), count=2000, seed=1
    ).toDF("text", "planted")
    redacted_rows = redact_personal_data(held_out_df, detector).collect()
    is_exact_match = [
        [span[:3] for span in row.spans] == row.planted
        for row in redacted_rows
        if row.planted
    ]
    is_true_positive = [
        span[:3] in row.planted
        for row in redacted_rows
        for span in row.spans
        if not span.strict
    ]
    assert np.mean(is_exact_match) > 0.93 and np.mean(is_true_positive) > 0.96


def test_empty_inputs(spark, detector):
    assert redact_personal_data(documents(spark), detector).collect() == []
    with pytest.raises(ValueError, match="too few candidates"):
        fit_detector(generate_synthetic_examples(documents(spark), count=0))
