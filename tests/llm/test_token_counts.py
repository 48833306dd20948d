import random

import pytest
import sentencepiece
import tokenizers

from tallywatch.llm.token_counts import count_tokens
from tests.llm.support import documents, make_edge_case_rows, get_tokenizer_path
from tests.support import assert_rows_equal

# Synthetic fragments that tokenize differently when a chunk boundary falls inside or next to them.
EDGE_CASE_FRAGMENTS = (
    *(
        "<|endoftext|>",
        "<s>",
        "'ll",
        "'s",
        "'",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        " ",
        "▁",
    ),
    *(
        "the",
        "Internationalisation",
        "12345",
        "...",
        "é",
        "é",
        "漢字",
        "。",
        "🦩",
        "\x00",
    ),
)


def count_whole_text_tokens(rows, tokenizer_name):
    path = str(get_tokenizer_path(tokenizer_name))
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".json"):
        encoded = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_whole_text_counts(spark, name):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(20, 600)))
        for _ in range(150)
    ]
    texts += [("word " * 99)[:length] for length in range(120, 310)]
    texts += ["start " + char * 700 + " end" for char in ("x", " ", "=")]
    rows = list(enumerate(texts))
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(name), chunk_chars=128, overlap=48
    )
    assert_rows_equal(counts_df, count_whole_text_tokens(rows, name))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path("byte_bpe_50k.json")
    )
    assert_rows_equal(counts_df, count_whole_text_tokens(rows, "byte_bpe_50k.json"))


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="expected a tokenizers"):
        count_tokens(documents(spark), get_tokenizer_path("byte_bpe_50k.tiktoken"))
