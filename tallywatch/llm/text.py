"""Column expressions for text processing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that results do not depend on the Unicode version."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def count_words(text: Column) -> Column:
    """Count ``WORD_PATTERN`` matches using replace and split, which is much faster than a regex."""
    for whitespace_char in ASCII_WHITESPACE[1:]:
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("long")


def hash128(text: Column) -> Column:
    """Return a 128-bit hash; collision risk is negligible even across trillions of values."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
