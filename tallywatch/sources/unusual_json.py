"""Normalization of the rare JSON lines that Spark parses incorrectly.

Spark's parsers reject very long numbers and very deep nesting, and misparse what follows a nested
object with a duplicate key. Only the text of long or nested lines is sent to Python workers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SIMPLE_LINE_LENGTH = 1000
MAX_INTEGER_LENGTH = len(str(-(2**63)))
NESTED_JSON_PATTERN = r"\A\s*+\{[^{\[]*+[{\[]"
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[{}\[\]])', re.DOTALL)


def normalize_json(line: Column, keys: Collection[str]) -> Column:
    """Flatten long or nested JSON lines, preserving whether each of ``keys`` is valid or invalid."""

    @F.arrow_udf("string")
    def flatten_udf(lines: pa.Array) -> pa.Array:
        if lines.null_count == len(lines):
            return lines
        return pa.array(
            [text and _flatten_json(text, keys) for text in lines.to_pylist()],
            pa.string(),
        )

    needs_flattening = (F.octet_length(line) > MAX_SIMPLE_LINE_LENGTH) | line.rlike(
        NESTED_JSON_PATTERN
    )
    return F.when(
        needs_flattening, flatten_udf(F.when(needs_flattening, F.make_valid_utf8(line)))
    ).otherwise(line)


def _flatten_json(line: str, keys: Collection[str]) -> str | None:
    """Return a JSON object of ``keys`` with nested values replaced by ``[]``, or None if invalid.

    Nesting levels are validated one at a time, so deep input cannot hit the recursion limit.
    """
    stack: list[list[str]] = [[]]
    try:
        for token in _STRING_OR_BRACKET.split(line):
            if token in ("{", "["):
                stack.append([])
            stack[-1].append(token)
            if token in ("}", "]") and len(stack) > 2:
                _parse_strict_json("".join(stack.pop()))
                stack[-1].append("[]")
        record = (
            _parse_strict_json("".join(map("".join, stack)))
            if len(stack) == 2
            else None
        )
    except ValueError:
        return None
    return (
        json.dumps({key: record.get(key) for key in keys})
        if isinstance(record, dict)
        else None
    )


def _parse_strict_json(text: str) -> object:
    """Parse JSON, rejecting NaN and Infinity.

    Floats and integers too long for 64 bits become the placeholder 0.5, which also fails integer
    validation.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=lambda digits: (
            int(digits) if len(digits) <= MAX_INTEGER_LENGTH else 0.5
        ),
        parse_float=lambda digits: 0.5,
        parse_constant=reject_constant,
    )
