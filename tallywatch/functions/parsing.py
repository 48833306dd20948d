"""Strict parsers for exported text. Malformed values return null instead of raising an error.

A plain cast is too lenient for validation: it accepts whitespace, plus signs and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign, if the value fits in ``data_type``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """A real moment written like ``2024-01-30 08:05:09``."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_json_integer(variant: Column, text: Column, data_type: str) -> Column:
    """Parse a JSON number that has no fraction or exponent and fits in ``data_type``.

    Takes the same value both as a variant, which preserves its JSON type, and as a string.
    """
    return F.when(F.schema_of_variant(variant) == "BIGINT", text.try_cast(data_type))


def parse_json_string(variant: Column, text: Column) -> Column:
    """Return a decoded JSON string. ``variant`` and ``text`` are as in ``parse_json_integer``."""
    is_string = F.schema_of_variant(variant) == "STRING"
    return F.when(is_string & (variant.try_cast("string") == text), text)
