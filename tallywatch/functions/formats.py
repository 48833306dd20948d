"""Number and date formatting for chat messages. Null numbers are rendered as ``n/a``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column
from tallywatch.functions.numbers import round_half_even

NULL_PLACEHOLDER = "n/a"


def format_thousands(value: ColumnOrName, places: int = 0, suffix: str = "") -> Column:
    """Format a number with thousands separators, e.g. ``1,234`` or ``1,234.5``.

    If ``places`` is set, trailing zeros are trimmed but at least one decimal place is kept.
    """
    return _format_number(value, places, "#,##0" + _fraction_pattern(places), suffix)


def format_plain(value: ColumnOrName, places: int = 0, suffix: str = "") -> Column:
    """Format a number like ``format_thousands``, but without thousands separators."""
    return _format_number(value, places, "0" + _fraction_pattern(places), suffix)


def format_fixed(value: ColumnOrName, percent: bool = False) -> Column:
    """Format with two decimal places: 0.5 becomes ``0.50``, or ``50.00%`` with ``percent``."""
    if percent:
        return _format_number(as_column(value) * 100, 2, "0.00", "%")
    return _format_number(value, 2, "0.00", "")


def format_long_date(day: ColumnOrName) -> Column:
    """Format a date in long form, e.g. ``5 March 2024``."""
    return F.date_format(day, "d MMMM yyyy")


def _fraction_pattern(places: int) -> str:
    return ".0" + "#" * (places - 1) if places else ""


def _format_number(
    value: ColumnOrName, places: int, pattern: str, suffix: str
) -> Column:
    rounded = round_half_even(value, places) if places else as_column(value)
    formatted = F.call_function("format_number", rounded, F.lit(pattern))
    return F.coalesce(F.concat(formatted, F.lit(suffix)), F.lit(NULL_PLACEHOLDER))
