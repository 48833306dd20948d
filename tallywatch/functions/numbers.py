"""Ratios, changes and rounding. A zero divisor gives null, never infinity or an error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column


def ctr(likes: ColumnOrName = "likes", views: ColumnOrName = "views") -> Column:
    """Click-through rate: total likes over total views, not a mean of per-user ratios."""
    return F.try_divide(likes, views)


def pct_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """The signed change from ``base`` in percent."""
    return F.try_divide(as_column(current) - as_column(base), base) * 100


def abs_deviation(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """The unsigned change from ``previous`` as a fraction of it."""
    return F.abs(1 - F.try_divide(current, previous))


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Scale, round half to even and scale back, all in doubles, as NumPy does.

    ``round`` and ``bround`` work on the decimal text instead and disagree on values such as
    1.015. Adding zero removes the sign of a negative zero.
    """
    scale = float(10**places)
    return F.rint(as_column(value) * scale) / scale + 0.0


def total(value: ColumnOrName) -> Column:
    """A sum that is 0, not null, when nothing adds to it."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """The ``total`` of each column, under its own name."""
    return [total(name).alias(name) for name in names]
