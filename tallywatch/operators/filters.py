"""Date and time bucket filters, written to allow predicate pushdown and partition pruning."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import (
    BUCKET_MINUTES,
    floor_moment,
    midnight,
    timestamp_literal,
    to_day,
)

DAY = timedelta(days=1)

# Offsets used by the app report, in days before the run date: the report day, then its weekly and
# monthly baselines. New users have different baselines, 6 and 27 days before the report day.
KPI_OFFSETS = (1, 8, 29)
NEW_USER_OFFSETS = (1, 7, 28)


def offset_days(as_of: date, offsets: Iterable[int]) -> list[date]:
    """Return the dates that are ``offsets`` days before ``as_of``."""
    return [as_of - offset * DAY for offset in offsets]


def event_day(events: DataFrame) -> Column:
    """Return the ``event_date`` partition column if present, otherwise the date of ``time``."""
    return F.col("event_date") if "event_date" in events.columns else to_day("time")


def filter_time_ranges(
    events: DataFrame, time_ranges: Iterable[tuple[datetime, datetime]]
) -> DataFrame:
    """Keep events whose time falls in any of the half-open ``(start, end)`` ranges.

    If ``event_date`` is present, the ranges are also applied to it to enable partition pruning.
    """
    time_ranges = list(time_ranges)
    time = F.col("time")
    events = events.filter(
        _any_of(
            (time >= timestamp_literal(start)) & (time < timestamp_literal(end))
            for start, end in time_ranges
        )
    )
    if "event_date" not in events.columns:
        return events
    date_ranges = (
        (start.date(), (end - timedelta.resolution).date())
        for start, end in time_ranges
    )
    return events.filter(
        _any_of(F.col("event_date").between(*bounds) for bounds in date_ranges)
    )


def filter_before(events: DataFrame, day: date) -> DataFrame:
    """Keep events dated before ``day``."""
    return events.filter(event_day(events) < F.lit(day))


def filter_day(events: DataFrame, as_of: date, offset: int = 1) -> DataFrame:
    """Keep one day's events, by default yesterday's."""
    return filter_offset_days(events, as_of, [offset])


def filter_trailing_days(events: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Keep events from the last ``days`` complete days before the run date."""
    return filter_time_ranges(events, [(midnight(as_of) - days * DAY, midnight(as_of))])


def filter_offset_days(
    events: DataFrame, as_of: date, offsets: Sequence[int] = KPI_OFFSETS
) -> DataFrame:
    """Keep events from the dates that are ``offsets`` days before the run date."""
    day_starts = map(midnight, offset_days(as_of, offsets))
    return filter_time_ranges(events, ((start, start + DAY) for start in day_starts))


def filter_closed_buckets(
    events: DataFrame, now: datetime, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Keep events from the start of yesterday up to, but excluding, the bucket open at ``now``."""
    return filter_time_ranges(
        events, [(midnight(now.date()) - DAY, floor_moment(now, minutes))]
    )


def filter_cohort_offset_days(
    new_users: DataFrame, as_of: date, offsets: Sequence[int] = NEW_USER_OFFSETS
) -> DataFrame:
    """Filter cohorts by ``start_day``. Filtering events instead would count old users as new."""
    return new_users.filter(F.col("start_day").isin(offset_days(as_of, offsets)))


def filter_segment(df: DataFrame, source: str) -> DataFrame:
    """Keep rows from one acquisition source."""
    return df.filter(F.col("source") == source)


def _any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, F.lit(False))
