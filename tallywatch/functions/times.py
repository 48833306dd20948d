"""Date and time arithmetic on timezone-naive timestamps.

Event times are ``timestamp_ntz`` and are never converted using the session time zone, so days and
buckets are consistent across clusters and daylight saving time transitions.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column

BUCKET_MINUTES = 15
EPOCH = datetime(1970, 1, 1)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def floor_moment(now: datetime, minutes: int = BUCKET_MINUTES) -> datetime:
    """Floor ``now`` to the start of its bucket; the Python equivalent of ``bucket_start``."""
    return now - (now - EPOCH) % timedelta(minutes=minutes)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(**duration: float) -> Column:
    """Create an interval literal from ``timedelta`` keyword arguments."""
    return F.expr(f"INTERVAL '{timedelta(**duration).total_seconds():.6f}' SECOND")


def to_day(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def day_offset(as_of: date | ColumnOrName, days: int) -> Column:
    """Return the date ``days`` days before ``as_of``."""
    return F.date_sub(F.lit(as_of) if isinstance(as_of, date) else as_of, days)


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday on or before ``ts``."""
    return F.trunc(to_day(ts), "week")


def month_start(ts: ColumnOrName) -> Column:
    return F.trunc(to_day(ts), "month")


def bucket_start(ts: ColumnOrName, minutes: int = BUCKET_MINUTES) -> Column:
    """Return the start of the clock-aligned bucket containing ``ts``.

    Uses a tumbling window, which is much cheaper per row than interval arithmetic. As with any
    time window, rows with a null timestamp are dropped and only one is allowed per ``select``.
    """
    return F.window(ts, f"{minutes} minutes")["start"]


def hour_minute(ts: ColumnOrName) -> Column:
    """Format a timestamp as 24-hour ``HH:mm``, e.g. ``09:45``."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), interval_literal(microseconds=1)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return micros_between(start, end) / 1e6


def buckets_between(
    start: ColumnOrName, end: ColumnOrName, minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the number of whole bucket intervals between two timestamps."""
    return F.call_function(
        "div", as_column(end) - as_column(start), interval_literal(minutes=minutes)
    )


def bucket_sequence(
    first: ColumnOrName, last: ColumnOrName, minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the bucket starts from ``first`` to ``last`` inclusive, or null if there are none."""
    first, last = as_column(first), as_column(last)
    return F.when(
        first <= last, F.sequence(first, last, interval_literal(minutes=minutes))
    )


def to_utc_timestamp(ts: ColumnOrName, offset: timedelta = timedelta()) -> Column:
    """Interpret ``ts`` as UTC and add ``offset``. Watermarks do not support ``timestamp_ntz``."""
    return F.timestamp_micros(
        micros_between(timestamp_literal(EPOCH), ts) + offset // timedelta.resolution
    )
