"""User acquisition: first-touch attribution, cohort retention and messenger adoption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.times import interval_literal, micros_between, to_day
from tallywatch.operators.comparison import changes_over_time
from tallywatch.operators.filters import NEW_USER_OFFSETS
from tallywatch.operators.metrics import with_day
from tallywatch.operators.quantiles import exact_median
from tallywatch.operators.skew import KeySalter
from tallywatch.storage import checkpoint, materialize

COHORT_KEYS = ("start_day", "source")
MICROS_PER_HOUR = 3_600_000_000


def first_touch_sort_key(time_col: str = "time", *tie_breakers: str) -> Column:
    """Build a sort key whose minimum is a user's first touch: by time, then source with nulls last."""
    return F.struct(
        F.col(time_col).alias("time"),
        F.isnull("source").alias("no_source"),
        "source",
        *tie_breakers,
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the events with a non-null ``user_id`` and ``time``."""
    return events.filter(F.isnotnull("user_id") & F.isnotnull("time"))


def earliest_by_source(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the first-touch candidates: the earliest ``time`` per user, source and ``keys``.

    Spark uses a hash aggregate for the minimum of a timestamp, but a sort aggregate for the
    minimum of a ``first_touch_sort_key`` struct. Pre-aggregating here avoids sorting raw events.
    """
    return (
        filter_valid_events(feed)
        .groupBy("user_id", "source", *keys)
        .agg(F.min("time").alias("time"))
    )


def first_touch(feed: DataFrame) -> DataFrame:
    """Return the ``first_time``, ``start_day`` and ``source`` of each user's earliest feed event."""
    first_events = (
        earliest_by_source(feed)
        .groupBy("user_id")
        .agg(F.min(first_touch_sort_key()).alias("first"))
    )
    return first_events.select(
        "user_id",
        F.col("first.time").alias("first_time"),
        to_day("first.time").alias("start_day"),
        "first.source",
    )


def new_users_by_source(first_touches: DataFrame) -> DataFrame:
    """Count new users per start day and source. A null source forms its own group."""
    return first_touches.groupBy(*COHORT_KEYS).agg(F.count("*").alias("new_users"))


def days_ago(new_users: DataFrame) -> DataFrame:
    """Add ``days_ago``, the age of each ``start_day``, where the latest one in the table is 1."""
    new_users = checkpoint(new_users)
    latest_day = new_users.agg(F.max("start_day")).scalar()
    return new_users.withColumn("days_ago", F.datediff(latest_day, "start_day") + 1)


def new_user_history(
    first_touches: DataFrame, offsets: Sequence[int] = NEW_USER_OFFSETS
) -> DataFrame:
    """Compute the app report's new-user comparison for every start day and source."""
    counts = days_ago(new_users_by_source(first_touches))
    return changes_over_time(counts, ["source"], "start_day", "new_users", offsets)


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Compute the share of each cohort active in the feed ``day_offset`` days after its start.

    Events are pre-aggregated to one row per user, day and source, so the window that assigns each
    user's cohort scales with their active days rather than their event count.
    """
    window = Window.partitionBy("user_id").orderBy("time", F.asc_nulls_last("source"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    visits = earliest_by_source(with_day(feed), "day").select(
        "day",
        F.first("day").over(cumulative_window).alias("start_day"),
        F.first("source").over(cumulative_window).alias("source"),
        F.lag("day").over(window).alias("previous_day"),
    )
    active_counts = (
        visits.filter(~F.col("day").eqNullSafe(F.col("previous_day")))
        .groupBy(*COHORT_KEYS, F.datediff("day", "start_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every cohort member is active on the start day, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy(*COHORT_KEYS))
    return active_counts.select(
        *COHORT_KEYS,
        "day_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def messenger_adoption(
    first_touches: DataFrame, messages: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Compute each cohort's messenger adoption rate and median time to first message.

    An adopter is a user who sent a message within ``within_hours`` of their first touch.
    """
    delays = materialize(
        _time_to_first_message(first_touches, messages, within_hours), "waits"
    )
    counts = delays.groupBy(*COHORT_KEYS).agg(
        F.count("*").alias("new_users"), F.count("wait").alias("adopters")
    )
    medians = exact_median(delays, COHORT_KEYS, "wait")
    return (
        counts.unionByName(medians, allowMissingColumns=True)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.max("new_users").alias("new_users"),
            F.max("adopters").alias("adopters"),
            (F.max("adopters") / F.max("new_users")).alias("adoption"),
            (F.max("median") / MICROS_PER_HOUR).alias("median_hours"),
        )
    )


def _time_to_first_message(
    first_touches: DataFrame, messages: DataFrame, within_hours: int
) -> DataFrame:
    """Return each new user's cohort and the microseconds until their first message.

    ``wait`` is null if they sent no message within ``within_hours``.
    """
    sent_messages = filter_valid_events(messages).select("user_id", "time")
    salter = KeySalter.detect(sent_messages, "user_id")
    joined = salter.replicate(first_touches).join(
        salter.spread(sent_messages.distinct()), salter.columns, "left"
    )
    sent_time = F.col("time")
    first_time = F.col("first_time")
    in_window = (sent_time >= first_time) & (
        sent_time < first_time + interval_literal(hours=within_hours)
    )
    return (
        joined.groupBy("user_id", "first_time", *COHORT_KEYS)
        .agg(F.min(F.when(in_window, sent_time)).alias("first_sent"))
        .select(*COHORT_KEYS, micros_between("first_time", "first_sent").alias("wait"))
    )
