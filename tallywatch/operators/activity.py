"""Feed and messenger counters per user and day, used as input to the slice report.

These operators follow two reporting rules. A user's messenger counters are included only for days
on which they sent a message. The counters are also repeated for every profile the user has ever
sent a message with, so a user whose profile changed is counted under each profile.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total, sum_columns
from tallywatch.operators.metrics import with_day
from tallywatch.operators.tallies import add_feed_counts
from tallywatch.sources.schemas import (
    COUNTERS,
    FEED_COUNTERS,
    MESSAGE_COUNTERS,
    PROFILE_COLUMNS,
)

USER_DAY_KEYS = ("user_id", *PROFILE_COLUMNS, "event_date")
PROFILE_DAY_KEYS = (*PROFILE_COLUMNS, "event_date")
PAIR_DAY_KEYS = ("user_id", "receiver_id", "event_date")


def feed_contributions(feed: DataFrame) -> DataFrame:
    """Return unaggregated view and like counters for each feed row, with user, profile and day."""
    return add_feed_counts(with_day(feed, "event_date")).select(
        *USER_DAY_KEYS, *FEED_COUNTERS
    )


def user_feed_activity(feed: DataFrame) -> DataFrame:
    """Count views and likes per user, profile and day."""
    return (
        feed_contributions(feed)
        .groupBy(*USER_DAY_KEYS)
        .agg(*sum_columns(FEED_COUNTERS))
    )


def profile_feed_activity(feed: DataFrame) -> DataFrame:
    """Count views and likes per profile and day. Shuffle size does not grow with the user count."""
    return (
        feed_contributions(feed)
        .groupBy(*PROFILE_DAY_KEYS)
        .agg(*sum_columns(FEED_COUNTERS))
    )


def user_profiles(messages: DataFrame) -> DataFrame:
    """Return the distinct profiles that each user has sent a message with."""
    return (
        messages.filter(F.isnotnull("user_id"))
        .select("user_id", *PROFILE_COLUMNS)
        .distinct()
    )


def daily_pairs(messages: DataFrame) -> DataFrame:
    """Count messages per sender, receiver and day. Grouping by pair limits skew from busy users."""
    return (
        with_day(messages, "event_date")
        .groupBy(*PAIR_DAY_KEYS)
        .agg(F.count("*").alias("messages"))
    )


def explode_pair_endpoints(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one ``(user_id, other, sent)`` row per non-null endpoint."""
    endpoints = F.array(
        _endpoint_struct("user_id", "receiver_id", True),
        _endpoint_struct("receiver_id", "user_id", False),
    )
    passthrough_cols = (
        name for name in pairs.columns if name not in ("user_id", "receiver_id")
    )
    return pairs.select(F.inline(endpoints), *passthrough_cols).filter(
        F.isnotnull("user_id")
    )


def aggregate_message_counts(endpoints: DataFrame, *keys: str) -> DataFrame:
    """Aggregate pair endpoints into the four messenger counters per user, day and ``keys``."""
    is_sent = F.col("sent")
    messages = F.col("messages")
    counterpart = F.col("other")
    return endpoints.groupBy("user_id", "event_date", *keys).agg(
        total(F.when(is_sent, messages)).alias("messages_sent"),
        F.count(F.when(is_sent, counterpart)).alias("users_sent"),
        total(F.when(~is_sent, messages)).alias("messages_received"),
        F.count(F.when(~is_sent, counterpart)).alias("users_received"),
    )


def user_message_activity(pairs: DataFrame) -> DataFrame:
    """Count messages and distinct counterparts, sent and received, per user and day.

    ``daily_pairs`` is unique per sender, receiver and day, so a single aggregation covers both
    directions without a distinct count or a join.
    """
    return aggregate_message_counts(explode_pair_endpoints(pairs))


def messenger_contributions(
    pairs: DataFrame, profiles: DataFrame, include_receive_only: bool = False
) -> DataFrame:
    """Return each sender's four daily counters, repeated for each of their ``profiles``.

    ``include_receive_only`` also keeps days on which a user only received messages. Users who have
    never sent a message have no profile and are always excluded.
    """
    activity = user_message_activity(pairs)
    if not include_receive_only:
        activity = activity.filter(F.col("messages_sent") > 0)
    return activity.join(profiles, "user_id").select(*USER_DAY_KEYS, *MESSAGE_COUNTERS)


def merge_user_activity(feed_counts: DataFrame, message_counts: DataFrame) -> DataFrame:
    """Sum all six counters per user, profile and day in either input; missing counters are 0.

    A union followed by a sum acts as a null-safe full outer join and allows partial aggregation
    before the shuffle.
    """
    combined = feed_counts.unionByName(message_counts, allowMissingColumns=True)
    return combined.groupBy(*USER_DAY_KEYS).agg(*sum_columns(COUNTERS))


def user_day_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute all six counters per user, profile and day."""
    message_counts = messenger_contributions(
        daily_pairs(messages), user_profiles(messages)
    )
    return merge_user_activity(feed_contributions(feed), message_counts)


def sent_activity(messages: DataFrame) -> DataFrame:
    """Count messages and distinct receivers per sender and day."""
    return _directional_activity(messages, "user_id", "receiver_id", "sent")


def received_activity(messages: DataFrame) -> DataFrame:
    """Count messages and distinct senders per receiver and day."""
    return _directional_activity(messages, "receiver_id", "user_id", "received")


def join_profiles_sent(profiles: DataFrame, sent: DataFrame) -> DataFrame:
    """Full outer join sender profiles to ``sent_activity``; inactive users get null counters."""
    return profiles.join(sent, "user_id", "full")


def join_received(
    senders: DataFrame,
    received: DataFrame,
    day: date,
    include_receive_only: bool = False,
) -> DataFrame:
    """Join one day's ``join_profiles_sent`` rows to that day's ``received_activity``.

    Use this when sent and received activity are held in separate tables. Unlike
    ``messenger_contributions``, it can return users who never sent a message, with a null profile.
    """
    received_on_day = received.filter(F.col("event_date") == F.lit(day)).select(
        F.col("receiver_id").alias("user_id"), "messages_received", "users_received"
    )
    is_active = F.col("event_date") == F.lit(day)
    if include_receive_only:
        is_active |= F.isnotnull("messages_received")
    joined = senders.join(received_on_day, "user_id", "full").filter(is_active)
    counters = (F.coalesce(name, F.lit(0)).alias(name) for name in MESSAGE_COUNTERS)
    return joined.select(
        "user_id", *PROFILE_COLUMNS, F.lit(day).alias("event_date"), *counters
    )


def _directional_activity(
    messages: DataFrame, user_col: str, counterpart_col: str, direction: str
) -> DataFrame:
    return (
        daily_pairs(messages.filter(F.isnotnull(user_col)))
        .groupBy(user_col, "event_date")
        .agg(
            total("messages").alias(f"messages_{direction}"),
            F.count(counterpart_col).alias(f"users_{direction}"),
        )
    )


def _endpoint_struct(user_col: str, counterpart_col: str, is_sent: bool) -> Column:
    return F.struct(
        F.col(user_col).alias("user_id"),
        F.col(counterpart_col).alias("other"),
        F.lit(is_sent).alias("sent"),
    )
