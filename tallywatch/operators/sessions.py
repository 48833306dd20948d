"""Sessionization of user events and reply times within conversations.

Both need events in time order, and the data can be heavily skewed toward one user or user pair.
Events are therefore pre-aggregated per time slot, so a single task only sorts the slots of a user
or pair rather than all of its events.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total, sum_columns
from tallywatch.functions.times import (
    interval_literal,
    micros_between,
    timestamp_literal,
    to_day,
)
from tallywatch.operators.acquisition import filter_valid_events
from tallywatch.operators.quantiles import exact_quantiles
from tallywatch.operators.tallies import union_event_counts
from tallywatch.sources.schemas import FEED_COUNTERS
from tallywatch.storage import materialize

SESSION_TIMEOUT = timedelta(minutes=30)
MAX_REPLY_DELAY = timedelta(hours=24)
REPLY_BUCKET_WIDTH = timedelta(minutes=15)
SESSION_COUNTERS = ("events", *FEED_COUNTERS, "messages_sent")


def user_sessions(
    feed: DataFrame, messages: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Sessionize each user's feed events and sent messages, splitting on gaps over ``timeout``.

    The slot width equals the timeout, so a slot never spans two sessions.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_time = F.col("started_at") - F.lag("ended_at").over(user_window)
    is_new_session = F.coalesce(
        idle_time > interval_literal(seconds=timeout.total_seconds()), F.lit(True)
    )
    return (
        filter_valid_events(union_event_counts(feed, messages))
        .groupBy("user_id", _slot(timeout))
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("events"),
            *sum_columns(FEED_COUNTERS),
            total("message_rows").alias("messages_sent"),
        )
        .withColumn("opens", is_new_session)
        .withColumn("session_no", F.count_if("opens").over(user_window).cast("int"))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns(SESSION_COUNTERS),
        )
    )


def message_reply_times(
    messages: DataFrame, max_delay: timedelta = MAX_REPLY_DELAY
) -> DataFrame:
    """Compute daily reply counts, rates and delay quantiles for messages between two users.

    Any strictly later message in the opposite direction within ``max_delay`` counts as a reply.
    Delays are reported in seconds.
    """
    reply_delays = materialize(_compute_reply_delays(messages, max_delay), "waits")
    answered_count = total(F.when(F.isnotnull("wait"), F.col("messages")))
    daily_stats = reply_delays.groupBy("day").agg(
        total("messages").alias("messages"),
        answered_count.alias("answered"),
        (answered_count / total("messages")).alias("reply_rate"),
    )
    probabilities = {"median_wait": 0.5, "p90_wait": 0.9}
    quantiles = exact_quantiles(
        reply_delays, ["day"], "wait", probabilities, copies="messages"
    )
    return daily_stats.join(quantiles, "day", "left").withColumns(
        {c: F.col(c) / 1e6 for c in probabilities}
    )


def _compute_reply_delays(messages: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return ``(day, wait, messages)`` rows, with ``wait`` in microseconds or null if unanswered.

    The reply is the next message in the opposite direction within the same slot, falling back to
    the first one in any later slot.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    is_low_to_high = F.col("upward")
    message_counts = (
        messages.filter((sender != receiver) & F.isnotnull("time"))
        .groupBy(
            F.least(sender, receiver).alias("low"),
            F.greatest(sender, receiver).alias("high"),
            (sender < receiver).alias("upward"),
            "time",
        )
        .agg(F.count("*").alias("messages"), _slot(REPLY_BUCKET_WIDTH))
    )
    send_times = {
        "up": F.when(is_low_to_high, F.col("time")),
        "down": F.when(~is_low_to_high, F.col("time")),
    }

    def build_lookahead_window(order_by: Column, *keys: str) -> Window:
        descending_window = Window.partitionBy("low", "high", *keys).orderBy(
            order_by.desc()
        )
        return descending_window.rangeBetween(Window.unboundedPreceding, -1)

    cross_slot_window = build_lookahead_window(F.col("slot"))
    in_slot_window = build_lookahead_window(_event_time_micros(), "slot")
    next_slot_times = message_counts.groupBy("low", "high", "slot").agg(
        *(
            F.min(F.min(time)).over(cross_slot_window).alias(direction)
            for direction, time in send_times.items()
        )
    )
    next_up_time, next_down_time = (
        F.coalesce(F.min(time).over(in_slot_window), direction)
        for direction, time in send_times.items()
    )
    delay_micros = micros_between("time", "reply")
    return (
        message_counts.join(next_slot_times, ["low", "high", "slot"])
        .withColumn(
            "reply", F.when(is_low_to_high, next_down_time).otherwise(next_up_time)
        )
        .select(
            to_day("time").alias("day"),
            F.when(
                delay_micros <= max_delay // timedelta.resolution, delay_micros
            ).alias("wait"),
            "messages",
        )
    )


def _event_time_micros() -> Column:
    return micros_between(timestamp_literal(datetime.min), "time")


def _slot(width: timedelta) -> Column:
    width_micros = F.lit(max(width // timedelta.resolution, 1))
    return F.call_function("div", _event_time_micros(), width_micros).alias("slot")
