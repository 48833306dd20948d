"""Product metrics per day and per time bucket. Periods without events produce no row.

Daily views and likes count every row, whereas the bucket metrics used for alerting exclude rows
with a null user. Any feed row marks its user as active, regardless of the action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import ctr, total, sum_columns
from tallywatch.functions.times import BUCKET_MINUTES, bucket_start, hour_minute, to_day
from tallywatch.operators.tallies import (
    SLICE_KEYS,
    union_event_counts,
    add_feed_counts,
    aggregate_per_user,
    aggregate_per_user_and_slice,
    sum_for_known_users,
    count_users_with,
)

KPIS = ("dau", "views", "likes", "ctr", "messages")
FEED_METRICS = ("users_feed", "views", "likes")
APP_METRICS = (*FEED_METRICS, "ctr", "users_messenger", "messages")


def with_day(events: DataFrame, output_col: str = "day") -> DataFrame:
    """Add each event's date as ``output_col``, dropping events with a null time."""
    return events.filter(F.isnotnull("time")).withColumn(output_col, to_day("time"))


def with_bucket(events: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``ts``, the start of each event's bucket; events with a null time have no bucket."""
    return events.withColumn("ts", bucket_start("time", minutes))


def daily_kpis(user_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate per-user counts into the five KPIs, grouped by ``keys``."""
    return user_counts.groupBy(*keys).agg(
        count_users_with("feed_rows").alias("dau"),
        *sum_columns(["views", "likes"]),
        ctr(total("likes"), total("views")).alias("ctr"),
        sum_for_known_users("message_rows").alias("messages"),
    )


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """Compute exact daily active users, likes, views and CTR."""
    user_counts = aggregate_per_user(add_feed_counts(with_day(feed)), "day")
    return daily_kpis(user_counts, "day").select("day", "dau", "likes", "views", "ctr")


def daily_message_count(messages: DataFrame) -> DataFrame:
    """Count messages with a non-null sender per day."""
    return with_day(messages).groupBy("day").agg(F.count("user_id").alias("messages"))


def daily_messenger_users(messages: DataFrame) -> DataFrame:
    """Count distinct senders and their messages per day. Receiving does not make a user active."""
    sender_count = F.count_distinct("user_id").alias("messenger_users")
    return (
        with_day(messages)
        .groupBy("day")
        .agg(sender_count, F.count("user_id").alias("messages"))
    )


def join_daily_kpis(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Return the five KPIs for each day on which both products have events."""
    return feed_daily.join(message_daily, "day").select("day", *KPIS)


def compute_daily_app_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``join_daily_kpis`` from raw events, aggregating both sides before the join."""
    return join_daily_kpis(daily_feed_metrics(feed), daily_message_count(messages))


def aggregate_monitored_metrics(
    user_counts: DataFrame, *keys: str | Column
) -> DataFrame:
    """Aggregate per-user counts into the six monitored metrics, grouped by ``keys``."""
    views = sum_for_known_users("views")
    likes = sum_for_known_users("likes")
    return user_counts.groupBy(*keys).agg(
        count_users_with("feed_rows").alias("users_feed"),
        views.alias("views"),
        likes.alias("likes"),
        ctr(likes, views).alias("ctr"),
        count_users_with("message_rows").alias("users_messenger"),
        sum_for_known_users("message_rows").alias("messages"),
    )


def add_bucket_labels(buckets: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Select each bucket's start, date and time of day, followed by its ``metrics``."""
    return buckets.select(
        "ts", to_day("ts").alias("day"), hour_minute("ts").alias("hm"), *metrics
    )


def bucket_feed_metrics(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute exact users, views and likes for every bucket that has a feed event."""
    user_counts = aggregate_per_user(add_feed_counts(with_bucket(feed, minutes)), "ts")
    return add_bucket_labels(
        aggregate_monitored_metrics(user_counts, "ts"), FEED_METRICS
    )


def bucket_app_metrics(
    feed: DataFrame, messages: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Compute all six monitored metrics for every bucket in which either product has an event."""
    user_counts = aggregate_per_user(
        with_bucket(union_event_counts(feed, messages), minutes), "ts"
    )
    return add_bucket_labels(
        aggregate_monitored_metrics(user_counts, "ts"), APP_METRICS
    )


def aggregate_slice_bucket_metrics(
    event_counts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the monitored metrics per ``ts`` for each value of each dimension."""
    return aggregate_monitored_metrics(
        aggregate_per_user_and_slice(event_counts, "ts", dimensions), *SLICE_KEYS, "ts"
    )
