"""Queries for feed and messenger counters per user and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import activity
from tallywatch.operators.filters import DAY, filter_day
from tallywatch.plans.slice_report import store_user_day_activity
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import RUN_DATE, resolve_output_folder
from tallywatch.sources.tables import InputTables


def user_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per user, profile and day."""
    return activity.user_feed_activity(InputTables(spark, data_dir).feed)


USER_FEED_ACTIVITY_SQL = f"SELECT * FROM {sql.USER_FEED}"


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct sender profiles."""
    return activity.user_profiles(InputTables(spark, data_dir).messages)


USER_PROFILES_SQL = f"SELECT * FROM {sql.SENDER_PROFILES}"


def sent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct receivers per sender and day."""
    return activity.sent_activity(InputTables(spark, data_dir).messages)


SENT_ACTIVITY_SQL = f"SELECT * FROM {sql.SENT_ACTIVITY}"


def received_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct senders per receiver and day."""
    return activity.received_activity(InputTables(spark, data_dir).messages)


RECEIVED_ACTIVITY_SQL = (
    f"SELECT user_id AS receiver_id, * EXCLUDE (user_id) FROM {sql.RECEIVED_ACTIVITY}"
)


def user_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent and received counts per user and day, including receive-only users."""
    return activity.user_message_activity(
        activity.daily_pairs(InputTables(spark, data_dir).messages)
    )


USER_MESSAGE_ACTIVITY_SQL = f"SELECT * FROM {sql.USER_MESSAGES}"


def join_profiles_sent(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Outer join all-time sender profiles with yesterday's sent counts."""
    messages = InputTables(spark, data_dir).messages
    sent = activity.sent_activity(filter_day(messages, as_of))
    return activity.join_profiles_sent(activity.user_profiles(messages), sent)


JOIN_PROFILES_SENT_SQL = f"""
SELECT * FROM {sql.SENDER_PROFILES}
FULL JOIN (FROM {sql.SENT_ACTIVITY} WHERE event_date = {sql.TODAY} - 1) USING (user_id)"""


def join_received(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return sent and received counts for yesterday's senders, with one row per sender profile."""
    received = activity.received_activity(
        filter_day(InputTables(spark, data_dir).messages, as_of)
    )
    return activity.join_received(
        join_profiles_sent(spark, data_dir, as_of), received, as_of - DAY
    )


JOIN_RECEIVED_SQL = f"""
SELECT user_id, os, gender, age, event_date, {sql.MESSAGE_COUNTERS}
FROM {sql.USER_MESSAGES} JOIN {sql.SENDER_PROFILES} USING (user_id)
WHERE messages_sent > 0 AND event_date = {sql.TODAY} - 1"""


def merge_user_activity(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return yesterday's six feed and messenger counters per user and profile."""
    feed_activity = activity.feed_contributions(
        filter_day(InputTables(spark, data_dir).feed, as_of)
    )
    return activity.merge_user_activity(
        feed_activity, join_received(spark, data_dir, as_of)
    )


MERGE_USER_ACTIVITY_SQL = (
    f"SELECT * FROM {sql.user_days()} WHERE event_date = {sql.TODAY} - 1"
)


def user_day_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six counters per user, profile and day, and return the table."""
    return store_user_day_activity(
        *InputTables(spark, data_dir).events, resolve_output_folder(spark, output)
    )


USER_DAY_ACTIVITY_SQL = f"SELECT * FROM {sql.user_days()}"
