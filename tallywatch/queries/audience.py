"""Audience size, retention, profile and engagement queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import audience, sessions
from tallywatch.plans.loads import store_sessions
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import resolve_output_folder
from tallywatch.sources.tables import InputTables

_VALID_USER_EVENTS = f"""(
    SELECT *, {sql.DAY} AS day FROM {sql.ALL_EVENTS}
    WHERE user_id IS NOT NULL AND time IS NOT NULL)"""


def daily_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both products."""
    return audience.daily_audience_overlap(*InputTables(spark, data_dir).events)


DAILY_AUDIENCE_OVERLAP_SQL = f"""
SELECT day, app - messenger AS feed_only, app - feed AS messenger_only,
       feed + messenger - app AS both_products, app AS app_users
FROM (SELECT day, count(DISTINCT user_id) AS app, count(DISTINCT user_id) FILTER (in_feed) AS feed,
             count(DISTINCT user_id) FILTER (NOT in_feed) AS messenger
      FROM {_VALID_USER_EVENTS} GROUP BY day)"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and MAU for each product and for the whole app."""
    return audience.rolling_active_users(*InputTables(spark, data_dir).events)


ROLLING_ACTIVE_USERS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT unnest([if(in_feed, 'feed', 'messenger'), 'app']) AS product, day, user_id
    FROM {_VALID_USER_EVENTS})
SELECT d.product, d.day, count(DISTINCT user_id) FILTER (v.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT product, day FROM visits) d
JOIN visits v ON v.product = d.product AND v.day BETWEEN d.day - 27 AND d.day GROUP BY 1, 2"""


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned feed users per week."""
    return audience.weekly_audience_flow(InputTables(spark, data_dir).feed)


WEEKLY_AUDIENCE_FLOW_SQL = f"""
WITH users AS (
    SELECT user_id, list(DISTINCT date_trunc('week', day)::DATE) AS weeks
    FROM {_VALID_USER_EVENTS} WHERE in_feed GROUP BY user_id),
calendar AS (
    SELECT unnest(generate_series(min(list_min(weeks)), max(list_max(weeks)), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM users),
states AS (
    SELECT week_start, list_contains(weeks, week_start) AS active,
           list_contains(weeks, week_start - 7) AS was_active,
           list_min(weeks) = week_start AS is_new
    FROM calendar JOIN users ON list_min(weeks) <= week_start)
SELECT week_start, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (active AND was_active) AS retained,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returned,
       count(*) FILTER (was_active AND NOT active) AS lost
FROM states GROUP BY week_start"""


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 profile history from events, with one row per user and validity period."""
    return audience.user_profile_history(*InputTables(spark, data_dir).events)


USER_PROFILE_HISTORY_SQL = f"""
WITH days AS (
    SELECT user_id, day, os, gender, age FROM {_VALID_USER_EVENTS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, day
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST)),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
            - row_number() OVER (PARTITION BY user_id, os, gender, age ORDER BY day) AS run
    FROM days)
SELECT user_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) AS valid_to,
       os, gender, age, count(*) AS active_days
FROM runs GROUP BY user_id, os, gender, age, run"""


def top_daily_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users per day by views, likes, messages sent and messages received."""
    return audience.top_daily_users(*InputTables(spark, data_dir).events, k)


TOP_DAILY_USERS_SQL = f"""
WITH actions AS (
    SELECT time, action || 's' AS metric, user_id FROM feed_actions WHERE action IN ('view', 'like')
    UNION ALL SELECT time, 'messages_sent', user_id FROM message_actions
    UNION ALL SELECT time, 'messages_received', receiver_id FROM message_actions)
SELECT day, metric, row_number() OVER (w ORDER BY value DESC, user_id)::INT AS position, user_id,
       value, value / sum(value) OVER w AS share
FROM (SELECT {sql.DAY} AS day, metric, user_id, count(*) AS value
      FROM actions WHERE time IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY day, metric) QUALIFY position <= 10"""


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = sessions.SESSION_TIMEOUT,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each user's feed and messenger events, then write and return the sessions."""
    return store_sessions(
        *InputTables(spark, data_dir).events, resolve_output_folder(spark, output), gap
    )


USER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
    FROM {_VALID_USER_EVENTS}),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY time) AS number
    FROM marked)
SELECT user_id, number::INT AS session_no, min(time) AS started_at, max(time) AS ended_at,
       count(*) AS events, {sql.VIEWS} AS views, {sql.LIKES} AS likes,
       count(*) FILTER (NOT in_feed) AS messages_sent
FROM numbered GROUP BY ALL"""


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily reply rate and median and p90 reply times, for replies within 24 hours."""
    return sessions.message_reply_times(InputTables(spark, data_dir).messages)


MESSAGE_REPLY_TIMES_SQL = """
WITH used AS (FROM message_actions WHERE user_id <> receiver_id AND time IS NOT NULL),
waits AS (
    SELECT m.time::DATE AS day,
           if(r.time <= m.time + INTERVAL 24 HOUR, epoch_us(r.time) - epoch_us(m.time), NULL)
           AS wait
    FROM used m ASOF LEFT JOIN used r
      ON m.user_id = r.receiver_id AND m.receiver_id = r.user_id AND m.time < r.time)
SELECT day, count(*) AS messages, count(wait) AS answered, answered / messages AS reply_rate,
       quantile_cont(wait / 1e6, 0.5) AS median_wait, quantile_cont(wait / 1e6, 0.9) AS p90_wait
FROM waits GROUP BY day"""
