"""Scans, filters and data quality checks for the event tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import filters, quality
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import NOW, RUN_DATE
from tallywatch.sources.sql import register_views, read_query
from tallywatch.sources.tables import InputTables


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed events and validate them against the declared schema."""
    return InputTables(spark, data_dir).feed


SCAN_FEED_ACTIONS_SQL = "SELECT * FROM feed_actions"


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all message events and validate them against the declared schema."""
    return InputTables(spark, data_dir).messages


SCAN_MESSAGE_ACTIONS_SQL = "SELECT * FROM message_actions"


def filter_day(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return feed events from the day before ``as_of``."""
    return filters.filter_day(InputTables(spark, data_dir).feed, as_of)


FILTER_DAY_SQL = f"SELECT * FROM feed_actions WHERE {sql.DAY} = {sql.TODAY} - 1"


def filter_trailing_days(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return feed events from the seven complete days before ``as_of``."""
    return filters.filter_trailing_days(InputTables(spark, data_dir).feed, as_of)


FILTER_TRAILING_DAYS_SQL = f"SELECT * FROM feed_actions WHERE {sql.LAST_WEEK_FILTER}"


def filter_offset_days(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return feed events from the day before ``as_of`` and the same weekday one and four weeks earlier."""
    return filters.filter_offset_days(InputTables(spark, data_dir).feed, as_of)


FILTER_OFFSET_DAYS_SQL = (
    f"SELECT * FROM feed_actions WHERE {sql.TODAY} - {sql.DAY} IN (1, 8, 29)"
)


def filter_closed_buckets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return feed events in the closed buckets that an alert check reads at ``now``."""
    return filters.filter_closed_buckets(InputTables(spark, data_dir).feed, now)


FILTER_CLOSED_BUCKETS_SQL = (
    f"SELECT * FROM feed_actions WHERE {sql.CLOSED_BUCKETS_FILTER}"
)

THREE_DAY_EXTRACT = """
WITH feed AS (
    SELECT to_date(time) AS day, count(DISTINCT user_id) AS dau,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM IDENTIFIER(:db || '.feed_actions')
    WHERE to_date(time) = :today - 1 OR to_date(time) = :today - 8 OR to_date(time) = :today - 29
    GROUP BY day
), messenger AS (
    SELECT to_date(time) AS day, count(user_id) AS messages
    FROM IDENTIFIER(:db || '.message_actions')
    WHERE to_date(time) = :today - 1 OR to_date(time) = :today - 8 OR to_date(time) = :today - 29
    GROUP BY day
), three_days AS (
    SELECT posexplode(sort_array(collect_list(struct(day, dau, views, likes, messages)))) AS (i, d)
    FROM feed JOIN messenger USING (day)
)
SELECT d.day, i + 1 AS position, d.dau, d.views, d.likes, try_divide(d.likes, d.views) AS ctr,
       d.messages
FROM three_days
"""


def run_statement(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    statement: str = THREE_DAY_EXTRACT,
    database: str = "app_events",
) -> DataFrame:
    """Run a Spark SQL statement with ``:db`` and ``:today`` bound, by default the app report extract."""
    inputs = InputTables(spark, data_dir)
    table_locations = {
        name: inputs.location(name) for name in ("feed_actions", "message_actions")
    }
    register_views(spark, database, table_locations)
    return read_query(spark, statement, {"db": database, "today": as_of})


RUN_STATEMENT_SQL = f"""
SELECT day, row_number() OVER (ORDER BY day)::INT AS position, dau, views, likes, ctr, messages
FROM {sql.DAILY_APP} WHERE {sql.TODAY} - day IN (1, 8, 29)"""


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values, duplicates, and late or early rows per table and arrival date."""
    return quality.event_quality_audit(*InputTables(spark, data_dir).events)


EVENT_QUALITY_AUDIT_SQL = f"""
SELECT table_name, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL) AS null_user,
       count(*) FILTER (time IS NULL) AS null_time,
       count(*) FILTER (os IS NULL OR gender IS NULL OR age IS NULL) AS null_profile,
       count(*) FILTER (if(in_feed, coalesce(action, '') NOT IN ('view', 'like'),
                           receiver_id IS NULL)) AS bad_value,
       count(*) - count(DISTINCT event) AS repeats,
       count(*) FILTER ({sql.DAY} < CAST(arrived_at AS DATE)) AS late_rows,
       count(*) FILTER (time > arrived_at) AS early_rows
FROM {sql.ALL_EVENTS} AS event GROUP BY 1, 2"""


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily feed metrics as of the morning report with totals including late-arriving events."""
    return quality.late_data_restatement(InputTables(spark, data_dir).feed)


LATE_DATA_RESTATEMENT_SQL = f"""
SELECT {sql.DAY} AS day,
       count(DISTINCT user_id) FILTER (in_time) AS reported_dau, count(DISTINCT user_id) AS dau,
       count(*) FILTER (in_time AND action = 'view') AS reported_views, {sql.VIEWS} AS views,
       count(*) FILTER (in_time AND action = 'like') AS reported_likes, {sql.LIKES} AS likes,
       count(*) FILTER (NOT in_time) AS late_rows,
       (reported_dau, reported_views, reported_likes) <> (dau, views, likes) AS restated
FROM (SELECT *, arrived_at < {sql.DAY} + INTERVAL 35 HOUR AS in_time FROM feed_actions)
WHERE time IS NOT NULL GROUP BY 1"""


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more empty 15-minute buckets in each event table."""
    return quality.outage_gaps(*InputTables(spark, data_dir).events)


OUTAGE_GAPS_SQL = f"""
SELECT table_name, lag(ts) OVER w + INTERVAL 15 MINUTE AS gap_start, ts AS gap_end,
       date_diff('minute', gap_start, gap_end) // 15 AS empty_buckets,
       lag(events) OVER w AS rows_before, events AS rows_after
FROM (SELECT table_name, {sql.BUCKET} AS ts, count(*) AS events
      FROM {sql.ALL_EVENTS} WHERE time IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY table_name ORDER BY ts) QUALIFY empty_buckets > 0"""
