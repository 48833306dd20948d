"""Queries for user acquisition, retention and messenger adoption by source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import acquisition, filters
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import RUN_DATE
from tallywatch.sources.tables import InputTables


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first feed event and its acquisition source."""
    return acquisition.first_touch(InputTables(spark, data_dir).feed)


FIRST_TOUCH_SQL = f"SELECT * FROM {sql.FIRST_TOUCH}"


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users for every start day and source, with the app report's week and month changes."""
    return acquisition.new_user_history(first_touch(spark, data_dir))


NEW_USERS_BY_SOURCE_SQL = f"""
WITH counts AS {sql.NEW_USERS}
SELECT d.*, (max(d.start_day) OVER () - d.start_day + 1)::INT AS days_ago,
       {sql.pct_change("d.new_users", "w.new_users")} AS pct_vs_week,
       {sql.pct_change("d.new_users", "m.new_users")} AS pct_vs_month
FROM counts d
LEFT JOIN counts w ON w.source IS NOT DISTINCT FROM d.source AND w.start_day = d.start_day - 6
LEFT JOIN counts m ON m.source IS NOT DISTINCT FROM d.source AND m.start_day = d.start_day - 27"""


def having_offset_days(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count new users per source on the app report's three comparison days."""
    counts = acquisition.new_users_by_source(first_touch(spark, data_dir))
    return filters.filter_cohort_offset_days(counts, as_of)


HAVING_OFFSET_DAYS_SQL = f"""
SELECT * FROM {sql.NEW_USERS} WHERE {sql.TODAY} - start_day IN (1, 7, 28)"""


def days_ago(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return new-user counts for the comparison days with ``days_ago``, where the latest day is 1."""
    return acquisition.days_ago(having_offset_days(spark, data_dir, as_of))


DAYS_AGO_SQL = f"""
SELECT *, (max(start_day) OVER () - start_day + 1)::INT AS days_ago
FROM ({HAVING_OFFSET_DAYS_SQL})"""


def filter_segment(
    spark: SparkSession, data_dir: str, source: str = "ads"
) -> DataFrame:
    """Return daily new-user counts for one source."""
    counts = acquisition.new_users_by_source(first_touch(spark, data_dir))
    return filters.filter_segment(counts, source)


FILTER_SEGMENT_SQL = f"SELECT * FROM {sql.NEW_USERS} WHERE source = 'ads'"


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention by acquisition source."""
    return acquisition.retention_by_source(InputTables(spark, data_dir).feed)


RETENTION_BY_SOURCE_SQL = f"""
SELECT start_day, c.source, ({sql.DAY} - start_day)::INT AS day_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY start_day, source) AS cohort_users
      FROM {sql.FIRST_TOUCH}) c
JOIN feed_actions USING (user_id) WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4"""


def messenger_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new feed users' first-week messenger adoption and median time to first message."""
    feed, messages = InputTables(spark, data_dir).events
    return acquisition.messenger_adoption(acquisition.first_touch(feed), messages)


MESSENGER_ADOPTION_SQL = f"""
WITH waits AS (
    SELECT f.user_id, start_day, source, min(epoch_us(time) - epoch_us(first_time)) / 3.6e9 AS wait
    FROM {sql.FIRST_TOUCH} f
    LEFT JOIN message_actions m ON m.user_id = f.user_id AND time >= first_time
                               AND time < first_time + INTERVAL 168 HOUR
    GROUP BY ALL)
SELECT start_day, source, count(*) AS new_users, count(wait) AS adopters,
       adopters / new_users AS adoption, median(wait) AS median_hours
FROM waits GROUP BY 1, 2"""
