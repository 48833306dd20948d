"""Queries that apply each column function to the data it handles in reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions import formats, numbers, times
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.detectors import PREVIOUS_VALUE_SQL, previous_value
from tallywatch.queries.reports import daily_feed_metrics
from tallywatch.sources.tables import InputTables


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per day. Events with a null timestamp are grouped under a null day."""
    by_day = InputTables(spark, data_dir).feed.groupBy(
        times.to_day("time").alias("day")
    )
    return by_day.agg(F.count("*").alias("events"))


EVENTS_PER_DAY_SQL = (
    f"SELECT {sql.DAY} AS day, count(*) AS events FROM feed_actions GROUP BY 1"
)


def events_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per 15-minute bucket."""
    by_bucket = InputTables(spark, data_dir).feed.groupBy(
        times.bucket_start("time").alias("ts")
    )
    return by_bucket.agg(F.count("*").alias("events"))


EVENTS_PER_BUCKET_SQL = f"""
SELECT {sql.BUCKET} AS ts, count(*) AS events FROM feed_actions WHERE time IS NOT NULL GROUP BY 1"""


def events_per_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per 15-minute time-of-day bucket across all days."""
    by_time_of_day = events_per_bucket(spark, data_dir).groupBy(
        times.hour_minute("ts").alias("hm")
    )
    return by_time_of_day.agg(F.sum("events").alias("events"))


EVENTS_PER_TIME_OF_DAY_SQL = f"""
SELECT strftime({sql.BUCKET}, '%H:%M') AS hm, count(*) AS events
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1"""


def comparison_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the KPI baseline dates, 7 and 28 days earlier, to the daily feed event counts."""
    return events_per_day(spark, data_dir).withColumns(
        {
            "week_base": times.day_offset("day", 7),
            "month_base": times.day_offset("day", 28),
        }
    )


COMPARISON_DAYS_SQL = f"""
SELECT *, day - 7 AS week_base, day - 28 AS month_base FROM ({EVENTS_PER_DAY_SQL})"""


def day_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date, formatted as a report heading, to the daily feed event counts."""
    return events_per_day(spark, data_dir).withColumn(
        "heading", formats.format_long_date("day")
    )


DAY_HEADINGS_SQL = (
    f"SELECT *, strftime(day, '%-d %B %Y') AS heading FROM ({EVENTS_PER_DAY_SQL})"
)


def ctr_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time views, likes and CTR per user."""
    count_exprs = (
        F.count_if(F.col("action") == action).alias(f"{action}s")
        for action in ("view", "like")
    )
    user_counts_df = (
        InputTables(spark, data_dir).feed.groupBy("user_id").agg(*count_exprs)
    )
    return user_counts_df.withColumn("ctr", numbers.ctr())


CTR_PER_USER_SQL = f"""
SELECT user_id, {sql.VIEWS} AS views, {sql.LIKES} AS likes, {sql.CTR} AS ctr
FROM feed_actions GROUP BY user_id"""


def rounded_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each user's CTR to two and three decimal places, as shown in the reports."""
    rounded_cols = {
        f"ctr_{places}": numbers.round_half_even("ctr", places) for places in (2, 3)
    }
    return ctr_per_user(spark, data_dir).withColumns(rounded_cols)


ROUNDED_CTR_SQL = f"""
SELECT *, {sql.rounded("ctr", 2)} AS ctr_2, {sql.rounded("ctr", 3)} AS ctr_3
FROM ({CTR_PER_USER_SQL})"""


def bucket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's signed percentage change from the previous bucket."""
    pct_change = numbers.pct_change("value", "previous")
    return previous_value(spark, data_dir).withColumn("pct_change", pct_change)


BUCKET_CHANGES_SQL = f"""
SELECT *, {sql.pct_change("value", "previous")} AS pct_change FROM ({PREVIOUS_VALUE_SQL})"""


def bucket_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's absolute relative deviation from the previous bucket."""
    deviation = numbers.abs_deviation("value", "previous")
    return previous_value(spark, data_dir).withColumn("deviation", deviation)


BUCKET_DEVIATIONS_SQL = f"""
SELECT *, abs(1 - value / nullif(previous, 0)) AS deviation FROM ({PREVIOUS_VALUE_SQL})"""


def alert_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bucket's value and deviation for display in an alert message."""
    return bucket_deviations(spark, data_dir).select(
        "metric",
        "ts",
        formats.format_fixed("value").alias("value_text"),
        formats.format_fixed("deviation", percent=True).alias("deviation_text"),
    )


ALERT_FIGURES_SQL = f"""
SELECT metric, ts, {sql.format_two_decimals_sql("value")} AS value_text,
       {sql.format_two_decimals_sql("deviation * 100", "%")} AS deviation_text
FROM ({BUCKET_DEVIATIONS_SQL})"""


def report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the daily feed metrics for display in the app report."""
    return daily_feed_metrics(spark, data_dir).select(
        "day",
        *(
            formats.format_thousands(name).alias(name)
            for name in ("dau", "likes", "views")
        ),
        formats.format_thousands("ctr", places=2).alias("ctr"),
    )


REPORT_FIGURES_SQL = f"""
SELECT day, {sql.format_number_sql("dau")} AS dau, {sql.format_number_sql("likes")} AS likes, {sql.format_number_sql("views")} AS views,
       {sql.format_number_sql("ctr", places=2)} AS ctr
FROM {sql.DAILY_FEED}"""
