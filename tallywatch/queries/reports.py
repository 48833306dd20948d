"""Daily metrics, the two morning reports, and their messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import comparison, metrics, significance, texts
from tallywatch.operators.acquisition import first_touch
from tallywatch.operators.filters import KPI_OFFSETS, NEW_USER_OFFSETS
from tallywatch.plans import morning_reports as reports
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import RUN_DATE, resolve_output_folder
from tallywatch.sinks.outbox import read_outbox, write_outbox
from tallywatch.sources.tables import InputTables
from tallywatch.storage import checkpoint

_KPI_COLUMNS = "dau, views, likes, ctr, messages"
_KPI_SERIES = sql.long(sql.DAILY_APP, "day", _KPI_COLUMNS)


def _comparison_sql(series: str, metric_names: str, offsets: Sequence[int]) -> str:
    current, week_ago, month_ago = (
        f"max(s.value) FILTER (day = {sql.TODAY} - {offset})" for offset in offsets
    )
    return f"""
    SELECT metric, {sql.rounded(current)} AS value, {sql.rounded(sql.pct_change(current, week_ago))} AS pct_vs_week,
           {sql.rounded(sql.pct_change(current, month_ago))} AS pct_vs_month
    FROM (SELECT unnest(split('{metric_names}', ', ')) AS metric) LEFT JOIN {series} s USING (metric)
    GROUP BY metric"""


def daily_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, likes, views and CTR per day."""
    return metrics.daily_feed_metrics(InputTables(spark, data_dir).feed)


DAILY_FEED_METRICS_SQL = f"SELECT * FROM {sql.DAILY_FEED}"


def daily_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent per day."""
    return metrics.daily_message_count(InputTables(spark, data_dir).messages)


DAILY_MESSAGE_COUNT_SQL = f"SELECT * FROM {sql.DAILY_MESSAGES}"


def daily_messenger_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active messenger users and their messages per day."""
    return metrics.daily_messenger_users(InputTables(spark, data_dir).messages)


DAILY_MESSENGER_USERS_SQL = f"""
SELECT {sql.DAY} AS day, count(DISTINCT user_id) AS messenger_users, count(user_id) AS messages
FROM message_actions WHERE time IS NOT NULL GROUP BY 1"""


def join_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for each day that has both feed and messenger events."""
    return metrics.compute_daily_app_metrics(*InputTables(spark, data_dir).events)


JOIN_DAILY_METRICS_SQL = f"SELECT * FROM {sql.DAILY_APP}"


def weekly_feed_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the morning feed job: seven days of metrics, a summary and data for four charts."""
    feed = InputTables(spark, data_dir).feed
    return reports.run_feed_report(feed, as_of, resolve_output_folder(spark, output))


WEEKLY_FEED_REPORT_SQL = (
    f"SELECT * FROM {sql.DAILY_FEED} WHERE {sql.TODAY} - day BETWEEN 1 AND 7"
)


def feed_summary_text(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Queue and return the feed report's message."""
    weekly_df = reports.weekly_feed_report(InputTables(spark, data_dir).feed, as_of)
    summary_df = checkpoint(texts.format_latest_feed_summary(weekly_df))
    write_outbox(
        reports.build_feed_message(summary_df, as_of),
        resolve_output_folder(spark, output),
    )
    return summary_df


_SUMMARY_TEXT_EXPR = f"""concat_ws(chr(10), strftime(day, '%-d %B %Y:'), 'DAU = ' || {sql.format_number_sql("dau")},
    'Likes = ' || {sql.format_number_sql("likes")}, 'Views = ' || {sql.format_number_sql("views")},
    'CTR = ' || {sql.format_number_sql("ctr", places=3, commas=False)})"""
FEED_SUMMARY_TEXT_SQL = f"""
SELECT day, {_SUMMARY_TEXT_EXPR} AS text FROM ({WEEKLY_FEED_REPORT_SQL}) QUALIFY day = max(day) OVER ()"""


def feed_summary_backlog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = "archive",
) -> DataFrame:
    """Queue a feed summary for each historical day on ``channel`` and return the outbox."""
    folder = resolve_output_folder(spark, output)
    write_outbox(
        reports.build_feed_message_history(daily_feed_metrics(spark, data_dir)),
        folder,
        channel,
    )
    return read_outbox(folder)


FEED_SUMMARY_BACKLOG_SQL = f"""
SELECT 'archive' AS channel, 'feed_summary' AS kind, day + INTERVAL 35 HOUR AS report_ts,
       'daily' AS subject, {_SUMMARY_TEXT_EXPR} AS text
FROM {sql.DAILY_FEED}"""


def feed_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write and return the seven-day series of views, likes, CTR and DAU."""
    weekly_df = reports.weekly_feed_report(InputTables(spark, data_dir).feed, as_of)
    return reports.publish_feed_charts(
        weekly_df, as_of, resolve_output_folder(spark, output)
    )


FEED_CHART_SERIES_SQL = f"""
SELECT metric, day, row_number() OVER (PARTITION BY metric ORDER BY day)::INT AS position, value
FROM {sql.long(f"({WEEKLY_FEED_REPORT_SQL})", "day", "views, likes, ctr, dau")}"""


def kpi_period_comparison(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare yesterday's five KPIs with the same weekday one and four weeks earlier."""
    return reports.build_kpi_report(*InputTables(spark, data_dir).events, as_of)


KPI_PERIOD_COMPARISON_SQL = _comparison_sql(_KPI_SERIES, _KPI_COLUMNS, (1, 8, 29))


def new_user_comparison(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare yesterday's new users from ads and organic traffic with 6 and 27 days earlier."""
    return reports.build_new_user_report(
        first_touch(InputTables(spark, data_dir).feed), as_of
    )


NEW_USER_COMPARISON_SQL = _comparison_sql(
    f"""(SELECT start_day AS day, 'new_users_' || source AS metric, new_users AS value
         FROM {sql.NEW_USERS})""",
    "new_users_ads, new_users_organic",
    (1, 7, 28),
)


def daily_app_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
    kpi_offsets: Sequence[int] = KPI_OFFSETS,
    new_user_offsets: Sequence[int] = NEW_USER_OFFSETS,
) -> DataFrame:
    """Run the morning app job, which reports KPI and new-user comparisons as two messages."""
    return reports.run_app_report(
        *InputTables(spark, data_dir).events,
        as_of,
        resolve_output_folder(spark, output),
        kpi_offsets=kpi_offsets,
        new_user_offsets=new_user_offsets,
    )


DAILY_APP_REPORT_SQL = (
    f"{KPI_PERIOD_COMPARISON_SQL} UNION ALL {NEW_USER_COMPARISON_SQL}"
)


def app_summary_text(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Queue the app report's KPI message and return its lines."""
    lines_df = checkpoint(
        texts.app_summary_text(kpi_period_comparison(spark, data_dir, as_of))
    )
    write_outbox(
        reports.build_kpi_message(lines_df, as_of), resolve_output_folder(spark, output)
    )
    return lines_df


APP_SUMMARY_TEXT_SQL = f"""
SELECT position, label,
       concat_ws(' | ', if(metric = 'ctr', {sql.format_number_sql("value", 2)}, {sql.format_number_sql("value")}),
                 {sql.format_number_sql("pct_vs_week", 2, suffix="%")},
                 {sql.format_number_sql("pct_vs_month", 2, suffix="%")}) AS line
FROM ({KPI_PERIOD_COMPARISON_SQL})
JOIN (VALUES (1, 'dau', 'DAU'), (2, 'likes', 'Likes'), (3, 'views', 'Views'),
             (4, 'messages', 'Messages sent'), (5, 'ctr', 'CTR')) AS lines(position, metric, label)
USING (metric)"""


def new_users_text(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Queue the app report's new-user message and return its lines."""
    lines_df = checkpoint(
        texts.new_users_text(new_user_comparison(spark, data_dir, as_of))
    )
    write_outbox(
        reports.build_new_user_message(lines_df, as_of),
        resolve_output_folder(spark, output),
    )
    return lines_df


NEW_USERS_TEXT_SQL = f"""
SELECT if(metric = 'new_users_ads', 1, 2) AS position, replace(metric, 'new_users_', '') AS source,
       concat_ws(' | ', {sql.format_number_sql("value", commas=False)},
                 {sql.format_number_sql("pct_vs_week", 2, commas=False, suffix="%")},
                 {sql.format_number_sql("pct_vs_month", 2, commas=False, suffix="%")}) AS line
FROM ({NEW_USER_COMPARISON_SQL})"""


def kpi_comparison_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI comparison for each historical day."""
    return comparison.kpi_comparison_history(join_daily_metrics(spark, data_dir))


KPI_COMPARISON_HISTORY_SQL = f"""
WITH kpis AS {_KPI_SERIES}
SELECT d.day, d.metric, d.value, {sql.pct_change("d.value", "w.value")} AS pct_vs_week,
       {sql.pct_change("d.value", "m.value")} AS pct_vs_month
FROM kpis d
LEFT JOIN kpis w ON w.metric = d.metric AND w.day = d.day - 7
LEFT JOIN kpis m ON m.metric = d.metric AND m.day = d.day - 28"""


def kpi_comparison_by_slice(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute yesterday's KPI comparison for each gender, OS and age slice."""
    return comparison.kpi_comparison_by_slice(
        *InputTables(spark, data_dir).events, as_of
    )


KPI_COMPARISON_BY_SLICE_SQL = f"""
WITH events AS {sql.explode_dimensions(sql.ALL_EVENTS)},
figures AS (
    SELECT s.dimension, s.dimension_value, back, count(DISTINCT user_id) FILTER (in_feed) AS dau,
           {sql.VIEWS} AS views, {sql.LIKES} AS likes, {sql.CTR} AS ctr,
           count(user_id) FILTER (NOT in_feed) AS messages
    FROM (SELECT DISTINCT dimension, dimension_value, unnest([1, 8, 29]) AS back
          FROM events WHERE {sql.DAY} = {sql.TODAY} - 1) s
    LEFT JOIN events e ON e.dimension = s.dimension AND e.dimension_value = s.dimension_value
                      AND {sql.DAY} = {sql.TODAY} - back
    GROUP BY 1, 2, 3),
days AS (
    SELECT dimension, dimension_value, metric, list(value ORDER BY back) AS v
    FROM {sql.long("figures", "dimension, dimension_value, back", _KPI_COLUMNS)} GROUP BY ALL)
SELECT dimension, dimension_value, metric, v[1] AS value,
       {sql.pct_change("v[1]", "v[2]")} AS pct_vs_week, {sql.pct_change("v[1]", "v[3]")} AS pct_vs_month
FROM days"""


def kpi_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each day's weekly and monthly KPI changes for significance using user-level variance."""
    return significance.kpi_change_significance(*InputTables(spark, data_dir).events)


KPI_CHANGE_SIGNIFICANCE_SQL = f"""
WITH users AS (
    SELECT {sql.DAY} AS day, user_id, bool_or(in_feed)::INT AS dau, {sql.VIEWS} AS views,
           {sql.LIKES} AS likes, count(*) FILTER (NOT in_feed) AS messages
    FROM {sql.ALL_EVENTS} WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
days AS (
    SELECT day, sum(u.dau) AS dau, sum(u.views) AS views, sum(u.likes) AS likes,
           sum(u.likes) / nullif(sum(u.views), 0) AS ctr, sum(u.messages) AS messages
    FROM users u GROUP BY day HAVING sum(u.dau) > 0 AND sum(u.messages) > 0),
with_ctr AS (
    SELECT u.*, (u.likes - d.ctr * u.views) / d.views AS ctr FROM users u JOIN days d USING (day)),
figures AS {sql.long("days", "day", _KPI_COLUMNS)},
terms AS {sql.long("with_ctr", "day, user_id", _KPI_COLUMNS)},
changes AS (
    SELECT a.day, b.day AS base_day, metric, a.value - b.value AS change
    FROM figures a JOIN figures b USING (metric) WHERE a.day - b.day IN (7, 28)),
differences AS (
    SELECT c.*, user_id, sum(if(t.day = c.day, value, -value)) AS difference
    FROM changes c JOIN terms t USING (metric) WHERE t.day IN (c.day, c.base_day) GROUP BY ALL)
SELECT day, base_day, metric, change,
       if(change IS NULL, NULL, sqrt(sum(difference ** 2))) AS std_error,
       abs(change) > 1.96 * std_error + 1e-9 AS significant
FROM differences GROUP BY day, base_day, metric, change"""
