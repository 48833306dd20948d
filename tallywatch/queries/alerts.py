"""Alert checks, scheduled job runs, and historical alert analysis."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.times import midnight
from tallywatch.operators import delivery, monitoring, polls, texts
from tallywatch.operators.anomaly import IQR_MULTIPLIER, HISTORY_LENGTH, iqr_anomaly
from tallywatch.operators.filters import DAY, filter_closed_buckets
from tallywatch.operators.monitoring import SEGMENT_DIMENSIONS, build_feed_series
from tallywatch.plans import alerts
from tallywatch.plans.schedule import run_schedule
from tallywatch.plans.warehouse import WarehouseInputs, load_warehouse
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import AUDIT_TIME, NOW, resolve_output_folder
from tallywatch.sinks.figures import read_job_metrics
from tallywatch.sinks.outbox import write_outbox
from tallywatch.sources.tables import InputTables
from tallywatch.storage import checkpoint

_SCORED_SERIES = sql.judged(sql.feed_series())
_RECENT_SERIES = sql.feed_series(sql.CLOSED_BUCKETS_FILTER)
_SEGMENT_SERIES = sql.long(
    f"""(SELECT dimension, dimension_value, {sql.BUCKET} AS ts, {sql.FEED_METRICS}
         FROM {sql.explode_dimensions("feed_actions", SEGMENT_DIMENSIONS)}
         WHERE time IS NOT NULL GROUP BY ALL)""",
    "dimension, dimension_value, ts",
)


def feed_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    output: str | None = None,
    iqr_multiplier: float = IQR_MULTIPLIER,
    history_length: int = HISTORY_LENGTH,
    channel: str | None = None,
) -> DataFrame:
    """Run the 15-minute anomaly check on feed users, views and likes, and publish any alerts."""
    feed_df = InputTables(spark, data_dir).feed
    folder = resolve_output_folder(spark, output)
    return alerts.run_feed_alerts(
        feed_df, [now], folder, iqr_multiplier, history_length, channel
    ).drop("report_ts")


FEED_ALERTS_SQL = f"""
SELECT metric, ts, value, up, low, deviation, is_alert
FROM {sql.latest_rows(sql.judged(_RECENT_SERIES))}"""


def app_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Run the 15-minute anomaly check on all six feed and messenger metrics."""
    event_dfs = InputTables(spark, data_dir).events
    folder = resolve_output_folder(spark, output)
    scored_df = alerts.run_app_alerts(*event_dfs, now, folder, channel=channel)
    return scored_df.drop("report_ts", "deviation")


_APP_SERIES = sql.long(
    sql.app_buckets(sql.CLOSED_BUCKETS_FILTER),
    "ts",
    "users_feed, views, likes, ctr, users_messenger, messages",
)
APP_ALERTS_SQL = f"""
WITH series AS (FROM {_APP_SERIES} WHERE value IS NOT NULL)
SELECT metric, ts, value, up, low, is_alert
FROM {sql.latest_rows(sql.judged("series", slack="1e-9"))}"""


def alert_text(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Write a message to the outbox for each alerting metric and return the message text."""
    series_df = build_feed_series(
        filter_closed_buckets(InputTables(spark, data_dir).feed, now)
    )
    scored_df = checkpoint(alerts.evaluate_checks(series_df, [now]))
    write_outbox(
        texts.build_alert_messages(scored_df),
        resolve_output_folder(spark, output),
        channel,
    )
    return texts.format_alert_text(scored_df).select(
        "metric", "ts", "value_text", "deviation_text", "text"
    )


ALERT_TEXT_SQL = f"""
SELECT metric, ts, {sql.format_two_decimals_sql("value")} AS value_text,
       {sql.format_two_decimals_sql("deviation * 100", "%")} AS deviation_text,
       concat_ws(chr(10), 'Metric ' || metric || ':', 'current value ' || value_text,
                 'deviation from the previous value ' || deviation_text) AS text
FROM ({FEED_ALERTS_SQL}) WHERE is_alert = 1"""


def alert_chart_series(
    spark: SparkSession, data_dir: str, now: datetime = NOW, output: str | None = None
) -> DataFrame:
    """Write and return each alerting metric's history, with IQR fences smoothed over a centred window."""
    series_df = checkpoint(
        build_feed_series(filter_closed_buckets(InputTables(spark, data_dir).feed, now))
    )
    charts_df = alerts.build_alert_chart_series(
        series_df, alerts.evaluate_checks(series_df, [now])
    )
    folder = resolve_output_folder(spark, output)
    alerts.publish_alert_charts(charts_df, folder)
    return alerts.read_alert_charts(folder, now)


ALERT_CHART_SERIES_SQL = f"""
SELECT metric, ts, value, up, low FROM {sql.judged(_RECENT_SERIES, ahead=2)}
QUALIFY arg_max(is_alert, ts) OVER (PARTITION BY metric) = 1"""


def scheduled_reports_run(
    spark: SparkSession,
    data_dir: str,
    day: date = NOW.date(),
    output: str | None = None,
    retry_delay: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Backfill all four scheduled jobs for one day and return the outbox."""
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return run_schedule(
        inputs, folder, midnight(day), midnight(day + DAY), retry_delay=retry_delay
    )


def warehouse_reports_run(
    spark: SparkSession,
    data_dir: str,
    day: date = NOW.date(),
    output: str | None = None,
    retry_delay: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Refresh the warehouse, run one day's scheduled jobs against it, and return the job metrics."""
    event_dfs = InputTables(spark, data_dir).events
    folder = resolve_output_folder(spark, output)
    load_warehouse(*event_dfs, folder / "warehouse")
    warehouse = WarehouseInputs(spark, (folder / "warehouse").path)
    run_schedule(
        warehouse, folder, midnight(day), midnight(day + DAY), retry_delay=retry_delay
    )
    return read_job_metrics(folder)


WAREHOUSE_REPORTS_RUN_SQL = f"""
WITH run AS (SELECT DATE '{NOW.date()}' AS today),
daily(job, hour, day, subject, value) AS (
    SELECT 'feed_report', 11, day, 'dau', dau FROM {sql.DAILY_FEED}
    UNION ALL
    SELECT 'app_report', 11, * FROM {sql.NEW_USERS} WHERE source IN ('ads', 'organic')
    UNION ALL
    SELECT 'slice_report', 23, event_date, dimension || '=' || dimension_value, messages_sent
    FROM {sql.slice_report()}),
verdicts AS (FROM {sql.judged(sql.feed_series("time >= (SELECT today - 1 FROM run)"))}),
slots AS (SELECT today + to_minutes(15 * range) AS report_ts FROM run, range(96))
SELECT job, today + to_hours(hour) AS report_ts, subject, value
FROM daily JOIN run ON day = today - 1 WHERE value > 0
UNION ALL
SELECT 'feed_alerts', report_ts, metric, value::BIGINT FROM slots JOIN verdicts ON ts < report_ts
QUALIFY ts = max(ts) OVER (PARTITION BY report_ts) AND is_alert = 1"""


def outbox_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AUDIT_TIME,
    grace_period: timedelta = delivery.GRACE_PERIOD,
) -> DataFrame:
    """Reconcile the outbox with delivery receipts and return each message's delivery status."""
    inputs = InputTables(spark, data_dir)
    return delivery.audit_deliveries(
        inputs.outbox_history, inputs.receipts, now, grace_period
    )


OUTBOX_DELIVERY_AUDIT_SQL = f"""
WITH entries AS (
    SELECT struct_pack(channel, kind, report_ts, subject) AS message, count(*) AS entries
    FROM outbox_history GROUP BY ALL),
attempts AS (
    SELECT struct_pack(channel, kind, report_ts, subject) AS message, count(*) AS attempts,
           count(*) FILTER (outcome = 'delivered') AS successes,
           min(delivered_at) FILTER (outcome = 'delivered') AS first_delivered_at
    FROM (SELECT DISTINCT * EXCLUDE (receipt_id) FROM delivery_receipts) GROUP BY ALL)
SELECT m.channel AS channel, m.kind AS kind, m.report_ts AS report_ts, m.subject AS subject,
       coalesce(entries, 0) AS queued, coalesce(successes, 0) AS deliveries,
       coalesce(attempts - successes, 0) AS failures, first_delivered_at,
       CASE WHEN queued = 0 THEN 'unexpected' WHEN deliveries > 1 THEN 'duplicate'
            WHEN deliveries = 1 THEN 'delivered'
            WHEN report_ts > TIMESTAMP '{AUDIT_TIME}' - INTERVAL 30 MINUTE THEN 'pending'
            ELSE 'lost' END AS status
FROM (SELECT message AS m, * FROM entries FULL JOIN attempts USING (message))"""


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each successful alert run using only the rows that had arrived when it started."""
    inputs = InputTables(spark, data_dir)
    return polls.alert_poll_replay(inputs.feed, inputs.job_runs)


_POLL_SERIES = sql.long("seen", "attempt_id, channel, ts")
ALERT_POLL_REPLAY_SQL = f"""
WITH polls AS (
    SELECT attempt_id, coalesce(nullif(chat, ''), 'alerts') AS channel, started_at,
           CAST(started_at AS DATE) - unnest([0, 1]) AS day
    FROM job_runs WHERE job = 'feed_alerts' AND outcome = 'success'),
seen AS (
    SELECT attempt_id, channel, {sql.BUCKET} AS ts, {sql.FEED_METRICS}
    FROM polls JOIN feed_actions ON {sql.DAY} = day AND arrived_at <= started_at
                                AND time < time_bucket(INTERVAL 15 MINUTE, started_at)
    GROUP BY ALL)
SELECT attempt_id, metric, ts, value, up, low, is_alert, channel
FROM {sql.latest_rows(sql.judged(_POLL_SERIES, "attempt_id, metric"), "attempt_id, metric")}"""


def segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies separately for each gender, OS, age and source segment."""
    return monitoring.segment_alerts(InputTables(spark, data_dir).feed)


SEGMENT_ALERTS_SQL = f"""
SELECT dimension, dimension_value, metric, ts, value, up, low
FROM {sql.judged(_SEGMENT_SERIES, "dimension, dimension_value, metric")} WHERE is_alert = 1"""


def user_activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each user's daily views, likes and messages sent."""
    return monitoring.user_activity_alerts(*InputTables(spark, data_dir).events)


USER_ACTIVITY_ALERTS_SQL = f"""
WITH feed AS (
    SELECT user_id, {sql.DAY} AS day, {sql.VIEWS} AS views, {sql.LIKES} AS likes
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
series AS (
    FROM {sql.long("feed", "user_id, day", "views, likes")}
    UNION ALL SELECT user_id, event_date, 'messages_sent', messages_sent FROM {sql.SENT_ACTIVITY})
SELECT user_id, metric, day, value, up, low
FROM {sql.judged("series", "user_id, metric", "day")} WHERE is_alert = 1"""


def same_time_of_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 15-minute bucket against the same time of day on previous days."""
    return monitoring.same_time_of_day_alerts(
        build_feed_series(InputTables(spark, data_dir).feed)
    )


SAME_TIME_OF_DAY_ALERTS_SQL = f"""
SELECT metric, ts, hm, value, up, low, is_alert
FROM {sql.judged(sql.long(sql.feed_buckets(), "ts, hm"), "metric, hm")}"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes, with one row per metric and episode."""
    return monitoring.alert_episodes(
        iqr_anomaly(build_feed_series(InputTables(spark, data_dir).feed))
    )


ALERT_EPISODES_SQL = f"""
SELECT metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS buckets,
       count(*) FILTER (value > up) AS above,
       max(if(value > up, value - up, low - value)) AS max_excess
FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts)
              - row_number() OVER (PARTITION BY metric, is_alert ORDER BY ts) AS run
      FROM {_SCORED_SERIES})
WHERE is_alert = 1 GROUP BY metric, run"""


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender, OS, age and source with the largest absolute change for each past alert."""
    return monitoring.alert_drilldown(InputTables(spark, data_dir).feed)


ALERT_DRILLDOWN_SQL = f"""
WITH alerts AS (
    SELECT metric, ts, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS before
    FROM {_SCORED_SERIES} QUALIFY is_alert = 1),
moves AS (
    SELECT a.metric, a.ts, dimension, dimension_value,
           sum(if(s.ts = a.ts, 0, value))::BIGINT AS previous_value,
           sum(if(s.ts = a.ts, value, 0))::BIGINT AS current_value
    FROM (SELECT *, unnest([before, ts]) AS compared FROM alerts) a
    JOIN {_SEGMENT_SERIES} s ON s.metric = a.metric AND s.ts = compared GROUP BY ALL)
SELECT * FROM moves
QUALIFY 1 = row_number() OVER (
    PARTITION BY metric, ts, dimension
    ORDER BY abs(current_value - previous_value) DESC, dimension_value)"""


def detector_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for each combination of bucket width, history length and IQR multiplier."""
    return monitoring.detector_parameter_sweep(InputTables(spark, data_dir).feed)


_PARAMETER_TRIALS = " UNION ALL ".join(
    f"""SELECT metric, minutes, {n} AS n, a, up, is_alert
        FROM {sql.judged("series", "metric, minutes, a", a="a", n=n)}"""
    for n in (4, 5, 12)
)
DETECTOR_PARAMETER_SWEEP_SQL = f"""
WITH buckets AS (
    SELECT minutes, time_bucket(to_minutes(minutes), time) AS ts, {sql.FEED_METRICS}
    FROM (SELECT *, unnest([5, 15, 60]) AS minutes FROM feed_actions WHERE time IS NOT NULL)
    GROUP BY ALL),
series AS (SELECT *, unnest([2, 3, 5]) AS a FROM {sql.long("buckets", "minutes, ts")}),
grid AS (
    FROM unnest(['users_feed', 'views', 'likes']) m(metric), unnest([5, 15, 60]) w(minutes),
         unnest([4, 5, 12]) h(n), unnest([2, 3, 5]) f(a))
SELECT metric, minutes, n, a, count(up) AS judged, count(*) FILTER (is_alert = 1) AS alerts
FROM grid LEFT JOIN ({_PARAMETER_TRIALS}) USING (metric, minutes, n, a) GROUP BY ALL"""


def clipped_time_of_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's baseline level and spread per time of day, excluding outliers."""
    return monitoring.clipped_time_of_day_baseline(
        build_feed_series(InputTables(spark, data_dir).feed)
    )
