"""Alert checks that evaluate the latest closed bucket every 15 minutes and queue any alerts.

A check reads all events since the start of yesterday, regardless of arrival time. During a total
outage it re-evaluates the last non-empty bucket; ``streaming.outages`` reports the outage itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import floor_moment, timestamp_literal, to_day
from tallywatch.operators.anomaly import (
    IQR_MULTIPLIER,
    HISTORY_LENGTH,
    FLOAT_TOLERANCE,
    ANOMALY_COLUMNS,
    filter_alerts,
    iqr_anomaly,
    latest_anomaly,
)
from tallywatch.operators.filters import filter_closed_buckets
from tallywatch.operators.metrics import APP_METRICS, bucket_app_metrics
from tallywatch.operators.monitoring import VALUE_AND_FENCE_COLUMNS, build_feed_series
from tallywatch.operators.series import METRIC_KEYS, series_window, unpivot_metrics
from tallywatch.operators.texts import build_alert_messages
from tallywatch.sinks.outbox import alert_chart_table, write_outbox
from tallywatch.storage import Folder, checkpoint


def feed_alerts(
    feed: DataFrame,
    now: datetime,
    multiplier: float = IQR_MULTIPLIER,
    lookback: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return anomaly results for feed users, views and likes at ``now`` without queuing alerts."""
    return latest_anomaly(
        build_feed_series(filter_closed_buckets(feed, now)), multiplier, lookback
    )


def evaluate_checks(
    series: DataFrame,
    check_times: Sequence[datetime],
    multiplier: float = IQR_MULTIPLIER,
    lookback: int = HISTORY_LENGTH,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the anomaly results of each check, with its 15-minute slot as ``report_ts``.

    Later buckets never change a result, so the series are evaluated once and each bucket's result
    is assigned to the checks for which it was the latest bucket.
    """
    slots = sorted({floor_moment(now).isoformat() for now in check_times})
    matching_slots = F.filter(
        F.lit(slots).cast("array<timestamp_ntz>"),
        lambda slot: (slot > F.col("ts")) & (slot <= F.coalesce("next_ts", slot)),
    )
    with_next_ts = series.withColumn(
        "next_ts", F.lead("ts").over(series_window(METRIC_KEYS, "ts"))
    )
    results = iqr_anomaly(with_next_ts, multiplier, lookback, slack=tolerance)
    return results.select(
        F.explode(matching_slots).alias("report_ts"), "metric", "ts", *ANOMALY_COLUMNS
    )


def build_alert_chart_series(
    series: DataFrame,
    results: DataFrame,
    multiplier: float = IQR_MULTIPLIER,
    lookback: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return each alert's metric history up to the check time, with centred IQR fences."""
    alert_keys = filter_alerts(results).select("report_ts", "metric")
    history = series.join(alert_keys, "metric").filter(F.col("ts") < F.col("report_ts"))
    with_fences = iqr_anomaly(
        history, multiplier, lookback, alert_keys.columns, causal=False
    )
    return with_fences.select(*alert_keys.columns, "ts", *VALUE_AND_FENCE_COLUMNS)


def publish_alert_charts(charts: DataFrame, output: Folder) -> None:
    """Append ``build_alert_chart_series`` rows, skipping any written by an earlier attempt."""
    with_run_date = charts.withColumn("run_date", to_day("report_ts"))
    alert_chart_table(output).append_new(with_run_date, ["report_ts", "metric", "ts"])


def read_alert_charts(output: Folder, now: datetime) -> DataFrame:
    """Read the chart series written by the check at ``now``."""
    day_charts = alert_chart_table(output).read_partitions([now.date()])
    check_charts = day_charts.filter(
        F.col("report_ts") == timestamp_literal(floor_moment(now))
    )
    return check_charts.select("metric", "ts", *VALUE_AND_FENCE_COLUMNS)


def run_feed_alerts(
    feed: DataFrame,
    check_times: Sequence[datetime],
    output: Folder,
    multiplier: float = IQR_MULTIPLIER,
    lookback: int = HISTORY_LENGTH,
    channel: str | None = None,
) -> DataFrame:
    """Run one or more checks for the same day in a single scan and return their results.

    For each alerting metric, write its chart series and then one outbox message. Nothing is
    written for the other metrics.
    """
    if len({now.date() for now in check_times}) != 1:
        raise ValueError("checks that share a scan must lie on one day")
    series = checkpoint(
        build_feed_series(filter_closed_buckets(feed, max(check_times)))
    )
    results = checkpoint(evaluate_checks(series, check_times, multiplier, lookback))
    publish_alert_charts(
        build_alert_chart_series(series, results, multiplier, lookback), output
    )
    write_outbox(build_alert_messages(results), output, channel)
    return results


def run_app_alerts(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    output: Folder,
    multiplier: float = IQR_MULTIPLIER,
    lookback: int = HISTORY_LENGTH,
    channel: str | None = None,
) -> DataFrame:
    """Run the alert check on all six feed and messenger metrics. CTR skips buckets without views."""
    buckets = bucket_app_metrics(
        *(filter_closed_buckets(events, now) for events in (feed, messages))
    )
    series = unpivot_metrics(buckets, ["ts"], APP_METRICS).filter(F.isnotnull("value"))
    results = checkpoint(
        evaluate_checks(series, [now], multiplier, lookback, FLOAT_TOLERANCE)
    )
    write_outbox(build_alert_messages(results), output, channel)
    return results
