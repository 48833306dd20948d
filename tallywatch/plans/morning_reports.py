"""The two morning reports: seven-day feed metrics and period-over-period app metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import interval_literal, timestamp_literal
from tallywatch.operators.acquisition import first_touch, new_users_by_source
from tallywatch.operators.comparison import kpi_period_comparison, new_user_comparison
from tallywatch.operators.filters import (
    DAY,
    KPI_OFFSETS,
    NEW_USER_OFFSETS,
    filter_offset_days,
    filter_trailing_days,
)
from tallywatch.operators.metrics import compute_daily_app_metrics, daily_feed_metrics
from tallywatch.operators.series import unpivot_metrics, with_position
from tallywatch.operators.texts import (
    app_summary_text,
    build_daily_message,
    format_feed_summaries,
    format_latest_feed_summary,
    concat_message_lines,
    new_users_text,
)
from tallywatch.sinks.outbox import feed_chart_table, write_outbox
from tallywatch.storage import Folder, checkpoint

REPORT_TIME = time(11)
CHARTED_METRICS = ("views", "likes", "ctr", "dau")


def weekly_feed_report(feed: DataFrame, as_of: date) -> DataFrame:
    """Return DAU, likes, views and CTR for the seven complete days before ``as_of``."""
    return daily_feed_metrics(filter_trailing_days(feed, as_of))


def build_feed_chart_series(daily_metrics: DataFrame) -> DataFrame:
    """Unpivot daily metrics into the feed report's four chart series."""
    series = with_position(
        unpivot_metrics(daily_metrics, ["day"], CHARTED_METRICS), "day"
    )
    return series.select("metric", "day", "position", "value")


def publish_feed_charts(
    daily_metrics: DataFrame, as_of: date, output: Folder
) -> DataFrame:
    """Write and return the chart series for a run date, overwriting any earlier attempt."""
    table = feed_chart_table(output)
    table.replace_partitions(
        build_feed_chart_series(daily_metrics).withColumn("run_date", F.lit(as_of))
    )
    return table.read_partitions([as_of]).drop("run_date")


def build_feed_message(summary: DataFrame, as_of: date) -> DataFrame:
    """Build the outbox row for the feed summary."""
    return build_daily_message(summary, "feed_summary", _slot(as_of))


def build_feed_message_history(daily_metrics: DataFrame) -> DataFrame:
    """Build each day's summary message, timestamped with its scheduled time the next morning."""
    report_ts = F.col("day").cast("timestamp_ntz") + interval_literal(
        days=1, hours=REPORT_TIME.hour
    )
    return build_daily_message(
        format_feed_summaries(daily_metrics), "feed_summary", report_ts
    )


def run_feed_report(
    feed: DataFrame, as_of: date, output: Folder, channel: str | None = None
) -> DataFrame:
    """Queue the latest day's summary, write the week's chart series and return the daily metrics."""
    daily_metrics = checkpoint(weekly_feed_report(feed, as_of))
    write_outbox(
        build_feed_message(format_latest_feed_summary(daily_metrics), as_of),
        output,
        channel,
    )
    publish_feed_charts(daily_metrics, as_of, output)
    return daily_metrics


def build_kpi_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    offsets: Sequence[int] = KPI_OFFSETS,
) -> DataFrame:
    """Build the app report's five KPI rows, reading events for the three comparison days only."""
    filtered_events = (
        filter_offset_days(events, as_of, offsets) for events in (feed, messages)
    )
    return kpi_period_comparison(
        compute_daily_app_metrics(*filtered_events), as_of, offsets
    )


def build_new_user_report(
    first_touches: DataFrame, as_of: date, offsets: Sequence[int] = NEW_USER_OFFSETS
) -> DataFrame:
    """Build the app report's two new-user rows."""
    return new_user_comparison(new_users_by_source(first_touches), as_of, offsets)


def daily_app_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    first_touches: DataFrame | None = None,
    kpi_offsets: Sequence[int] = KPI_OFFSETS,
    new_user_offsets: Sequence[int] = NEW_USER_OFFSETS,
) -> DataFrame:
    """Compare yesterday's five KPIs and new users per source with a week and a month earlier.

    Identifying new users requires a full-history scan unless ``first_touches`` is the table
    maintained by ``loads.merge_first_touches``.
    """
    if first_touches is None:
        first_touches = first_touch(feed)
    kpis = build_kpi_report(feed, messages, as_of, kpi_offsets)
    return kpis.unionByName(
        build_new_user_report(first_touches, as_of, new_user_offsets)
    )


def build_kpi_message(lines: DataFrame, as_of: date, offset: int = 1) -> DataFrame:
    """Build the outbox row for KPI ``lines``, with a header dated ``offset`` days before ``as_of``."""
    text = concat_message_lines(lines, "label", "Key metrics", as_of - offset * DAY)
    return build_daily_message(text, "app_summary", _slot(as_of))


def build_new_user_message(lines: DataFrame, as_of: date, offset: int = 1) -> DataFrame:
    """Build the outbox row for new-user ``lines``, with a header dated as in ``build_kpi_message``."""
    text = concat_message_lines(lines, "source", "New users", as_of - offset * DAY)
    return build_daily_message(text, "new_users", _slot(as_of))


def run_app_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    output: Folder,
    channel: str | None = None,
    first_touches: DataFrame | None = None,
    kpi_offsets: Sequence[int] = KPI_OFFSETS,
    new_user_offsets: Sequence[int] = NEW_USER_OFFSETS,
) -> DataFrame:
    """Queue the KPI and new-user messages and return the underlying report."""
    report = checkpoint(
        daily_app_report(
            feed, messages, as_of, first_touches, kpi_offsets, new_user_offsets
        )
    )
    kpi_message = build_kpi_message(app_summary_text(report), as_of, kpi_offsets[0])
    new_user_message = build_new_user_message(
        new_users_text(report), as_of, new_user_offsets[0]
    )
    write_outbox(kpi_message.unionByName(new_user_message), output, channel)
    return report


def _slot(as_of: date) -> Column:
    return timestamp_literal(datetime.combine(as_of, REPORT_TIME))
