"""Chat message formatting, implemented as Spark column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.formats import (
    format_fixed,
    format_long_date,
    format_plain,
    format_thousands,
)
from tallywatch.operators.anomaly import filter_alerts
from tallywatch.operators.comparison import (
    CHANGE_COLUMNS,
    REPORTED_SOURCES,
    new_user_metric_name,
)
from tallywatch.operators.series import get_latest_row

# Line labels for the KPI message, in display order.
KPI_LABELS = {
    "dau": "DAU",
    "likes": "Likes",
    "views": "Views",
    "messages": "Messages sent",
    "ctr": "CTR",
}
LEGEND = "value | vs week ago | vs month ago"
DAILY_SUBJECT = "daily"


def format_feed_summaries(daily_metrics: DataFrame) -> DataFrame:
    """Format the five-line feed summary for each day."""
    text = F.format_string(
        "%s:\nDAU = %s\nLikes = %s\nViews = %s\nCTR = %s",
        format_long_date("day"),
        *map(format_thousands, ("dau", "likes", "views")),
        format_plain("ctr", places=3),
    )
    return daily_metrics.select("day", text.alias("text"))


def format_latest_feed_summary(daily_metrics: DataFrame) -> DataFrame:
    """Format the feed summary for the latest day."""
    return format_feed_summaries(get_latest_row(daily_metrics, "day", keys=()))


def app_summary_text(comparison: DataFrame) -> DataFrame:
    """Build the ``(position, label, line)`` rows of the KPI message."""
    value = F.when(
        F.col("metric") == "ctr", format_thousands("value", places=2)
    ).otherwise(format_thousands("value"))
    changes = (format_thousands(name, places=2, suffix="%") for name in CHANGE_COLUMNS)
    line = F.concat_ws(" | ", value, *changes)
    return _build_numbered_lines(comparison, KPI_LABELS, "label", line)


def new_users_text(
    comparison: DataFrame, sources: Sequence[str] = REPORTED_SOURCES
) -> DataFrame:
    """Build the ``(position, source, line)`` rows of the new-user message.

    Numbers are formatted without thousands separators.
    """
    changes = (format_plain(name, places=2, suffix="%") for name in CHANGE_COLUMNS)
    line = F.concat_ws(" | ", format_plain("value"), *changes)
    labels = {new_user_metric_name(source): source for source in sources}
    return _build_numbered_lines(comparison, labels, "source", line)


def concat_message_lines(
    lines: DataFrame, label_col: str, title: str, day: date
) -> DataFrame:
    """Concatenate the few numbered lines of one message into its ``text``, under a heading."""
    numbered_line = F.struct(
        "position", F.concat_ws(": ", label_col, "line").alias("line")
    )
    body = F.array_join(F.sort_array(F.collect_list(numbered_line))["line"], "\n")
    heading = F.format_string(f"{title} for %s", format_long_date(F.lit(day)))
    return lines.agg(F.concat_ws("\n", heading, F.lit(LEGEND), body).alias("text"))


def build_daily_message(text_df: DataFrame, kind: str, report_ts: Column) -> DataFrame:
    """Build an outbox row from a daily report's ``text``."""
    return text_df.select(
        F.lit(kind).alias("kind"),
        report_ts.alias("report_ts"),
        F.lit(DAILY_SUBJECT).alias("subject"),
        "text",
    )


def format_alert_text(anomaly_results: DataFrame) -> DataFrame:
    """Filter to firing alerts and add ``value_text``, ``deviation_text`` and ``text``."""
    value_text = format_fixed("value")
    deviation_text = format_fixed("deviation", percent=True)
    text = F.format_string(
        "Metric %s:\ncurrent value %s\ndeviation from the previous value %s",
        "metric",
        value_text,
        deviation_text,
    )
    return filter_alerts(anomaly_results).withColumns(
        {"value_text": value_text, "deviation_text": deviation_text, "text": text}
    )


def build_alert_messages(anomaly_results: DataFrame) -> DataFrame:
    """Build one outbox row per firing alert, timestamped with the alert's ``report_ts``."""
    return format_alert_text(anomaly_results).select(
        F.lit("alert").alias("kind"),
        "report_ts",
        F.col("metric").alias("subject"),
        "text",
    )


def build_outage_messages(outages: DataFrame) -> DataFrame:
    """Build one outbox row per bucket with no events."""
    text = F.format_string(
        "No events in the bucket of %s\nsilent buckets so far: %d\nlast events: bucket of %s",
        F.col("ts").cast("string"),
        "silent_buckets",
        F.col("last_seen_ts").cast("string"),
    )
    return outages.select(
        F.lit("outage").alias("kind"),
        F.col("ts").alias("report_ts"),
        F.col("table_name").alias("subject"),
        text.alias("text"),
    )


def _build_numbered_lines(
    comparison: DataFrame, labels: Mapping[str, str], label_col: str, line: Column
) -> DataFrame:
    """Return the ``line`` for each metric in ``labels``, numbered in the order of ``labels``."""
    position = F.array_position(F.lit(list(labels)), F.col("metric")).cast("int")
    label = F.element_at(F.lit(list(labels.values())), position)
    return comparison.filter(position > 0).select(
        position.alias("position"), label.alias(label_col), line.alias("line")
    )
