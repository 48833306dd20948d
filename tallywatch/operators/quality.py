"""Data quality checks for the event tables and the stored report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total, sum_columns
from tallywatch.functions.times import (
    BUCKET_MINUTES,
    buckets_between,
    interval_literal,
    to_day,
)
from tallywatch.operators.metrics import with_bucket, with_day
from tallywatch.operators.series import series_window, fill_missing_dates
from tallywatch.operators.tallies import (
    DIMENSIONS,
    union_with_table_name,
    add_feed_counts,
)
from tallywatch.sources.exports import FEED_ACTION_NAMES
from tallywatch.sources.schemas import COUNTERS, PROFILE_COLUMNS, SLICE_KEY


def event_quality_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count null fields, invalid values, duplicates, and late or early rows per arrival day."""
    is_invalid_action = F.isnull("action") | ~F.col("action").isin(*FEED_ACTION_NAMES)
    return union_with_table_name(
        _audit_events(feed, is_invalid_action),
        _audit_events(messages, F.isnull("receiver_id")),
    )


def _audit_events(events: DataFrame, is_invalid: Column) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        events.groupBy(*events.columns)
        .count()
        .groupBy(to_day("arrived_at").alias("arrival_day"))
        .agg(
            total("count").alias("total_rows"),
            count_where(F.isnull("user_id")).alias("null_user"),
            count_where(F.isnull("time")).alias("null_time"),
            count_where(F.greatest(*map(F.isnull, PROFILE_COLUMNS))).alias(
                "null_profile"
            ),
            count_where(is_invalid).alias("bad_value"),
            (total("count") - F.count("*")).alias("repeats"),
            count_where(to_day("time") < to_day("arrived_at")).alias("late_rows"),
            count_where(F.col("time") > F.col("arrived_at")).alias("early_rows"),
        )
    )


def late_data_restatement(feed: DataFrame, report_hour: int = 11) -> DataFrame:
    """Compare each day's final feed metrics with their values at ``report_hour`` the next day."""
    delay_days = F.datediff(to_day("arrived_at"), "day")
    is_on_time = (delay_days < 1) | (
        (delay_days == 1) & (F.hour("arrived_at") < report_hour)
    )
    count_columns = ("feed_rows", "views", "likes")
    user_counts = (
        add_feed_counts(with_day(feed))
        .withColumn("in_time", is_on_time)
        .groupBy("day", "user_id")
        .agg(
            *sum_columns(count_columns),
            *(
                total(F.when(F.col("in_time"), F.col(c))).alias(f"reported_{c}")
                for c in count_columns
            ),
        )
    )
    daily_metrics = user_counts.groupBy("day").agg(
        F.count(F.when(F.col("reported_feed_rows") > 0, F.col("user_id"))).alias(
            "reported_dau"
        ),
        F.count("user_id").alias("dau"),
        *sum_columns(["reported_views", "views", "reported_likes", "likes"]),
        (total("feed_rows") - total("reported_feed_rows")).alias("late_rows"),
    )
    changed_flags = (
        F.col(name) != F.col(f"reported_{name}") for name in ("dau", "views", "likes")
    )
    return daily_metrics.withColumn("restated", F.greatest(*changed_flags))


def outage_gaps(
    feed: DataFrame, messages: DataFrame, bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Find each table's runs of empty buckets, which the anomaly detectors silently skip."""
    bucket_counts = (
        with_bucket(events, bucket_minutes).groupBy("ts").count()
        for events in (feed, messages)
    )
    window = series_window(["table_name"], "ts")
    gap_start = F.col("ts") + interval_literal(minutes=bucket_minutes)
    gap_end = F.lead("ts").over(window)
    gaps = union_with_table_name(*bucket_counts).select(
        "table_name",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        buckets_between(gap_start, gap_end, bucket_minutes).alias("empty_buckets"),
        F.col("count").alias("rows_before"),
        F.lead("count").over(window).alias("rows_after"),
    )
    return gaps.filter(F.col("empty_buckets") > 0)


def slice_report_audit(report: DataFrame) -> DataFrame:
    """Return the status of every calendar day in the stored report's date range.

    A day is ``missing`` if it has no rows, ``repeated`` if a slice is duplicated, ``incomplete`` if
    a dimension is absent, ``unbalanced`` if totals differ across dimensions, and otherwise ``ok``.
    """
    slice_totals = report.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("copies"), *sum_columns(COUNTERS)
    )
    dimension_totals = slice_totals.groupBy("event_date", "dimension").agg(
        F.sum("copies").alias("stored_rows"),
        F.max("copies").alias("loads"),
        F.when(
            F.col("dimension").isin(*DIMENSIONS), F.struct(*sum_columns(COUNTERS))
        ).alias("sums"),
    )
    daily_status = dimension_totals.groupBy("event_date").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.max("loads").alias("loads"),
        F.when(F.max("loads") > 1, "repeated")
        .when(F.count("sums") < len(DIMENSIONS), "incomplete")
        .when(F.min("sums") != F.max("sums"), "unbalanced")
        .otherwise("ok")
        .alias("status"),
    )
    missing_day_defaults = {"stored_rows": 0, "loads": 0, "status": "missing"}
    return fill_missing_dates(daily_status, "event_date").fillna(missing_day_defaults)
