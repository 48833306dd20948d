"""Helpers for reshaping and ordering metric time series.

A series has at most one row per day or time bucket, regardless of event volume. Window partitions
over a series are therefore bounded in size, and any number of series can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.times import (
    BUCKET_MINUTES,
    interval_literal,
    timestamp_literal,
)
from tallywatch.storage import checkpoint

METRIC_KEYS = ("metric",)


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``(*keys, metric, value)`` rows, casting values to double."""
    cast_df = df.select(
        *keys, *(F.col(name).cast("double").alias(name) for name in metrics)
    )
    return cast_df.unpivot(list(keys), list(metrics), "metric", "value")


def series_window(keys: Sequence[str], order_by: str | Column) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``order_by``."""
    return Window.partitionBy(*keys).orderBy(order_by)


def with_position(
    series: DataFrame, order_by: str, keys: Sequence[str] = METRIC_KEYS
) -> DataFrame:
    """Add ``position``, the 1-based row number within each series, oldest first."""
    return series.withColumn(
        "position", F.row_number().over(series_window(keys, order_by))
    )


def order_series(
    series: DataFrame, order_by: str, keys: Sequence[str] = METRIC_KEYS
) -> DataFrame:
    """Sort for display, adding ``position`` so the order can be restored after writing."""
    return with_position(series, order_by, keys).orderBy(*keys, order_by)


def get_nth_row(
    series: DataFrame, order_by: str, k: int, keys: Sequence[str] = METRIC_KEYS
) -> DataFrame:
    """Return the ``k``-th oldest row of each series; a negative ``k`` counts from the latest."""
    if k == 0:
        raise ValueError("k counts from 1 at the start and from -1 at the end")
    sort_order = F.asc(order_by) if k > 0 else F.desc(order_by)
    if not keys:
        return series.orderBy(sort_order).offset(abs(k) - 1).limit(1)
    ranked = series.withColumn(
        "_rank", F.row_number().over(series_window(keys, sort_order))
    )
    return ranked.filter(F.col("_rank") == abs(k)).drop("_rank")


def get_latest_row(
    series: DataFrame, order_by: str, keys: Sequence[str] = METRIC_KEYS
) -> DataFrame:
    """Return the latest row of each series."""
    return get_nth_row(series, order_by, -1, keys)


def previous_value(
    series: DataFrame, keys: Sequence[str] = METRIC_KEYS, order_by: str = "ts"
) -> DataFrame:
    """Add ``previous``, the value of the preceding row, regardless of any time gap."""
    return series.withColumn(
        "previous", F.lag("value").over(series_window(keys, order_by))
    )


def fill_missing_dates(
    series: DataFrame, date_col: str, step_days: int = 1
) -> DataFrame:
    """Add a row of nulls for each missing date in the series' range, ``step_days`` apart."""
    series = checkpoint(series)
    dates = F.sequence(
        F.min(date_col), F.max(date_col), F.expr(f"INTERVAL {step_days} DAYS")
    )
    calendar = series.agg(dates.alias(date_col)).select(
        F.explode(date_col).alias(date_col)
    )
    return calendar.join(series, date_col, "left")


def build_bucket_calendar(
    spark: SparkSession,
    start: datetime,
    end: datetime,
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Build one ``ts`` row per bucket from ``start`` (inclusive) to ``end`` (exclusive)."""
    num_buckets = (end - start) // timedelta(minutes=bucket_minutes)
    ts = timestamp_literal(start) + interval_literal(minutes=bucket_minutes) * F.col(
        "id"
    )
    return spark.range(num_buckets, numPartitions=1).select(ts.alias("ts"))
