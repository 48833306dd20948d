"""Anomaly detection over the full history: backtests, finer-grained series and alert drilldowns."""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total
from tallywatch.functions.times import bucket_start, hour_minute
from tallywatch.operators.anomaly import (
    IQR_MULTIPLIER,
    HISTORY_LENGTH,
    FLOAT_TOLERANCE,
    filter_alerts,
    iqr_anomaly,
)
from tallywatch.operators.audience import user_days
from tallywatch.operators.metrics import (
    FEED_METRICS,
    bucket_feed_metrics,
    aggregate_monitored_metrics,
    aggregate_slice_bucket_metrics,
    with_bucket,
)
from tallywatch.operators.series import METRIC_KEYS, series_window, unpivot_metrics
from tallywatch.operators.tallies import (
    DIMENSIONS,
    SLICE_KEYS,
    EVENT_COUNT_COLUMNS,
    add_feed_counts,
    aggregate_per_user,
)
from tallywatch.session import spread_for_fan_out
from tallywatch.storage import materialize

SEGMENT_DIMENSIONS = (*DIMENSIONS, "source")
VALUE_AND_FENCE_COLUMNS = ("value", "up", "low")


def build_feed_series(feed: DataFrame) -> DataFrame:
    """Return feed users, views and likes per 15-minute bucket as ``(ts, metric, value)`` rows."""
    return unpivot_metrics(bucket_feed_metrics(feed), ["ts"], FEED_METRICS)


def same_time_of_day_alerts(
    series: DataFrame, a: float = IQR_MULTIPLIER, n: int = HISTORY_LENGTH
) -> DataFrame:
    """Score each bucket against the same time on earlier days to account for daily seasonality."""
    scored = iqr_anomaly(
        series.withColumn("hm", hour_minute("ts")), a, n, ["metric", "hm"]
    )
    return scored.select("metric", "ts", "hm", *VALUE_AND_FENCE_COLUMNS, "is_alert")


def segment_alerts(
    feed: DataFrame,
    a: float = IQR_MULTIPLIER,
    n: int = HISTORY_LENGTH,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Return alerts for each segment's series, to catch anomalies that the totals mask."""
    buckets = aggregate_slice_bucket_metrics(
        add_feed_counts(with_bucket(feed)), dimensions
    )
    series = unpivot_metrics(buckets, [*SLICE_KEYS, "ts"], FEED_METRICS)
    keys = [*SLICE_KEYS, "metric"]
    return filter_alerts(iqr_anomaly(series, a, n, keys)).select(
        *keys, "ts", *VALUE_AND_FENCE_COLUMNS
    )


def user_activity_alerts(
    feed: DataFrame,
    messages: DataFrame,
    a: float = IQR_MULTIPLIER,
    n: int = HISTORY_LENGTH,
) -> DataFrame:
    """Find days when a user's views, likes or sent messages deviate from their past active days."""
    in_feed = F.col("feed_rows") > 0
    metric_exprs = {
        "views": F.when(in_feed, F.col("views")),
        "likes": F.when(in_feed, F.col("likes")),
        "messages_sent": F.nullifzero("message_rows"),
    }
    daily_activity = (
        user_days(feed, messages).repartition("user_id").withColumns(metric_exprs)
    )
    metric_structs = (
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
        for name in metric_exprs
    )
    series = daily_activity.select(
        "user_id", "day", F.inline(F.array(*metric_structs))
    ).filter(F.isnotnull("value"))
    keys = ["user_id", "metric"]
    return filter_alerts(iqr_anomaly(series, a, n, keys, "day")).select(
        *keys, "day", *VALUE_AND_FENCE_COLUMNS
    )


def alert_episodes(scored: DataFrame) -> DataFrame:
    """Group consecutive alerts in a series into episodes, so each incident is reported once."""
    value, up, low = map(F.col, VALUE_AND_FENCE_COLUMNS)
    running_non_alert_count = F.sum(1 - F.col("is_alert")).over(
        series_window(METRIC_KEYS, "ts")
    )
    return (
        filter_alerts(scored.withColumn("episode", running_non_alert_count))
        .groupBy("metric", "episode")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("buckets"),
            F.count_if(value > up).alias("above"),
            F.max(F.greatest(value - up, low - value)).alias("max_excess"),
        )
        .drop("episode")
    )


def alert_drilldown(
    feed: DataFrame,
    a: float = IQR_MULTIPLIER,
    n: int = HISTORY_LENGTH,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """For each alert and dimension, find the segment that changed most since the previous bucket.

    Alerts are detected first, so only the buckets being compared are broken down by segment.
    """
    scored = iqr_anomaly(build_feed_series(feed), a, n).withColumn(
        "previous_ts", F.lag("ts").over(series_window(METRIC_KEYS, "ts"))
    )
    alert_buckets = materialize(
        filter_alerts(scored).select(
            "metric",
            F.col("ts").alias("alert_ts"),
            F.explode(F.array("previous_ts", "ts")).alias("ts"),
        ),
        "alert-buckets",
    )
    # Join on a hash of the bucket to avoid skew. A non-broadcast join on the bucket itself would
    # pass its partitioning on to the aggregation, sending all users in a traffic spike to one task.
    bucket_hashes = alert_buckets.select(F.xxhash64("ts").alias("wanted"))
    events = add_feed_counts(with_bucket(feed)).join(
        bucket_hashes, F.xxhash64("ts") == F.col("wanted"), "left_semi"
    )
    segments = unpivot_metrics(
        aggregate_slice_bucket_metrics(events, dimensions),
        [*SLICE_KEYS, "ts"],
        FEED_METRICS,
    )
    is_current = F.col("ts") == F.col("alert_ts")
    value = F.col("value").cast("long")
    segment_changes = (
        segments.join(alert_buckets, ["metric", "ts"])
        .groupBy("metric", "alert_ts", *SLICE_KEYS)
        .agg(
            total(F.when(~is_current, value)).alias("previous_value"),
            total(F.when(is_current, value)).alias("current_value"),
        )
    )
    change_cols = ("dimension_value", "previous_value", "current_value")
    negated_abs_change = -F.abs(F.col("current_value") - F.col("previous_value"))
    return (
        segment_changes.groupBy("metric", F.col("alert_ts").alias("ts"), "dimension")
        .agg(F.min(F.struct(negated_abs_change, *change_cols)).alias("mover"))
        .select("metric", "ts", "dimension", *(f"mover.{name}" for name in change_cols))
    )


def detector_parameter_sweep(
    feed: DataFrame,
    bucket_widths: Sequence[int] = (5, 15, 60),
    history_lengths: Sequence[int] = (4, 5, 12),
    iqr_multipliers: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count scored and flagged buckets for each bucket width, history length and IQR multiplier."""
    buckets = materialize(_aggregate_by_bucket_widths(feed, bucket_widths), "buckets")
    series = unpivot_metrics(buckets, ["minutes", "ts"], FEED_METRICS).withColumn(
        "a", F.explode(F.lit(list(iqr_multipliers)))
    )
    keys = ["metric", "minutes", "a"]
    trials = (
        iqr_anomaly(series, F.col("a"), n, keys).withColumn("n", F.lit(n))
        for n in history_lengths
    )
    param_grid = {
        "metric": FEED_METRICS,
        "minutes": bucket_widths,
        "n": history_lengths,
        "a": iqr_multipliers,
    }
    all_combinations = feed.sparkSession.range(1, numPartitions=1)
    for name, choices in param_grid.items():
        all_combinations = all_combinations.withColumn(
            name, F.explode(F.lit(list(choices)))
        )
    return (
        functools.reduce(DataFrame.unionByName, trials)
        .unionByName(all_combinations.drop("id"), allowMissingColumns=True)
        .groupBy(*param_grid)
        .agg(F.count("up").alias("judged"), total("is_alert").alias("alerts"))
    )


def _aggregate_by_bucket_widths(
    feed: DataFrame, bucket_widths: Sequence[int]
) -> DataFrame:
    """Compute the feed metrics at several bucket widths from one scan.

    The finest buckets are partitioned by user and by a period that is a multiple of every width,
    so they roll up to each width without another per-user shuffle. An event produces at most one
    row per width, so the feed's row count is used to size the number of partitions.
    """
    user_counts = aggregate_per_user(
        add_feed_counts(with_bucket(feed, math.gcd(*bucket_widths))), "ts"
    )
    user_counts = user_counts.withColumn(
        "period", bucket_start("ts", math.lcm(*bucket_widths))
    )
    user_counts = spread_for_fan_out(
        user_counts, len(bucket_widths) * feed.count(), "period", "user_id"
    )
    for width in bucket_widths:
        user_counts = user_counts.withColumn(f"ts_{width}", bucket_start("ts", width))
    bucket_structs = (
        F.struct(F.lit(w).alias("minutes"), F.col(f"ts_{w}").alias("ts"))
        for w in bucket_widths
    )
    exploded = user_counts.select(
        "period", "user_id", *EVENT_COUNT_COLUMNS, F.inline(F.array(*bucket_structs))
    )
    rolled_up = aggregate_per_user(exploded, "period", "minutes", "ts")
    return aggregate_monitored_metrics(rolled_up, "minutes", "ts").select(
        "minutes", "ts", *FEED_METRICS
    )


def clipped_time_of_day_baseline(
    series: DataFrame, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each metric's sigma-clipped mean and standard deviation per time of day.

    Each time of day has one value per calendar day, so its values fit in one array and all
    iterations run in a single expression rather than as one Spark job each. Every iteration except
    the last drops at least one value, so the number of values bounds the number of iterations.
    """
    groups = series.groupBy("metric", hour_minute("ts").alias("hm")).agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )

    def clip_outliers(state: Column, _: Column) -> Column:
        max_deviation = state["stddev"] * a + FLOAT_TOLERANCE
        inliers = F.filter(
            state["kept"],
            lambda x: F.coalesce(
                F.abs(x - state["mean"]) <= max_deviation, F.lit(True)
            ),
        )
        next_state = _bind_once(
            inliers,
            lambda remaining: F.when(
                F.size(remaining) < F.size(state["kept"]),
                _build_clipping_state(remaining, state["passes"] + 1),
            ).otherwise(state.withField("settled", F.lit(True))),
        )
        return F.when(state["settled"], state).otherwise(next_state)

    values = F.col("values")
    clipped = groups.withColumn(
        "last",
        F.aggregate(values, _build_clipping_state(values, F.lit(0)), clip_outliers),
    )
    inlier_count = F.size("last.kept").cast("long")
    return clipped.select(
        "metric",
        "hm",
        inlier_count.alias("kept"),
        (F.size(values) - inlier_count).alias("dropped"),
        F.col("last.passes").alias("rounds"),
        "last.mean",
        "last.stddev",
    )


def _build_clipping_state(values: Column, iteration_count: Column) -> Column:
    """Build the clipping accumulator: retained values, their mean and sample standard deviation."""

    def build_state(mean: Column) -> Column:
        sum_of_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return F.struct(
            values.alias("kept"),
            mean.alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.size(values) - 1)).alias("stddev"),
            iteration_count.alias("passes"),
            F.lit(False).alias("settled"),
        )

    return _bind_once(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values),
        build_state,
    )


def _bind_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often ``func`` uses it."""
    return F.transform(F.array(value), func)[0]
