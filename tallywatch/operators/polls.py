"""Replay past alert runs point-in-time, excluding rows that arrived after each run.

Joining events directly to the polls that could see them would duplicate each event up to 192 times.
Instead, each event is tagged with the time it becomes visible to polls, and events are aggregated
once into increments per bucket and visibility time. Downstream data sizes then depend on the time
range rather than on event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import sum_columns
from tallywatch.functions.times import (
    BUCKET_MINUTES,
    bucket_sequence,
    bucket_start,
    day_offset,
    interval_literal,
    to_day,
)
from tallywatch.operators.anomaly import (
    IQR_MULTIPLIER,
    HISTORY_LENGTH,
    required_history_length,
    latest_anomaly,
)
from tallywatch.operators.metrics import FEED_METRICS, with_bucket
from tallywatch.operators.series import series_window, unpivot_metrics
from tallywatch.operators.tallies import (
    add_feed_counts,
    aggregate_per_user,
    sum_for_known_users,
)
from tallywatch.sinks.outbox import ALERT_CHANNEL
from tallywatch.storage import materialize

POLL_KEYS = ("attempt_id", "channel")


def alert_poll_replay(
    feed: DataFrame,
    job_runs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    history_length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Recompute anomaly results for the latest bucket visible to each successful alert run."""
    polls = _get_successful_polls(job_runs)
    increments = materialize(_increments(feed, polls), "increments")
    visible_metrics = (
        _get_latest_buckets(
            polls, increments, required_history_length(history_length) + 1
        )
        .join(increments, "ts")
        .filter(F.col("visible_at") <= F.col("started_at"))
        .groupBy(*POLL_KEYS, "ts")
        .agg(*sum_columns(FEED_METRICS))
    )
    series = unpivot_metrics(visible_metrics, [*POLL_KEYS, "ts"], FEED_METRICS)
    return latest_anomaly(
        series, iqr_multiplier, history_length, [*POLL_KEYS, "metric"]
    ).select("attempt_id", "metric", "ts", "value", "up", "low", "is_alert", "channel")


def _get_successful_polls(job_runs: DataFrame) -> DataFrame:
    channel = F.coalesce(F.nullif("chat", F.lit("")), F.lit(ALERT_CHANNEL))
    return job_runs.filter(
        (F.col("job") == "feed_alerts") & (F.col("outcome") == "success")
    ).select(
        "attempt_id",
        channel.alias("channel"),
        "started_at",
        bucket_start("started_at").alias("slot"),
    )


def _increments(feed: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute metric increments per bucket and the time they become visible to polls."""
    bucket_width = interval_literal(minutes=BUCKET_MINUTES)
    poll_starts = polls.groupBy("slot").agg(
        F.sort_array(F.collect_set("started_at")).alias("starts")
    )
    events = (
        add_feed_counts(with_bucket(feed))
        .withColumn("slot", bucket_start("arrived_at"))
        # Polls only look back to the start of the previous day.
        .filter(F.datediff(to_day("slot"), to_day("ts")) <= 1)
        .join(materialize(poll_starts, "poll-starts"), "slot", "left")
    )
    # An on-time row is visible when its bucket ends. A late row becomes visible at the next poll
    # in its 15-minute arrival slot, or at the end of that slot if there is no such poll.
    next_poll = F.get(F.filter("starts", lambda start: start >= F.col("arrived_at")), 0)
    late_visible_at = F.when(
        F.col("slot") > F.col("ts"), F.coalesce(next_poll, F.col("slot") + bucket_width)
    )
    user_counts = aggregate_per_user(
        events.withColumn("late", late_visible_at), "ts", "late"
    ).withColumn("visible_at", F.coalesce("late", F.col("ts") + bucket_width))
    is_first = F.row_number().over(series_window(["ts", "user_id"], "visible_at")) == 1
    return (
        user_counts.withColumn("newcomers", is_first.cast("long"))
        .groupBy("ts", "visible_at")
        .agg(
            sum_for_known_users("newcomers").alias("users_feed"),
            sum_for_known_users("views").alias("views"),
            sum_for_known_users("likes").alias("likes"),
        )
    )


def _get_latest_buckets(
    polls: DataFrame, increments: DataFrame, num_buckets: int
) -> DataFrame:
    """Return the latest ``num_buckets`` non-empty buckets visible to each poll.

    A poll's anomaly result depends only on these buckets.
    """
    lookback_start = day_offset(to_day("slot"), 1).cast("timestamp_ntz")
    candidate_buckets = bucket_sequence(
        lookback_start, F.col("slot") - interval_literal(minutes=BUCKET_MINUTES)
    )
    bucket_visibility = increments.groupBy("ts").agg(
        F.min("visible_at").alias("first_visible_at")
    )
    return (
        polls.withColumn("ts", F.explode(candidate_buckets))
        .join(bucket_visibility, "ts")
        .filter(F.col("first_visible_at") <= F.col("started_at"))
        .withColumn(
            "age", F.row_number().over(series_window(["attempt_id"], F.desc("ts")))
        )
        .filter(F.col("age") <= num_buckets)
        .select(*POLL_KEYS, "started_at", "ts")
    )
