"""Supervised anomaly detection from incident tickets: threshold tuning and a classifier."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total
from tallywatch.functions.times import (
    bucket_sequence,
    bucket_start,
    interval_literal,
    midnight,
    timestamp_literal,
    to_day,
)
from tallywatch.models.forecast import forecast_buckets
from tallywatch.models.logistic import fit_logistic_regression
from tallywatch.operators.anomaly import FLOAT_TOLERANCE, iqr_anomaly, sigma_anomaly
from tallywatch.operators.filters import filter_before
from tallywatch.operators.metrics import (
    FEED_METRICS,
    bucket_app_metrics,
    bucket_feed_metrics,
)
from tallywatch.operators.series import (
    METRIC_KEYS,
    series_window,
    build_bucket_calendar,
    unpivot_metrics,
)
from tallywatch.storage import materialize

COUNT_METRICS = ("users_feed", "views", "likes", "users_messenger", "messages")
# Added to both the actual and the forecast count to stabilize their ratio when traffic is low.
COUNT_SMOOTHING = 3.0


def label_incidents(
    buckets: DataFrame, tickets: DataFrame, first_ts: datetime, last_ts: datetime
) -> DataFrame:
    """Add ``label``: 1 for buckets from ``first_ts`` to ``last_ts`` that overlap a ticket, else 0.

    Tickets whose end is null or not after their start are ignored.
    """
    ticket_buckets = bucket_sequence(
        F.greatest(bucket_start("started_at"), timestamp_literal(first_ts)),
        F.least(
            F.col("ended_at") - interval_literal(microseconds=1),
            timestamp_literal(last_ts),
        ),
    )
    incidents = (
        tickets.filter(F.col("ended_at") > F.col("started_at"))
        .select(ticket_buckets.alias("covered"))
        .select(F.explode("covered").alias("ts"), F.lit(1).alias("label"))
        .distinct()
    )
    return buckets.join(incidents, "ts", "left").fillna(0, ["label"])


def detector_tuning(
    feed: DataFrame,
    tickets: DataFrame,
    cutoff: date,
    multipliers: Sequence[int] = range(1, 7),
) -> DataFrame:
    """Grid-search the detection method and multiplier with the best training F1 for each metric.

    ``train_f1`` covers the buckets before ``cutoff`` and ``test_f1`` the rest. Ties are broken in
    favour of the IQR method, then the smaller multiplier.
    """
    buckets = materialize(bucket_feed_metrics(feed), "buckets")
    first_ts, last_ts = buckets.agg(F.min("ts"), F.max("ts")).first()
    labelled = label_incidents(buckets, tickets, first_ts or cutoff, last_ts or cutoff)
    series = unpivot_metrics(labelled, ["ts", "label"], FEED_METRICS).withColumn(
        "a", F.explode(F.lit(list(multipliers)))
    )
    keys, multiplier = ["metric", "a"], F.col("a")
    with_iqr = iqr_anomaly(series, multiplier, keys=keys, slack=FLOAT_TOLERANCE)
    predictions = sigma_anomaly(
        with_iqr.withColumn("iqr", F.col("is_alert")), multiplier, keys=keys
    )
    is_train = F.col("ts") < timestamp_literal(cutoff)
    scores = (
        predictions.withColumnRenamed("is_alert", "sigma")
        .unpivot([*keys, "ts", "label"], ["iqr", "sigma"], "method", "is_alert")
        .groupBy(*keys, "method")
        .agg(
            _f1_score(is_train).alias("train_f1"), _f1_score(~is_train).alias("test_f1")
        )
    )
    result_cols = ("method", "a", "train_f1", "test_f1")
    best = scores.groupBy("metric").agg(
        F.min(F.struct(-F.col("train_f1"), *result_cols)).alias("best")
    )
    return best.select("metric", *(f"best.{name}" for name in result_cols))


def incident_classifier(
    feed: DataFrame, messages: DataFrame, tickets: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Return ``label`` and ``score`` for every bucket from ``cutoff`` to ``end``, even empty ones.

    Fits a logistic regression on the forecast residuals of each count and of CTR. Both the
    forecast and the regression are trained on all days before ``cutoff`` that have events. A
    bucket's features use only that bucket and the previous one.
    """
    cutoff_ts = midnight(cutoff)
    end_ts = midnight(end)
    events = (filter_before(df, end) for df in (feed, messages))
    buckets = materialize(bucket_app_metrics(*events), "buckets")
    first_ts = midnight(
        min(buckets.agg(F.min("ts")).first()[0] or cutoff_ts, cutoff_ts).date()
    )
    train_days = (
        buckets.select(to_day("ts").alias("day"))
        .filter(F.col("day") < cutoff)
        .distinct()
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_buckets = bucket_sequence(
        day_start, day_start + interval_literal(days=1, microseconds=-1)
    )
    calendar = train_days.select(F.explode(day_buckets).alias("ts")).union(
        build_bucket_calendar(feed.sparkSession, cutoff_ts, end_ts)
    )
    features = _build_residual_features(
        forecast_buckets(buckets, COUNT_METRICS, cutoff_ts, calendar)
    )
    examples = materialize(
        label_incidents(features, tickets, first_ts, end_ts), "examples"
    )

    is_train = F.col("ts") < timestamp_literal(cutoff_ts)
    score = fit_logistic_regression(
        examples.filter(is_train), features.drop("ts").columns, "label"
    )
    return examples.filter(~is_train).select("ts", "label", score.alias("score"))


def _build_residual_features(forecasts: DataFrame) -> DataFrame:
    """Compute the log ratios of actual to forecast values for each bucket.

    Ratios are split by sign because both spikes and drops can be incidents.
    """
    ratio = F.log(
        (F.col("value") + COUNT_SMOOTHING) / (F.col("forecast") + COUNT_SMOOTHING)
    )
    residuals = {
        "now": ratio,
        "lately": F.avg(ratio).over(
            series_window(METRIC_KEYS, "ts").rowsBetween(-1, 0)
        ),
    }
    features = []
    for period in residuals:
        ratios = {
            name: F.max(F.when(F.col("metric") == name, F.col(period)))
            for name in COUNT_METRICS
        }
        ratios["ctr"] = ratios["likes"] - ratios["views"]
        for name, value in ratios.items():
            features.append(
                F.greatest(value, F.lit(0.0)).alias(f"{name}_{period}_above")
            )
            features.append(
                F.greatest(-value, F.lit(0.0)).alias(f"{name}_{period}_below")
            )
    # The same ratio is more significant when traffic is high than when it is low.
    expected_traffic = F.log1p(F.max("forecast")).alias("expected_traffic")
    return (
        forecasts.withColumns(residuals).groupBy("ts").agg(expected_traffic, *features)
    )


def _f1_score(condition: Column) -> Column:
    alert, label = F.col("is_alert"), F.col("label")
    true_positives, denominator = (
        total(F.when(condition, value)) for value in (alert * label, alert + label)
    )
    return F.coalesce(F.try_divide(2 * true_positives, denominator), F.lit(0.0))
