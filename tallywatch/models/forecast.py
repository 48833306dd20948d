"""Traffic forecast per 15-minute bucket: trend * weekday factor * time-of-day share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.times import (
    BUCKET_MINUTES,
    midnight,
    timestamp_literal,
    to_day,
)
from tallywatch.operators.filters import DAY, filter_before
from tallywatch.operators.metrics import FEED_METRICS, bucket_feed_metrics
from tallywatch.operators.series import build_bucket_calendar, unpivot_metrics
from tallywatch.storage import materialize

# A linear trend fits a few weeks of growth well but not years, so older days are down-weighted.
HALF_LIFE_DAYS = 28
BUCKETS_PER_DAY = 24 * 60 // BUCKET_MINUTES


def traffic_forecast(
    feed: DataFrame, start: date, days: int = 7, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return ``forecast`` and ``actual`` feed metrics for each bucket in the ``days`` from ``start``.

    The forecast is trained on all events before ``start`` and no later ones. Sample weights decay
    exponentially with age, halving every ``half_life`` days.
    """
    cutoff = midnight(start)
    end = midnight(start + days * DAY)
    buckets = materialize(
        bucket_feed_metrics(filter_before(feed, end.date())), "buckets"
    )
    calendar = build_bucket_calendar(feed.sparkSession, cutoff, end)
    forecast = forecast_buckets(buckets, FEED_METRICS, cutoff, calendar, half_life)
    return forecast.select(
        "metric", "ts", F.col("value").cast("long").alias("actual"), "forecast"
    )


def forecast_buckets(
    buckets: DataFrame,
    metrics: Sequence[str],
    cutoff: datetime,
    calendar: DataFrame,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``(metric, ts, value, forecast)`` for each ``ts`` in ``calendar``.

    The forecast is trained on the buckets before ``cutoff``. ``metrics`` must be counts. Empty
    buckets have a value of 0.
    """
    train_buckets = buckets.filter(F.col("ts") < timestamp_literal(cutoff))
    age_days = F.max("day").over(Window.partitionBy("metric")) - F.col("day")
    history = _with_seasonal_features(
        unpivot_metrics(train_buckets, ["ts"], metrics)
    ).withColumn("weight", F.pow(0.5, age_days / half_life))
    target_buckets = calendar.join(buckets, "ts", "left")
    trend = F.greatest(F.col("intercept") + F.col("slope") * F.col("day"), F.lit(0.0))
    weekday_factor = F.coalesce(
        F.try_element_at("factors", F.col("weekday")), F.lit(1.0)
    )
    forecast = trend * weekday_factor * F.col("share")
    return (
        _with_seasonal_features(unpivot_metrics(target_buckets, ["ts"], metrics))
        .join(_fit_daily_trend(history), "metric", "left")
        .join(_fit_intraday_shares(history), ["metric", "slot"], "left")
        .select("metric", "ts", "value", forecast.alias("forecast"))
        .fillna(0.0, ["value", "forecast"])
    )


def _with_seasonal_features(series: DataFrame) -> DataFrame:
    return series.withColumns(
        {
            "day": F.unix_date(to_day("ts")),
            "weekday": F.weekday(to_day("ts")),
            "slot": ((F.hour("ts") * 60 + F.minute("ts")) / BUCKET_MINUTES).cast("int"),
        }
    )


def _fit_daily_trend(history: DataFrame) -> DataFrame:
    """Fit a weighted linear trend and weekday factors to each metric's daily totals.

    Each factor is estimated from few days, so it is shrunk towards 1 by a prior of one average day.
    """
    weight = F.col("weight")
    metric_window = Window.partitionBy("metric")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(metric_window) / F.sum(weight).over(
            metric_window
        )

    dx = F.col("day") - F.col("mean_day")
    slope = weighted_mean(dx * (F.col("total") - F.col("mean_total"))) / (
        weighted_mean(dx**2) + 1e-9
    )
    fitted = (
        history.groupBy("metric", "day", "weekday", "weight")
        .agg(F.sum("value").alias("total"))
        .withColumns(
            {
                "mean_total": weighted_mean(F.col("total")),
                "mean_day": weighted_mean(F.col("day")),
            }
        )
        .withColumn("slope", slope)
        .withColumn(
            "intercept", F.col("mean_total") - F.col("slope") * F.col("mean_day")
        )
    )
    trend = F.greatest(F.col("intercept") + F.col("slope") * F.col("day"), F.lit(0.0))
    prior = F.max("mean_total")
    factor = F.try_divide(
        F.sum(weight * F.col("total")) + prior, F.sum(weight * trend) + prior
    )
    return (
        fitted.groupBy("metric", "intercept", "slope", "weekday")
        .agg(factor.alias("factor"))
        .groupBy("metric", "intercept", "slope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            )
        )
    )


def _fit_intraday_shares(history: DataFrame) -> DataFrame:
    """Estimate each slot's share of daily traffic, pooled with its two neighbours to reduce noise."""
    neighbours = F.array(
        *(F.pmod(F.col("slot") + step, BUCKETS_PER_DAY) for step in (-1, 0, 1))
    )
    pooled = history.withColumn("slot", F.explode(neighbours)).groupBy("metric", "slot")
    slot_traffic = F.sum(F.col("weight") * F.col("value"))
    total_traffic = F.sum(slot_traffic).over(Window.partitionBy("metric"))
    return pooled.agg(F.try_divide(slot_traffic, total_traffic).alias("share"))
