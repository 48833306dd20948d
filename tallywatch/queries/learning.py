"""ML-based anomaly detection, forecasting and segmentation. Tests evaluate models on held-out days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models import (
    expected_ctr,
    forecast,
    incidents,
    joint,
    returning,
    segments,
)
from tallywatch.operators.filters import DAY
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import RUN_DATE, TRAINING_CUTOFF
from tallywatch.sources.tables import InputTables

WEEK = 7 * DAY


def detector_tuning(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Select the detection method and multiplier with the best training F1 score per metric.

    Incident tickets provide the labels. Data from ``cutoff`` onwards is held out as the test set.
    """
    inputs = InputTables(spark, data_dir)
    return incidents.detector_tuning(inputs.feed, inputs.tickets, cutoff)


DETECTOR_TUNING_SQL = f"""
WITH series AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS a, ts < DATE '{TRAINING_CUTOFF}' AS is_past,
           EXISTS (FROM incident_labels WHERE ended_at > started_at AND ended_at > ts
                                          AND started_at < ts + INTERVAL 15 MINUTE)::INT AS label
    FROM {sql.feed_series()}),
trials AS (
    SELECT metric, 'iqr' AS method, a, is_past, label, is_alert
    FROM {sql.judged("series", "metric, a", a="a", slack="1e-9")}
    UNION ALL
    SELECT metric, 'sigma', a, is_past, label,
           if(count(*) OVER w = 5
              AND abs(value - avg(value) OVER w) > a * stddev_samp(value) OVER w + 1e-9, 1, 0)
    FROM series
    WINDOW w AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT metric, method, a,
       coalesce(2 * sum(is_alert * label) FILTER (is_past)
                / nullif(sum(is_alert + label) FILTER (is_past), 0), 0) AS train_f1,
       coalesce(2 * sum(is_alert * label) FILTER (NOT is_past)
                / nullif(sum(is_alert + label) FILTER (NOT is_past), 0), 0) AS test_f1
FROM trials GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY train_f1 DESC, method, a) = 1"""


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the incident probability for each 15-minute bucket after the training period."""
    inputs = InputTables(spark, data_dir)
    return incidents.incident_classifier(*inputs.events, inputs.tickets, cutoff, as_of)


def traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return last week's actual and forecast 15-minute feed metrics, training on earlier weeks."""
    return forecast.traffic_forecast(InputTables(spark, data_dir).feed, as_of - WEEK)


def expected_ctr_model(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Predict the expected CTR for last week's audience mix, training on earlier events."""
    return expected_ctr.expected_ctr_model(
        InputTables(spark, data_dir).feed, as_of - WEEK
    )


def new_user_return_model(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return predicted and actual retention for the latest week of new users with known outcomes."""
    first_day = as_of - 2 * WEEK
    last_day = as_of - WEEK - DAY
    return returning.new_user_return_model(
        *InputTables(spark, data_dir).events, first_day, last_day
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by feed and messenger usage."""
    return segments.user_segments(*InputTables(spark, data_dir).events)


def joint_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate anomalies in 15-minute buckets, even when no single metric crosses a fence."""
    return joint.joint_metric_anomalies(*InputTables(spark, data_dir).events)
