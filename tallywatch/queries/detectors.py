"""15-minute metric series and the individual anomaly detection steps, over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import anomaly, metrics, series
from tallywatch.operators.monitoring import build_feed_series
from tallywatch.queries import sql_parts as sql
from tallywatch.sources.tables import InputTables

_SCORED_SERIES = sql.judged(sql.feed_series())


def bucket_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed users, views and likes per 15-minute bucket."""
    return metrics.bucket_feed_metrics(InputTables(spark, data_dir).feed)


BUCKET_FEED_METRICS_SQL = f"SELECT * FROM {sql.feed_buckets()}"


def bucket_app_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six monitored feed and messenger metrics per 15-minute bucket."""
    return metrics.bucket_app_metrics(*InputTables(spark, data_dir).events)


BUCKET_APP_METRICS_SQL = f"SELECT * FROM {sql.app_buckets()}"


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three 15-minute feed metrics into long format."""
    return build_feed_series(InputTables(spark, data_dir).feed)


METRICS_LONG_SQL = f"SELECT * FROM {sql.feed_series()}"


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each series by ascending timestamp and add a row number."""
    return series.order_series(metrics_long(spark, data_dir), "ts")


ORDER_SERIES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts)::INT AS position
FROM {sql.feed_series()} ORDER BY metric, ts"""


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of each series."""
    return series.get_latest_row(metrics_long(spark, data_dir), "ts")


LATEST_ROW_SQL = f"SELECT * FROM {sql.latest_rows(sql.feed_series())}"


def nth_row(spark: SparkSession, data_dir: str, k: int = -2) -> DataFrame:
    """Return the row at position ``k`` in each series, by default the second to last."""
    return series.get_nth_row(metrics_long(spark, data_dir), "ts", k)


NTH_ROW_SQL = f"""
SELECT * FROM {sql.feed_series()}
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts DESC) = 2"""


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the value of the previous non-empty bucket to each row."""
    return series.previous_value(metrics_long(spark, data_dir))


PREVIOUS_VALUE_SQL = f"SELECT ts, metric, value, previous FROM {_SCORED_SERIES}"


def rolling_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the lower and upper quartiles of the five preceding values to each row."""
    return anomaly.rolling_quartiles(metrics_long(spark, data_dir))


ROLLING_QUARTILES_SQL = f"SELECT ts, metric, value, q25, q75 FROM {_SCORED_SERIES}"


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unsmoothed upper and lower IQR fences to each row."""
    return anomaly.iqr_fences(rolling_quartiles(spark, data_dir))


IQR_FENCES_SQL = f"""
SELECT ts, metric, value, q25, q75, iqr, raw_up AS up, raw_low AS low FROM {_SCORED_SERIES}"""


def smooth_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the IQR fences over a centred window, as displayed in the alert charts."""
    return anomaly.smooth_fences(iqr_fences(spark, data_dir))


SMOOTH_FENCES_SQL = f"""
SELECT ts, metric, value, q25, q75, iqr, up, low FROM {sql.judged(sql.feed_series(), ahead=2)}"""


def latest_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly check result for the latest bucket of each series."""
    return anomaly.latest_anomaly(metrics_long(spark, data_dir))


LATEST_ANOMALY_SQL = f"""
SELECT metric, ts, value, up, low, deviation, is_alert FROM {sql.latest_rows(_SCORED_SERIES)}"""


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, IQR fences and alert flag for every bucket, without lookahead."""
    scored_df = anomaly.iqr_anomaly(metrics_long(spark, data_dir))
    return scored_df.select(
        "metric", "ts", "value", "q25", "q75", "iqr", "up", "low", "is_alert"
    )


ALERT_BACKTEST_SQL = (
    f"SELECT metric, ts, value, q25, q75, iqr, up, low, is_alert FROM {_SCORED_SERIES}"
)


def sigma_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-sigma rule to each bucket, using the five preceding buckets as the baseline."""
    scored_df = anomaly.sigma_anomaly(metrics_long(spark, data_dir))
    return scored_df.select("metric", "ts", "value", "mean", "stddev", "is_alert")


SIGMA_ANOMALY_SQL = f"""
SELECT *, if(abs(value - mean) > 3 * stddev + 1e-9, 1, 0) AS is_alert
FROM (SELECT metric, ts, value, if(count(*) OVER w = 5, avg(value) OVER w, NULL) AS mean,
             if(count(*) OVER w = 5, stddev_samp(value) OVER w, NULL) AS stddev
      FROM {sql.feed_series()}
      WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))"""
