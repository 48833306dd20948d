"""Streaming alerts: the batch anomaly detector evaluates each time bucket once, when it closes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.times import BUCKET_MINUTES, interval_literal
from tallywatch.operators.anomaly import (
    IQR_MULTIPLIER,
    HISTORY_LENGTH,
    filter_alerts,
    required_history_length,
    iqr_anomaly,
)
from tallywatch.operators.metrics import FEED_METRICS
from tallywatch.operators.series import series_window, unpivot_metrics
from tallywatch.operators.tallies import add_feed_counts, sum_for_known_users
from tallywatch.operators.texts import build_alert_messages
from tallywatch.sinks.outbox import write_outbox
from tallywatch.sinks.tables import BatchLog, VersionedTable
from tallywatch.sources.schemas import PROFILE_FIELDS, Schema
from tallywatch.streaming.buckets import (
    NO_DELAY,
    aggregate_bucket_metrics,
    aggregate_user_buckets,
    filter_on_time_rows,
)
from tallywatch.streaming.job import StreamingJob, drain

POINT_SCHEMA = {"ts": "timestamp_ntz", "value": "double"}
BOUNDS_SCHEMA = {"up": "double", "low": "double"}
BATCH_SCHEMA = {"batch": "bigint"}


@dataclass(frozen=True)
class SeriesAnomalyDetector(StreamingJob):
    """Detects anomalies in the newly closed buckets of multiple time series.

    Structured Streaming does not support ``lag``, so the latest values of each series are kept in
    a state table with one version per micro-batch. Its size scales with the number of series, not
    their length.
    """

    series_key: ClassVar[Schema]

    a: float = IQR_MULTIPLIER
    n: int = HISTORY_LENGTH
    delay: timedelta = NO_DELAY

    def read(self) -> DataFrame:
        return self._verdicts.read().drop("batch")

    def _judge(self, points_df: DataFrame, batch_id: int) -> DataFrame:
        """Add ``points_df`` to the series history and return this batch's anomaly detection results."""
        key_columns = list(self.series_key)
        history_table = VersionedTable(
            self.folder / "recent", {**self.series_key, **POINT_SCHEMA, **BATCH_SCHEMA}
        )

        def update_history(history_df: DataFrame) -> DataFrame:
            ranked_df = history_df.withColumn(
                "_age", F.row_number().over(series_window(key_columns, F.desc("ts")))
            )
            retained_df = ranked_df.filter(
                F.col("_age") <= required_history_length(self.n)
            ).drop("_age")
            return retained_df.unionByName(
                points_df.withColumn("batch", F.lit(batch_id))
            )

        if history_table.has_version(batch_id):
            drain(points_df)
        history_table.update(update_history, batch_id)
        return iqr_anomaly(history_table.read(), self.a, self.n, key_columns).filter(
            F.col("batch") == batch_id
        )

    @property
    def _verdicts(self) -> BatchLog:
        raise NotImplementedError


@dataclass(frozen=True)
class FeedAlerts(SeriesAnomalyDetector):
    """Stores anomaly results for each bucket's users, views and likes, and queues a message per alert."""

    name = "feed_alerts"
    reads = ("user_id", "time", "action", "arrived_at")
    series_key = {"metric": "string"}

    channel: str | None = None

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        return self._each_batch(
            aggregate_user_buckets(feed_df, self.delay), self._store
        )

    def _store(self, user_buckets_df: DataFrame, batch_id: int) -> None:
        points_df = unpivot_metrics(
            aggregate_bucket_metrics(user_buckets_df), ["ts"], FEED_METRICS
        )
        results_df = self._verdicts.write(self._judge(points_df, batch_id), batch_id)
        if self._verdicts.has_rows(batch_id, 1):
            # Use the scheduled check's report_ts for this bucket, so the outbox deduplicates if both run.
            report_df = results_df.withColumn(
                "report_ts", F.col("ts") + interval_literal(minutes=BUCKET_MINUTES)
            )
            write_outbox(build_alert_messages(report_df), self.output, self.channel)

    @property
    def _verdicts(self) -> BatchLog:
        schema = {
            **self.series_key,
            **POINT_SCHEMA,
            **BOUNDS_SCHEMA,
            "deviation": "double",
            "is_alert": "int",
        }
        return BatchLog(self.folder / "verdicts", schema, within=["is_alert"])


@dataclass(frozen=True)
class ProfileAlerts(SeriesAnomalyDetector):
    """Stores an alert when the views of an (OS, gender, age) segment fall outside its IQR bounds."""

    name = "profile_alerts"
    reads = ("user_id", "time", "action", "arrived_at", *PROFILE_FIELDS)
    series_key = PROFILE_FIELDS

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        points_df = (
            add_feed_counts(filter_on_time_rows(feed_df, self.delay))
            .groupBy("closes_at", "ts", *self.series_key)
            .agg(sum_for_known_users("views").cast("double").alias("value"))
        )
        return self._each_batch(points_df.drop("closes_at"), self._store)

    def _store(self, points_df: DataFrame, batch_id: int) -> None:
        self._verdicts.write(filter_alerts(self._judge(points_df, batch_id)), batch_id)

    @property
    def _verdicts(self) -> BatchLog:
        schema = {**self.series_key, **POINT_SCHEMA, **BOUNDS_SCHEMA}
        return BatchLog(self.folder / "verdicts", schema, bulky=True)
