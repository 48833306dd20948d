"""15-minute bucket aggregation with an arrival-time watermark.

Device clocks are too unreliable to drive a watermark: one event dated next year would close every
bucket. The watermark is therefore based on ``arrived_at``. A bucket closes once any row arrives at
or after its end plus the allowed ``delay``, and a row is counted only if it arrived before that.
Input must be ordered by arrival across batches; results are then independent of batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.times import (
    BUCKET_MINUTES,
    to_utc_timestamp,
    bucket_start,
    timestamp_literal,
)
from tallywatch.operators.metrics import (
    FEED_METRICS,
    add_bucket_labels,
    aggregate_monitored_metrics,
)
from tallywatch.operators.tallies import add_feed_counts, aggregate_per_user
from tallywatch.sinks.tables import BatchLog
from tallywatch.streaming.job import StreamingJob

NO_DELAY = timedelta()
CLOSED_BUCKETS_SCHEMA = {
    "ts": "timestamp_ntz",
    "day": "date",
    "hm": "string",
    **dict.fromkeys(FEED_METRICS, "bigint"),
}


def with_closing_time(events: DataFrame, delay: timedelta) -> DataFrame:
    """Add the bucket start ``ts``, its closing time ``closes_at``, and the row's ``arrival`` time.

    Rows with a null time go to a bucket that closed long ago, so they only advance the watermark.
    """
    event_time = F.coalesce("time", timestamp_literal(datetime.min))
    return events.withColumn("ts", bucket_start(event_time)).withColumns(
        {
            "closes_at": to_utc_timestamp(
                "ts", timedelta(minutes=BUCKET_MINUTES) + delay
            ),
            "arrival": to_utc_timestamp("arrived_at"),
        }
    )


def is_on_time() -> Column:
    """Return whether a row from ``with_closing_time`` arrived before its bucket closed."""
    return F.col("arrival") < F.col("closes_at")


def filter_on_time_rows(events: DataFrame, delay: timedelta = NO_DELAY) -> DataFrame:
    """Drop late rows. Group the result by ``closes_at`` to emit each group when it closes.

    The watermark tracks the arrival time of all rows. Copying that column's metadata to
    ``closes_at`` makes it the event-time column that aggregations compare with the watermark.
    """
    watermarked = with_closing_time(events, delay).withWatermark("arrival", "0 seconds")
    watermark_metadata = watermarked.schema["arrival"].metadata
    return (
        watermarked.filter(is_on_time())
        .drop("arrival")
        .withMetadata("closes_at", watermark_metadata)
    )


def aggregate_user_buckets(feed: DataFrame, delay: timedelta = NO_DELAY) -> DataFrame:
    """Aggregate counts per user and bucket, emitting them in the batch that closes the bucket.

    The state holds one small row per user and open bucket, distributed across all partitions.
    """
    return aggregate_per_user(
        add_feed_counts(filter_on_time_rows(feed, delay)), "closes_at", "ts"
    )


def aggregate_bucket_metrics(user_counts: DataFrame) -> DataFrame:
    """Roll up ``aggregate_user_buckets`` output per bucket, as a stream or per micro-batch."""
    return add_bucket_labels(
        aggregate_monitored_metrics(user_counts, "closes_at", "ts"), FEED_METRICS
    )


def stream_bucket_metrics(feed: DataFrame, delay: timedelta = NO_DELAY) -> DataFrame:
    """Stream exact user, view and like counts per closed bucket, in append mode for any sink."""
    return aggregate_bucket_metrics(aggregate_user_buckets(feed, delay))


@dataclass(frozen=True)
class ClosedBuckets(StreamingJob):
    """Appends each 15-minute bucket's feed metrics to a table once, when the bucket closes."""

    name = "closed_buckets"
    reads = ("user_id", "time", "action", "arrived_at")

    delay: timedelta = NO_DELAY

    def start(self, feed: DataFrame) -> StreamingQuery:
        return self._each_batch(aggregate_user_buckets(feed, self.delay), self._store)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def _store(self, user_counts: DataFrame, batch_id: int) -> None:
        self._table.write(aggregate_bucket_metrics(user_counts), batch_id)

    @property
    def _table(self) -> BatchLog:
        return BatchLog(self.folder / "buckets", CLOSED_BUCKETS_SCHEMA)
