"""Outage notices for 15-minute buckets that close with no events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.times import (
    BUCKET_MINUTES,
    bucket_sequence,
    bucket_start,
    buckets_between,
    interval_literal,
)
from tallywatch.operators.texts import build_outage_messages
from tallywatch.sinks.outbox import write_outbox
from tallywatch.sinks.tables import BatchLog, VersionedTable
from tallywatch.streaming.buckets import NO_DELAY, is_on_time, with_closing_time
from tallywatch.streaming.job import StreamingJob

# Each row holds a non-empty bucket and the next non-empty one, plus the oldest open bucket
# before the batch (`was_open_from`) and after it (`open_from`).
BUCKET_ACTIVITY_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys(("ts", "next_ts", "was_open_from", "open_from"), "timestamp_ntz"),
}
OUTAGE_NOTICE_SCHEMA = {
    "table_name": "string",
    "ts": "timestamp_ntz",
    "last_seen_ts": "timestamp_ntz",
    "silent_buckets": "bigint",
}


@dataclass(frozen=True)
class OutageMonitor(StreamingJob):
    """Stores and queues a notice per empty bucket, whether the app or event delivery stalled.

    An aggregation cannot emit a row for an empty bucket. Instead, each batch is reduced to the
    buckets that have on-time rows, and empty buckets are detected as the gaps between them. The
    state retains only the last non-empty closed bucket and the open buckets.
    """

    name = "outage_watch"
    reads = ("time", "arrived_at")

    table_name: str = "feed_actions"
    delay: timedelta = NO_DELAY
    channel: str | None = None

    def start(self, feed: DataFrame) -> StreamingQuery:
        arrivals = with_closing_time(feed, self.delay).select(
            F.lit(self.table_name).alias("table_name"),
            F.when(is_on_time(), F.col("ts")).alias("ts"),
            "arrived_at",
        )
        return self._each_batch(arrivals, self._store)

    def read(self) -> DataFrame:
        return self._notices.read().drop("table_name", "batch")

    def _store(self, arrivals: DataFrame, batch_id: int) -> None:
        activity_table = VersionedTable(
            self.folder / "sightings", BUCKET_ACTIVITY_SCHEMA
        )
        activity_table.update(lambda stored: self._advance(stored, arrivals), batch_id)
        notices = self._notices.write(
            _find_new_empty_buckets(activity_table.read()), batch_id
        )
        if self._notices.has_rows(batch_id):
            write_outbox(build_outage_messages(notices), self.output, self.channel)

    def _advance(self, stored: DataFrame, arrivals: DataFrame) -> DataFrame:
        retained = stored.filter(
            F.isnull("next_ts") | (F.col("next_ts") > F.col("open_from"))
        )
        watermark = F.max("arrived_at") - interval_literal(
            seconds=self.delay.total_seconds()
        )
        batch_buckets = (
            arrivals.groupBy("table_name", "ts")
            .agg(watermark.alias("clock"))
            .withColumn("open_from", bucket_start("clock"))
        )
        table_window = Window.partitionBy("table_name")
        return (
            retained.withColumn("was_open_from", F.col("open_from"))
            .unionByName(batch_buckets, allowMissingColumns=True)
            .groupBy("table_name", "ts")
            .agg(
                F.lead("ts").over(table_window.orderBy("ts")).alias("next_ts"),
                F.max(F.max("was_open_from")).over(table_window).alias("was_open_from"),
                F.max(F.max("open_from")).over(table_window).alias("open_from"),
            )
        )

    @property
    def _notices(self) -> BatchLog:
        return BatchLog(self.folder / "notices", OUTAGE_NOTICE_SCHEMA)


def _find_new_empty_buckets(bucket_activity: DataFrame) -> DataFrame:
    bucket_width = interval_literal(minutes=BUCKET_MINUTES)
    gap_start = F.greatest(F.col("ts") + bucket_width, "was_open_from")
    gap_end = F.least("next_ts", "open_from") - bucket_width
    return (
        bucket_activity.filter(F.isnotnull("ts"))
        .select(
            "table_name",
            F.explode(bucket_sequence(gap_start, gap_end)).alias("silent_ts"),
            F.col("ts").alias("last_seen_ts"),
        )
        .withColumnRenamed("silent_ts", "ts")
        .withColumn("silent_buckets", buckets_between("last_seen_ts", "ts"))
    )
