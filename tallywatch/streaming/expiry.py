"""Streaming daily metrics with bounded state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.numbers import ctr, total, sum_columns
from tallywatch.functions.times import to_utc_timestamp, month_start, to_day
from tallywatch.operators.filters import DAY
from tallywatch.sinks.tables import BatchLog, Table, VersionedTable
from tallywatch.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, to_ddl
from tallywatch.streaming.job import StreamingJob, drain
from tallywatch.streaming.live_metrics import first_seen_now, with_batch_time

DEFAULT_HORIZON = timedelta(hours=24)
EVENT_SCHEMA = {"table_name": "string", **FEED_ACTIONS, **MESSAGE_ACTIONS}
FEED_COUNT_COLUMNS = ("dau", "views", "likes")
OTHER_COUNT_COLUMNS = (
    "users_messenger",
    "messages",
    "late_feed_rows",
    "late_message_rows",
)
COUNTS_SCHEMA = dict.fromkeys(FEED_COUNT_COLUMNS + OTHER_COUNT_COLUMNS, "bigint")
# A batch's increments per day. Late rows get their own entries; `clock` is the latest arrival time.
SUMMARY_SCHEMA = {
    "day": "date",
    "late": f"struct<{to_ddl(EVENT_SCHEMA)}>",
    **COUNTS_SCHEMA,
    "clock": "timestamp",
}


@dataclass(frozen=True)
class ExpiringDailyMetrics(StreamingJob):
    """Daily feed and messenger metrics, frozen once a row arrives ``horizon`` after the day ends.

    The state holds only the users of days that are not yet frozen. Late rows do not affect the
    metrics; they are counted separately and stored unchanged in ``late_rows``. Input must be
    ordered by arrival across batches.
    """

    name = "live_expiring_metrics"
    reads = tuple(EVENT_SCHEMA)

    horizon: timedelta = DEFAULT_HORIZON

    def start(self, feed: DataFrame, messages: DataFrame) -> StreamingQuery:
        is_feed = F.col("table_name") == "feed_actions"
        is_late = F.col("clock") >= F.col("deadline")
        count_flags = {
            "views": ~is_late & (F.col("action") == "view"),
            "likes": ~is_late & (F.col("action") == "like"),
            "messages": ~is_late & ~is_feed & F.isnotnull("user_id"),
            "late_feed_rows": is_late & is_feed,
            "late_message_rows": is_late & ~is_feed,
        }
        # The watermark operator copies every column used downstream, so compute the flags first.
        events = (
            feed.withColumn("table_name", F.lit("feed_actions"))
            .unionByName(
                messages.withColumn("table_name", F.lit("message_actions")), True
            )
            .withColumns(
                {"day": to_day("time"), "clock": to_utc_timestamp("arrived_at")}
            )
            .withColumn("deadline", self._deadline())
            .withColumns(
                {"late": F.when(is_late, F.struct(*EVENT_SCHEMA)), **count_flags}
            )
            .withWatermark("clock", "0 seconds")
        )
        # These rows bypass the stateful aggregation, which would drop the late ones.
        stateless_rows = events.select("day", "late", *count_flags, "clock")
        # With the deadline as event time, Spark evicts a day's state when the watermark reaches it.
        watermark_metadata = events.schema["clock"].metadata
        # Rows with a null day are not on time. Without the coalesce, Spark would compute the
        # deadline twice.
        on_time = F.coalesce(~is_late, F.lit(False))
        first_seen_users = (
            with_batch_time(
                events.filter(on_time & F.isnotnull("user_id")).drop("clock")
            )
            .withMetadata("deadline", watermark_metadata)
            .groupBy("deadline", "day", "table_name", "user_id")
            .agg(first_seen_now().alias("is_new"))
            .filter("is_new")
            .select("day", is_feed.alias("dau"), (~is_feed).alias("users_messenger"))
        )
        return self._each_batch(
            stateless_rows.unionByName(first_seen_users, True), self._store, "update"
        )

    def read(self) -> DataFrame:
        latest_arrival = self._summary.read().agg(F.max("clock")).scalar()
        is_frozen = (latest_arrival >= self._deadline()).alias("frozen")
        daily_metrics = self._days.read().withColumn("ctr", ctr())
        return daily_metrics.select(
            "day", *FEED_COUNT_COLUMNS, "ctr", *OTHER_COUNT_COLUMNS, is_frozen
        )

    def late_rows(self) -> DataFrame:
        """Return all late rows, each with its source ``table_name``."""
        return self._late.read().drop("batch")

    def _deadline(self) -> Column:
        return to_utc_timestamp(F.col("day").cast("timestamp_ntz"), DAY + self.horizon)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def summarize_batch(previous: DataFrame) -> DataFrame:
            sums = (
                total(F.col(name).cast("long")).alias(name) for name in COUNTS_SCHEMA
            )
            with_clock = batch_df.unionByName(
                previous.select("clock"), allowMissingColumns=True
            )
            return with_clock.groupBy("day", "late").agg(
                *sums, F.max("clock").alias("clock")
            )

        if self._summary.has_version(batch_id):
            drain(batch_df)
        self._summary.update(summarize_batch, batch_id)
        summary = self._summary.read().filter(F.isnotnull("day"))
        late_count = (F.col("late_feed_rows") + F.col("late_message_rows")).cast("int")
        late_events = summary.select(
            "late.*", F.explode(F.array_repeat(F.lit(True), late_count))
        )
        self._late.write(late_events, batch_id)
        self._days.merge(
            summary.groupBy("day").agg(
                *sum_columns(COUNTS_SCHEMA), month_start("day").alias("month")
            ),
            lambda df: df.groupBy("month", "day").agg(*sum_columns(COUNTS_SCHEMA)),
            f"batch-{batch_id}",
        )

    @property
    def _summary(self) -> VersionedTable:
        return VersionedTable(self.folder / "summary", SUMMARY_SCHEMA)

    @property
    def _days(self) -> Table:
        schema = {"day": "date", **COUNTS_SCHEMA, "month": "date"}
        return Table(self.folder / "metrics", schema, ["month"]).create_if_absent()

    @property
    def _late(self) -> BatchLog:
        return BatchLog(self.folder / "late_rows", EVENT_SCHEMA, bulky=True)
