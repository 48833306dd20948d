"""New-user counts per start day and source, corrected when an earlier event arrives late."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.numbers import sum_columns
from tallywatch.functions.times import to_day
from tallywatch.operators.acquisition import (
    COHORT_KEYS,
    filter_valid_events,
    first_touch_sort_key,
)
from tallywatch.sinks.keyed import KeyedTable
from tallywatch.sinks.tables import VersionedTable
from tallywatch.streaming.job import StreamingJob, drain
from tallywatch.streaming.live_metrics import first_seen_now, with_batch_time

COUNTS_SCHEMA = {"start_day": "date", "source": "string", "new_users": "bigint"}
ATTRIBUTION_SCHEMA = {
    "user_id": "bigint",
    "start_day": "date",
    "source": "string",
    "moved": "boolean",
}


@dataclass(frozen=True)
class LiveNewUsers(StreamingJob):
    """Counts each user exactly once, attributed to their earliest known touch.

    The state holds each user's first touch. A batch emits only users whose first touch is new or
    changed, and upserts their attribution so that a later reattribution can decrement the previous
    cohort's count.
    """

    name = "live_new_users"
    reads = ("user_id", "time", "source")

    def start(self, feed: DataFrame) -> StreamingQuery:
        attributions = (
            with_batch_time(filter_valid_events(feed))
            .groupBy("user_id")
            .agg(
                F.min(first_touch_sort_key("time", "batch_time")).alias("first"),
                (~first_seen_now()).alias("moved"),
            )
            .transform(with_batch_time)
            .filter(F.col("first.batch_time") == F.col("batch_time"))
            .select(
                "user_id",
                to_day("first.time").alias("start_day"),
                "first.source",
                "moved",
            )
        )
        return self._each_batch(attributions, self._store, "update")

    def read(self) -> DataFrame:
        return self._counts.read()

    def _store(self, attributions: DataFrame, batch_id: int) -> None:
        attribution_table = KeyedTable(
            self.folder / "placements", ATTRIBUTION_SCHEMA, ["user_id"]
        )
        if attribution_table.has_version(batch_id):
            drain(attributions)
        upserted = attribution_table.update(lambda: attributions, batch_id)
        superseded = attribution_table.before(
            batch_id, upserted.filter("moved").select("user_id")
        )
        deltas = upserted.select(*COHORT_KEYS, F.lit(1).alias("new_users")).unionByName(
            superseded.select(*COHORT_KEYS, F.lit(-1).alias("new_users"))
        )
        self._counts.update(
            lambda stored: stored.unionByName(deltas)
            .groupBy(*COHORT_KEYS)
            .agg(*sum_columns(["new_users"]))
            .filter(F.col("new_users") > 0),
            batch_id,
        )

    @property
    def _counts(self) -> VersionedTable:
        return VersionedTable(self.folder / "counts", COUNTS_SCHEMA)
