"""The slice report of all days, kept current from both event streams."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.numbers import total, sum_columns
from tallywatch.functions.times import to_day
from tallywatch.operators.activity import (
    PAIR_DAY_KEYS,
    PROFILE_DAY_KEYS,
    aggregate_message_counts,
    explode_pair_endpoints,
    user_profiles,
)
from tallywatch.operators.slices import sum_slices
from tallywatch.operators.tallies import EVENT_COUNT_COLUMNS, union_event_counts
from tallywatch.sinks.keyed import KeyedTable, can_broadcast, filter_by_keys
from tallywatch.sinks.report import ensure_report_table, report_table
from tallywatch.sinks.tables import VersionedTable
from tallywatch.sources.schemas import (
    COUNTERS,
    FEED_COUNTERS,
    MESSAGE_COUNTERS,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
    SLICE_KEY,
)
from tallywatch.streaming.job import StreamingJob

# Feed rows per profile and day, and messages per sender, receiver, profile and day.
SUMMARY_SCHEMA = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "event_date": "date",
    **PROFILE_FIELDS,
    **dict.fromkeys(("feed_rows", *FEED_COUNTERS, "messages"), "bigint"),
}
USER_PAIR_SCHEMA = {"user_id": "bigint", "receiver_id": "bigint", "event_date": "date"}
USER_DAY_KEY = ["user_id", "event_date"]
USER_DAY_SCHEMA = {
    "user_id": "bigint",
    "event_date": "date",
    **dict.fromkeys(MESSAGE_COUNTERS, "bigint"),
}
# The user days that a batch changes, with what each counter gains in the report.
DELTA_COLUMNS = {name: f"{name}_gain" for name in MESSAGE_COUNTERS}
CHANGED_DAY_SCHEMA = {
    **USER_DAY_SCHEMA,
    **dict.fromkeys(DELTA_COLUMNS.values(), "bigint"),
}
USER_PROFILE_SCHEMA = {"user_id": "bigint", **PROFILE_FIELDS}


@dataclass(frozen=True)
class LiveSliceReport(StreamingJob):
    """Adds to the report exactly what each batch changes, however late its events are.

    Views and likes simply add up. Messenger counters do not: they hold distinct counts, a user's
    first message of a day brings in what they had received, and a new profile takes on all their
    earlier days. So the job keeps each day's pairs and per-user counters. It adds what a batch
    gains a user's day under all their profiles, and what they had before under their new ones.

    A batch opens only the days it touches. Only when a known sender shows a further profile are the
    per-user counters of the other days read too. Counters and profiles grow with the batch, yet
    compress well enough to pass for small, so their joins are merges and never broadcasts.
    """

    name = "live_slice_report"
    reads = ("user_id", "receiver_id", "time", "action", *PROFILE_COLUMNS)

    def start(self, feed: DataFrame, messages: DataFrame) -> StreamingQuery:
        events = union_event_counts(feed.drop("user_id"), messages).select(
            "user_id",
            "receiver_id",
            to_day("time").alias("event_date"),
            *PROFILE_COLUMNS,
            *EVENT_COUNT_COLUMNS,
        )
        return self._each_batch(events, self._store)

    def read(self) -> DataFrame:
        return report_table(self.folder).read()

    def _store(self, events: DataFrame, batch: int) -> None:
        latest = VersionedTable(self.folder / "summary", SUMMARY_SCHEMA)
        counters = (
            *sum_columns(["feed_rows", *FEED_COUNTERS]),
            total("message_rows").alias("messages"),
        )
        latest.update(
            lambda _: events.groupBy(*PAIR_DAY_KEYS, *PROFILE_COLUMNS).agg(*counters),
            batch,
        )
        summary = latest.read()

        dated = summary.filter(F.isnotnull("event_date"))
        feed_side = dated.filter(F.col("feed_rows") > 0).select(
            *PROFILE_DAY_KEYS, *FEED_COUNTERS
        )
        sent = summary.filter(F.col("messages") > 0)
        message_side = self._messenger_changes(sent, _BatchStats.measure(sent, batch))
        ensure_report_table(self.folder).merge(
            sum_slices(feed_side, message_side),
            lambda rows: rows.groupBy(*SLICE_KEY).agg(*sum_columns(COUNTERS)),
            f"batch-{batch}",
        )

    def _messenger_changes(self, sent: DataFrame, batch: _BatchStats) -> DataFrame:
        """What the batch adds to the messenger counters, per profile and day."""
        user_days = KeyedTable(
            self.folder / "user_days", USER_DAY_SCHEMA, USER_DAY_KEY, "event_date"
        )
        gains = self._gains(user_days, sent.filter(F.isnotnull("event_date")), batch)

        profiles = KeyedTable(
            self.folder / "profiles",
            USER_PROFILE_SCHEMA,
            list(USER_PROFILE_SCHEMA),
            insert_only=True,
        )
        known = batch.earlier_rows(
            profiles, explode_pair_endpoints(sent).select("user_id"), batch.most_ends
        )
        new = profiles.update(
            lambda: filter_by_keys(user_profiles(sent), known, "left_anti"),
            batch.number,
        )
        changes = _join_profiles(gains, known.union(new))
        further = new.join(known.hint("merge"), "user_id", "left_semi")
        if further.isEmpty():
            return changes
        all_days = user_days.before(batch.number, new.select("user_id"))
        return changes.union(
            _join_profiles(all_days.filter(F.col("messages_sent") > 0), new)
        )

    def _gains(
        self, user_days: KeyedTable, sent: DataFrame, batch: _BatchStats
    ) -> DataFrame:
        """Update ``user_days``, and return by how much each sender's day grows in the report."""
        before = batch.earlier_rows(
            user_days,
            explode_pair_endpoints(sent).select(*USER_DAY_KEY),
            batch.most_ends,
        )
        latest = VersionedTable(self.folder / "changed_days", CHANGED_DAY_SCHEMA)
        latest.update(
            lambda _: _compute_changed_days(before, self._increments(sent, batch)),
            batch.number,
        )
        changed = latest.read()
        user_days.update(lambda: changed.select(*USER_DAY_SCHEMA), batch.number)
        gains = (F.col(gain).alias(name) for name, gain in DELTA_COLUMNS.items())
        return changed.filter(F.col("messages_sent") > 0).select(*USER_DAY_KEY, *gains)

    def _increments(self, sent: DataFrame, batch: _BatchStats) -> DataFrame:
        """What a batch adds to each user's day: all its messages, and its new correspondents."""
        pairs = KeyedTable(
            self.folder / "pairs",
            USER_PAIR_SCHEMA,
            PAIR_DAY_KEYS,
            "event_date",
            insert_only=True,
        )
        in_batch = sent.select(*PAIR_DAY_KEYS)
        known = batch.earlier_rows(pairs, in_batch, batch.most_pairs)
        new = pairs.update(
            lambda: filter_by_keys(in_batch, known, "left_anti").distinct(),
            batch.number,
        )
        messages = explode_pair_endpoints(sent.select(*PAIR_DAY_KEYS, "messages")).drop(
            "other"
        )
        return aggregate_message_counts(
            messages.unionByName(explode_pair_endpoints(new), allowMissingColumns=True)
        )


@dataclass(frozen=True)
class _BatchStats:
    """The days and the size of a batch's messages, measured once for all its lookups."""

    number: int
    days: list[date]
    most_pairs: int

    @classmethod
    def measure(cls, sent: DataFrame, number: int) -> _BatchStats:
        per_day = dict(sent.groupBy("event_date").count().collect())
        return cls(number, [day for day in per_day if day], sum(per_day.values()))

    @property
    def most_ends(self) -> int:
        return 2 * self.most_pairs

    def earlier_rows(
        self, table: KeyedTable, keys: DataFrame, most_keys: int
    ) -> DataFrame:
        """What earlier batches stored for ``keys``, possibly among other rows.

        Picking out more keys than fit a broadcast would take the very shuffle that it should save.
        """
        matching = keys if can_broadcast(most_keys) else None
        days = self.days if table.partition_by else None
        return table.before(self.number, matching, days, most_keys)


def _compute_changed_days(before: DataFrame, increments: DataFrame) -> DataFrame:
    """The new counters of the user days in ``increments``, and their ``GAINS``.

    A day is reported from its user's first message on, so until then all of it is still to gain.
    """
    joined = increments.alias("added").join(
        before.alias("stored").hint("merge"), USER_DAY_KEY, "left"
    )
    was_reported = F.col("stored.messages_sent") > 0
    counters = []
    for name, gain in DELTA_COLUMNS.items():
        added = F.col(f"added.{name}")
        after = added + F.coalesce(f"stored.{name}", F.lit(0))
        counters += [
            after.alias(name),
            F.when(was_reported, added).otherwise(after).alias(gain),
        ]
    return joined.select(*USER_DAY_KEY, *counters)


def _join_profiles(user_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """The counters of each user's days, under each of their ``profiles``."""
    return user_days.join(profiles.hint("merge"), "user_id").select(
        *PROFILE_DAY_KEYS, *MESSAGE_COUNTERS
    )
