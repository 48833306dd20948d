"""Incremental loads for the event stores and the per-user tables that avoid full-history scans.

Events are batched into numbered loads in arrival order. Each function applies one load without
reading earlier ones and is idempotent, so an interrupted load can safely be retried.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import sum_columns
from tallywatch.functions.times import timestamp_literal, month_start, to_day
from tallywatch.operators.acquisition import earliest_by_source, first_touch_sort_key
from tallywatch.operators.activity import USER_DAY_KEYS, user_feed_activity
from tallywatch.operators.sessions import SESSION_TIMEOUT, user_sessions
from tallywatch.operators.sketches import build_daily_user_sketches
from tallywatch.sinks.keyed import KeyedTable
from tallywatch.sinks.tables import Table, VersionedTable
from tallywatch.sources.schemas import (
    FEED_ACTIONS,
    FEED_COUNTERS,
    MESSAGE_ACTIONS,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
)
from tallywatch.storage import Folder, materialize

EVENT_SCHEMAS = {"feed_actions": FEED_ACTIONS, "message_actions": MESSAGE_ACTIONS}
FIRST_TOUCH_SCHEMA = {
    "user_id": "bigint",
    "first_time": "timestamp_ntz",
    "start_day": "date",
    "source": "string",
    "inserted_load": "int",
    "changed_load": "int",
}
SENDER_PROFILE_SCHEMA = {
    "user_id": "bigint",
    **PROFILE_FIELDS,
    "first_sent": "timestamp_ntz",
    "last_sent": "timestamp_ntz",
    "inserted_load": "int",
}
USER_FEED_ACTIVITY_SCHEMA = {
    "user_id": "bigint",
    **PROFILE_FIELDS,
    "event_date": "date",
    **dict.fromkeys(FEED_COUNTERS, "bigint"),
    "last_load": "int",
}
DAILY_SKETCH_SCHEMA = {
    "table_name": "string",
    "day": "date",
    "users": "binary",
    "month": "date",
}


def filter_by_arrival_time(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows with ``arrived_at`` in ``[start, end)``. Either bound may be None."""
    if start:
        events = events.filter(F.col("arrived_at") >= timestamp_literal(start))
    return (
        events.filter(F.col("arrived_at") < timestamp_literal(end)) if end else events
    )


def split_loads(
    events: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split events into loads, numbered from 1, at the ascending arrival times in ``cutoffs``."""
    for load, (start, end) in enumerate(
        itertools.pairwise([None, *cutoffs, None]), start=1
    ):
        yield load, filter_by_arrival_time(events, start, end)


def event_table(output: Folder, name: str) -> Table:
    """Open or create the named event store, partitioned by event date and then by load."""
    schema = {**EVENT_SCHEMAS[name], "event_date": "date", "load": "int"}
    return Table(
        output / name, schema, ["event_date", "load"], bulky=True
    ).create_if_absent()


def load_events(store: Table, events: DataFrame, load: int) -> None:
    """Write a load's rows unchanged by event date. Rows with a null time go to the null partition."""
    with_partition_cols = events.withColumns(
        {"event_date": to_day("time"), "load": F.lit(load)}
    )
    store.replace_partitions(with_partition_cols)


def describe_store(store: Table) -> DataFrame:
    """Return the row, user and load counts and the first and last event time of each stored day."""
    events = store.read()
    daily_stats = events.groupBy("event_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("user_id").alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    # Count loads in a separate scan, which only needs partition values. A second distinct count
    # in the aggregation above would triple its input rows.
    load_counts = events.groupBy(F.col("event_date").alias("day")).agg(
        F.count_distinct("load").cast("int").alias("loads")
    )
    return daily_stats.join(
        load_counts, F.col("event_date").eqNullSafe(F.col("day"))
    ).drop("day")


def first_touch_table(output: Folder) -> KeyedTable:
    """Return the table of user first touches, with the loads that inserted and last updated each."""
    return KeyedTable(
        (output / "first_touches").create(), FIRST_TOUCH_SCHEMA, ["user_id"]
    )


def merge_first_touches(table: KeyedTable, feed: DataFrame, load: int) -> None:
    """Insert a load's new users and update existing users for whom it has an earlier first touch.

    The load number is the final tie-breaker, so a duplicate of the stored touch is not an update.
    """
    incoming = earliest_by_source(feed).select(
        "user_id",
        F.col("time").alias("first_time"),
        "source",
        F.lit(load).alias("inserted_load"),
        F.lit(load).alias("changed_load"),
    )
    earliest = F.min(first_touch_sort_key("first_time", "changed_load"))
    _upsert_load(
        table,
        incoming,
        lambda df: df.groupBy("user_id")
        .agg(
            earliest["time"].alias("first_time"),
            to_day(earliest["time"]).alias("start_day"),
            earliest["source"].alias("source"),
            F.min("inserted_load").alias("inserted_load"),
            earliest["changed_load"].alias("changed_load"),
        )
        .filter(F.col("changed_load") == load),
        load,
    )


def sender_profile_table(output: Folder) -> KeyedTable:
    """Return the table of sender profiles, with first and last send times and the inserting load."""
    return KeyedTable(
        (output / "sender_profiles").create(),
        SENDER_PROFILE_SCHEMA,
        ["user_id", *PROFILE_COLUMNS],
    )


def merge_sender_profiles(table: KeyedTable, messages: DataFrame, load: int) -> None:
    """Insert a load's new sender profiles and extend the time range of existing ones."""
    incoming = messages.filter(F.isnotnull("user_id")).select(
        *table.key,
        F.col("time").alias("first_sent"),
        F.col("time").alias("last_sent"),
        F.lit(load).alias("inserted_load"),
    )
    _upsert_load(
        table,
        incoming,
        lambda df: df.groupBy(*table.key).agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.min("inserted_load").alias("inserted_load"),
        ),
        load,
    )


def user_feed_activity_table(output: Folder) -> Table:
    """Return the table of views and likes per user, profile and day, with each row's last load."""
    folder = output / "user_feed_activity"
    return Table(
        folder, USER_FEED_ACTIVITY_SCHEMA, ["event_date"], bulky=True
    ).create_if_absent()


def merge_user_feed_activity(table: Table, feed: DataFrame, load: int) -> None:
    """Add a load's views and likes to the stored counters, rewriting only affected partitions."""
    table.merge(
        user_feed_activity(feed).withColumn("last_load", F.lit(load)),
        lambda df: df.groupBy(*USER_DAY_KEYS).agg(
            *sum_columns(FEED_COUNTERS), F.max("last_load").alias("last_load")
        ),
        f"load-{load}",
    )


def upsert_daily_sketches(
    feed: DataFrame, messages: DataFrame, output: Folder
) -> DataFrame:
    """Merge events into the HLL sketches of each table's daily users and return all sketches.

    Sketches ignore duplicate users, so events can arrive out of order or be replayed.
    """
    table = Table(
        output / "daily_sketches", DAILY_SKETCH_SCHEMA, ["month"]
    ).create_if_absent()
    table.merge(
        build_daily_user_sketches(feed, messages).withColumn(
            "month", month_start("day")
        ),
        lambda df: df.groupBy("table_name", "day", "month").agg(
            F.hll_union_agg("users").alias("users")
        ),
    )
    return table.read().drop("month")


def store_sessions(
    feed: DataFrame,
    messages: DataFrame,
    output: Folder,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Sessionize the full event history, then write and return the sessions.

    A late event can merge or renumber sessions, so each call publishes a full new table version.
    """
    sessions = user_sessions(feed, messages, timeout)
    table = VersionedTable(output / "user_sessions", dict(sessions.dtypes))
    table.update(lambda _: sessions, (table.version or 0) + 1)
    return table.read()


def _upsert_load(
    table: KeyedTable,
    incoming: DataFrame,
    reduce_by_key: Callable[[DataFrame], DataFrame],
    load: int,
) -> None:
    """Upsert ``incoming`` into the table by key, scanning the load's events only once.

    ``reduce_by_key`` aggregates to one row per key. Looking up existing rows evaluates the keys
    two more times, so the incoming rows are reduced and materialized first unless the table is new.
    """

    def build_updates() -> DataFrame:
        staged = (
            incoming if table.is_new else materialize(reduce_by_key(incoming), "load")
        )
        existing = table.before(load, staged.select(*table.key))
        return reduce_by_key(existing.select(*staged.columns).union(staged))

    table.update(build_updates, load)
