"""The nightly slice report and the maintenance jobs for its table.

By default, sender profiles require a full-history scan. Pass the table maintained by
``loads.merge_sender_profiles`` as ``profiles`` to read events for the reported days only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.activity import (
    daily_pairs,
    profile_feed_activity,
    user_day_activity,
    user_profiles,
)
from tallywatch.operators.filters import (
    event_day,
    filter_before,
    filter_day,
    filter_trailing_days,
    offset_days,
)
from tallywatch.operators.slices import slice_report
from tallywatch.sinks.report import (
    append_report,
    ensure_report_table,
    replace_report_days,
)
from tallywatch.sinks.tables import Table
from tallywatch.sources.schemas import COUNTERS, PROFILE_FIELDS, SLICE_KEY
from tallywatch.storage import Folder, materialize

USER_DAY_SCHEMA = {
    "user_id": "bigint",
    **PROFILE_FIELDS,
    "event_date": "date",
    **dict.fromkeys(COUNTERS, "bigint"),
}


def build_report_for_days(
    feed: DataFrame,
    messages: DataFrame,
    date_filter: Callable[[DataFrame], DataFrame] = lambda events: events,
    profiles: DataFrame | None = None,
    include_receive_only: bool = False,
) -> DataFrame:
    """Build the report for all days selected by ``date_filter`` in a single query plan."""
    return slice_report(
        profile_feed_activity(date_filter(feed)),
        daily_pairs(date_filter(messages)),
        user_profiles(messages) if profiles is None else profiles,
        include_receive_only,
    )


def daily_slice_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    profiles: DataFrame | None = None,
    include_receive_only: bool = False,
) -> DataFrame:
    """Aggregate yesterday's feed and messenger activity by gender, OS and age."""
    return build_report_for_days(
        feed,
        messages,
        lambda events: filter_day(events, as_of),
        profiles,
        include_receive_only,
    )


def run_slice_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    output: Folder,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Append yesterday's report to the table and return that day's partition."""
    table = ensure_report_table(output)
    append_report(daily_slice_report(feed, messages, as_of, profiles), table)
    return table.read_partitions(offset_days(as_of, [1]))


def store_user_day_activity(
    feed: DataFrame, messages: DataFrame, output: Folder
) -> DataFrame:
    """Write the report's underlying per-user rows for every event date and return the table."""
    table = Table(
        output / "user_day_activity", USER_DAY_SCHEMA, ["event_date"], bulky=True
    )
    table.create_if_absent().replace_partitions(user_day_activity(feed, messages))
    return table.read()


def overwrite_recent_days(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    table: Table,
    days: int = 7,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Recompute the last ``days`` days to include late-arriving events and return the full table."""
    report = build_report_for_days(
        feed,
        messages,
        lambda events: filter_trailing_days(events, as_of, days),
        profiles,
    )
    replace_report_days(report, table, offset_days(as_of, range(1, days + 1)))
    return table.read()


def backfill_missing_days(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    table: Table,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Backfill the report for every past day with no stored rows and return the added rows.

    Each day is moved into the table as a whole partition directory. After an interruption, a day
    is either complete or still missing, in which case the next run backfills it.
    """
    existing_days = table.partitions_of(table.read())

    def filter_missing_days(events: DataFrame) -> DataFrame:
        return filter_before(events, as_of).filter(
            ~event_day(events).isin(existing_days)
        )

    append_report(
        build_report_for_days(feed, messages, filter_missing_days, profiles),
        table,
        replace_days=True,
    )
    return table.read().filter(~F.col("event_date").isin(existing_days))


def compact(table: Table) -> DataFrame:
    """Deduplicate the table by day and slice, and return the kept rows with a ``copies`` count.

    Later loads include more events, so the row with the greatest counters (compared as a struct)
    is kept intact. Only partitions containing duplicates are rewritten.
    """
    deduplicated = materialize(
        table.read()
        .groupBy(*SLICE_KEY)
        .agg(F.max(F.struct(*COUNTERS)).alias("greatest"), F.count("*").alias("copies"))
        .select(*SLICE_KEY, "greatest.*", "copies"),
        "compacted",
    )
    rows_to_rewrite = deduplicated.join(
        deduplicated.filter(F.col("copies") > 1), "event_date", "left_semi"
    )
    table.rewrite(rows_to_rewrite)
    return deduplicated
