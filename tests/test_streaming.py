import contextlib
from datetime import timedelta
from unittest import mock

import pytest

from tallywatch.plans.slice_report import build_report_for_days
from tallywatch.sinks.keyed import COMPACT_EVERY, KeyedTable
from tallywatch.sinks.tables import Table
from tallywatch.sources.schemas import FEED_ACTIONS
from tallywatch.streaming.buckets import ClosedBuckets
from tallywatch.streaming.expiry import ExpiringDailyMetrics
from tallywatch.streaming.new_users import LiveNewUsers
from tallywatch.streaming.replay import replay
from tallywatch.streaming.slice_report import LiveSliceReport
from tests.support import (
    assert_rows_equal,
    at,
    day,
    make_event,
    make_feed_df,
    make_message,
    make_messages_df,
)

# Each cutoff falls inside a time bucket, so that bucket's rows span two micro-batches.
CUTOFFS = (at("01-19 11:07"), at("01-29 12:00:30"))


@contextlib.contextmanager
def recorded(owner, method, measure=lambda result: result):
    """Spy on a method and record ``measure(result)`` for each call made within the block."""
    original, results = getattr(owner, method), []

    def spy(*args):
        result = original(*args)
        results.append(measure(result))
        return result

    with mock.patch.object(owner, method, spy):
        yield results


def folders_read(rows):
    """Return the folders that contain the DataFrame's input files.

    For a keyed lookup, these hold the base snapshot, the deltas since the last compaction,
    and the current batch's rows.
    """
    return {file.rpartition("/")[0] for file in rows.inputFiles()}


def get_state_row_counts(queries):
    return [
        progress.stateOperators[0].numRowsTotal
        for q in queries
        for progress in q.recentProgress
    ]


@pytest.mark.parametrize(
    "job_type, tables, open_rows",
    [(ClosedBuckets, 1, 10), (ExpiringDailyMetrics, 2, 20)],
)
def test_replay_bounds_state_size_for_any_date_range(
    spark, output, job_type, tables, open_rows
):
    rows = [
        make_event(user_id, at("06-01") + timedelta(days=n))
        for n in range(40)
        for user_id in range(10)
    ]
    event_dfs = make_feed_df(spark, rows), make_messages_df(spark)
    with recorded(job_type, "start") as queries:
        assert (
            replay(job_type(output), event_dfs[:tables], batch_rows=100).count() >= 39
        )
    assert len(queries) == 4 and max(get_state_row_counts(queries)) <= 110 + open_rows
    assert get_state_row_counts(queries)[-1] == open_rows


def test_live_new_users_bounds_folders_read_across_batches(spark, output):
    rows = [
        make_event(n % 3, f"01-{25 - n:02}", arrived=f"01-30 10:{n:02}")
        for n in range(20)
    ]
    cutoffs = [row["arrived_at"] for row in rows[1:]]
    with recorded(KeyedTable, "before", folders_read) as folders_per_lookup:
        counts_df = replay(LiveNewUsers(output), [make_feed_df(spark, rows)], cutoffs)
    assert_rows_equal(counts_df, [(day(f"01-0{n}"), "ads", 1) for n in (6, 7, 8)])
    assert (
        len(folders_per_lookup) == 20
        and max(map(len, folders_per_lookup)) == COMPACT_EVERY + 1
    )


def test_live_slice_report_bounds_folders_read_across_batches(spark, output):
    times = [at("01-30 10:00") + timedelta(minutes=n) for n in range(6)]
    messages = [
        make_message(n % 3, n % 2, time, age=20 + n // 5)
        for n, time in enumerate(times)
    ]
    event_dfs = make_feed_df(
        spark, [make_event(1, time) for time in times]
    ), make_messages_df(spark, messages)
    with (
        mock.patch("tallywatch.sinks.keyed.COMPACT_EVERY", 2),
        recorded(KeyedTable, "before", folders_read) as folders_per_lookup,
    ):
        assert_rows_equal(
            replay(LiveSliceReport(output), event_dfs, times[1:]),
            build_report_for_days(*event_dfs),
        )
    assert max(map(len, folders_per_lookup)) == 3
