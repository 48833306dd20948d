"""Test that the live report computes each batch's changes once, regardless of batch size or contents."""

from unittest import mock

import pytest

from tallywatch.plans.slice_report import build_report_for_days
from tallywatch.sinks.keyed import MAX_BROADCAST_KEYS, KeyedTable
from tallywatch.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from tallywatch.streaming.replay import replay
from tallywatch.streaming.slice_report import LiveSliceReport
from tests.support import (
    assert_rows_equal,
    at,
    make_event,
    make_feed_df,
    make_message,
    make_messages_df,
    stopped_after,
)


@pytest.mark.parametrize("few_keys, updates", [(0, 1), (MAX_BROADCAST_KEYS, 5)])
def test_edge_case_rows_are_counted_once_in_large_and_small_batches(
    spark, output, few_keys, updates
):
    arrival_times = [at(f"01-30 {hour}:00") for hour in (10, 11, 12, 13)]
    batches = [
        [
            (1, 2, "01-28"),
            (1, 2, "01-29"),
            (1, None, "01-29"),
            (None, 3, "01-29"),
            (5, 6, "01-29"),
        ],
        [
            (2, 1, "01-29"),
            (1, None, "01-29"),
            (None, 3, "01-29"),
            (3, 1, None),
            (None, None, None),
        ],
        [],
        [
            (1, 2, "01-29"),
            (1, 2, "01-29"),
            (3, 3, "01-29"),
            (4, 2, "01-28"),
            (4, 2, "01-29"),
        ],
    ]
    messages = [
        make_message(*row, arrived=arrived_at, age=age)
        for rows, arrived_at, age in zip(batches, arrival_times, (None, None, None, 30))
        for row in rows
    ]
    feed = [
        make_event(None, "01-29", arrived=arrived_at) for arrived_at in arrival_times
    ]
    job = LiveSliceReport(output)
    events = (make_feed_df(spark, feed), make_messages_df(spark, messages))
    with (
        mock.patch("tallywatch.sinks.keyed.MAX_BROADCAST_KEYS", few_keys),
        mock.patch("tallywatch.sinks.keyed.COMPACT_EVERY", 3),
    ):
        with stopped_after(KeyedTable, "update", updates):
            replay(job, events, arrival_times[1:])
        assert_rows_equal(
            replay(job, events, arrival_times[1:]), build_report_for_days(*events)
        )
