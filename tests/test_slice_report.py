import pytest

from tallywatch.operators import activity
from tallywatch.operators.filters import filter_day
from tallywatch.operators.quality import slice_report_audit
from tallywatch.plans import slice_report
from tallywatch.plans.slice_report import daily_slice_report, run_slice_report
from tallywatch.sinks.tables import Table
from tallywatch.sources.schemas import PROFILE_COLUMNS
from tallywatch.sources.tables import InputTables
from tests.support import (
    RUN_DATE,
    assert_rows_equal,
    day,
    make_event,
    make_feed_df,
    make_message,
    make_messages_df,
    collect_sorted_rows,
)

# Metric columns: views, likes, messages received and sent, users received and sent.
EXPECTED_REPORT = [
    (day("01-30"), "gender", "0", 2, 1, 1, 3, 1, 2),
    (day("01-30"), "gender", "1", 1, 0, 2, 1, 1, 1),
    (day("01-30"), "os", "Android", 1, 0, 0, 0, 0, 0),
    (day("01-30"), "os", "iOS", 2, 1, 3, 4, 2, 3),
    (day("01-30"), "age", "20", 3, 1, 1, 3, 1, 2),
    (day("01-30"), "age", "30", 0, 0, 2, 1, 1, 1),
]


@pytest.fixture
def worked(spark):
    """Return example feed and message DataFrames.

    User 4 receives a message on the report date, but last sent one weeks earlier.
    """
    feed = [
        *[make_event(1, "01-30 09:00")] * 2,
        make_event(1, "01-30 00:00", "like"),
        make_event(1, "01-31 00:00"),
        make_event(2, "01-30 23:59:59.999999", os="Android", gender=1),
        make_event(2, "01-29 23:59:59", "like", os="Android", gender=1),
    ]
    messages = [
        *[make_message(1, 3)] * 2,
        make_message(1, 4),
        make_message(3, 1, gender=1, age=30),
        make_message(4, 1, "01-10", os="Android", age=30),
    ]
    return make_feed_df(spark, feed), make_messages_df(spark, messages)


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def test_daily_slice_report_matches_expected_rows(worked):
    assert_rows_equal(daily_slice_report(*worked, RUN_DATE), EXPECTED_REPORT)


def test_report_includes_receive_only_users_when_enabled(worked):
    report_df = daily_slice_report(*worked, RUN_DATE, include_receive_only=True)
    assert (day("01-30"), "os", "Android", 1, 0, 1, 0, 1, 0) in collect_sorted_rows(
        report_df
    )


def test_join_received_can_include_users_who_never_sent(spark):
    messages_df = make_messages_df(spark, [make_message(1, 2)])
    senders_df = activity.join_profiles_sent(
        activity.user_profiles(messages_df),
        activity.sent_activity(filter_day(messages_df, RUN_DATE)),
    )
    received_df = activity.received_activity(messages_df)
    assert_rows_equal(
        activity.join_received(
            senders_df, received_df, day("01-30"), include_receive_only=True
        ),
        [
            (1, "iOS", 0, 20, day("01-30"), 0, 1, 0, 1),
            (2, None, None, None, day("01-30"), 1, 0, 1, 0),
        ],
    )


def test_sender_is_counted_per_profile_excluding_null_dimension_values(spark):
    messages_df = make_messages_df(
        spark, [make_message(1, 2), make_message(1, 2, None, os="Web", age=None)]
    )
    report_df = daily_slice_report(make_feed_df(spark), messages_df, RUN_DATE)
    assert_rows_equal(
        report_df.select("dimension", "dimension_value", "messages_sent"),
        [("os", "iOS", 1), ("os", "Web", 1), ("gender", "0", 2), ("age", "20", 1)],
    )


def test_dimension_totals_reconcile_without_null_profiles(inputs):
    non_null_dfs = (
        events_df.dropna(subset=list(PROFILE_COLUMNS)) for events_df in inputs.events
    )
    audit_df = slice_report_audit(slice_report.build_report_for_days(*non_null_dfs))
    assert {row.status for row in audit_df.collect()} == {"ok", "missing"}
