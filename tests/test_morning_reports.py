import pytest

from tallywatch.operators.acquisition import first_touch
from tallywatch.operators.comparison import kpi_period_comparison
from tallywatch.plans import morning_reports as reports
from tallywatch.sinks.outbox import feed_chart_table, read_outbox
from tests.support import (
    RUN_DATE,
    assert_rows_equal,
    at,
    day,
    make_event,
    make_feed_df,
    make_df,
    make_message,
    make_messages_df,
)

DAILY_SCHEMA = {"day": "date"} | dict.fromkeys(
    ("dau", "views", "likes", "ctr", "messages"), "double"
)


def test_percent_changes_use_unrounded_values(spark):
    daily_rows = [
        (day("01-02"), 100, 1000, 200, 0.2, 50),
        (day("01-23"), 160, 1600, 400, 0.25, 80),
        (day("01-30"), 200, 2000, 450, 0.225, 60),
    ]
    assert_rows_equal(
        kpi_period_comparison(make_df(spark, daily_rows, DAILY_SCHEMA), RUN_DATE),
        [
            ("dau", 200, 25, 100),
            ("views", 2000, 25, 100),
            ("likes", 450, 12.5, 125),
            ("ctr", 0.22, -10, 12.5),
            ("messages", 60, -25, 20),
        ],
    )


def test_period_comparison_requires_three_offsets(spark):
    with pytest.raises(ValueError, match="two bases"):
        kpi_period_comparison(
            make_df(spark, [], DAILY_SCHEMA), RUN_DATE, offsets=(1, 8)
        )


def test_new_users_are_attributed_by_first_touch(spark):
    feed = [
        *(make_event(user, "01-03") for user in (1, 2)),
        make_event(1, "01-30", source="organic"),
        make_event(3, "01-24"),
        *(make_event(user, "01-30") for user in (4, 5, 6)),
        make_event(7, "01-30 08:00", source="organic"),
        make_event(7, "01-30 09:00"),
        make_event(8, "01-23", source="organic"),
        make_event(9, "01-03", source="organic"),
    ]
    assert_rows_equal(
        reports.build_new_user_report(first_touch(make_feed_df(spark, feed)), RUN_DATE),
        [("new_users_ads", 3, 200, 50), ("new_users_organic", 1, None, 0)],
    )


def test_first_touch_breaks_ties_by_smallest_source_with_nulls_last(spark):
    feed_df = make_feed_df(
        spark, [make_event(1, "01-03", source=s) for s in (None, "😀", "ｚ")]
    )
    assert first_touch(feed_df).first().source == "ｚ"


def test_feed_report_delivers_message_and_charts_idempotently(spark, output):
    feed = [
        *[make_event(1, "01-28")] * 1500,
        make_event(None, "01-28", "like"),
        make_event(2, "01-24", "like"),
    ]
    for _ in range(2):
        reports.run_feed_report(
            make_feed_df(spark, [*feed, make_event(3, "01-31")]), RUN_DATE, output
        )
    text = "28 January 2024:\nDAU = 1\nLikes = 1\nViews = 1,500\nCTR = 0.001"
    expected_message = ("reports", "feed_summary", at("01-31 11:00"), "daily", text)
    assert_rows_equal(read_outbox(output), [expected_message])
    charts_df = feed_chart_table(output).read()
    assert charts_df.count() == 8
    ctr_df = charts_df.filter("metric = 'ctr'").select("position", "value")
    assert_rows_equal(ctr_df, [(1, None), (2, 1 / 1500)])


def test_app_report_delivers_both_messages(spark, output):
    """The month-ago baseline day has feed events but no messages, so all of its KPIs are missing."""
    feed = [
        make_event(1, "01-28"),
        make_event(2, "01-29"),
        make_event(3, "01-30"),
        make_event(4, "01-30", "like"),
    ]
    messages = [make_message(1, 2, "01-29"), *[make_message(1, 2, "01-30")] * 12]
    events = (make_feed_df(spark, feed), make_messages_df(spark, messages))
    offsets = (1, 2, 3)
    reports.run_app_report(
        *events, RUN_DATE, output, kpi_offsets=offsets, new_user_offsets=offsets
    )
    lines_by_kind = {
        row.kind: row.text.split("\n") for row in read_outbox(output).collect()
    }
    assert lines_by_kind == {
        "app_summary": [
            "Key metrics for 30 January 2024",
            "value | vs week ago | vs month ago",
            "DAU: 2 | 100.0% | n/a",
            "Likes: 1 | n/a | n/a",
            "Views: 1 | 0.0% | n/a",
            "Messages sent: 12 | 1,100.0% | n/a",
            "CTR: 1.0 | n/a | n/a",
        ],
        "new_users": [
            "New users for 30 January 2024",
            "value | vs week ago | vs month ago",
            "ads: 2 | 100.0% | 100.0%",
            "organic: n/a | n/a | n/a",
        ],
    }
