"""Test that key sets that scale with the number of users are never broadcast."""

from unittest import mock

from pyspark.sql import DataFrameWriter

from tallywatch.plans.slice_report import build_report_for_days
from tallywatch.sinks.keyed import KeyedTable
from tallywatch.streaming.replay import replay
from tallywatch.streaming.slice_report import LiveSliceReport
from tests.support import (
    assert_rows_equal,
    at,
    make_feed_df,
    make_message,
    make_messages_df,
    get_executed_plan,
)


def test_only_small_key_sets_are_broadcast_regardless_of_compression(spark, output):
    table = KeyedTable(output, {"id": "bigint"}, ["id"])
    users_df = spark.range(200_000)
    with mock.patch("tallywatch.sinks.keyed.COMPACT_EVERY", 1):
        for version in range(2):
            stored_df = table.update(lambda: users_df, version)
        for df in (table.read(), table.before(1, stored_df)):
            assert "Broadcast" not in get_executed_plan(df) and df.count() == 200_000
        single_key_df = table.before(1, stored_df.filter("id = 7"))
    assert "Broadcast" in get_executed_plan(single_key_df)
    assert_rows_equal(single_key_df, [(7,)])


def test_live_report_avoids_broadcast_joins_for_large_batches(spark, output):
    messages = [
        *(make_message(1, receiver, "01-29 10:00") for receiver in (2, None)),
        make_message(1, 2, "01-28 10:00"),
        *(
            make_message(1, receiver, "01-29 11:00", age=None)
            for receiver in (2, 3, None)
        ),
    ]
    events = (make_feed_df(spark), make_messages_df(spark, messages))
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with (
        mock.patch("tallywatch.sinks.keyed.MAX_BROADCAST_KEYS", 0),
        mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write),
    ):
        report_df = replay(LiveSliceReport(output), events, [at("01-29 11:00")])
    assert_rows_equal(report_df, build_report_for_days(*events))
    assert plans and not any("Broadcast" in plan for plan in plans)
