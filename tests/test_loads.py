import pyarrow.parquet as pq
import pytest

from tallywatch.operators.filters import filter_closed_buckets, filter_day
from tallywatch.plans import loads
from tallywatch.plans.morning_reports import daily_app_report
from tallywatch.plans.slice_report import daily_slice_report
from tallywatch.plans.warehouse import WarehouseInputs, load_warehouse
from tallywatch.queries import loads as queries
from tallywatch.queries.defaults import LOAD_CUTOFFS
from tallywatch.sinks.tables import Table, VersionedTable
from tallywatch.sources.tables import InputTables
from tallywatch.storage import Folder
from tests.stages import rows_read_per_stage
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    assert_rows_equal,
    at,
    day,
    make_event,
    make_feed_df,
    list_parquet_files,
    make_message,
    make_messages_df,
    get_scan_metric,
    stopped_after,
)


@pytest.mark.parametrize(
    "name, owner, write",
    [
        ("event_store_load", Table, "replace_partitions"),
        ("user_feed_activity_merge", Table, "replace_partitions"),
        ("first_touch_merge", VersionedTable, "update"),
        ("sender_profiles_merge", VersionedTable, "update"),
    ],
)
def test_rerun_after_failure_does_not_double_count(
    spark, awkward_dir, output, name, owner, write
):
    query = getattr(queries, name)
    expected_sql = getattr(queries, f"{name.upper()}_SQL")
    with stopped_after(owner, write, calls=2):
        query(spark, awkward_dir, output.path)
    assert_matches_sql(
        query(spark, awkward_dir, output.path), expected_sql, awkward_dir
    )


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("warehouse")))
    for cutoff in (*LOAD_CUTOFFS, LOAD_CUTOFFS[0], None, None):
        load_warehouse(*InputTables(spark, awkward_dir).events, folder, cutoff)
    return WarehouseInputs(spark, folder.path)


def test_event_tables_match_input_rows(spark, awkward_dir, warehouse):
    for stored_df, input_df in zip(
        warehouse.events, InputTables(spark, awkward_dir).events
    ):
        assert_rows_equal(stored_df.drop("event_date"), input_df)


def test_warehouse_reports_match_full_recompute(spark, awkward_dir, warehouse):
    events = InputTables(spark, awkward_dir).events
    assert_rows_equal(
        daily_slice_report(*warehouse.events, RUN_DATE, warehouse.sender_profiles),
        daily_slice_report(*events, RUN_DATE),
    )
    assert_rows_equal(
        daily_app_report(*warehouse.events, RUN_DATE, warehouse.first_touches),
        daily_app_report(*events, RUN_DATE),
    )


def test_daily_and_alert_filters_prune_partitions(spark, sample_dir, output):
    loads.load_events(
        loads.event_table(output, "feed_actions"),
        InputTables(spark, sample_dir).feed,
        1,
    )
    feed_df = loads.event_table(output, "feed_actions").read()
    yesterday_df = filter_day(feed_df, RUN_DATE)
    assert get_scan_metric(yesterday_df, "numOutputRows") == yesterday_df.count()
    assert (
        get_scan_metric(
            filter_closed_buckets(feed_df, at("01-30 12:37")), "numPartitions"
        )
        == 2
    )


def test_merge_writes_only_changed_users(spark, output):
    table = loads.first_touch_table(output)
    loads.merge_first_touches(
        table, make_feed_df(spark, [make_event(n, "01-10") for n in range(500)]), 1
    )
    existing_files = list_parquet_files(output.path)
    upserts = [make_event(n, "01-09") for n in range(495, 505)]
    loads.merge_first_touches(
        table, make_feed_df(spark, [*upserts, make_event(1, "01-10")]), 2
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(output.path) - existing_files
        )
        == 10
    )
    assert_rows_equal(table.read().groupBy("changed_load").count(), [(1, 495), (2, 10)])


@pytest.mark.parametrize(
    "merge, open_table",
    [
        (loads.merge_first_touches, loads.first_touch_table),
        (loads.merge_sender_profiles, loads.sender_profile_table),
    ],
)
def test_per_user_merge_scans_each_load_once(spark, output, merge, open_table):
    table = open_table(output)
    path = (output / "events").path
    make_feed_df(
        spark, [make_event(n % 10, "01-10") for n in range(1000)]
    ).write.parquet(path)
    for load_number in (1, 2):
        with rows_read_per_stage(spark) as rows_read:
            merge(table, spark.read.parquet(path), load_number)
        assert 1000 <= sum(rows_read) < 1100
    with rows_read_per_stage(spark) as rows_read:
        current_df = table.read()
    assert not rows_read and current_df.count() == 10


def test_per_user_merges_handle_nulls_duplicates_and_empty_loads(spark, output):
    touch_table = loads.first_touch_table(output)
    profile_table = loads.sender_profile_table(output)
    first_batch = [
        (1, "01-10", None),
        (2, "01-10", "a"),
        (3, None, None),
        (None, "01-01", "a"),
    ]
    third_batch = [
        (1, "01-10", "b"),
        (1, "01-12", None),
        (2, "01-10", "a"),
        (3, "01-11", None),
    ]
    for load_number, rows in enumerate(
        [first_batch * 2, [], (first_batch + third_batch) * 2], start=1
    ):
        feed = [make_event(user, time, source=value) for user, time, value in rows]
        messages = [
            make_message(user, None, time, os=value) for user, time, value in rows
        ]
        loads.merge_first_touches(touch_table, make_feed_df(spark, feed), load_number)
        loads.merge_sender_profiles(
            profile_table, make_messages_df(spark, messages), load_number
        )
    assert_rows_equal(
        touch_table.read().drop("first_time"),
        [
            (1, day("01-10"), "b", 1, 3),
            (2, day("01-10"), "a", 1, 1),
            (3, day("01-11"), None, 3, 3),
        ],
    )
    assert_rows_equal(
        profile_table.read().drop("gender", "age"),
        [
            (1, None, at("01-10"), at("01-12"), 1),
            (1, "b", at("01-10"), at("01-10"), 3),
            (2, "a", at("01-10"), at("01-10"), 1),
            (3, None, at("01-11"), at("01-11"), 1),
        ],
    )


def test_rejects_loads_with_gaps_or_overlaps(spark, output):
    events = make_feed_df(
        spark, [make_event(n, f"01-{n}") for n in range(10, 20)]
    ), make_messages_df(spark)
    load_warehouse(*events, output, at("01-12"), number=1)
    for invalid_kwargs in (
        {"number": 1},
        {"number": 3},
        {"since": at("01-11")},
        {"since": at("01-13")},
    ):
        with pytest.raises(
            ValueError, match="neither repeats a load nor follows load 1"
        ):
            load_warehouse(*events, output, at("01-15"), **invalid_kwargs)
    with stopped_after(Table, "replace_partitions"):
        load_warehouse(*events, output, at("01-15"), at("01-12"), number=2)
    with pytest.raises(ValueError, match="repeat it first"):
        load_warehouse(*events, output, at("01-18"))
    load_warehouse(*events, output, at("01-15"))
    warehouse = WarehouseInputs(spark, output.path)
    assert warehouse.feed.count() == warehouse.first_touches.count() == 5


def test_reading_uninitialized_warehouse_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        WarehouseInputs(spark, output.path).feed.count()
