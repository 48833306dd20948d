import json
import re
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallywatch.plans.ingest import ingest_feed_export
from tallywatch.queries import events, loads, reports
from tallywatch.session import overridden
from tallywatch.sources.schemas import EXPORT_LINES, SchemaMismatch
from tallywatch.sources.sql import register_views, read_query
from tallywatch.sources.tables import (
    InputTables,
    scan_feed_actions,
    scan_message_actions,
)
from tests.support import (
    assert_rows_equal,
    make_event,
    make_feed_df,
    make_df,
    make_message,
    make_messages_df,
    read_table,
)


def test_scan_reports_all_schema_mismatches(spark, output):
    invalid_df = (
        make_feed_df(spark, [make_event(1, "01-30")])
        .drop("source")
        .withColumn("age", F.lit("20"))
    )
    invalid_df.write.parquet(output.path)
    with pytest.raises(
        SchemaMismatch, match="age should be int but is string; source .* missing"
    ):
        scan_feed_actions(spark, output.path)


def test_message_scan_accepts_legacy_column_name_and_missing_arrived_at(spark, output):
    legacy_df = make_messages_df(spark, [make_message(1, 2)]).withColumnRenamed(
        "receiver_id", "reciever_id"
    )
    legacy_df.drop("arrived_at").withColumn("city", F.lit("Oslo")).write.parquet(
        output.path
    )
    scanned_df = scan_message_actions(spark, output.path)
    assert scanned_df.columns == [
        "user_id",
        "receiver_id",
        "time",
        "os",
        "gender",
        "age",
    ]
    assert scanned_df.first().receiver_id == 2


def test_catalog_and_file_sources_return_same_results(spark, awkward_dir):
    location = InputTables(spark, awkward_dir).location("feed_actions")
    register_views(spark, "from_catalog", {"feed_actions": location})
    assert_rows_equal(
        reports.daily_feed_metrics(spark, "catalog:from_catalog"),
        reports.daily_feed_metrics(spark, awkward_dir),
    )


def test_scan_reads_events_from_jdbc_catalog(spark):
    catalog_key = "spark.sql.catalog.remote"
    url = "jdbc:derby:memory:events;create=true"
    feed_df = make_feed_df(
        spark,
        [
            make_event(1, "01-30"),
            make_event(2, "01-30", "like"),
            make_event(3, "01-01"),
        ],
    )
    feed_df.coalesce(1).write.jdbc(url, "app.feed_actions")
    catalog_conf = {
        catalog_key: "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        f"{catalog_key}.url": url,
        f"{catalog_key}.preferTimestampNTZ": "true",
    }
    with overridden(spark, catalog_conf):
        assert_rows_equal(
            scan_feed_actions(spark, "catalog:remote.APP.FEED_ACTIONS"), feed_df
        )


def test_database_name_can_be_rebound_to_other_tables(spark, awkward_dir, empty_dir):
    count_sql = "SELECT count(*) FROM IDENTIFIER(:db || '.feed_actions')"
    counts = [
        events.run_statement(
            spark, data_dir, statement=count_sql, database="mine"
        ).first()[0]
        for data_dir in (awkward_dir, empty_dir)
    ]
    assert counts == [len(read_table(awkward_dir, "feed_actions")), 0]


def test_query_parameters_prevent_sql_injection(spark):
    # The SQL injection payloads are synthetic test data.
    payload = "x' OR '1'='1"
    assert read_query(spark, "SELECT :value", {"value": payload}).first()[0] == payload
    with pytest.raises(AnalysisException):
        read_query(
            spark,
            "SELECT * FROM IDENTIFIER(:db || '.t')",
            {"db": "range(3) UNION TABLE d"},
        )


def parse_message(line):
    """Return the expected reject reason and fields for a JSON line, using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_signed_int(value, bits):
        return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)

    def make_rejected_row(reason):
        return (reason, *[None] * 6)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return make_rejected_row("shape")
    if not isinstance(record, dict):
        return make_rejected_row("shape")
    user_id, receiver_id, time, os, gender, age = map(
        record.get, ("user_id", "receiver_id", "time", "os", "gender", "age")
    )
    receiver_id = record.get("reciever_id") if receiver_id is None else receiver_id
    for name, value in (("user_id", user_id), ("receiver_id", receiver_id)):
        if not is_signed_int(value, 64):
            return make_rejected_row(name)
    try:
        time = datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", time)[0]
        )
    except (TypeError, ValueError):
        return make_rejected_row("time")
    int_fields_valid = all(
        value is None or is_signed_int(value, 32) for value in (gender, age)
    )
    if not (int_fields_valid and isinstance(os, str | None)):
        return make_rejected_row("profile")
    return None, user_id, receiver_id, time, os, gender, age


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_message_ingest_matches_python_json_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = read_table(data_dir, "message_export")
    expected = [(row["line_id"], *parse_message(row["line"])) for row in lines]
    assert_rows_equal(loads.ingest_message_export(spark, data_dir), expected)


def test_reingesting_files_adds_only_new_lines(spark, output):
    valid_line = "7\t2024-01-30 08:05:09\tview\tiOS\t1\t30\tads"
    # The truncated line is synthetic test data.
    lines = [
        (1, "a", valid_line),
        (2, "a", valid_line),
        (3, "a", "7\t2024-"),
        (4, "b", valid_line),
        (5, "b", None),
    ]
    ingest_feed_export(make_df(spark, lines[:3], EXPORT_LINES), output)
    stored_df = ingest_feed_export(make_df(spark, lines, EXPORT_LINES), output)
    assert_rows_equal(
        stored_df.select("line_id", "reject_reason", "user_id"),
        [
            (1, None, 7),
            (2, None, 7),
            (3, "shape", None),
            (4, None, 7),
            (5, "shape", None),
        ],
    )
    quarantine_df = spark.read.parquet((output / "feed_export/quarantine").path)
    assert_rows_equal(
        quarantine_df.select("line_id", "file_name", "line"), [lines[2], lines[4]]
    )
    assert (output / "feed_export/events").has("event_date=2024-01-30")
