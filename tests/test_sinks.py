from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallywatch.session import overridden
from tallywatch.sinks.database import SETTINGS_PREFIX, ReportDatabase
from tallywatch.sinks.keyed import COMPACT_EVERY, KeyedTable
from tallywatch.sinks.outbox import read_outbox, write_outbox
from tallywatch.sinks.tables import Table, VersionedTable
from tallywatch.sources.tables import InputTables
from tallywatch.storage import materialize, create_scratch_folder
from tests.support import (
    assert_rows_equal,
    at,
    list_parquet_files,
    make_df,
    stopped_after,
)

SCHEMA = {"key": "string", "count": "bigint", "part": "int"}
MESSAGE_SCHEMA = {
    "kind": "string",
    "report_ts": "timestamp_ntz",
    "subject": "string",
    "text": "string",
}


def add_up(rows):
    return rows.groupBy("key", "part").agg(F.sum("count").alias("count"))


@pytest.fixture
def table(spark, output):
    table = Table(output, SCHEMA, ["part"]).create_if_absent()
    table.merge(
        make_df(spark, [("a", 1, 1), (None, 1, 1), ("b", 1, 2)], SCHEMA),
        add_up,
        "first",
    )
    return table


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = list_parquet_files((table.folder / "part=2").path)
    for _ in range(2):
        table.merge(make_df(spark, [(None, 5, 1)], SCHEMA), add_up, "second")
    assert_rows_equal(table.read(), [("a", 1, 1), (None, 6, 1), ("b", 1, 2)])
    assert list_parquet_files((table.folder / "part=2").path) == unaffected_files


def test_merge_recovers_from_interrupted_partition_swap(spark, table):
    changes_df = make_df(spark, [("a", 5, 1)], SCHEMA)
    with mock.patch.object(
        Table, "replace_partitions", lambda self, rows: self.empty_partition(1)
    ):
        with stopped_after(Table, "replace_partitions"):
            table.merge(changes_df, add_up, "second")
    assert_rows_equal(table.read(), [("b", 1, 2)])
    table.merge(changes_df, add_up, "second")
    assert_rows_equal(table.read(), [("a", 6, 1), (None, 1, 1), ("b", 1, 2)])


def test_merged_table_is_readable_as_plain_parquet(spark, table):
    assert_rows_equal(spark.read.parquet(table.folder.path), table.read())


def test_failed_update_preserves_previous_version(spark, output):
    table = VersionedTable(output, SCHEMA)
    increment_df = make_df(spark, [("a", 1, 1)], SCHEMA)
    for version in (1, 2, 2, 1, 3, 4):
        table.update(
            lambda stored_df: add_up(stored_df.unionByName(increment_df)), version
        )
    with pytest.raises(Exception, match="broken"):
        table.update(
            lambda stored_df: stored_df.withColumn("key", F.raise_error("broken")), 5
        )
    with pytest.raises(ValueError, match="expects version 5"):
        table.update(add_up, 6)
    assert_rows_equal(table.read(), [("a", 4, 1)])
    assert len(output.names()) == table.slots


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_keyed_table_compaction_bounds_folders_read(spark, output, partition_by):
    table = KeyedTable(output, SCHEMA, ["key", "part"], partition_by)
    latest_by_key = {}
    folder_counts = []
    for version in range(2 * COMPACT_EVERY + 4):
        key = (None, "a", "b")[version % 3], version // 5
        change_df = make_df(spark, [(key[0], version, key[1])], SCHEMA)
        for _ in range(2):
            table.update(lambda: change_df, version)
        previous_df = table.before(version, change_df.select("key", "part"))
        folder_counts.append(
            len({file.rpartition("/")[0] for file in previous_df.inputFiles()})
        )
        if version % COMPACT_EVERY < 2:
            assert_rows_equal(
                previous_df, [latest_by_key[key]] if key in latest_by_key else []
            )
        latest_by_key[key] = key[0], version, key[1]
    assert_rows_equal(table.read(), latest_by_key.values())
    assert max(folder_counts) <= COMPACT_EVERY + 1


def test_outbox_routes_and_deduplicates_messages(spark, output):
    rows = [
        ("alert", at("01-30"), "views", "high"),
        ("new_users", at("01-30"), "daily", "three"),
    ]
    for channel in (None, "", "on call", "on call"):
        write_outbox(make_df(spark, rows, MESSAGE_SCHEMA), output, channel)
    assert_rows_equal(
        read_outbox(output),
        [
            ("alerts", *rows[0]),
            ("reports", *rows[1]),
            *(("on call", *row) for row in rows),
        ],
    )


@pytest.mark.parametrize("writes_per_bundle", [2, 100])
def test_outbox_supports_concurrent_writes(
    spark, output, monkeypatch, writes_per_bundle
):
    monkeypatch.setattr("tallywatch.sinks.outbox.WRITES_PER_BUNDLE", writes_per_bundle)
    rows = [("alert", at("01-30"), f"metric {n}", "high") for n in range(12)]
    with ThreadPoolExecutor(6) as executor:
        list(
            executor.map(
                lambda row: write_outbox(make_df(spark, [row], MESSAGE_SCHEMA), output),
                rows,
            )
        )
    assert_rows_equal(read_outbox(output).drop("channel"), rows)


def test_outbox_compaction_reduces_files_read_and_preserves_deduplication(
    spark, output, monkeypatch
):
    monkeypatch.setattr("tallywatch.sinks.outbox.WRITES_PER_BUNDLE", 3)
    rows = [("alert", at("01-30"), f"metric {n}", "high") for n in range(7)]
    uncommitted_bundle = output / "outbox/_bundles/2024-01-01/stopped"
    make_df(spark, rows, MESSAGE_SCHEMA).write.parquet(uncommitted_bundle.path)
    for row in rows:
        write_outbox(make_df(spark, [row], MESSAGE_SCHEMA), output)
    write_outbox(make_df(spark, rows, MESSAGE_SCHEMA), output)
    assert_rows_equal(read_outbox(output).drop("channel"), rows)
    assert len(read_outbox(output).inputFiles()) == 3
    assert_rows_equal(
        spark.read.parquet((output / "outbox").path).select(*MESSAGE_SCHEMA), rows
    )


def test_database_is_configured_from_settings_and_appends_rows(spark, awkward_dir):
    # These are dummy test credentials.
    options = {
        "url": "jdbc:derby:memory:set;create=true",
        "user": "etl",
        "password": "not-real",
    }
    history_df = InputTables(spark, awkward_dir).report_history
    with overridden(
        spark, {SETTINGS_PREFIX + name: value for name, value in options.items()}
    ):
        for _ in range(2):
            ReportDatabase.from_settings(spark).append(history_df, "report")
        database = ReportDatabase.from_settings(spark)
    assert_rows_equal(database.read("etl.report"), history_df.union(history_df))
    assert "not-real" not in repr(database)
    with pytest.raises(ValueError, match="plain table name"):
        database.read("(VALUES 1) AS t")


def test_task_retry_does_not_duplicate_database_rows(spark, awkward_dir):
    database = ReportDatabase.from_settings(spark)
    original_write = ReportDatabase._write
    copies_per_attempt = [2, 1]

    def write_with_task_retry(self, rows, table, mode):
        original_write(self, rows, table, mode)
        if not rows.isEmpty() and copies_per_attempt.pop(0) == 2:
            original_write(self, rows, table, "append")

    history_df = InputTables(spark, awkward_dir).report_history
    with mock.patch.object(ReportDatabase, "_write", write_with_task_retry):
        database.append(history_df, "report")
    assert not copies_per_attempt
    assert_rows_equal(database.read("report"), history_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3), "ids").inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")
