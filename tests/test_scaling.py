"""Tests for query plan properties that matter on large and skewed tables."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tallywatch.operators.quantiles import exact_median
from tallywatch.operators.skew import KeySalter, salted_join
from tallywatch.queries.catalog import discover_queries
from tallywatch.session import ROWS_PER_PARTITION, overridden, estimate_num_partitions
from tallywatch.sources.tables import InputTables
from tests.support import assert_rows_equal, make_df, get_executed_plan, get_scan_metric

QUERIES = discover_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_file_scans(spark, query_name, data_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_executed_plan(QUERIES[query_name](spark, data_dir))
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.mark.parametrize(
    "name",
    ["filter_day", "filter_closed_buckets", "kpi_period_comparison", "run_statement"],
)
def test_time_filters_are_pushed_down(spark, sample_dir, name):
    scans = get_file_scans(spark, name, sample_dir)
    assert scans and all("GreaterThanOrEqual(time" in scan for scan in scans)


def test_filters_prune_date_partitions(spark, sample_dir, tmp_path):
    feed_df = InputTables(spark, sample_dir).feed.withColumn(
        "event_date", F.to_date("time")
    )
    feed_df.write.partitionBy("event_date").parquet(f"{tmp_path}/feed_actions.parquet")
    for name in ("day", "trailing_days", "offset_days", "closed_buckets"):
        filtered_df = QUERIES[f"filter_{name}"](spark, str(tmp_path))
        expected_scan_rows = feed_df.join(
            filtered_df, "event_date", "left_semi"
        ).count()
        assert (
            get_scan_metric(filtered_df, "numOutputRows")
            == expected_scan_rows
            < feed_df.count() / 4
        )


def test_alert_scan_is_pruned_to_three_columns(spark, sample_dir):
    [scan] = get_file_scans(spark, "alert_backtest", sample_dir)
    assert "struct<user_id:bigint,time:timestamp_ntz,action:string>" in scan


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("daily_feed_metrics", 1, 2),
        ("first_touch", 1, 2),
        ("retention_by_source", 1, 4),
        ("top_daily_users", 2, 2),
        ("bucket_app_metrics", 2, 2),
        ("alert_backtest", 1, 3),
        ("alert_episodes", 1, 3),
        ("user_message_activity", 1, 2),
        ("user_activity_alerts", 2, 2),
        ("user_profile_history", 2, 2),
        ("slice_cube", 2, 4),
        ("segment_alerts", 1, 5),
    ],
)
def test_tables_are_scanned_once_with_bounded_shuffles(
    spark, sample_dir, name, scans, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange") <= shuffles and "SinglePartition" not in plan


def test_salted_join_spreads_hot_key_across_partitions(spark):
    join_key = F.when(F.col("id") < 5000, 7).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(10_000).withColumn("key", join_key)
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS doubled")
    assert KeySalter.detect(skewed_df, "key").hot_keys == (7,)
    with overridden(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(skewed_df, lookup_df, "key")
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key"))
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_estimated_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = [10, (cores + 1) * ROWS_PER_PARTITION, (cores + 9) * ROWS_PER_PARTITION]
    with overridden(spark, {"spark.sql.shuffle.partitions": cores + 2}):
        assert [
            estimate_num_partitions(spark.range(size)) - cores for size in sizes
        ] == [0, 1, 2]


@pytest.mark.parametrize("bin_width", [1, 7, 10**9])
def test_exact_median(spark, bin_width):
    rng = random.Random(bin_width)
    groups = {
        f"size {size}": rng.choices(range(-40, 40), k=size)
        for size in (1, 2, 3, 50, 501)
    }
    groups |= {None: [5, 5, 5, 9], "far apart": [0, 10**12]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(
        spark, [*rows, ("no values", None)], {"name": "string", "value": "bigint"}
    )
    assert_rows_equal(
        exact_median(df, ["name"], "value", bin_width),
        [(name, statistics.median(values)) for name, values in groups.items()],
    )
