"""Sketch-based estimates. These have no exact reference SQL; the tests check their error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import sketches
from tallywatch.plans.loads import upsert_daily_sketches
from tallywatch.queries.defaults import resolve_output_folder
from tallywatch.sources.tables import InputTables


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one sketch per table and day, then estimate DAU, WAU and MAU from the sketches alone."""
    sketches_df = upsert_daily_sketches(
        *InputTables(spark, data_dir).events, resolve_output_folder(spark, output)
    )
    return sketches.estimate_active_users(sketches_df)


def approx_slice_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct senders, receivers and sender-receiver pairs per slice."""
    return sketches.approx_slice_reach(InputTables(spark, data_dir).messages)


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of views and likes per user.

    These help distinguish a broad shift in activity from one driven by a few heavy users.
    """
    return sketches.approx_activity_quartiles(InputTables(spark, data_dir).feed)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival delay, to decide how long alerts and reports should wait for late data."""
    return sketches.approx_arrival_delay(*InputTables(spark, data_dir).events)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users are heavy hitters in feed or message traffic."""
    return sketches.approx_heavy_users(*InputTables(spark, data_dir).events)
