"""Approximate metrics from mergeable sketches, whose size does not grow with the number of users.

Tasks pre-aggregate their rows and shuffle only the sketches, so a hot day or slice causes no skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName
from tallywatch.functions.times import seconds_between, week_start
from tallywatch.operators.acquisition import filter_valid_events
from tallywatch.operators.audience import ACTIVE_WINDOW_DAYS, MAX_WINDOW_DAYS
from tallywatch.operators.metrics import with_day
from tallywatch.operators.skew import find_frequent_keys
from tallywatch.operators.tallies import (
    SLICE_KEYS,
    union_with_table_name,
    explode_dimensions,
    add_feed_counts,
    aggregate_per_user,
)
from tallywatch.sources.schemas import FEED_COUNTERS

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ACTIVITY_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def distinct_sketch(column: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's distinct non-null values."""
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_distinct(column: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def build_daily_user_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one sketch of active ``users`` per table and day."""
    sketches = (
        with_day(filter_valid_events(events))
        .groupBy("day")
        .agg(distinct_sketch("user_id").alias("users"))
        for events in (feed, messages)
    )
    return union_with_table_name(*sketches)


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for each product and the whole app using only daily sketches."""
    product = F.when(F.col("table_name") == "feed_actions", "feed").otherwise(
        "messenger"
    )
    exploded = sketches.withColumn(
        "product", F.explode(F.array(product, F.lit("app")))
    ).withColumn("since", F.explode(F.sequence(F.lit(0), F.lit(MAX_WINDOW_DAYS - 1))))
    window_conditions = {
        name: F.col("since") < window_days
        for name, window_days in ACTIVE_WINDOW_DAYS.items()
    }
    active_users = exploded.groupBy(
        "product", F.date_add("day", "since").alias("day")
    ).agg(
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(in_window, F.col("users")))
            ).alias(name)
            for name, in_window in window_conditions.items()
        )
    )
    return active_users.filter(F.col("dau") > 0)


def approx_slice_reach(messages: DataFrame) -> DataFrame:
    """Estimate weekly distinct senders, receivers and ordered pairs for each sender slice."""
    valid_messages = filter_valid_events(messages).filter(F.isnotnull("receiver_id"))
    return (
        explode_dimensions(valid_messages.withColumn("week_start", week_start("time")))
        .groupBy("week_start", *SLICE_KEYS)
        .agg(
            F.count("*").alias("messages"),
            estimate_distinct("user_id").alias("senders"),
            estimate_distinct("receiver_id").alias("receivers"),
            estimate_distinct(F.xxhash64("user_id", "receiver_id")).alias("pairs"),
        )
    )


def approx_activity_quartiles(feed: DataFrame) -> DataFrame:
    """Estimate the daily quartiles and 99th percentile of views and likes per active user."""
    user_counts = aggregate_per_user(
        add_feed_counts(with_day(filter_valid_events(feed))), "day"
    )
    return (
        user_counts.unpivot("day", list(FEED_COUNTERS), "metric", "value")
        .groupBy("day", "metric")
        .agg(
            F.count("*").alias("users"),
            *_approx_quantile_columns("value", ACTIVITY_QUANTILES),
        )
    )


def approx_arrival_delay(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate percentiles of arrival delay in seconds, per table and event day."""
    delay_stats = (
        with_day(events)
        .withColumn("delay", seconds_between("time", "arrived_at"))
        .groupBy("day")
        .agg(
            F.count("*").alias("events"),
            F.max("delay").alias("max_delay"),
            *_approx_quantile_columns("delay", DELAY_QUANTILES),
        )
        for events in (feed, messages)
    )
    return union_with_table_name(*delay_stats)


def approx_heavy_users(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find feed users, senders and receivers with at least ``min_share`` of their role's rows."""
    participants = messages.select(
        F.col("user_id").alias("sender"), F.col("receiver_id").alias("receiver")
    )
    user_roles = feed.select(F.lit("feed").alias("role"), "user_id").unionByName(
        participants.unpivot([], None, "role", "user_id")
    )
    return find_frequent_keys(user_roles, "user_id", min_share, by=["role"])


def _approx_quantile_columns(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one column per quantile, all computed from the same sketch."""
    estimates = F.percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
