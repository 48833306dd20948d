"""Daily activity by gender, OS and age.

Within a slice, ``users_sent`` and ``users_received`` are sums of per-user distinct counts, so they
count sender-receiver pairs rather than distinct users. Use ``slice_cube`` for distinct users.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total, sum_columns
from tallywatch.operators.activity import messenger_contributions
from tallywatch.operators.metrics import with_day
from tallywatch.operators.tallies import (
    DIMENSIONS,
    union_event_counts,
    explode_dimensions,
    aggregate_per_user_and_slice,
    sum_for_known_users,
)
from tallywatch.sources.schemas import COUNTERS, FEED_COUNTERS, SLICE_KEY


def slice_report(
    feed_counts: DataFrame,
    pairs: DataFrame,
    profiles: DataFrame,
    include_receive_only: bool = False,
) -> DataFrame:
    """Sum the six counters per day and dimension value, for all dimensions in one aggregation.

    ``feed_counts`` holds views and likes per profile and day, ``pairs`` comes from ``daily_pairs``
    and ``profiles`` from ``user_profiles``. The counters are additive, so the two products do not
    need to be joined per user first.
    """
    return sum_slices(
        feed_counts, messenger_contributions(pairs, profiles, include_receive_only)
    )


def sum_slices(feed_counts: DataFrame, message_counts: DataFrame) -> DataFrame:
    """Aggregate both products' daily per-profile counts into report rows."""
    combined_counts = feed_counts.unionByName(message_counts, allowMissingColumns=True)
    return (
        explode_dimensions(combined_counts)
        .groupBy(*SLICE_KEY)
        .agg(*sum_columns(COUNTERS))
    )


def aggregate_by_dimension(activity: DataFrame, dimension: str) -> DataFrame:
    """Sum the six counters per day and non-null value of ``dimension``, which can be any column."""
    non_null_df = activity.filter(F.isnotnull(dimension))
    return non_null_df.groupBy("event_date", dimension).agg(*sum_columns(COUNTERS))


def label_dimension(dimension_totals: DataFrame, dimension: str) -> DataFrame:
    """Convert ``aggregate_by_dimension`` output to the report schema.

    The dimension's name and value become string columns.
    """
    return dimension_totals.select(
        "event_date",
        F.lit(dimension).alias("dimension"),
        F.col(dimension).cast("string").alias("dimension_value"),
        *COUNTERS,
    )


def union_slices(*slices: DataFrame) -> DataFrame:
    """Union labelled slices, for example to extend the report with another dimension."""
    return functools.reduce(DataFrame.unionByName, slices)


def slice_cube(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute daily activity and exact distinct users for every subset of the dimensions.

    ``sliced_by`` identifies the grouping set. For dimensions in the set, null is a regular group
    value; dimensions outside the set are always null.
    """
    events = with_day(union_event_counts(feed, messages), "event_date")
    return (
        aggregate_per_user_and_slice(
            events, "event_date", dimensions, _explode_grouping_sets
        )
        .groupBy("event_date", "sliced_by", *dimensions)
        .agg(
            total("users").alias("active_users"),
            *sum_columns(FEED_COUNTERS),
            sum_for_known_users("message_rows").alias("messages_sent"),
        )
    )


def _explode_grouping_sets(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def build_grouping_key(subset: Sequence[str]) -> Column:
        values = (
            F.when(F.lit(name in subset), F.col(name)).alias(name)
            for name in dimensions
        )
        return F.struct(F.lit("+".join(subset) or "total").alias("sliced_by"), *values)

    sizes = range(len(dimensions) + 1)
    grouping_sets = (
        subset for size in sizes for subset in itertools.combinations(dimensions, size)
    )
    return rows.select(
        *rows.drop(*dimensions).columns,
        F.inline(F.array(*map(build_grouping_key, grouping_sets))),
    )
