"""Additive event counts for both products, so a single aggregation can replace a join.

Distinct users are always counted in two stages: sum the counts per user, then count the users. The
first stage pre-aggregates before the shuffle and includes the user in its grouping key, so a hot
user, day or bucket does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName
from tallywatch.functions.numbers import total, sum_columns

EVENT_COUNT_COLUMNS = ("feed_rows", "views", "likes", "message_rows")
DIMENSIONS = ("gender", "os", "age")
SLICE_KEYS = ("dimension", "dimension_value")


def action_indicator(action: str) -> Column:
    """Return 1 for feed rows whose action is exactly ``action``, and 0 otherwise."""
    return F.col("action").eqNullSafe(action).cast("long")


def add_feed_counts(feed: DataFrame) -> DataFrame:
    """Add the ``EVENT_COUNT_COLUMNS`` to each feed row as 0/1 indicators."""
    return feed.withColumns(
        {
            "feed_rows": F.lit(1),
            "views": action_indicator("view"),
            "likes": action_indicator("like"),
            "message_rows": F.lit(0),
        }
    )


def add_message_counts(messages: DataFrame) -> DataFrame:
    """Add the ``EVENT_COUNT_COLUMNS`` to each message as 0/1 indicators."""
    return messages.withColumns(
        {name: F.lit(int(name == "message_rows")) for name in EVENT_COUNT_COLUMNS}
    )


def union_event_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both tables with ``EVENT_COUNT_COLUMNS`` added. Messages count toward the sender."""
    event_counts = add_feed_counts(feed).unionByName(
        add_message_counts(messages), allowMissingColumns=True
    )
    return event_counts.drop("event_date")


def aggregate_per_user(event_counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum the event counts per ``keys`` and user; rows with a null user form their own group.

    ``users`` is the number of users a row represents: 1, or 0 for the null-user group.
    """
    user_count = F.isnotnull("user_id").cast("long").alias("users")
    return event_counts.groupBy(*keys, "user_id").agg(
        user_count, *sum_columns(EVENT_COUNT_COLUMNS)
    )


def count_users_with(count_col: str) -> Column:
    """Count the users with a positive ``count_col`` in ``aggregate_per_user`` output."""
    return total(F.when(F.col(count_col) > 0, F.col("users")))


def sum_for_known_users(count_col: str) -> Column:
    """Sum ``count_col``, excluding rows with a null ``user_id``."""
    return total(F.when(F.isnotnull("user_id"), F.col(count_col)))


def explode_dimensions(
    rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Replace the ``dimensions`` columns with one ``(dimension, dimension_value)`` row for each.

    Values are cast to string, and null values produce no row.
    """
    dimension_structs = (
        F.struct(
            F.lit(name).alias(SLICE_KEYS[0]),
            F.col(name).cast("string").alias(SLICE_KEYS[1]),
        )
        for name in dimensions
    )
    exploded = rows.select("*", F.inline(F.array(*dimension_structs))).drop(*dimensions)
    return exploded.filter(F.isnotnull("dimension_value"))


def aggregate_per_user_and_slice(
    event_counts: DataFrame,
    period_col: str,
    dimensions: Sequence[str] = DIMENSIONS,
    explode_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = explode_dimensions,
) -> DataFrame:
    """Return ``aggregate_per_user`` rows for each period and each slice from ``explode_fn``.

    A distinct count per slice would shuffle every user once per slice. However, only users with
    multiple profiles in a period can appear twice in a slice. All other users are pre-aggregated
    right after the explode, into rows that represent many ``users`` of the same products.
    """
    has_multiple_profiles = (
        F.count("*").over(Window.partitionBy("user_id", period_col)) > 1
    )
    product_bitmask = F.sign("feed_rows") + 2 * F.sign("message_rows")
    needs_user_key = has_multiple_profiles | F.isnull("user_id")
    profile_counts = aggregate_per_user(
        event_counts, period_col, *dimensions
    ).withColumns(
        {
            "apart": F.when(needs_user_key, F.col("user_id")),
            "merged": F.when(~needs_user_key, product_bitmask),
        }
    )
    slices = explode_fn(profile_counts, dimensions)
    user_count = F.when(F.isnull("merged"), F.max("users")).otherwise(F.sum("users"))
    return (
        slices.groupBy(
            *(
                c
                for c in slices.columns
                if c not in ("user_id", "users", *EVENT_COUNT_COLUMNS)
            )
        )
        .agg(
            F.min("user_id").alias("user_id"),
            user_count.alias("users"),
            *sum_columns(EVENT_COUNT_COLUMNS),
        )
        .drop("apart", "merged")
    )


def union_with_table_name(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union rows derived from the two event tables, tagging each with its source ``table_name``."""
    return feed.select(F.lit("feed_actions").alias("table_name"), "*").unionByName(
        messages.select(F.lit("message_actions").alias("table_name"), "*")
    )
