"""Build the edges of the message graph and partition them for iterative traversal."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total, sum_columns
from tallywatch.functions.times import to_day
from tallywatch.operators.skew import SALT_COLUMN, KeySalter
from tallywatch.session import estimate_num_partitions
from tallywatch.storage import cached, materialize


def message_pairs(messages: DataFrame) -> DataFrame:
    """Aggregate messages per user pair (smaller id first), with counts for each direction."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    daily_counts = (
        messages.filter(sender != receiver)
        .groupBy(
            F.least(sender, receiver).alias("user_a"),
            F.greatest(sender, receiver).alias("user_b"),
            to_day("time").alias("day"),
        )
        .agg(
            F.count_if(sender < receiver).alias("a_to_b"),
            F.count_if(sender > receiver).alias("b_to_a"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    return daily_counts.groupBy("user_a", "user_b").agg(
        *sum_columns(["a_to_b", "b_to_a"]),
        ((total("a_to_b") > 0) & (total("b_to_a") > 0)).alias("mutual"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("day").alias("active_days"),
    )


def build_message_edges(messages: DataFrame) -> DataFrame:
    """Count all-time ``messages`` from each ``user_id`` to each ``peer`` and materialize the edges.

    Null endpoints and self-loops are retained so that no user is dropped.
    """
    grouped = messages.groupBy("user_id", F.col("receiver_id").alias("peer"))
    return materialize(grouped.agg(F.count("*").alias("messages")), "links")


def filter_valid_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return links.filter(F.col("user_id") != F.col("peer"))


def get_edge_users(links: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids from both endpoints of the edges."""
    endpoints = links.select(F.explode(F.array("user_id", "peer")).alias("user_id"))
    return endpoints.filter(F.isnotnull("user_id")).distinct()


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = F.struct("user_id", "peer")
    reverse = F.struct(F.col("peer").alias("user_id"), F.col("user_id").alias("peer"))
    other_cols = (name for name in links.columns if name not in ("user_id", "peer"))
    return links.select(F.inline(F.array(forward, reverse)), *other_cols)


def with_self_loops(links: DataFrame, users: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop for each user.

    Each iteration then propagates a user's own state along with their neighbours' state, which
    avoids an extra join to recover it.
    """
    self_loops = users.select(
        "user_id", F.col("user_id").alias("peer"), F.lit(0.0).alias("weight")
    )
    return links.unionByName(self_loops)


@contextlib.contextmanager
def traversal(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per ``user_id`` to that user's outgoing edges.

    The edges are repartitioned once and cached to avoid shuffling them on every iteration. Hot
    keys (users with a very high out-degree) are salted to spread their edges across partitions.
    """
    salter = KeySalter.detect(links, "user_id")
    partition_args = (estimate_num_partitions(links), *salter.columns)
    with cached(salter.spread(links).repartition(*partition_args)) as partitioned_edges:

        def join_out_edges(users: DataFrame) -> DataFrame:
            lookup = (
                salter.replicate(users)
                .repartition(*partition_args)
                .hint("shuffle_hash")
            )
            return partitioned_edges.join(lookup, salter.columns).drop(SALT_COLUMN)

        yield join_out_edges
