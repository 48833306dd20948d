"""Word-of-mouth reach: shortest-path distance from ad-acquired users in the message graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.graph.links import (
    filter_valid_edges,
    build_message_edges,
    traversal,
    get_edge_users,
)
from tallywatch.operators.filters import filter_segment
from tallywatch.sinks.tables import BatchLog
from tallywatch.storage import create_scratch_folder

REACHED_SCHEMA = {"user_id": "bigint", "nearest_ads_user": "bigint"}


def ads_reach_hops(first_touches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each messenger user's distance in ``hops`` from the nearest ad-acquired user.

    Edges are directed from sender to receiver. Ties for ``nearest_ads_user`` are broken by the
    smallest id, and both columns are null for unreachable users. Uses multi-source breadth-first
    search with no depth limit; each iteration expands only the current frontier.
    """
    edges = build_message_edges(messages)
    users = get_edge_users(edges)
    visited = BatchLog(
        create_scratch_folder(messages.sparkSession, "reached"),
        REACHED_SCHEMA,
        bulky=True,
    )
    ad_users = users.join(filter_segment(first_touches, "ads"), "user_id", "left_semi")
    hops = 0
    frontier = visited.write(
        ad_users.withColumn("nearest_ads_user", F.col("user_id")), hops
    )
    with traversal(filter_valid_edges(edges).drop("messages")) as join_out_edges:
        while visited.has_rows(hops):
            hops += 1
            neighbours = (
                join_out_edges(frontier)
                .groupBy(F.col("peer").alias("user_id"))
                .agg(F.min("nearest_ads_user").alias("nearest_ads_user"))
            )
            unvisited = neighbours.join(visited.before(hops), "user_id", "left_anti")
            frontier = visited.write(unvisited, hops)
    return users.join(visited.read(), "user_id", "left").select(
        "user_id", F.col("batch").cast("int").alias("hops"), "nearest_ads_user"
    )
