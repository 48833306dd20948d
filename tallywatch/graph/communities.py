"""Community detection: find groups of users who mostly message each other.

Communities are merged hierarchically, as in affinity clustering (Bateni et al., 2017). Each one
selects its highest-affinity neighbour, and each connected component of the selected edges becomes
a node in the next level. A neighbour is only eligible if merging gives a significant modularity
gain. Every merge removes a community, which guarantees termination, and the number of merging
communities at least halves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total
from tallywatch.graph.components import connected_components
from tallywatch.graph.links import (
    filter_valid_edges,
    symmetrize_edges,
    build_message_edges,
    get_edge_users,
)
from tallywatch.operators.skew import KeySalter, salted_join
from tallywatch.storage import materialize


def message_communities(messages: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Assign every messenger user to a ``community``, identified by its smallest user id.

    ``messages`` counts the messages a user sent to or received from other users,
    ``messages_inside`` counts those within the user's community, and ``inside_share`` is the ratio.

    Two communities can merge if their message count exceeds the count expected from their weighted
    degrees by more than ``z_threshold`` Poisson standard deviations. Merging repeats until no pair
    qualifies. The threshold stops hubs, such as support or broadcast accounts, from collapsing all
    users into one community.
    """
    edges = build_message_edges(messages)
    undirected_edges = _aggregate_edges(symmetrize_edges(filter_valid_edges(edges)))
    level_edges, merge_mappings = undirected_edges, []
    while not (
        targets := materialize(_select_merge_targets(level_edges, z_threshold), "picks")
    ).isEmpty():
        merge_mappings.append(connected_components(targets).select("node", "component"))
        level_edges = _aggregate_edges(
            _join_endpoint_values(level_edges, merge_mappings[-1]).select(
                F.coalesce("own", "user_id").alias("user_id"),
                F.coalesce("theirs", "peer").alias("peer"),
                "messages",
            )
        )

    members = get_edge_users(edges).withColumn("community", F.col("user_id"))
    for mapping in merge_mappings:
        remapped = salted_join(
            members, mapping.toDF("community", "into"), "community", "left"
        )
        members = materialize(
            remapped.select(
                "user_id", F.coalesce("into", "community").alias("community")
            ),
            "members",
        )

    internal_messages = F.when(F.col("own") == F.col("theirs"), F.col("messages"))
    message_counts = (
        _join_endpoint_values(undirected_edges, members)
        .groupBy("user_id")
        .agg(
            total("messages").alias("messages"),
            total(internal_messages).alias("messages_inside"),
        )
    )
    community_sizes = members.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    return (
        salted_join(members, community_sizes, "community")
        .join(message_counts, "user_id", "left")
        .fillna(0, ["messages", "messages_inside"])
        .withColumn("inside_share", F.try_divide("messages_inside", "messages"))
    )


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sum and materialize ``messages`` per ordered node pair. Internal traffic is a self-loop."""
    pair_totals = edges.groupBy("user_id", "peer").agg(
        F.sum("messages").alias("messages")
    )
    return materialize(pair_totals, "ties")


def _select_merge_targets(edges: DataFrame, z_threshold: float) -> DataFrame:
    """Return each mergeable node and its peer with the highest degree-normalized edge weight."""
    total_weight = edges.agg(F.sum("messages")).first()[0] or 1
    weighted_degrees = edges.groupBy("user_id").agg(F.sum("messages").cast("double"))
    expected = F.col("own") * F.col("theirs") / total_weight
    affinity = F.col("messages") / F.sqrt(expected)
    return (
        filter_valid_edges(_join_endpoint_values(edges, weighted_degrees))
        .filter(F.col("messages") > expected + z_threshold * F.sqrt(expected))
        .groupBy("user_id")
        .agg(F.max(F.struct(affinity, "peer"))["peer"].alias("peer"))
    )


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Left-join ``node_values`` on ``user_id`` as ``own`` and on ``peer`` as ``theirs``."""
    user_salter = KeySalter.detect(edges, "user_id")
    with_user_values = user_salter.join(
        edges, node_values.toDF("user_id", "own"), "left"
    )
    peer_salter = KeySalter("peer", user_salter.hot_keys, user_salter.parts)
    return peer_salter.join(
        with_user_values, node_values.toDF("peer", "theirs"), "left"
    )
