"""PageRank centrality for messenger users, weighted by message count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.graph.links import (
    filter_valid_edges,
    build_message_edges,
    traversal,
    get_edge_users,
    with_self_loops,
)
from tallywatch.operators.skew import salted_join
from tallywatch.storage import materialize

CHECKPOINT_INTERVAL = 7


def message_graph_rank(
    messages: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of every user who messaged or was messaged by another user.

    Scores are normalized to a mean of 1. Dangling nodes (users with no outgoing edges) distribute
    their score uniformly. That only rescales all scores, so it is omitted from the iteration and
    accounted for by the final normalization.

    Scores start at the base score and increase monotonically. Once no score increases by more than
    ``tolerance`` times the base in an iteration, each has a relative error within ``tolerance``.
    This holds because the remaining error results from propagating the last deltas along the
    edges, just as the full score results from propagating the base score.
    """
    edges = filter_valid_edges(build_message_edges(messages))
    sent_counts = edges.groupBy("user_id").agg(F.sum("messages").alias("sent"))
    normalized_edges = salted_join(edges, sent_counts, "user_id").select(
        "user_id", "peer", (F.col("messages") / F.col("sent")).alias("weight")
    )
    weighted_edges = materialize(
        with_self_loops(normalized_edges, get_edge_users(edges)), "weights"
    )

    base_score = 1 - damping
    score = F.col("score")
    is_self_loop = F.col("user_id") == F.col("peer")
    receiver = F.col("peer").alias("user_id")
    updated_score = (base_score + damping * F.sum(score * F.col("weight"))).alias(
        "score"
    )
    previous_score = F.max(F.when(is_self_loop, score)).alias("previous")

    scores = weighted_edges.filter(is_self_loop).select(
        "user_id", F.lit(base_score).alias("score")
    )
    with traversal(weighted_edges) as join_out_edges:
        while True:
            for _ in range(CHECKPOINT_INTERVAL):
                scores = (
                    join_out_edges(scores)
                    .groupBy(receiver)
                    .agg(updated_score, previous_score)
                )
            scores = materialize(scores, "scores")
            max_delta, mean_score = scores.agg(
                F.max(score - F.col("previous")), F.avg(score)
            ).first()
            if max_delta is None or max_delta <= base_score * tolerance / (
                1 + tolerance
            ):
                return scores.select(
                    "user_id", (score / (mean_score or 1.0)).alias("score")
                )
