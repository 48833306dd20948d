"""Message graph queries. Iterative queries are tested against pure-Python implementations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.graph import communities, components, links, rank, reach
from tallywatch.operators.acquisition import first_touch
from tallywatch.queries import sql_parts as sql
from tallywatch.sources.tables import InputTables


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs linked by messages, with the message count in each direction."""
    return links.message_pairs(InputTables(spark, data_dir).messages)


MESSAGE_PAIRS_SQL = f"""
SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
       count(*) FILTER (user_id < receiver_id) AS a_to_b,
       count(*) FILTER (user_id > receiver_id) AS b_to_a, a_to_b > 0 AND b_to_a > 0 AS mutual,
       min(time) AS first_time, max(time) AS last_time, count(DISTINCT {sql.DAY}) AS active_days
FROM message_actions WHERE user_id <> receiver_id GROUP BY 1, 2"""


def message_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the message graph."""
    return components.message_graph_components(InputTables(spark, data_dir).messages)


def message_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's centrality in the message graph."""
    return rank.message_graph_rank(InputTables(spark, data_dir).messages)


def ads_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each messenger user's hop distance from the nearest user acquired through ads."""
    feed, messages = InputTables(spark, data_dir).events
    return reach.ads_reach_hops(first_touch(feed), messages)


def message_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return communities.message_communities(InputTables(spark, data_dir).messages)
