"""Test the iterative graph jobs against plain Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallywatch.graph.communities import message_communities
from tallywatch.graph.components import message_graph_components
from tallywatch.queries import network
from tallywatch.queries.acquisition import FIRST_TOUCH_SQL
from tallywatch.sources.tables import InputTables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_event,
    make_message,
    make_messages_df,
    read_table,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a graph with a high-degree hub, a chain ending in a cycle, isolated vertices and int64 boundary IDs."""
    edges = [
        *((1, receiver) for receiver in range(100, 400)),
        *((sender, 2) for sender in range(100, 130)),
        *itertools.pairwise([399, *range(20, 8, -1), 10]),
        *[
            (2, 1),
            (5, 100),
            (50, 50),
            (51, None),
            (None, 52),
            (None, None),
            (-(2**63), 2**63 - 1),
        ],
    ]
    feed = [
        make_event(1, "01-02"),
        make_event(5, "01-02"),
        make_event(51, "01-02"),
        make_event(999, "01-02"),
    ]
    feed += [make_event(2, "01-02", source="organic"), make_event(2, "01-03")]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        feed_actions=feed,
        message_actions=[make_message(*edge, time=None) for edge in edges + edges[::7]],
    )


@pytest.fixture(params=["sample_dir", "shapes_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_graph(data_dir):
    """Return all user IDs and the message count per directed edge, excluding self-loops and nulls."""
    endpoints = [
        (row["user_id"], row["receiver_id"])
        for row in read_table(data_dir, "message_actions")
    ]
    users = set(itertools.chain(*endpoints)) - {None}
    return users, Counter((a, b) for a, b in endpoints if None not in (a, b) and a != b)


def search(neighbours, sources):
    """Run a multi-source BFS and map each reachable user to (hops, nearest source).

    Ties are broken by the smallest source ID.
    """
    visited, frontier = {}, {source: source for source in sources}
    for hops in itertools.count():
        visited |= {user: (hops, origin) for user, origin in frontier.items()}
        candidates = [
            (origin, peer)
            for user, origin in frontier.items()
            for peer in neighbours[user]
        ]
        frontier = {
            peer: origin
            for origin, peer in sorted(candidates, reverse=True)
            if peer not in visited
        }
        if not frontier:
            return visited


def test_connected_components_match_bfs(spark, data_dir):
    users, edges = read_graph(data_dir)
    neighbours, expected = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(users):
        if root not in expected:
            members = search(neighbours, [root])
            expected |= {user: (user, root, len(members)) for user in members}
    assert_rows_equal(
        network.message_graph_components(spark, data_dir), expected.values()
    )


@pytest.mark.parametrize("chunk_links", [1, 1000])
def test_long_chain_is_a_single_component(spark, chunk_links):
    chain_df = make_messages_df(
        spark, [make_message(user, user + 1) for user in range(1, 1000)]
    )
    components_df = message_graph_components(chain_df, chunk_links)
    assert_rows_equal(components_df, [(user, 1, 1000) for user in range(1, 1001)])


def test_components_are_independent_of_chunk_size(spark, sample_dir):
    messages_df = InputTables(spark, sample_dir).messages
    assert_rows_equal(
        message_graph_components(messages_df, 50), message_graph_components(messages_df)
    )


def test_ads_reach_hops_match_bfs(spark, data_dir):
    users, edges = read_graph(data_dir)
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
    first_touches = connect_duckdb(data_dir).execute(FIRST_TOUCH_SQL).fetchall()
    reachable = search(neighbours, [row[0] for row in first_touches if row[3] == "ads"])
    expected = [(user, *reachable.get(user, (None, None))) for user in users]
    assert_rows_equal(network.ads_reach_hops(spark, data_dir), expected)


def test_pagerank_is_within_one_percent_of_exact_solution(spark, data_dir):
    _, edges = read_graph(data_dir)
    index = {
        user: position for position, user in enumerate(set(itertools.chain(*edges)))
    }
    transition_matrix = np.zeros((len(index), len(index)))
    for (sender, receiver), count in edges.items():
        transition_matrix[index[receiver], index[sender]] = count
    transition_matrix[:, transition_matrix.sum(0) == 0] = 1
    transition_matrix /= transition_matrix.sum(0)
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix, np.full(len(index), 0.15)
    )
    scores = dict(network.message_graph_rank(spark, data_dir).collect())
    assert scores == pytest.approx(dict(zip(index, exact)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(len(index))
    assert all(score >= 0.15 for score in scores.values())


def test_planted_communities_are_detected_despite_high_degree_hub(spark):
    rng = random.Random(3)
    communities = [range(first_id, first_id + 8) for first_id in range(100, 400, 10)]
    users = list(itertools.chain(*communities))
    edges = [
        tuple(rng.sample(community, 2)) for community in communities for _ in range(120)
    ]
    edges += [tuple(rng.sample(users, 2)) for _ in range(150)]
    edges += [(1, user) for user in users] * 10 + [(2, 2), (3, None)]
    messages_df = make_messages_df(spark, [make_message(*edge) for edge in edges])

    assignments = message_communities(messages_df).collect()
    members = defaultdict(set)
    for row in assignments:
        members[row.community].add(row.user_id)
    assert sorted(
        sorted(group - {1}) for group in members.values() if group != {1}
    ) == [
        [2],
        [3],
        *map(list, communities),
    ]
    for row in assignments:
        peers = [
            b if a == row.user_id else a for a, b in edges if row.user_id in (a, b)
        ]
        peers = [peer for peer in peers if peer not in (None, row.user_id)]
        group = members[row.community]
        assert (row.community, row.community_size) == (min(group), len(group))
        assert (row.messages, row.messages_inside) == (
            len(peers),
            sum(p in group for p in peers),
        )
    assert collect_sorted_rows(
        message_communities(messages_df.repartition(5))
    ) == collect_sorted_rows(assignments)


def test_sample_users_mostly_message_within_small_communities(spark, sample_dir):
    assignments = (
        network.message_communities(spark, sample_dir).filter("messages > 0").collect()
    )
    assert np.mean([row.inside_share for row in assignments]) > 0.75
    assert np.median([row.community_size for row in assignments]) < 50


def test_large_sample_communities_have_high_modularity(spark, large_dir):
    by_community = network.message_communities(spark, large_dir).groupBy("community")
    _, degree, internal_degree = np.array(
        by_community.sum("messages", "messages_inside").collect()
    ).T
    assert (
        internal_degree.sum() / degree.sum() - ((degree / degree.sum()) ** 2).sum()
        >= 0.85
    )
