"""Test that sketch-based queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallywatch.operators.sketches import estimate_active_users
from tallywatch.plans.loads import upsert_daily_sketches
from tallywatch.queries import estimates
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.audience import ROLLING_ACTIVE_USERS_SQL
from tests.support import (
    assert_rows_equal,
    day,
    connect_duckdb,
    make_event,
    make_feed_df,
    make_messages_df,
    collect_sorted_rows,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(result_df, exact_sql, data_dir, num_exact_columns):
    """Assert that the leading columns match, then return each row's remaining columns as (estimated, exact)."""
    estimated = collect_sorted_rows(result_df)
    exact = collect_sorted_rows(connect_duckdb(data_dir).execute(exact_sql).fetchall())
    assert [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]
    return [
        (a[num_exact_columns:], b[num_exact_columns:]) for a, b in zip(estimated, exact)
    ]


def assert_counts_close(pairs):
    for estimated, exact in pairs:
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def assert_ranks_close(pairs, quantiles):
    for estimated, (values,) in pairs:
        assert list(estimated) == sorted(estimated)
        for estimate, quantile in zip(estimated, quantiles, strict=True):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(values) + 1
            assert upper_rank >= (quantile - 0.005) * len(values) - 1


def test_rolling_active_users(spark, data_dir):
    result_df = estimates.approx_rolling_active_users(spark, data_dir)
    exact_sql = f"SELECT * EXCLUDE (stickiness) FROM ({ROLLING_ACTIVE_USERS_SQL})"
    assert_counts_close(pair_estimates_with_exact(result_df, exact_sql, data_dir, 2))


def test_sketch_upsert_handles_late_and_duplicate_events(spark, output):
    for users in ([1, 2], [2, 3], [2, 3]):
        feed_df = make_feed_df(spark, [make_event(user, "01-30") for user in users])
        sketches_df = upsert_daily_sketches(feed_df, make_messages_df(spark), output)
    expected = [(product, day("01-30"), 3, 3, 3) for product in ("feed", "app")]
    assert_rows_equal(estimate_active_users(sketches_df), expected)


def test_slice_reach(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('week', time)::DATE, dimension, dimension_value, count(*),
               count(DISTINCT user_id), count(DISTINCT receiver_id),
               count(DISTINCT (user_id, receiver_id))
        FROM {sql.explode_dimensions("message_actions")}
        WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""
    result_df = estimates.approx_slice_reach(spark, data_dir)
    assert_counts_close(pair_estimates_with_exact(result_df, exact_sql, data_dir, 4))


def test_activity_quartiles(spark, data_dir):
    user_activity_sql = f"""(
        SELECT {sql.DAY} AS day, user_id, {sql.VIEWS} AS views, {sql.LIKES} AS likes
        FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)"""
    exact_sql = f"""
        SELECT day, metric, count(*), list(value ORDER BY value)
        FROM {sql.long(user_activity_sql, "day", "views, likes")} GROUP BY ALL"""
    result_df = estimates.approx_activity_quartiles(spark, data_dir)
    assert_ranks_close(
        pair_estimates_with_exact(result_df, exact_sql, data_dir, 3),
        (0.25, 0.5, 0.75, 0.99),
    )


def test_arrival_delay(spark, data_dir):
    exact_sql = f"""
        SELECT table_name, {sql.DAY}, count(*), max(delay), list(delay ORDER BY delay)
        FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(time)) / 1e6 AS delay
              FROM {sql.ALL_EVENTS})
        WHERE time IS NOT NULL GROUP BY ALL"""
    result_df = estimates.approx_arrival_delay(spark, data_dir)
    assert_ranks_close(
        pair_estimates_with_exact(result_df, exact_sql, data_dir, 4), (0.5, 0.95, 0.99)
    )


def test_heavy_users(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_users(spark, data_dir))
    }
    exact_sql = """
        SELECT role, user_id, count(*), sum(count(*)) OVER (PARTITION BY role)
        FROM (SELECT 'feed' AS role, user_id FROM feed_actions
              UNION ALL SELECT 'sender', user_id FROM message_actions
              UNION ALL SELECT 'receiver', receiver_id FROM message_actions)
        WHERE user_id IS NOT NULL GROUP BY role, user_id"""
    for role, user, row_count, total in (
        connect_duckdb(data_dir).execute(exact_sql).fetchall()
    ):
        if (role, user) in heavy_hitters:
            assert row_count >= 0.001 * total
            assert heavy_hitters.pop((role, user)) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.002 * total
    assert not heavy_hitters
