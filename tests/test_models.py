"""Test model accuracy on held-out days and check predictions for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywatch.functions.times import timestamp_literal
from tallywatch.models.expected_ctr import SEGMENT_KEYS, expected_ctr_model
from tallywatch.models.forecast import traffic_forecast
from tallywatch.models.incidents import incident_classifier
from tallywatch.models.joint import invert_symmetric, joint_metric_anomalies
from tallywatch.models.returning import new_user_return_model
from tallywatch.models.segments import USAGE_COLUMNS, user_segments
from tallywatch.queries import learning
from tallywatch.queries import sql_parts as sql
from tallywatch.sources.schemas import INCIDENT_LABELS
from tallywatch.sources.tables import InputTables
from tests.support import (
    assert_rows_equal,
    at,
    day,
    connect_duckdb,
    make_event,
    make_feed_df,
    make_df,
    make_message,
    make_messages_df,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return InputTables(spark, sample_dir)


def fetch_rows(data_dir, statement):
    return connect_duckdb(data_dir).execute(statement).fetchall()


def before(events_df, cutoff):
    return events_df.where(F.col("time") < timestamp_literal(at(cutoff)))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_forecast_beats_previous_week_mean_baseline(spark, large_dir):
    result_df = learning.traffic_forecast(spark, large_dir)
    actuals_sql = f"SELECT metric, ts, value FROM {sql.feed_series(sql.LAST_WEEK_FILTER)} WHERE value > 0"
    assert_rows_equal(
        result_df.where("actual > 0").drop("forecast"),
        fetch_rows(large_dir, actuals_sql),
    )
    previous_week_sql = sql.feed_series(f"{sql.TODAY} - {sql.DAY} BETWEEN 8 AND 14")
    means = dict(
        fetch_rows(
            large_dir,
            f"SELECT metric, sum(value) / 672 FROM {previous_week_sql} GROUP BY 1",
        )
    )
    for metric, rows in result_df.toPandas().groupby("metric"):
        assert len(rows) == 672 and (rows.forecast >= 0).all()
        mae = (rows.actual - rows.forecast).abs().mean()
        assert mae <= 0.7 * (rows.actual - means[metric]).abs().mean()


def test_forecast_does_not_leak_holdout_week(sample):
    full_df, truncated_df = (
        traffic_forecast(feed_df, day("01-24")).drop("actual")
        for feed_df in (sample.feed, before(sample.feed, "01-24"))
    )
    assert_rows_equal(full_df, truncated_df)


def test_expected_ctr_beats_overall_ctr_baseline(spark, large_dir):
    result_df = learning.expected_ctr_model(spark, large_dir)
    counts_sql = f"""
        SELECT os, gender, age, source, {sql.VIEWS} AS views, {sql.LIKES}
        FROM feed_actions WHERE {sql.LAST_WEEK_FILTER} GROUP BY ALL HAVING views > 0"""
    assert_rows_equal(result_df.drop("expected_ctr"), fetch_rows(large_dir, counts_sql))
    overall_ctr_sql = f"SELECT {sql.LIKES} / {sql.VIEWS} FROM feed_actions WHERE time < {sql.TODAY} - 7"
    segments, [(overall_ctr,)] = result_df.toPandas(), fetch_rows(
        large_dir, overall_ctr_sql
    )
    model_error, baseline_error = (
        (segments.views * (segments.likes / segments.views - prediction) ** 2).sum()
        for prediction in (segments.expected_ctr, overall_ctr)
    )
    assert model_error <= 0.8 * baseline_error


def test_expected_ctr_is_bounded_and_does_not_leak_holdout_rows(spark):
    train_events = [make_event(1, "01-01"), *[make_event(1, "01-01", "like")] * 5]
    holdout_events = [
        make_event(1, "01-25"),
        make_event(None, "01-25", os=None, gender=None, age=None, source=None),
    ]
    base_df, extra_likes_df = (
        expected_ctr_model(
            make_feed_df(spark, train_events + holdout_events + extra_events),
            day("01-24"),
        )
        for extra_events in ([], [make_event(1, "01-26", "like")] * 9)
    )
    assert_rows_equal(
        base_df.select(*SEGMENT_KEYS, "expected_ctr"),
        extra_likes_df.select(*SEGMENT_KEYS, "expected_ctr"),
    )
    assert base_df.where("expected_ctr BETWEEN 0 AND 1").count() == 2


def test_return_model_meets_auc_threshold(spark, large_dir):
    result_df = learning.new_user_return_model(spark, large_dir)
    labels_sql = f"""
        SELECT user_id, start_day, max(({sql.DAY} - start_day BETWEEN 1 AND 7)::INT)
        FROM {sql.FIRST_TOUCH} JOIN feed_actions USING (user_id)
        WHERE start_day BETWEEN '2024-01-17' AND '2024-01-23' GROUP BY ALL"""
    assert_rows_equal(result_df.drop("probability"), fetch_rows(large_dir, labels_sql))
    users = result_df.toPandas()
    assert area_under_curve(users.returned, users.probability) >= 0.58


def test_return_probability_uses_only_first_day_activity(sample):
    full_df, first_day_df = (
        new_user_return_model(*events, day("01-17"), day("01-17")).drop("returned")
        for events in (sample.events, [before(df, "01-18") for df in sample.events])
    )
    assert_rows_equal(full_df, first_day_df)


def test_incident_classifier_meets_auc_threshold(spark, large_dir):
    result_df = learning.incident_classifier(spark, large_dir)
    labels_sql = """
        SELECT ts, EXISTS (FROM incident_labels WHERE ended_at > started_at AND ended_at > ts
                                                  AND started_at < ts + INTERVAL 15 MINUTE)::INT
        FROM range(DATE '2024-01-20', DATE '2024-01-31', INTERVAL 15 MINUTE) buckets(ts)"""
    assert_rows_equal(result_df.drop("score"), fetch_rows(large_dir, labels_sql))
    buckets = result_df.toPandas()
    assert area_under_curve(buckets.label, buckets.score) >= 0.7


def test_incident_score_does_not_leak_future_tickets_or_events(sample):
    train_tickets_df = sample.tickets.where(
        F.col("started_at") < timestamp_literal(at("01-20"))
    )
    truncated_events = [before(df, "01-25 12:00") for df in sample.events]
    full_df, truncated_df = (
        incident_classifier(*inputs, day("01-20"), day("01-31"))
        .where(F.col("ts") < timestamp_literal(at("01-25 12:00")))
        .drop("label")
        for inputs in (
            (*sample.events, sample.tickets),
            (*truncated_events, train_tickets_df),
        )
    )
    assert_rows_equal(full_df, truncated_df)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    users = learning.user_segments(spark, str(data_root / scale)).toPandas()
    points = np.log1p(users[list(USAGE_COLUMNS)])
    centroids = points.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        2
    )
    assert (squared_distances.argmin(1) == users.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(users)), users.segment].sum()
    assert inertia <= 0.42 * ((points - points.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_up_to_five_distinct_points_get_separate_segments(spark, kinds):
    feed = [
        make_event(user, None) for user in range(300) for _ in range(1 + user % kinds)
    ]
    feed.append(make_event(500, None, "share"))
    result_df = user_segments(
        make_feed_df(spark, feed), make_messages_df(spark, [make_message(None, 600)])
    )
    assert_rows_equal(
        result_df.drop("segment"),
        [(user, 1 + user % kinds, 0, 0, 0) for user in range(300)]
        + [(500, 0, 0, 0, 0), (600, 0, 0, 0, 1)],
    )
    points = result_df.drop("user_id").distinct().collect()
    assert sorted(row.segment for row in points) == list(range(kinds + 2))


def test_models_train_on_months_old_events_and_tickets(spark):
    def make_traffic(start_date, days, spike_ts):
        bucket_starts = pd.date_range(
            start_date, periods=96 * days, freq="15min"
        ).to_pydatetime()
        return [
            make_event(user, ts)
            for ts in bucket_starts
            for user in range(40 if ts == spike_ts else 4)
        ]

    old_spike = at("01-02 10:00")
    recent_spike = at("06-01 15:00")
    feed_df = make_feed_df(
        spark,
        make_traffic("2024-01-01", 3, old_spike)
        + make_traffic("2024-06-01", 1, recent_spike),
    )
    forecast_df = traffic_forecast(feed_df, day("06-01"), days=1).where(
        "metric = 'views'"
    )
    assert forecast_df.agg(F.median("forecast")).first()[0] == pytest.approx(4, rel=0.2)

    ticket = {"ticket_id": 1, "started_at": old_spike, "ended_at": at("01-02 10:15")}
    tickets_df = make_df(spark, [ticket], INCIDENT_LABELS)
    scores_df = incident_classifier(
        feed_df, make_messages_df(spark), tickets_df, day("06-01"), day("06-02")
    )
    highest, second_highest = scores_df.sort(F.desc("score")).take(2)
    assert highest.ts == recent_spike and highest.score > second_highest.score


def test_invert_symmetric_matches_numpy(spark):
    factor = np.random.default_rng(0).normal(size=(5, 5))
    matrix = factor @ factor.T + np.eye(5)
    [(flat_inverse,)] = (
        spark.range(1).select(invert_symmetric(F.lit(matrix.ravel()), 5)).collect()
    )
    assert np.reshape(flat_inverse, (5, 5)) == pytest.approx(np.linalg.inv(matrix))


@pytest.mark.parametrize(
    "kept", [slice(200), slice(95, 155)], ids=["many buckets", "few buckets"]
)
def test_joint_anomalies_flag_broken_correlation_but_not_univariate_spike(spark, kept):
    """Traffic varies widely, so a busy bucket with few messages per sender stays within the per-metric bounds."""
    rng = np.random.default_rng(1)
    feed = []
    messages = []
    bucket_starts = pd.date_range(
        "2024-01-01", periods=200, freq="15min"
    ).to_pydatetime()
    for position, ts in list(enumerate(bucket_starts))[kept]:
        num_users = (8, 40, 16, 32, 24)[position % 5] + int(rng.integers(3))
        num_likes = 500 if position == 151 else num_users + int(rng.integers(-2, 3))
        messages_per_sender = 2 if position == 101 else 4
        feed += [make_event(user, ts) for user in range(num_users)] * 2 + [
            make_event(0, ts, "like")
        ] * num_likes
        messages += [
            make_message(user, 0, ts) for user in range(num_users // 2)
        ] * messages_per_sender
    anomalies_df = joint_metric_anomalies(
        make_feed_df(spark, feed), make_messages_df(spark, messages)
    )
    assert_rows_equal(
        anomalies_df.select("dimension", "ts", "odd_metric"),
        [
            (dimension, bucket_starts[101], "messages")
            for dimension in ("total", "gender", "os", "age")
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, valid",
    [
        (learning.traffic_forecast, "forecast BETWEEN 0 AND 1e6"),
        (learning.expected_ctr_model, "expected_ctr BETWEEN 0 AND 1"),
        (learning.new_user_return_model, "probability BETWEEN 0 AND 1"),
        (learning.incident_classifier, "score BETWEEN 0 AND 1"),
        (learning.user_segments, "segment BETWEEN 0 AND 4"),
        (learning.joint_metric_anomalies, "distance > threshold"),
    ],
)
def test_models_handle_sparse_or_empty_training_data(
    spark, request, tables, query, valid
):
    result_df = query(spark, request.getfixturevalue(tables))
    assert result_df.where(f"({valid}) IS NOT TRUE").isEmpty()
