import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tallywatch.operators.anomaly import iqr_anomaly, latest_anomaly, sigma_anomaly
from tallywatch.operators.monitoring import clipped_time_of_day_baseline
from tallywatch.operators.series import get_latest_row, get_nth_row
from tallywatch.plans import alerts
from tallywatch.queries import alerts as alert_queries
from tallywatch.queries.detectors import METRICS_LONG_SQL
from tallywatch.sinks.outbox import alert_chart_table, read_outbox
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    make_event,
    make_feed_df,
    make_df,
    make_message,
    make_messages_df,
)

SERIES_SCHEMA = {"ts": "timestamp_ntz", "metric": "string", "value": "double"}
QUARTER_HOUR = timedelta(minutes=15)
NOW = at("01-30 12:37")


def make_series_df(spark, step=QUARTER_HOUR, **values):
    rows = [
        (at("01-01") + step * position, metric, value)
        for metric, history in values.items()
        for position, value in enumerate(history)
    ]
    return make_df(spark, rows, SERIES_SCHEMA)


def make_steady_feed(last_bucket_events):
    """Return two views by one user in each of the nine buckets before 12:15, plus ``last_bucket_events``."""
    return [
        make_event(1, at("01-30 12:00") - QUARTER_HOUR * offset) for offset in range(9)
    ] * 2 + last_bucket_events


def test_latest_anomaly_returns_expected_bounds_and_alert_flags(spark):
    history = [10, 12, 11, 13, 12, 14, 11]
    series_df = make_series_df(
        spark,
        spike=[*history, 40],
        drop=[*history, 2],
        normal=[*history, 13],
        on_the_fence=[*history[:5], 15],
        too_short=[*history[:4], 99],
        flat=[10] * 5 + [11],
        level_shift=[10] * 7 + [20, 20],
    )
    assert_rows_equal(
        latest_anomaly(series_df).select("metric", "low", "up", "is_alert"),
        [
            ("spike", 22 / 3, 50 / 3, 1),
            ("drop", 22 / 3, 50 / 3, 1),
            ("normal", 22 / 3, 50 / 3, 0),
            ("on_the_fence", 8, 15, 0),
            ("too_short", None, None, 0),
            ("flat", 10, 10, 1),
            ("level_shift", 10, 10, 1),
        ],
    )


@pytest.mark.parametrize("n", [1, 4, 5, 12])
@pytest.mark.parametrize("causal", [True, False])
def test_iqr_bounds_match_numpy_reference(spark, n, causal):
    values = random.Random(n).choices(range(30), k=40)
    raw_bounds = {}
    for i in range(n, len(values)):
        q25, q75 = np.percentile(values[i - n : i], [25, 75])
        raw_bounds[i] = (q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25))
    expected = []
    for i in range(len(values)):
        window_end = i if causal else i + (n - 1) // 2
        window_bounds = [
            raw_bounds[j] for j in range(i - n // 2, window_end + 1) if j in raw_bounds
        ]
        expected.append(
            (
                at("01-01") + QUARTER_HOUR * i,
                *(np.mean(window_bounds, 0) if window_bounds else [None] * 2),
            )
        )
    result_df = iqr_anomaly(
        make_series_df(spark, views=values), a=1.5, n=n, causal=causal
    )
    assert_rows_equal(result_df.select("ts", "low", "up"), expected)


def test_causal_replay_matches_point_in_time_results(spark):
    values = [10] * 7 + [20, 20, 20, 3, 25]
    prefixes_df = make_series_df(
        spark, **{f"first {size}": values[:size] for size in range(1, len(values) + 1)}
    )
    point_in_time_df = get_latest_row(iqr_anomaly(prefixes_df, causal=False), "ts")
    replayed_df = iqr_anomaly(make_series_df(spark, views=values))
    assert_rows_equal(replayed_df.drop("metric"), point_in_time_df.drop("metric"))


def test_sigma_anomaly_flags_any_change_after_constant_values(spark):
    result_df = sigma_anomaly(
        make_series_df(spark, views=[0.1] * 7 + [0.1001])
    ).orderBy("ts")
    assert [row.is_alert for row in result_df.collect()] == [0] * 7 + [1]


@pytest.mark.parametrize("keys", [(), ("metric",)])
def test_get_nth_row_selects_by_position(spark, keys):
    series_df = make_series_df(spark, views=[5, 6, 7])
    for position, expected in {1: [5], -2: [6], 4: []}.items():
        assert [
            row.value for row in get_nth_row(series_df, "ts", position, keys).collect()
        ] == expected


def test_only_firing_metrics_are_delivered(spark, output):
    spike_events = [
        *[make_event(1, "01-30 12:29:59.999999")] * 7,
        make_event(2, "01-30 12:30", "like"),
    ]
    feed_df = make_feed_df(spark, make_steady_feed(spike_events))
    for now in (NOW, NOW + timedelta(minutes=5)):
        result_df = alerts.run_feed_alerts(feed_df, [now], output, channel="on call")
    assert_rows_equal(result_df.drop("report_ts"), alerts.feed_alerts(feed_df, NOW))
    text = (
        "Metric views:\ncurrent value 7.00\ndeviation from the previous value 250.00%"
    )
    assert_rows_equal(
        read_outbox(output), [("on call", "alert", at("01-30 12:30"), "views", text)]
    )
    assert_rows_equal(
        alerts.read_alert_charts(output, NOW).groupBy("metric").count(), [("views", 10)]
    )


def test_no_alerts_are_delivered_without_anomalies(spark, output):
    result_df = alerts.run_feed_alerts(
        make_feed_df(spark, make_steady_feed([])), [NOW], output
    )
    assert {(row.ts, row.is_alert) for row in result_df.collect()} == {
        (at("01-30 12:00"), 0)
    }
    assert read_outbox(output).isEmpty() and alert_chart_table(output).read().isEmpty()


def test_message_only_bucket_triggers_feed_alerts_and_has_no_ctr(spark, output):
    messages_df = make_messages_df(spark, [make_message(1, 2, "01-30 12:20")])
    result_df = alerts.run_app_alerts(
        make_feed_df(spark, make_steady_feed([])), messages_df, NOW, output
    )
    assert result_df.filter("metric = 'ctr'").first().ts == at("01-30 12:00")
    subjects = {row.subject for row in read_outbox(output).collect()}
    assert subjects == {"users_feed", "views", "users_messenger", "messages"}


def clip(values):
    retained, passes = values, 0
    while len(retained) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if inliers == retained:
            return len(retained), len(values) - len(retained), passes, mean, stddev
        retained, passes = inliers, passes + 1
    return 1, len(values) - 1, passes, retained[0], None


def test_sigma_clipping_iterates_until_convergence(spark):
    cases = {
        "nested": [0, 1] * 10 + [5.0**k for k in range(1, 19)],
        "single": [4],
        "flat": [3] * 9,
    }
    baseline_df = clipped_time_of_day_baseline(
        make_series_df(spark, timedelta(days=1), **cases)
    )
    assert clip(cases["nested"])[2] >= 15
    assert_rows_equal(
        baseline_df, [(name, "00:00", *clip(values)) for name, values in cases.items()]
    )


def test_clipped_baseline_matches_reference_on_sample_data(spark, sample_dir):
    groups = defaultdict(list)
    for ts, metric, value in (
        connect_duckdb(sample_dir).execute(METRICS_LONG_SQL).fetchall()
    ):
        groups[metric, f"{ts:%H:%M}"].append(value)
    assert_rows_equal(
        alert_queries.clipped_time_of_day_baseline(spark, sample_dir),
        [(*key, *clip(values)) for key, values in groups.items()],
    )
