from datetime import timedelta
from unittest import mock

import pytest

from tallywatch.queries.alerts import (
    DETECTOR_PARAMETER_SWEEP_SQL,
    detector_parameter_sweep,
)
from tests.stages import tasks_per_stage
from tests.support import assert_matches_sql, at, make_event, write_tables


@pytest.mark.parametrize("events", [200, 400])
def test_rollup_task_count_scales_with_feed_size(spark, tmp_path, events):
    feed = [
        make_event(n % 7, at("01-30") + timedelta(minutes=n * n % 997))
        for n in range(events)
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed)
    with mock.patch("tallywatch.session.ROWS_PER_PARTITION", 20), tasks_per_stage(
        spark
    ) as task_counts:
        result = detector_parameter_sweep(spark, data_dir)
    # Each event is counted in one bucket for each of the three bucket widths.
    assert max(task_counts) >= 3 * events / 20
    assert_matches_sql(result, DETECTOR_PARAMETER_SWEEP_SQL, data_dir)
