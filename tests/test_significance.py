from unittest import mock

import pytest

from tallywatch.queries.reports import (
    KPI_CHANGE_SIGNIFICANCE_SQL,
    kpi_change_significance,
)
from tests.stages import tasks_per_stage
from tests.support import assert_matches_sql, make_event, make_message, write_tables


@pytest.mark.parametrize("users", [50, 100])
def test_comparison_task_count_scales_with_user_count(spark, tmp_path, users):
    days = ("01-02", "01-23", "01-30")
    actions = ("view", "view", "like", None)
    data_dir = write_tables(
        tmp_path,
        feed_actions=[
            make_event(user_id, day, actions[(user_id + n) % 4])
            for user_id in range(users)
            for n, day in enumerate(days)
        ],
        message_actions=[make_message(n, 0, day) for n, day in enumerate(days)],
    )
    with mock.patch("tallywatch.session.ROWS_PER_PARTITION", 20), tasks_per_stage(
        spark
    ) as task_counts:
        result = kpi_change_significance(spark, data_dir)
        assert_matches_sql(result, KPI_CHANGE_SIGNIFICANCE_SQL, data_dir)
    # Each user-day yields four rows: it is the baseline and the current day in both comparisons.
    assert max(task_counts) >= 4 * users * len(days) / 20
