from datetime import timedelta
from unittest import mock

import pytest

from tallywatch.plans import schedule
from tallywatch.plans.schedule import Job, run_schedule
from tallywatch.plans.slice_report import daily_slice_report
from tallywatch.queries import reports
from tallywatch.queries.alerts import (
    alert_text,
    scheduled_reports_run,
    warehouse_reports_run,
)
from tallywatch.queries.sql_parts import feed_series, judged
from tallywatch.sinks.outbox import read_outbox
from tallywatch.sinks.tables import Table
from tallywatch.sources.schemas import SchemaMismatch
from tallywatch.sources.tables import InputTables
from tests.support import at, day, make_feed_df, make_messages_df

NO_DELAY = timedelta()


@pytest.mark.parametrize(
    "query, kind",
    [
        (reports.feed_summary_text, "feed_summary"),
        (reports.app_summary_text, "app_summary"),
        (reports.new_users_text, "new_users"),
        (alert_text, "alert"),
    ],
)
def test_message_query_writes_returned_text_to_outbox(
    spark, sample_dir, output, query, kind
):
    returned_texts = [
        row[-1] for row in query(spark, sample_dir, output=output.path).collect()
    ]
    outbox_rows = read_outbox(output).collect()
    assert returned_texts and {row.kind for row in outbox_rows} == {kind}
    assert all(
        sum(text in row.text for row in outbox_rows) == 1 for text in returned_texts
    )


def test_schedule_retries_isolates_and_resumes_failed_jobs(spark, empty_dir, output):
    job_mocks = {
        "broken": mock.Mock(side_effect=[OSError] * 3 + [None]),
        "flaky": mock.Mock(side_effect=[OSError] * 2 + [None]),
        "sound": mock.Mock(),
    }
    args = (
        InputTables(spark, empty_dir),
        output,
        at("01-30 08:20"),
        None,
        list(job_mocks),
        NO_DELAY,
    )
    with mock.patch.dict(
        schedule.JOBS, {name: Job(job_mock) for name, job_mock in job_mocks.items()}
    ):
        with pytest.raises(ExceptionGroup) as exc_info:
            run_schedule(*args)
        assert len(exc_info.value.exceptions) == 1
        assert [job_mock.call_count for job_mock in job_mocks.values()] == [3, 3, 1]
        run_schedule(*args)
    assert [job_mock.call_count for job_mock in job_mocks.values()] == [4, 3, 1]
    assert job_mocks["sound"].call_args.args[1] == (at("01-30 08:15"),)


def test_time_range_runs_in_daily_batches(spark, empty_dir, output):
    job_mock = mock.Mock()
    inputs = InputTables(spark, empty_dir)
    with mock.patch.dict(schedule.JOBS, {"check": Job(job_mock)}):
        run_schedule(inputs, output, at("01-30 23:20"), at("01-31 00:15"), ["check"])
    slots = [list(call.args[1]) for call in job_mock.call_args_list]
    assert slots == [[at("01-30 23:30"), at("01-30 23:45")], [at("01-31")]]


def test_invalid_arguments_fail_before_any_job_runs(spark, tmp_path, output):
    inputs = InputTables(spark, str(tmp_path))
    make_feed_df(spark).write.parquet(inputs.location("feed_actions"))
    make_messages_df(spark).drop("age").write.parquet(
        inputs.location("message_actions")
    )
    with pytest.raises(ValueError, match="unknown jobs"):
        run_schedule(inputs, output, at("01-30"), jobs=["typo"])
    with pytest.raises(SchemaMismatch):
        run_schedule(inputs, output, at("01-30"))
    assert not output.exists()
