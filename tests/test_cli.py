from unittest import mock

import pytest

from tallywatch import cli
from tallywatch.queries import reports
from tallywatch.sinks.outbox import read_outbox
from tests.support import (
    assert_rows_equal,
    at,
    day,
    make_event,
    make_feed_df,
    make_messages_df,
)


@pytest.fixture
def run(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield lambda command: cli.main(command.split())


def test_load_then_run_delivers_scheduled_reports(run, awkward_dir, output):
    warehouse_path = (output / "warehouse").path
    run(
        f"load --input {awkward_dir} --output {warehouse_path} --number 1 --until 2024-01-31T11:00"
    )
    run_args = f"--output {output.path} --at 2024-01-31T11:04"
    run(f"run --input {warehouse_path} --warehouse {run_args} --report-channel team")
    assert_rows_equal(
        read_outbox(output).filter("channel = 'team'").select("kind", "report_ts"),
        [
            (kind, at("01-31 11:00"))
            for kind in ("feed_summary", "app_summary", "new_users")
        ],
    )


@pytest.mark.parametrize(
    "command",
    [
        "run --input {0} --jobs feed_alerts --at 2024-01-30T07:20 --alert-channel pager",
        "stream feed_alerts --feed {0}/feed_actions.parquet --channel pager",
    ],
)
def test_alerts_are_routed_to_configured_channel(spark, run, tmp_path, output, command):
    baseline_events = [make_event(1, f"01-30 0{hour}:00") for hour in range(9)]
    feed_df = make_feed_df(spark, [*baseline_events, make_event(1, "01-30 07:00")])
    feed_df.write.parquet(f"{tmp_path}/feed_actions.parquet")
    make_messages_df(spark).write.parquet(f"{tmp_path}/message_actions.parquet")
    run(f"{command.format(tmp_path)} --output {output.path}")
    assert_rows_equal(
        read_outbox(output).select("channel", "subject"), [("pager", "views")]
    )


def test_query_accepts_custom_run_date(spark, run, awkward_dir, output):
    path_args = f"--input {awkward_dir} --save {output.path}"
    run(f"query kpi_period_comparison --as-of 2024-01-25 {path_args}")
    expected_df = reports.kpi_period_comparison(spark, awkward_dir, day("01-25"))
    assert_rows_equal(spark.read.parquet(output.path), expected_df)


def test_every_listed_query_has_a_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "daily_slice_report" in descriptions and "None" not in descriptions.values()


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("query typo --input x", "no query named typo"),
        ("query first_touch --input x --now 2024-01-30T12:00", "takes no now"),
        ("stream live_app_metrics --feed x --output y", "needs --messages"),
        ("stream live_new_users --feed x --output y --channel z", "takes no --channel"),
        ("query weekly_feed_report --input x", "needs --as-of and --output"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
