"""Entry point for running the four scheduled jobs from cron or a workflow orchestrator.

The caller supplies a timestamp or time range, and any unfinished jobs due then are run. The system
clock is never read, so the same call handles regular runs, backfills and restarts.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import BUCKET_MINUTES, day_offset, floor_moment
from tallywatch.operators.anomaly import filter_alerts
from tallywatch.operators.comparison import new_user_metric_name
from tallywatch.plans.alerts import run_feed_alerts
from tallywatch.plans.morning_reports import (
    REPORT_TIME,
    run_app_report,
    run_feed_report,
)
from tallywatch.plans.slice_report import daily_slice_report
from tallywatch.session import run_concurrently
from tallywatch.sinks.figures import write_daily_job_metrics, write_job_metrics
from tallywatch.sinks.outbox import read_outbox
from tallywatch.sinks.report import append_report_once, ensure_report_table
from tallywatch.sources.tables import InputTables
from tallywatch.storage import Folder, checkpoint

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)
SLOT_WIDTH = timedelta(minutes=BUCKET_MINUTES)


@dataclass(frozen=True)
class Channels:
    """Destination channels for reports and alerts. None selects the default channel."""

    reports: str | None = None
    alerts: str | None = None


@dataclass(frozen=True)
class Job:
    """A scheduled job, due at ``daily_at`` or else every slot. ``run`` takes a day's pending slots."""

    run: Callable[[InputTables, Sequence[datetime], Folder, Channels], object]
    daily_at: time | None = None


def _run_slice_report_job(
    inputs: InputTables, slots: Sequence[datetime], output: Folder, _: Channels
) -> None:
    as_of = slots[0].date()
    report = checkpoint(
        daily_slice_report(*inputs.events, as_of, inputs.sender_profiles)
    )
    append_report_once(report, ensure_report_table(output), f"run-{as_of}")
    slice_label = F.concat_ws("=", "dimension", "dimension_value")
    write_daily_job_metrics(
        report.select(slice_label, "messages_sent"), "slice_report", slots[0], output
    )


def _run_feed_report_job(
    inputs: InputTables, slots: Sequence[datetime], output: Folder, to: Channels
) -> None:
    as_of = slots[0].date()
    report = run_feed_report(inputs.feed, as_of, output, to.reports)
    dau = report.filter(F.col("day") == day_offset(as_of, 1)).select(
        F.lit("dau"), "dau"
    )
    write_daily_job_metrics(dau, "feed_report", slots[0], output)


def _run_app_report_job(
    inputs: InputTables, slots: Sequence[datetime], output: Folder, to: Channels
) -> None:
    as_of = slots[0].date()
    prefix = new_user_metric_name("")
    report = run_app_report(
        *inputs.events, as_of, output, to.reports, inputs.first_touches
    )
    new_users = report.filter(F.col("metric").startswith(prefix))
    by_source = new_users.select(F.replace("metric", F.lit(prefix)), "value")
    write_daily_job_metrics(by_source, "app_report", slots[0], output)


def _run_feed_alerts_job(
    inputs: InputTables, slots: Sequence[datetime], output: Folder, to: Channels
) -> None:
    alerts = filter_alerts(
        run_feed_alerts(inputs.feed, slots, output, channel=to.alerts)
    )
    write_job_metrics(
        alerts.select("report_ts", "metric", "value"), "feed_alerts", slots[0], output
    )


JOBS = {
    "feed_alerts": Job(_run_feed_alerts_job),
    "feed_report": Job(_run_feed_report_job, REPORT_TIME),
    "app_report": Job(_run_app_report_job, REPORT_TIME),
    "slice_report": Job(_run_slice_report_job, time(23)),
}


@dataclass(frozen=True)
class JobRun:
    """A job's slots for one day. Success is recorded in a marker file named after the slot range."""

    job: str
    slots: tuple[datetime, ...]
    output: Folder
    channels: Channels

    def unfinished(self) -> JobRun:
        completed = [name.split("-") for name in self._records.names()]
        pending = (
            s
            for s in self.slots
            if not any(lo <= f"{s:%H%M}" <= hi for lo, hi in completed)
        )
        return replace(self, slots=tuple(pending))

    def execute(self, inputs: InputTables) -> None:
        JOBS[self.job].run(inputs, self.slots, self.output, self.channels)
        self._records.mark(f"{self.slots[0]:%H%M}-{self.slots[-1]:%H%M}")

    def __str__(self) -> str:
        return (
            f"{self.job} for {self.slots[0]:%Y-%m-%d %H:%M} to {self.slots[-1]:%H:%M}"
        )

    @property
    def _records(self) -> Folder:
        return self.output / f"_runs/{self.job}/{self.slots[0].date()}"


def run_schedule(
    inputs: InputTables,
    output: Folder,
    start: datetime,
    end: datetime | None = None,
    jobs: Sequence[str] = tuple(JOBS),
    retry_delay: timedelta = RETRY_DELAY,
    channels: Channels = Channels(),
) -> DataFrame:
    """Run the ``jobs`` due in ``[start, end)`` and return the outbox.

    If ``end`` is omitted, run the jobs due in the 15-minute slot containing ``start``. Completed
    slots are recorded under ``output`` and skipped on later calls. A job interrupted before its
    marker is written runs again, and its idempotent writes skip anything already stored.

    A failed run is retried up to twice, each time after all other runs have been attempted. Any
    remaining failures are raised together at the end as an ``ExceptionGroup``.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {sorted(JOBS)}")
    inputs.check_events()
    pending = (
        run.unfinished() for run in _iter_due_runs(jobs, start, end, output, channels)
    )
    failures = _attempt_runs([run for run in pending if run.slots], inputs)
    for _ in range(MAX_RETRIES):
        if failures:
            sleep(retry_delay.total_seconds())
            failures = _attempt_runs(failures, inputs)
    if failures:
        summary = f"scheduled runs failed: {', '.join(map(str, failures))}"
        raise ExceptionGroup(summary, list(failures.values()))
    return read_outbox(output)


def _attempt_runs(
    runs: Collection[JobRun], inputs: InputTables
) -> dict[JobRun, Exception]:
    """Try each run once and return the failures. Jobs run concurrently, each job's days in order."""
    failures = {}

    def attempt_job(job_name: str) -> None:
        for run in (run for run in runs if run.job == job_name):
            try:
                run.execute(inputs)
                log.info("finished %s", run)
            except Exception as error:
                log.exception("failed to run %s", run)
                failures[run] = error

    run_concurrently(inputs.spark, attempt_job, {run.job for run in runs})
    return failures


def _iter_due_runs(
    jobs: Sequence[str],
    start: datetime,
    end: datetime | None,
    output: Folder,
    channels: Channels,
) -> Iterator[JobRun]:
    for _, day_slots in itertools.groupby(_iter_slots(start, end), datetime.date):
        slots = list(day_slots)
        for name in jobs:
            if due_slots := tuple(
                slot for slot in slots if JOBS[name].daily_at in (None, slot.time())
            ):
                yield JobRun(name, due_slots, output, channels)


def _iter_slots(start: datetime, end: datetime | None) -> Iterator[datetime]:
    aligned_start = floor_moment(start)
    if end is None:
        start, end = aligned_start, aligned_start + SLOT_WIDTH
    slots = (
        aligned_start + SLOT_WIDTH * i
        for i in itertools.count(0 if aligned_start == start else 1)
    )
    return itertools.takewhile(lambda slot: slot < end, slots)
