"""Reports and alerts for feed and messenger events."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tallywatch.plans import schedule
from tallywatch.plans.warehouse import WarehouseInputs, load_warehouse
from tallywatch.queries.catalog import discover_queries
from tallywatch.session import build_session
from tallywatch.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from tallywatch.sources.tables import InputTables
from tallywatch.storage import Folder
from tallywatch.streaming.alerts import FeedAlerts, ProfileAlerts
from tallywatch.streaming.buckets import ClosedBuckets
from tallywatch.streaming.expiry import ExpiringDailyMetrics
from tallywatch.streaming.ingest import FeedExportIngest
from tallywatch.streaming.job import stream_events, stream_lines
from tallywatch.streaming.live_metrics import (
    LiveAppMetrics,
    LiveApproxUsers,
    LiveDailyFeed,
)
from tallywatch.streaming.new_users import LiveNewUsers
from tallywatch.streaming.outages import OutageMonitor
from tallywatch.streaming.slice_report import LiveSliceReport

STREAMING_JOBS = {
    job.name: job
    for job in (
        ClosedBuckets,
        FeedAlerts,
        ProfileAlerts,
        OutageMonitor,
        LiveDailyFeed,
        LiveAppMetrics,
        LiveApproxUsers,
        ExpiringDailyMetrics,
        LiveNewUsers,
        LiveSliceReport,
        FeedExportIngest,
    )
}
# Stream readers, keyed by the parameter names that a streaming job's ``start`` method can declare.
STREAM_READERS = {
    "feed": partial(stream_events, schema=FEED_ACTIONS),
    "messages": partial(stream_events, schema=MESSAGE_ACTIONS),
    "lines": stream_lines,
}
# Required by any query that accepts them, because the defaults only apply to the sample tables.
REQUIRED_OPTIONS = ("as_of", "now", "day", "output")
QUERY_OPTIONS = (*REQUIRED_OPTIONS, "channel", "statement")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _run_schedule(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    inputs = (WarehouseInputs if args.warehouse else InputTables)(spark, args.input)
    output = Folder(spark, args.output)
    retry_delay = timedelta(seconds=args.retry_delay)
    channels = schedule.Channels(args.report_channel, args.alert_channel)
    schedule.run_schedule(
        inputs, output, args.at, args.until, args.jobs, retry_delay, channels
    )


def _load_warehouse(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    tables = InputTables(spark, args.input).events
    output = Folder(spark, args.output)
    load_warehouse(*tables, output, args.until, args.since, args.number)


def _start_stream(args: argparse.Namespace) -> None:
    job_cls = STREAMING_JOBS[args.job]
    input_names = [
        name for name in inspect.signature(job_cls.start).parameters if name != "self"
    ]
    if missing := [f"--{name}" for name in input_names if not getattr(args, name)]:
        raise SystemExit(f"{args.job} needs {' and '.join(missing)}")
    options = {"channel": args.channel} if args.channel else {}
    if options and not hasattr(job_cls, "channel"):
        raise SystemExit(f"{args.job} sends no messages, so it takes no --channel")
    spark = _create_session(args)
    streams = (
        STREAM_READERS[name](
            Folder(spark, getattr(args, name)), max_files=args.max_files
        )
        for name in input_names
    )
    job_cls(Folder(spark, args.output), args.every, **options).start(
        *streams
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(f"no query named {args.name}; see `tallywatch list`")
    options = {
        name: getattr(args, name) for name in QUERY_OPTIONS if getattr(args, name)
    }
    query_params = set(inspect.signature(query).parameters)
    if unsupported := sorted(set(options) - query_params):
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    if missing := sorted(query_params.intersection(REQUIRED_OPTIONS) - set(options)):
        flags = (f"--{name.replace('_', '-')}" for name in missing)
        raise SystemExit(f"{args.name} needs {' and '.join(flags)}")
    result_df = query(_create_session(args), args.input, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=80)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallywatch", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    input_kwargs = {
        "required": True,
        "help": "folder of the input tables, or catalog:<database>",
    }

    run = subparsers.add_parser(
        "run", help="run the scheduled jobs that are due and not yet done"
    )
    run.set_defaults(command=_run_schedule)
    run.add_argument("--input", **input_kwargs)
    run.add_argument(
        "--warehouse", action="store_true", help="--input is the --output of `load`"
    )
    run.add_argument(
        "--output", required=True, help="folder of the report table and the outbox"
    )
    run.add_argument(
        "--at", required=True, help="run time, or the start of a span", **time_kwargs
    )
    run.add_argument("--until", help="end of the span, exclusive", **time_kwargs)
    run.add_argument(
        "--jobs", nargs="+", choices=schedule.JOBS, default=list(schedule.JOBS)
    )
    run.add_argument("--report-channel", help="channel of the morning reports")
    run.add_argument("--alert-channel", help="channel of the alerts")
    run.add_argument(
        "--retry-delay",
        type=float,
        default=schedule.RETRY_DELAY.total_seconds(),
        metavar="SECONDS",
    )

    load = subparsers.add_parser("load", help="add one load of events to the warehouse")
    load.set_defaults(command=_load_warehouse)
    load.add_argument("--input", **input_kwargs)
    load.add_argument("--output", required=True, help="folder of the warehouse")
    load.add_argument(
        "--number", type=int, help="refuse the load unless it has this number"
    )
    load.add_argument(
        "--since", help="refuse it unless the load before it ended here", **time_kwargs
    )
    load.add_argument(
        "--until", required=True, help="end of the arrival times to take", **time_kwargs
    )

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.set_defaults(command=_start_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--feed", help="folder in which Parquet files of feed events land"
    )
    stream.add_argument(
        "--messages", help="folder in which Parquet files of messages land"
    )
    stream.add_argument("--lines", help="folder in which feed export files land")
    stream.add_argument(
        "--output", required=True, help="folder of the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, e.g. '1 minute'"
    )
    stream.add_argument("--channel", help="channel of the messages that the job queues")
    stream.add_argument("--max-files", type=int, help="most files that one batch takes")

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(command=_run_query)
    query.add_argument("name")
    query.add_argument("--input", **input_kwargs)
    query.add_argument(
        "--as-of", type=date.fromisoformat, metavar="DATE", help="run date"
    )
    query.add_argument(
        "--day", type=date.fromisoformat, metavar="DATE", help="day of the schedule"
    )
    query.add_argument(
        "--now", help="time of the alert check or the audit", **time_kwargs
    )
    query.add_argument("--output", help="folder of the tables that the query writes")
    query.add_argument(
        "--channel", help="channel of the messages that the query queues"
    )
    query.add_argument("--statement", help="SQL text, for run_statement")
    query.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    query.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
