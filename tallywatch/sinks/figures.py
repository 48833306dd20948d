"""Metrics reported by each scheduled run, stored as numeric values for validation and charting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import timestamp_literal
from tallywatch.sinks.tables import Table
from tallywatch.storage import Folder

JOB_METRICS_SCHEMA = {
    "job": "string",
    "report_ts": "timestamp_ntz",
    "subject": "string",
    "value": "bigint",
}


def write_job_metrics(
    metrics_df: DataFrame, job: str, first_slot: datetime, output: Folder
) -> None:
    """Write a run's ``(report_ts, subject, value)`` rows, overwriting any previous attempt."""
    partition_values = {"job": F.lit(job), "run": F.lit(f"{first_slot:%Y%m%dT%H%M}")}
    renamed_df = metrics_df.toDF("report_ts", "subject", "value")
    _table(output).replace_partitions(renamed_df.withColumns(partition_values))


def write_daily_job_metrics(
    metrics_df: DataFrame, job: str, slot: datetime, output: Folder
) -> None:
    """Write a daily run's ``(subject, value)`` rows, skipping zero values."""
    timestamped_df = metrics_df.toDF("subject", "value").select(
        timestamp_literal(slot), "subject", "value"
    )
    write_job_metrics(timestamped_df.filter(F.col("value") != 0), job, slot, output)


def read_job_metrics(output: Folder) -> DataFrame:
    """Return the latest run's ``value`` per job, slot and subject, as resumed runs can overlap."""
    grouped = _table(output).read().groupBy("job", "report_ts", "subject")
    return grouped.agg(F.max_by("value", "run").alias("value"))


def _table(output: Folder) -> Table:
    schema = {**JOB_METRICS_SCHEMA, "run": "string"}
    return Table(output / "key_figures", schema, ["job", "run"]).create_if_absent()
