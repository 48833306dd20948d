"""Readers for the input tables. Each table is validated against its declared schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources import schemas
from tallywatch.sources.schemas import Schema, check_schema

CATALOG_PREFIX = "catalog:"


def scan_feed_actions(spark: SparkSession, location: str) -> DataFrame:
    """Read feed events from a Parquet path or ``catalog:<table>``."""
    return _check_event_schema(
        _read_location(spark, location), schemas.FEED_ACTIONS, location
    )


def scan_message_actions(spark: SparkSession, location: str) -> DataFrame:
    """Read messages from a Parquet path or ``catalog:<table>``, accepting the legacy receiver column."""
    df = _read_location(spark, location)
    if "receiver_id" not in df.columns:
        df = df.withColumnRenamed(schemas.LEGACY_RECEIVER_COLUMN, "receiver_id")
    return _check_event_schema(df, schemas.MESSAGE_ACTIONS, location)


@dataclass(frozen=True)
class InputTables:
    """The input tables under one root: a folder of ``<table>.parquet``, or ``catalog:<database>``.

    Each table is loaded and validated on first access.
    """

    spark: SparkSession
    root: str

    def location(self, table_name: str) -> str:
        if self.root.startswith(CATALOG_PREFIX):
            return f"{self.root}.{table_name}"
        return f"{self.root.rstrip('/')}/{table_name}.parquet"

    @cached_property
    def feed(self) -> DataFrame:
        return scan_feed_actions(self.spark, self.location("feed_actions"))

    @cached_property
    def messages(self) -> DataFrame:
        return scan_message_actions(self.spark, self.location("message_actions"))

    @cached_property
    def feed_export(self) -> DataFrame:
        return self._scan("feed_export", schemas.EXPORT_LINES)

    @cached_property
    def message_export(self) -> DataFrame:
        return self._scan("message_export", schemas.EXPORT_LINES)

    @cached_property
    def report_history(self) -> DataFrame:
        return self._scan("slice_report_history", schemas.SLICE_REPORT_HISTORY)

    @cached_property
    def job_runs(self) -> DataFrame:
        return self._scan("job_runs", schemas.JOB_RUNS)

    @cached_property
    def tickets(self) -> DataFrame:
        return self._scan("incident_labels", schemas.INCIDENT_LABELS)

    @cached_property
    def outbox_history(self) -> DataFrame:
        return self._scan("outbox_history", schemas.OUTBOX_HISTORY)

    @cached_property
    def receipts(self) -> DataFrame:
        return self._scan("delivery_receipts", schemas.DELIVERY_RECEIPTS)

    @cached_property
    def first_touches(self) -> DataFrame | None:
        """Precomputed first touches, if available; otherwise jobs scan the full feed."""
        return None

    @cached_property
    def sender_profiles(self) -> DataFrame | None:
        """Precomputed sender profiles, if available; otherwise jobs scan all messages."""
        return None

    @property
    def events(self) -> tuple[DataFrame, DataFrame]:
        """The validated feed and message event tables."""
        return self.feed, self.messages

    def check_events(self) -> None:
        """Validate both event tables eagerly to fail fast on a schema mismatch."""
        _ = self.events

    def _scan(self, table_name: str, schema: Schema) -> DataFrame:
        return check_schema(
            _read_location(self.spark, self.location(table_name)), schema, table_name
        )


def _read_location(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def _check_event_schema(df: DataFrame, schema: Schema, location: str) -> DataFrame:
    """Validate an event table, keeping ``event_date`` for partition pruning if present.

    ``arrived_at`` is optional because few jobs need it.
    """
    expected_schema = {**schema, "event_date": "date"}
    return check_schema(
        df, expected_schema, location, optional=("arrived_at", "event_date")
    )
