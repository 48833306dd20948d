"""Ingest raw export lines, routing each to either the event table or the quarantine table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import to_day
from tallywatch.sinks.tables import Table
from tallywatch.sources.exports import parse_feed_lines, parse_message_lines
from tallywatch.sources.schemas import FEED_EVENT, MESSAGE_EVENT, Schema
from tallywatch.storage import Folder, materialize

LINE_KEY_FIELDS = {"file_name": "string", "line_id": "bigint"}


@dataclass(frozen=True)
class IngestTables:
    """Typed events partitioned by event date, and raw rejected lines partitioned by reject reason."""

    events: Table
    quarantine: Table

    @classmethod
    def under(
        cls,
        folder: Folder,
        event_schema: Schema,
        lineage_schema: Schema,
        *extra_partitions: str,
    ) -> IngestTables:
        """Open or create both tables in ``folder``. ``lineage_schema`` identifies a row's source."""
        accepted_schema = {**lineage_schema, **event_schema, "event_date": "date"}
        rejected_schema = {
            **lineage_schema,
            "line": "string",
            "reject_reason": "string",
        }
        return cls(
            Table(
                folder / "events",
                accepted_schema,
                ["event_date", *extra_partitions],
                bulky=True,
            ),
            Table(
                folder / "quarantine",
                rejected_schema,
                ["reject_reason", *extra_partitions],
                bulky=True,
            ),
        )

    def __post_init__(self) -> None:
        self.events.create_if_absent()
        self.quarantine.create_if_absent()

    def route(
        self, outcomes: DataFrame, write: Callable[[Table, DataFrame], None]
    ) -> None:
        """Write the accepted and rejected rows from ``build_line_outcomes`` to their tables."""
        write(self.events, outcomes.filter(F.isnull("reject_reason")))
        write(self.quarantine, outcomes.filter(F.isnotnull("reject_reason")))

    def read(self) -> DataFrame:
        """Return the union of both tables, with one row per stored line."""
        return self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def line_counts(self) -> DataFrame:
        """Count stored lines by ``status`` (``accepted`` or the reject reason) and event date."""
        status = F.coalesce("reject_reason", F.lit("accepted")).alias("status")
        return (
            self.read()
            .groupBy(status, "event_date")
            .agg(F.count("*").alias("line_count"))
        )


def build_line_outcomes(parsed: DataFrame) -> DataFrame:
    """Add ``event_date`` to parsed lines and keep the raw text only for rejected ones."""
    rejected_line = F.when(F.isnotnull("reject_reason"), F.col("line"))
    return parsed.withColumns({"line": rejected_line, "event_date": to_day("time")})


def ingest_feed_export(lines: DataFrame, output: Folder) -> DataFrame:
    """Load tab-separated feed lines; return every stored line's outcome and typed fields."""
    return _ingest_parsed_lines(
        parse_feed_lines(lines), FEED_EVENT, output / "feed_export"
    )


def ingest_message_export(lines: DataFrame, output: Folder) -> DataFrame:
    """Load JSON message lines; return every stored line's outcome and typed fields."""
    return _ingest_parsed_lines(
        parse_message_lines(lines), MESSAGE_EVENT, output / "message_export"
    )


def _ingest_parsed_lines(
    parsed: DataFrame, event_schema: Schema, folder: Folder
) -> DataFrame:
    """Append lines keyed by file name and line ID, so reloading a file adds only missing lines."""
    tables = IngestTables.under(folder, event_schema, LINE_KEY_FIELDS)
    outcomes = materialize(build_line_outcomes(parsed), "outcomes")
    tables.route(
        outcomes,
        lambda table, df: table.append_new(df, list(LINE_KEY_FIELDS), cache=False),
    )
    return tables.read().select("line_id", "reject_reason", *event_schema)
