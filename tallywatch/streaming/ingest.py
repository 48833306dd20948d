"""Streaming ingestion of feed export files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.plans.ingest import IngestTables, build_line_outcomes
from tallywatch.sinks.tables import Table
from tallywatch.sources.exports import parse_feed_lines
from tallywatch.sources.schemas import FEED_EVENT
from tallywatch.storage import cached
from tallywatch.streaming.job import StreamingJob

LINEAGE_SCHEMA = {"file_name": "string", "batch": "bigint"}


@dataclass(frozen=True)
class FeedExportIngest(StreamingJob):
    """Loads each file exactly once into the typed event table and the quarantine table."""

    name = "feed_export_ingest"

    def start(self, lines: DataFrame) -> StreamingQuery:
        return self._each_batch(parse_feed_lines(lines), self._store)

    def read(self) -> DataFrame:
        """Return the number of stored lines per status and event day."""
        return self.tables.line_counts()

    @property
    def tables(self) -> IngestTables:
        return IngestTables.under(self.folder, FEED_EVENT, LINEAGE_SCHEMA, "batch")

    def _store(self, parsed: DataFrame, batch_id: int) -> None:
        with cached(
            build_line_outcomes(parsed).withColumn("batch", F.lit(batch_id))
        ) as outcomes:
            self.tables.route(outcomes, Table.replace_partitions)
