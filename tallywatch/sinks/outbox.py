"""Outbox tables for chat messages and the time series used in their charts.

A chat bot or a plotting tool reads these tables; the jobs themselves call no external service.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import month_start
from tallywatch.sinks.tables import Table, create_empty_df
from tallywatch.sources.schemas import MESSAGE_KEY, to_ddl
from tallywatch.storage import Folder

REPORT_CHANNEL = "reports"
ALERT_CHANNEL = "alerts"
ALERT_KINDS = ("alert", "outage")

WRITES_PER_BUNDLE = 48
BUNDLED_WRITES_FILE = "_writes"

MESSAGE_SCHEMA = {**MESSAGE_KEY, "text": "string"}
OUTBOX_SCHEMA = {**MESSAGE_SCHEMA, "month": "date", "write_id": "string"}
FEED_CHART_SCHEMA = {
    "metric": "string",
    "day": "date",
    "position": "int",
    "value": "double",
    "run_date": "date",
}
ALERT_CHART_SCHEMA = {
    "report_ts": "timestamp_ntz",
    "metric": "string",
    "ts": "timestamp_ntz",
    "value": "double",
    "up": "double",
    "low": "double",
    "run_date": "date",
}


def write_outbox(
    messages_df: DataFrame, output: Folder, channel: str | None = None
) -> None:
    """Queue ``(kind, report_ts, subject, text)`` rows, skipping any that are already queued.

    Without a ``channel``, alerts go to the alert channel and all other messages to the report channel.
    """
    default_channel = F.when(F.col("kind").isin(*ALERT_KINDS), ALERT_CHANNEL).otherwise(
        REPORT_CHANNEL
    )
    routed_df = messages_df.withColumns(
        {
            "channel": F.lit(channel) if channel else default_channel,
            "month": month_start("report_ts"),
            "write_id": F.lit(uuid.uuid4().hex),
        }
    )
    outbox = _outbox_table(output)
    outbox.append_new(routed_df, list(MESSAGE_KEY))
    outbox.compact()


def read_outbox(output: Folder) -> DataFrame:
    """Return all queued messages as ``(channel, kind, report_ts, subject, text)``."""
    return _outbox_table(output).read().drop("month")


def feed_chart_table(output: Folder) -> Table:
    """Return the table of feed report chart series, partitioned by run date."""
    return Table(
        output / "feed_charts", FEED_CHART_SCHEMA, ["run_date"]
    ).create_if_absent()


def alert_chart_table(output: Folder) -> Table:
    """Return the table of alert chart series; ``report_ts`` and ``metric`` match the alert message."""
    return Table(
        output / "alert_charts", ALERT_CHART_SCHEMA, ["run_date"]
    ).create_if_absent()


class _OutboxTable(Table):
    """A table that supports concurrent writers.

    Concurrent appends to one folder share temporary files and can lose rows, so each write commits
    its own partition instead. To limit the number of files a lookup opens, groups of writes are
    compacted into hidden *bundles*. The original partitions are retained for plain Parquet readers
    and for reads already in progress.
    """

    def append(self, df: DataFrame) -> None:
        self.replace_partitions(df)

    def read(self) -> DataFrame:
        return self.read_partitions(self._months())

    def read_partitions(self, values: Iterable) -> DataFrame:
        folders = []
        for month in values:
            bundles, uncompacted = self._contents(month)
            folders += [*bundles, *uncompacted.values()]
        return self._messages(folders).withColumn("month", month_start("report_ts"))

    def compact(self) -> None:
        """Bundle the latest month's uncompacted writes once they reach ``WRITES_PER_BUNDLE``."""
        for month in self._months()[-1:]:
            _, uncompacted = self._contents(month)
            if len(uncompacted) >= WRITES_PER_BUNDLE:
                bundle = self._bundles(month) / uuid.uuid4().hex
                self._messages(list(uncompacted.values())).hint(
                    "rebalance"
                ).write.parquet(bundle.path)
                bundle.write("_unfinished", " ".join(uncompacted).encode())
                (bundle / "_unfinished").move_to(bundle / BUNDLED_WRITES_FILE)

    def _contents(self, month: object) -> tuple[list[Folder], dict[str, Folder]]:
        """Return a month's bundles and its uncompacted writes, keyed by name.

        Together they contain each message exactly once. A bundle is skipped if it is uncommitted
        or overlaps one already selected, which happens when two jobs compact the same writes.
        """
        month_folder = self.folder / self._partition_name(month)
        bundles = []
        uncompacted = {
            name: month_folder / name
            for name in month_folder.names()
            if name.startswith("write_id=")
        }
        for name in self._bundles(month).names():
            bundle = self._bundles(month) / name
            if bundle.has(BUNDLED_WRITES_FILE):
                bundled_names = set(bundle.read(BUNDLED_WRITES_FILE).decode().split())
                if bundled_names <= uncompacted.keys():
                    bundles.append(bundle)
                    uncompacted = {
                        name: folder
                        for name, folder in uncompacted.items()
                        if name not in bundled_names
                    }
        return bundles, uncompacted

    def _months(self) -> list[str]:
        prefix = self._partition_name("")
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def _bundles(self, month: object) -> Folder:
        return self.folder / f"_bundles/{month}"

    def _messages(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_empty_df(spark, MESSAGE_SCHEMA)
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            *(folder.path for folder in folders)
        )


def _outbox_table(output: Folder) -> Table:
    return _OutboxTable(
        output / "outbox", OUTBOX_SCHEMA, ["month", "write_id"]
    ).create_if_absent()
