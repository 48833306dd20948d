"""JDBC sink that publishes the slice report to a separate SQL database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sinks.report import conform_report
from tallywatch.storage import checkpoint

# Session settings with this prefix are passed as JDBC options (url, user, password, etc.).
SETTINGS_PREFIX = "spark.tallywatch.jdbc."
# numPartitions limits the number of concurrent JDBC connections.
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000"}
STAGING_ATTEMPTS = 3
TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class ReportDatabase:
    """A JDBC database client. Options may contain credentials, so ``repr`` omits them."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> ReportDatabase:
        """Create a client from session settings, using a new embedded database if no URL is set."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            options["url"] = _embedded_url(spark)
        return cls(spark, DEFAULT_OPTIONS | options)

    def append(self, report_df: DataFrame, table: str) -> None:
        """Atomically append report rows, creating ``table`` if it does not exist.

        Tasks commit independently, so retrying a task lost just after its commit writes duplicates.
        Rows are therefore written to a staging table, validated by row count, and inserted into
        ``table`` in a single statement.
        """
        df = checkpoint(conform_report(report_df))
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        for name in (table, staging_table):
            self._write(df.filter("false"), name, "append")
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._write(df, staging_table, "overwrite")
                if self.read(staging_table).count() == df.count():
                    self._execute(f"INSERT INTO {table} SELECT * FROM {staging_table}")
                    return
            raise RuntimeError(f"could not stage the rows for {table} exactly once")
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._options_for(table))
        return conform_report(reader.load())

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._options_for(table)).mode(mode).save()

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name in self.options.keys() - {"url", *DEFAULT_OPTIONS}:
            properties.setProperty(name, self.options[name])
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as conn:
            conn.createStatement().executeUpdate(statement)

    def _options_for(self, table: str) -> dict[str, str]:
        if not TABLE_NAME.fullmatch(table):
            raise ValueError(f"not a plain table name: {table!r}")
        return {**self.options, "dbtable": table}


def _embedded_url(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: other processes cannot see an embedded database"
        )
    return f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"
