"""Ad hoc SQL over the event tables, with bound parameters instead of string interpolation."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.tables import CATALOG_PREFIX
from tallywatch.storage import create_scratch_folder


def register_views(
    spark: SparkSession, database: str, locations: Mapping[str, str]
) -> None:
    """Register each location as the view ``<database>.<name>``, creating the database if needed.

    No data is copied, and dropping a view does not delete the underlying files.
    """
    database_location = _string_literal(create_scratch_folder(spark, "database").path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {database_location}"
    )
    for name, location in locations.items():
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {_relation(location)}"
        )


def read_query(
    spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run ``sql`` with its ``:name`` placeholders bound to ``args``.

    Reference a table as ``IDENTIFIER(:db || '.feed_actions')``. Spark binds every value as a
    literal and accepts only a name inside ``IDENTIFIER``, which prevents SQL injection.
    """
    return spark.sql(sql, args=dict(args or {}))


def _relation(location: str) -> str:
    if location.startswith(CATALOG_PREFIX):
        return ".".join(
            map(_quote_identifier, location.removeprefix(CATALOG_PREFIX).split("."))
        )
    return f"parquet.{_quote_identifier(location)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
