"""Test data builders and assertion helpers."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources import schemas

RUN_DATE = date(2024, 1, 31)

TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED_ACTIONS,
    "message_actions": schemas.MESSAGE_ACTIONS,
    "feed_export": schemas.EXPORT_LINES,
    "message_export": schemas.EXPORT_LINES,
    "slice_report_history": schemas.SLICE_REPORT_HISTORY,
    "job_runs": schemas.JOB_RUNS,
    "incident_labels": schemas.INCIDENT_LABELS,
    "outbox_history": schemas.OUTBOX_HISTORY,
    "delivery_receipts": schemas.DELIVERY_RECEIPTS,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(text: str | datetime | None) -> datetime | None:
    """Parse a string such as ``01-30 08:00`` as a 2024 timestamp. Other values pass through."""
    return datetime.fromisoformat(f"2024-{text}") if isinstance(text, str) else text


def day(text: str) -> date:
    return at(text).date()


def make_event(
    user_id, time, action="view", source="ads", arrived=None, **profile
) -> dict:
    return _make_row(user_id, time, arrived, profile) | {
        "action": action,
        "source": source,
    }


def make_message(
    user_id, receiver_id, time="01-30 10:00", arrived=None, **profile
) -> dict:
    return _make_row(user_id, time, arrived, profile) | {"receiver_id": receiver_id}


def _make_row(user_id, time, arrived, profile) -> dict:
    timestamps = {"time": at(time), "arrived_at": at(arrived or time or "01-30")}
    return (
        {"user_id": user_id, "os": "iOS", "gender": 0, "age": 20} | timestamps | profile
    )


def make_arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pa.Table:
    fields = [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: schemas.Schema
) -> DataFrame:
    records = (row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows)
    return spark.createDataFrame(
        make_arrow_table(records, schema), schemas.to_ddl(schema)
    )


def make_feed_df(spark: SparkSession, rows: Iterable[dict] = ()) -> DataFrame:
    return make_df(spark, rows, schemas.FEED_ACTIONS)


def make_messages_df(spark: SparkSession, rows: Iterable[dict] = ()) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGE_ACTIONS)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last and ignoring floating-point noise."""

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    def values_equal(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        assert df.dtypes == list(zip(expected.columns, expected_types)), df.dtypes
        assert_rows_equal(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Execute ``df`` and return the named scan metric. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@contextlib.contextmanager
def stopped_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure after ``method`` completes ``calls`` times, and assert that the block raises."""
    original, results = getattr(owner, method), []

    def call_then_fail(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) >= calls:
            raise RuntimeError("stopped for the test")
        return results[-1]

    with mock.patch.object(owner, method, call_then_fail):
        with pytest.raises(
            Exception, match="stopped for the test|scheduled runs failed"
        ):
            yield
