"""Schema definitions and schema validation for all input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

# Column names mapped to Spark SQL types, in column order.
Schema = Mapping[str, str]

PROFILE_FIELDS: Schema = {"os": "string", "gender": "int", "age": "int"}
PROFILE_COLUMNS = tuple(PROFILE_FIELDS)

FEED_COUNTERS = ("views", "likes")
MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
COUNTERS = FEED_COUNTERS + MESSAGE_COUNTERS

FEED_EVENT: Schema = {
    "user_id": "bigint",
    "time": "timestamp_ntz",
    "action": "string",
    **PROFILE_FIELDS,
    "source": "string",
}
MESSAGE_EVENT: Schema = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp_ntz",
    **PROFILE_FIELDS,
}
FEED_ACTIONS: Schema = {**FEED_EVENT, "arrived_at": "timestamp_ntz"}
MESSAGE_ACTIONS: Schema = {**MESSAGE_EVENT, "arrived_at": "timestamp_ntz"}

# Misspelling of receiver_id used by older clients and tables.
LEGACY_RECEIVER_COLUMN = "reciever_id"

SLICE_KEY: Schema = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
}
SLICE_REPORT: Schema = {**SLICE_KEY, **dict.fromkeys(COUNTERS, "bigint")}
SLICE_REPORT_HISTORY: Schema = {**SLICE_KEY, **dict.fromkeys(COUNTERS, "int")}

EXPORT_LINES: Schema = {"line_id": "bigint", "file_name": "string", "line": "string"}

JOB_RUNS: Schema = {
    "attempt_id": "bigint",
    "job": "string",
    "scheduled_at": "timestamp_ntz",
    "attempt": "int",
    "started_at": "timestamp_ntz",
    "outcome": "string",
    "chat": "string",
}
INCIDENT_LABELS: Schema = {
    "ticket_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "kind": "string",
    "os": "string",
    "note": "string",
}

# Composite key that identifies a message in the outbox and in its delivery receipts.
MESSAGE_KEY: Schema = {
    "channel": "string",
    "kind": "string",
    "report_ts": "timestamp_ntz",
    "subject": "string",
}
OUTBOX_HISTORY: Schema = {"entry_id": "bigint", **MESSAGE_KEY, "text": "string"}
DELIVERY_RECEIPTS: Schema = {
    "receipt_id": "bigint",
    **MESSAGE_KEY,
    "delivered_at": "timestamp_ntz",
    "outcome": "string",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def check_schema(
    df: DataFrame, schema: Schema, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Return the declared columns of ``df`` in order, or raise ``SchemaMismatch``.

    Types must match exactly, because a silent cast could turn bad input into incorrect metrics.
    Undeclared columns are dropped, and ``optional`` columns are validated only if present.
    """
    actual_types = dict(df.dtypes)
    expected_columns = [
        name for name in schema if name in actual_types or name not in optional
    ]
    errors = [
        f"{name} should be {schema[name]} but is {actual_types.get(name, 'missing')}"
        for name in expected_columns
        if actual_types.get(name) != schema[name]
    ]
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
    return df.select(*expected_columns)
