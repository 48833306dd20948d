"""Parsing and validation of raw export lines, for both batch and streaming jobs.

Both parsers preserve every input row and column, and add ``reject_reason`` and the typed event
fields. The reason names the first failed check; all event fields of a rejected line are null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.parsing import (
    parse_json_integer,
    parse_json_string,
    parse_integer,
    parse_timestamp,
)
from tallywatch.sources.schemas import (
    FEED_EVENT,
    LEGACY_RECEIVER_COLUMN,
    MESSAGE_EVENT,
    to_ddl,
)
from tallywatch.sources.unusual_json import normalize_json

# Values that represent null in a tab-separated export.
NULL_MARKERS = ("", r"\N")
FEED_ACTION_NAMES = ("view", "like")

MESSAGE_KEYS = (*MESSAGE_EVENT, LEGACY_RECEIVER_COLUMN)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` as seven tab-separated fields, without unquoting, unescaping or trimming."""
    parts = F.col("parts")
    raw = {
        name: F.when(
            ~F.get(parts, position).isin(*NULL_MARKERS), F.get(parts, position)
        )
        for position, name in enumerate(FEED_EVENT)
    }
    fields = raw | {
        "user_id": parse_integer(raw["user_id"], "bigint"),
        "time": parse_timestamp(raw["time"]),
        "gender": parse_integer(raw["gender"], "int"),
        "age": parse_integer(raw["age"], "int"),
    }
    reject_rules = {
        "shape": parts.isNull() | (F.size(parts) != len(FEED_EVENT)),
        "header": raw["user_id"] == "user_id",
        "user_id": F.isnull("user_id"),
        "time": F.isnull("time"),
        "action": F.isnull("action") | ~F.col("action").isin(*FEED_ACTION_NAMES),
        "profile": _is_unparseable(raw, "gender") | _is_unparseable(raw, "age"),
    }
    split_df = lines_df.withColumn("parts", F.split("line", "\t"))
    return _validate(split_df, fields, reject_rules).drop("parts")


def parse_message_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` as one JSON object. Duplicate keys take the last value; unknown keys are ignored.

    Values are parsed as variants, which distinguish the integer 1 from the string "1" and from 1.0.

    Spark's JSON parsers stop after the first value and ignore trailing content. Each line is
    therefore also parsed wrapped in an array and in an object: only a single complete value is
    well-formed in both. The object-wrapped parse also shows which keys are non-null.
    """
    variant_schema = to_ddl(dict.fromkeys(MESSAGE_KEYS, "variant"))
    string_schema = f"record struct<{to_ddl(dict.fromkeys(MESSAGE_KEYS, 'string'))}>, corrupt string"
    json_columns = {
        "typed": F.from_json("plain", variant_schema, STRICT_JSON_OPTIONS),
        "in_object": F.from_json(
            _wrap_json('{"record":', "}"), string_schema, STRICT_JSON_OPTIONS
        ),
        "in_array": F.json_array_length(_wrap_json("[", "]")),
    }
    raw = {key: F.col("in_object.record")[key] for key in MESSAGE_KEYS}
    typed_and_raw = {key: (F.col("typed")[key], raw[key]) for key in MESSAGE_KEYS}
    receiver, legacy = (
        parse_json_integer(*typed_and_raw[k], "bigint")
        for k in ("receiver_id", LEGACY_RECEIVER_COLUMN)
    )
    fields = {
        "user_id": parse_json_integer(*typed_and_raw["user_id"], "bigint"),
        "receiver_id": F.when(raw["receiver_id"].isNull(), legacy).otherwise(receiver),
        "time": parse_timestamp(parse_json_string(*typed_and_raw["time"])),
        "os": parse_json_string(*typed_and_raw["os"]),
        "gender": parse_json_integer(*typed_and_raw["gender"], "int"),
        "age": parse_json_integer(*typed_and_raw["age"], "int"),
    }
    reject_rules = {
        "shape": (
            F.isnull("in_array")
            | F.isnull("in_object.record")
            | F.isnotnull("in_object.corrupt")
        ),
        "user_id": F.isnull("user_id"),
        "receiver_id": F.isnull("receiver_id"),
        "time": F.isnull("time"),
        "profile": _is_unparseable(raw, "os")
        | _is_unparseable(raw, "gender")
        | _is_unparseable(raw, "age"),
    }
    normalized_df = lines_df.withColumn(
        "plain", normalize_json(F.col("line"), MESSAGE_KEYS)
    )
    return _validate(
        normalized_df.withColumns(json_columns), fields, reject_rules
    ).drop("plain", *json_columns)


def _wrap_json(prefix: str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), "plain", F.lit(suffix))


def _is_unparseable(raw: Mapping[str, Column], name: str) -> Column:
    """Return whether the field has a raw value that could not be parsed as its type."""
    return raw[name].isNotNull() & F.isnull(name)


def _validate(
    lines_df: DataFrame, fields: dict[str, Column], reject_rules: Mapping[str, Column]
) -> DataFrame:
    reject_reason = F.coalesce(
        *(F.when(condition, reason) for reason, condition in reject_rules.items())
    )
    return (
        lines_df.withColumns(fields)
        .withColumn("reject_reason", reject_reason)
        .select(
            *lines_df.columns,
            "reject_reason",
            *(
                F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
                for name in fields
            ),
        )
    )
