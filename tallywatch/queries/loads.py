"""Export ingestion and incremental loads. History is replayed in batches, in arrival order."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.tallies import union_with_table_name
from tallywatch.plans import ingest, loads
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import LOAD_CUTOFFS, resolve_output_folder
from tallywatch.session import run_concurrently
from tallywatch.sinks.keyed import KeyedTable
from tallywatch.sinks.tables import Table
from tallywatch.sources.tables import InputTables


def _parse_integer_sql(text: str, data_type: str) -> str:
    return f"if(regexp_full_match({text}, '-?[0-9]+'), TRY_CAST({text} AS {data_type}), NULL)"


def _parse_timestamp_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0"
    )
    return f"if({is_valid}, {parsed}, NULL)"


def _null_if_rejected_sql(columns: str) -> str:
    return ", ".join(
        f"if(reject_reason IS NULL, {c}, NULL) AS {c}" for c in columns.split(", ")
    )


def ingest_feed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load tab-separated feed exports into a typed event table and a quarantine table."""
    raw_df = InputTables(spark, data_dir).feed_export
    return ingest.ingest_feed_export(raw_df, resolve_output_folder(spark, output))


INGEST_FEED_EXPORT_SQL = rf"""
WITH split AS (
    SELECT line_id, [nullif(nullif(part, ''), '\N') FOR part IN split(line, chr(9))] AS f
    FROM feed_export),
typed AS (
    SELECT *, {_parse_integer_sql("f[1]", "BIGINT")} AS user_id, {_parse_timestamp_sql("f[2]")} AS time,
           f[3] AS action, f[4] AS os, {_parse_integer_sql("f[5]", "INT")} AS gender,
           {_parse_integer_sql("f[6]", "INT")} AS age, f[7] AS source
    FROM split)
SELECT line_id,
       CASE WHEN len(f) IS DISTINCT FROM 7 THEN 'shape' WHEN f[1] = 'user_id' THEN 'header'
            WHEN user_id IS NULL THEN 'user_id' WHEN time IS NULL THEN 'time'
            WHEN coalesce(action, '') NOT IN ('view', 'like') THEN 'action'
            WHEN f[5] IS NOT NULL AND gender IS NULL OR f[6] IS NOT NULL AND age IS NULL
            THEN 'profile' END AS reject_reason,
       {_null_if_rejected_sql("user_id, time, action, os, gender, age, source")}
FROM typed"""


def ingest_message_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load JSON message exports into a typed event table and a quarantine table."""
    raw_df = InputTables(spark, data_dir).message_export
    return ingest.ingest_message_export(raw_df, resolve_output_folder(spark, output))


def event_store_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load both event tables into stores partitioned by event date and return daily statistics."""
    folder = resolve_output_folder(spark, output)
    stores = [loads.event_table(folder, name) for name in loads.EVENT_SCHEMAS]
    load_store = functools.partial(_apply_loads, loads.load_events, cutoffs=cutoffs)
    run_concurrently(spark, load_store, stores, InputTables(spark, data_dir).events)
    return union_with_table_name(*map(loads.describe_store, stores))


EVENT_STORE_LOAD_SQL = f"""
SELECT table_name, {sql.DAY} AS event_date, count(*) AS stored_rows,
       count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT {sql.LOAD_NUMBER})::INT AS loads
FROM {sql.ALL_EVENTS} GROUP BY ALL"""


def first_touch_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert each user's first feed date and source, and return the table."""
    table = loads.first_touch_table(resolve_output_folder(spark, output))
    _apply_loads(
        loads.merge_first_touches, table, InputTables(spark, data_dir).feed, cutoffs
    )
    return table.read()


FIRST_TOUCH_MERGE_SQL = f"""
SELECT user_id, first_time, start_day, f.source, min({sql.LOAD_NUMBER}) AS inserted_load,
       min({sql.LOAD_NUMBER}) FILTER (time = first_time AND e.source IS NOT DISTINCT FROM f.source)
       AS changed_load
FROM {sql.FIRST_TOUCH} f JOIN feed_actions e USING (user_id) WHERE time IS NOT NULL GROUP BY ALL"""


def sender_profiles_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert all-time sender profiles and return the table."""
    table = loads.sender_profile_table(resolve_output_folder(spark, output))
    _apply_loads(
        loads.merge_sender_profiles,
        table,
        InputTables(spark, data_dir).messages,
        cutoffs,
    )
    return table.read()


SENDER_PROFILES_MERGE_SQL = f"""
SELECT user_id, os, gender, age, min(time) AS first_sent, max(time) AS last_sent,
       min({sql.LOAD_NUMBER}) AS inserted_load
FROM message_actions WHERE user_id IS NOT NULL GROUP BY ALL"""


def user_feed_activity_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert views and likes per user, profile and day, and return the table."""
    table = loads.user_feed_activity_table(resolve_output_folder(spark, output))
    _apply_loads(
        loads.merge_user_feed_activity,
        table,
        InputTables(spark, data_dir).feed,
        cutoffs,
    )
    return table.read()


USER_FEED_ACTIVITY_MERGE_SQL = f"""
SELECT user_id, os, gender, age, {sql.DAY} AS event_date, {sql.VIEWS} AS views,
       {sql.LIKES} AS likes, max({sql.LOAD_NUMBER}) AS last_load
FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL"""


def _apply_loads(
    apply: Callable[..., None],
    table: Table | KeyedTable,
    events: DataFrame,
    cutoffs: Sequence[datetime],
) -> None:
    for load_number, batch_df in loads.split_loads(events, cutoffs):
        apply(table, batch_df, load_number)
