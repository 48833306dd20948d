"""Queries for the slice report, its intermediate steps and table maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import quality, slices
from tallywatch.operators.activity import user_day_activity
from tallywatch.operators.tallies import DIMENSIONS
from tallywatch.plans import slice_report
from tallywatch.queries import sql_parts as sql
from tallywatch.queries.defaults import RUN_DATE, resolve_output_folder
from tallywatch.sinks import report
from tallywatch.sinks.database import ReportDatabase
from tallywatch.sinks.tables import Table
from tallywatch.sources.tables import InputTables

_BIGINT_COUNTERS = ", ".join(
    f"{name}::BIGINT AS {name}" for name in sql.COUNTERS.split(", ")
)
_REPORT_HISTORY = f"(SELECT event_date, dimension, dimension_value, {_BIGINT_COUNTERS} FROM slice_report_history)"


def daily_slice_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the nightly job: append yesterday's activity by gender, OS and age to the report."""
    feed, messages = InputTables(spark, data_dir).events
    return slice_report.run_slice_report(
        feed, messages, as_of, resolve_output_folder(spark, output)
    )


DAILY_SLICE_REPORT_SQL = (
    f"SELECT * FROM {sql.slice_report()} WHERE event_date = {sql.TODAY} - 1"
)


def slice_report_with_receivers(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build yesterday's report, including users who received messages but sent none that day."""
    feed, messages = InputTables(spark, data_dir).events
    return slice_report.daily_slice_report(
        feed, messages, as_of, include_receive_only=True
    )


SLICE_REPORT_WITH_RECEIVERS_SQL = f"""
SELECT * FROM {sql.slice_report(active="true")} WHERE event_date = {sql.TODAY} - 1"""


def slice_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six activity counters by day and age."""
    return _query_slices_by_dimension(spark, data_dir, "age")


def slice_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six activity counters by day and gender."""
    return _query_slices_by_dimension(spark, data_dir, "gender")


def slice_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six activity counters by day and operating system."""
    return _query_slices_by_dimension(spark, data_dir, "os")


def _query_slices_by_dimension(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    return slices.aggregate_by_dimension(
        user_day_activity(*InputTables(spark, data_dir).events), dimension
    )


def _slice_by_sql(dimension: str) -> str:
    return f"""
    SELECT event_date, {dimension}, {sql.SUMMED_COUNTERS}
    FROM {sql.user_days()} WHERE {dimension} IS NOT NULL GROUP BY ALL"""


SLICE_BY_AGE_SQL = _slice_by_sql("age")
SLICE_BY_GENDER_SQL = _slice_by_sql("gender")
SLICE_BY_OS_SQL = _slice_by_sql("os")


def label_dimension(
    spark: SparkSession, data_dir: str, dimension: str = "age"
) -> DataFrame:
    """Return one dimension's slices for all days, using the report's columns."""
    return slices.label_dimension(
        _query_slices_by_dimension(spark, data_dir, dimension), dimension
    )


LABEL_DIMENSION_SQL = f"SELECT * FROM {sql.slice_report()} WHERE dimension = 'age'"


def union_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the per-user activity table, then union its per-dimension aggregates for all days."""
    feed, messages = InputTables(spark, data_dir).events
    activity_df = slice_report.store_user_day_activity(
        feed, messages, resolve_output_folder(spark, output)
    )
    return slices.union_slices(
        *(
            slices.label_dimension(
                slices.aggregate_by_dimension(activity_df, name), name
            )
            for name in DIMENSIONS
        )
    )


UNION_SLICES_SQL = f"SELECT * FROM {sql.slice_report()}"


def conform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for all days and conform it to the report table's schema."""
    return report.conform_report(
        slice_report.build_report_for_days(*InputTables(spark, data_dir).events)
    )


CONFORM_REPORT_SQL = f"SELECT * FROM {sql.slice_report()}"


def slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity and exact distinct user counts over a cube of gender, OS and age."""
    return slices.slice_cube(*InputTables(spark, data_dir).events)


SLICE_CUBE_SQL = f"""
SELECT {sql.DAY} AS event_date,
       ['gender+os+age', 'gender+os', 'gender+age', 'gender', 'os+age', 'os', 'age', 'total']
           [grouping(gender, os, age) + 1] AS sliced_by,
       gender, os, age, count(DISTINCT user_id) AS active_users, {sql.VIEWS} AS views,
       {sql.LIKES} AS likes, count(user_id) FILTER (NOT in_feed) AS messages_sent
FROM {sql.ALL_EVENTS} WHERE time IS NOT NULL GROUP BY event_date, CUBE (gender, os, age)"""


def ensure_report_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap the report table: create it if it does not exist and backfill all past days."""
    table = report.ensure_report_table(resolve_output_folder(spark, output))
    slice_report.backfill_missing_days(
        *InputTables(spark, data_dir).events, as_of, table
    )
    return table.read()


ENSURE_REPORT_TABLE_SQL = (
    f"SELECT * FROM {sql.slice_report()} WHERE event_date < {sql.TODAY}"
)


def append_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Append yesterday's report to the history table and return the full table."""
    inputs = InputTables(spark, data_dir)
    table = _import_history_table(inputs, output)
    report.append_report(slice_report.daily_slice_report(*inputs.events, as_of), table)
    return table.read()


APPEND_REPORT_SQL = (
    f"SELECT * FROM {_REPORT_HISTORY} UNION ALL {DAILY_SLICE_REPORT_SQL}"
)


def slice_report_replace_days(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Recompute and overwrite recent days to include late-arriving events, and return the table."""
    inputs = InputTables(spark, data_dir)
    table = _import_history_table(inputs, output)
    return slice_report.overwrite_recent_days(*inputs.events, as_of, table, days)


SLICE_REPORT_REPLACE_DAYS_SQL = f"""
SELECT * FROM {_REPORT_HISTORY} WHERE {sql.TODAY} - event_date NOT BETWEEN 1 AND 7
UNION ALL
SELECT * FROM {sql.slice_report()} WHERE {sql.TODAY} - event_date BETWEEN 1 AND 7"""


def slice_report_catch_up(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill past days missing from the table and return the inserted rows."""
    inputs = InputTables(spark, data_dir)
    return slice_report.backfill_missing_days(
        *inputs.events, as_of, _import_history_table(inputs, output)
    )


SLICE_REPORT_CATCH_UP_SQL = f"""
SELECT * FROM {sql.slice_report()} ANTI JOIN slice_report_history USING (event_date)
WHERE event_date < {sql.TODAY}"""


def slice_report_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the table after repeated loads, keeping one row per day and slice."""
    return slice_report.compact(
        _import_history_table(InputTables(spark, data_dir), output)
    )


SLICE_REPORT_COMPACT_SQL = f"""
SELECT *, count(*) OVER slice AS copies FROM {_REPORT_HISTORY}
WINDOW slice AS (PARTITION BY event_date, dimension, dimension_value)
QUALIFY row_number() OVER (slice ORDER BY [{sql.COUNTERS}] DESC) = 1"""


def slice_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the report history for missing, duplicated, incomplete or inconsistent days."""
    return quality.slice_report_audit(InputTables(spark, data_dir).report_history)


SLICE_REPORT_AUDIT_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
           AS event_date
    FROM slice_report_history),
sizes AS (
    SELECT event_date, sum(copies)::BIGINT AS stored_rows, max(copies) AS loads
    FROM ({SLICE_REPORT_COMPACT_SQL}) GROUP BY ALL),
sums AS (
    SELECT event_date, count(*) AS dimensions, count(DISTINCT [{sql.COUNTERS}]) AS different
    FROM (SELECT event_date, dimension, {sql.SUMMED_COUNTERS} FROM slice_report_history
          WHERE dimension IN ('gender', 'os', 'age') GROUP BY ALL)
    GROUP BY ALL)
SELECT event_date, coalesce(stored_rows, 0) AS stored_rows, coalesce(loads, 0) AS loads,
       CASE WHEN sizes.loads IS NULL THEN 'missing' WHEN sizes.loads > 1 THEN 'repeated'
            WHEN dimensions IS DISTINCT FROM 3 THEN 'incomplete'
            WHEN different > 1 THEN 'unbalanced' ELSE 'ok' END AS status
FROM calendar LEFT JOIN sizes USING (event_date) LEFT JOIN sums USING (event_date)"""


def report_database_load(
    spark: SparkSession, data_dir: str, table: str = "slice_report"
) -> DataFrame:
    """Append the report history to a table in the SQL database and read that table back."""
    database = ReportDatabase.from_settings(spark)
    database.append(InputTables(spark, data_dir).report_history, table)
    return database.read(table)


REPORT_DATABASE_LOAD_SQL = f"SELECT * FROM {_REPORT_HISTORY}"


def _import_history_table(inputs: InputTables, output: str | None) -> Table:
    return report.import_report_history(
        inputs.report_history, resolve_output_folder(inputs.spark, output)
    )
