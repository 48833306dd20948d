"""SQL fragments and subqueries shared by the DuckDB queries."""

from __future__ import annotations

from collections.abc import Sequence

from tallywatch.queries.defaults import LOAD_CUTOFFS, NOW, RUN_DATE

TODAY = f"DATE '{RUN_DATE}'"
DAY = "CAST(time AS DATE)"
BUCKET = "time_bucket(INTERVAL 15 MINUTE, time)"
BUCKET_END = f"{BUCKET} + INTERVAL 15 MINUTE"
LOAD_NUMBER = " + ".join(
    ["1", *(f"CAST(arrived_at >= TIMESTAMP '{c}' AS INT)" for c in LOAD_CUTOFFS)]
)

LAST_WEEK_FILTER = f"{DAY} BETWEEN {TODAY} - 7 AND {TODAY} - 1"
CLOSED_BUCKETS_FILTER = f"""time >= DATE '{NOW.date()}' - 1
    AND time < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{NOW}')"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = "likes / nullif(views, 0)"
FEED_METRICS = """count(DISTINCT user_id) AS users_feed,
    count(user_id) FILTER (action = 'view') AS views,
    count(user_id) FILTER (action = 'like') AS likes"""

MESSAGE_COUNTERS = "messages_received, messages_sent, users_received, users_sent"
COUNTERS = f"views, likes, {MESSAGE_COUNTERS}"
SUMMED_COUNTERS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in COUNTERS.split(", ")
)

ALL_EVENTS = """(
    SELECT 'feed_actions' AS table_name, true AS in_feed, * FROM feed_actions
    UNION ALL BY NAME
    SELECT 'message_actions' AS table_name, false AS in_feed, * FROM message_actions)"""

DAILY_FEED = f"""(
    SELECT {DAY} AS day, count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
           {CTR} AS ctr
    FROM feed_actions WHERE time IS NOT NULL GROUP BY 1)"""

DAILY_MESSAGES = f"""(
    SELECT {DAY} AS day, count(user_id) AS messages
    FROM message_actions WHERE time IS NOT NULL GROUP BY 1)"""

DAILY_APP = f"""(
    SELECT day, dau, views, likes, ctr, messages
    FROM {DAILY_FEED} JOIN {DAILY_MESSAGES} USING (day))"""

FIRST_TOUCH = f"""(
    SELECT user_id, time AS first_time, {DAY} AS start_day, source
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1)"""

NEW_USERS = (
    f"(SELECT start_day, source, count(*) AS new_users FROM {FIRST_TOUCH} GROUP BY ALL)"
)

SENDER_PROFILES = """(
    SELECT DISTINCT user_id, os, gender, age FROM message_actions WHERE user_id IS NOT NULL)"""

SENT_ACTIVITY = f"""(
    SELECT user_id, {DAY} AS event_date, count(*) AS messages_sent,
           count(DISTINCT receiver_id) AS users_sent
    FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)"""

RECEIVED_ACTIVITY = f"""(
    SELECT receiver_id AS user_id, {DAY} AS event_date, count(*) AS messages_received,
           count(DISTINCT m.user_id) AS users_received
    FROM message_actions m WHERE receiver_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2)"""

USER_MESSAGES = f"""(
    SELECT user_id, event_date,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received,
           coalesce(users_received, 0) AS users_received
    FROM {SENT_ACTIVITY} FULL JOIN {RECEIVED_ACTIVITY} USING (user_id, event_date))"""

USER_FEED = f"""(
    SELECT user_id, os, gender, age, {DAY} AS event_date, {VIEWS} AS views, {LIKES} AS likes
    FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL)"""


def user_days(active: str = "messages_sent > 0") -> str:
    """Build SQL for the six counters per user, profile and day, using a null-safe full join."""
    join_keys = ("user_id", "os", "gender", "age", "event_date")
    return f"""(
        SELECT {", ".join(f"coalesce(f.{key}, m.{key}) AS {key}" for key in join_keys)},
               {", ".join(f"coalesce({name}, 0) AS {name}" for name in COUNTERS.split(", "))}
        FROM {USER_FEED} f
        FULL JOIN (FROM {USER_MESSAGES} JOIN {SENDER_PROFILES} USING (user_id) WHERE {active}) m
          ON {" AND ".join(f"f.{key} IS NOT DISTINCT FROM m.{key}" for key in join_keys)})"""


def explode_dimensions(
    relation: str, dimensions: Sequence[str] = ("gender", "os", "age")
) -> str:
    """Build SQL that explodes each row into one row per non-null dimension."""
    selects = (
        f"SELECT '{name}' AS dimension, {name}::VARCHAR AS dimension_value, * FROM unsliced"
        for name in dimensions
    )
    return f"""(
        WITH unsliced AS (FROM {relation})
        FROM ({" UNION ALL ".join(selects)}) WHERE dimension_value IS NOT NULL)"""


def slice_report(active: str = "messages_sent > 0") -> str:
    """Build SQL for the slice report over all days."""
    return f"""(
        SELECT event_date, dimension, dimension_value, {SUMMED_COUNTERS}
        FROM {explode_dimensions(user_days(active))} GROUP BY ALL)"""


def long(relation: str, keys: str, metrics: str = "users_feed, views, likes") -> str:
    """Build SQL that unpivots metric columns into ``(keys, metric, value)`` rows."""
    selects = (
        f"SELECT {keys}, '{name}' AS metric, {name}::DOUBLE AS value FROM wide"
        for name in metrics.split(", ")
    )
    return f"(WITH wide AS (FROM {relation}) {' UNION ALL '.join(selects)})"


def feed_buckets(where: str = "true") -> str:
    return f"""(
        SELECT {BUCKET} AS ts, CAST(ts AS DATE) AS day, strftime(ts, '%H:%M') AS hm, {FEED_METRICS}
        FROM feed_actions WHERE time IS NOT NULL AND {where} GROUP BY 1)"""


def app_buckets(where: str = "true") -> str:
    return f"""(
        SELECT {BUCKET} AS ts, CAST(ts AS DATE) AS day, strftime(ts, '%H:%M') AS hm,
               count(DISTINCT user_id) FILTER (in_feed) AS users_feed,
               count(user_id) FILTER (action = 'view') AS views,
               count(user_id) FILTER (action = 'like') AS likes, {CTR} AS ctr,
               count(DISTINCT user_id) FILTER (NOT in_feed) AS users_messenger,
               count(user_id) FILTER (NOT in_feed) AS messages
        FROM {ALL_EVENTS} WHERE time IS NOT NULL AND {where} GROUP BY 1)"""


def feed_series(where: str = "true") -> str:
    return long(feed_buckets(where), "ts")


def judged(
    series: str,
    keys: str = "metric",
    order_by: str = "ts",
    a: str = "3",
    n: int = 5,
    ahead: int = 0,
    slack: str = "0",
) -> str:
    """Build SQL adding rolling quartiles, raw and smoothed IQR bounds, deviation and alert flag."""
    window_spec = f"PARTITION BY {keys} ORDER BY {order_by}"
    return f"""(
        WITH quartiles AS (
            SELECT *, lag(value) OVER ({window_spec}) AS previous,
                   if(count(value) OVER past = {n}, quantile_cont(value, 0.25) OVER past, NULL) q25,
                   if(count(value) OVER past = {n}, quantile_cont(value, 0.75) OVER past, NULL) q75
            FROM {series} WINDOW past AS ({window_spec} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)),
        raw AS (
            SELECT *, q75 - q25 AS iqr, q75 + {a} * iqr AS raw_up, q25 - {a} * iqr AS raw_low
            FROM quartiles),
        smooth AS (
            SELECT *, avg(raw_up) OVER near AS up, avg(raw_low) OVER near AS low
            FROM raw WINDOW near AS ({window_spec} ROWS BETWEEN {n // 2} PRECEDING AND {ahead} FOLLOWING))
        SELECT *, abs(1 - value / nullif(previous, 0)) AS deviation,
               if(value < low - {slack} OR value > up + {slack}, 1, 0) AS is_alert
        FROM smooth)"""


def latest_rows(series: str, keys: str = "metric") -> str:
    return f"(FROM {series} QUALIFY ts = max(ts) OVER (PARTITION BY {keys}))"


def pct_change(value: str, baseline: str) -> str:
    return f"({value} - {baseline}) / nullif({baseline}, 0) * 100"


def rounded(value: str, places: int = 2) -> str:
    return f"(round_even(({value})::DOUBLE * {10**places}, 0) / {10**places} + 0.0)"


def format_number_sql(
    value: str, places: int = 0, commas: bool = True, suffix: str = ""
) -> str:
    """Build SQL to format a number, trimming zeros after the first decimal; null becomes n/a."""
    formatted = f"format('{{:{',' * commas}.{places}f}}', {rounded(value, places)})"
    if places:
        formatted = rf"regexp_replace({formatted}, '(\.\d+?)0*$', '\1')"
    return f"coalesce({formatted} || '{suffix}', 'n/a')"


def format_two_decimals_sql(value: str, suffix: str = "") -> str:
    return f"coalesce(format('{{:.2f}}', {rounded(value)}) || '{suffix}', 'n/a')"
