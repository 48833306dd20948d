"""Audience metrics: active users, retention, profile history and leaderboards.

Every operator first aggregates events to one row per user and day or week. Subsequent windows run
over those rows for each user, so high-volume accounts do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total
from tallywatch.functions.times import week_start
from tallywatch.operators.acquisition import filter_valid_events
from tallywatch.operators.metrics import with_day
from tallywatch.operators.series import series_window, fill_missing_dates
from tallywatch.operators.tallies import union_event_counts, aggregate_per_user
from tallywatch.sources.schemas import PROFILE_COLUMNS
from tallywatch.storage import materialize

# Lookback window of each active-user metric in calendar days, including the current day.
ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}
MAX_WINDOW_DAYS = max(ACTIVE_WINDOW_DAYS.values())

LEADERBOARD_KEYS = ["day", "metric"]
LEADERBOARD_METRICS = ("views", "likes", "messages_sent", "messages_received")


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate feed and messenger event counts per non-null user and day."""
    return aggregate_per_user(
        with_day(filter_valid_events(union_event_counts(feed, messages))), "day"
    )


def daily_audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each day's users who only used the feed, only sent messages, or did both."""
    in_feed = F.col("feed_rows") > 0
    in_messenger = F.col("message_rows") > 0
    return (
        user_days(feed, messages)
        .groupBy("day")
        .agg(
            F.count_if(~in_messenger).alias("feed_only"),
            F.count_if(~in_feed).alias("messenger_only"),
            F.count_if(in_feed & in_messenger).alias("both_products"),
            F.count("*").alias("app_users"),
        )
    )


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU for the feed, the messenger and the whole app.

    On any date, a user is counted through their most recent active day. Users are grouped by
    active day and the gap until their next one, and only that small histogram is exploded over
    the dates it covers. This avoids exploding every user's rows over 28 days.
    """
    products = F.array(
        F.when(F.col("feed_rows") > 0, "feed"),
        F.when(F.col("message_rows") > 0, "messenger"),
        F.lit("app"),
    )
    active_days = (
        user_days(feed, messages)
        .repartition("user_id")
        .select("user_id", "day", F.explode(products).alias("product"))
        .filter(F.isnotnull("product"))
    )
    gap_days = F.datediff(
        F.lead("day").over(series_window(["user_id", "product"], "day")), "day"
    )
    gap_histogram = (
        active_days.withColumn("pause", F.least(gap_days, F.lit(MAX_WINDOW_DAYS)))
        .groupBy("product", "day", "pause")
        .count()
    )
    covered_days = gap_histogram.withColumn(
        "since", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
    )
    active_users = covered_days.groupBy(
        "product", F.date_add("day", "since").alias("day")
    ).agg(
        *(
            total(F.when(F.col("since") < window_days, F.col("count"))).alias(name)
            for name, window_days in ACTIVE_WINDOW_DAYS.items()
        )
    )
    return active_users.filter(F.col("dau") > 0).withColumn(
        "stickiness", F.col("dau") / F.col("mau")
    )


def weekly_audience_flow(feed: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost feed users per week, including empty weeks."""
    user_weeks = (
        filter_valid_events(feed)
        .select("user_id", week_start("time").alias("week"))
        .distinct()
    )
    window = series_window(["user_id"], "week")
    days_since_previous = F.datediff("week", F.lag("week").over(window))
    days_until_next = F.datediff(F.lead("week").over(window), "week")
    transitions = user_weeks.select(
        "week",
        F.when(days_since_previous.isNull(), "new_users")
        .when(days_since_previous == 7, "retained")
        .otherwise("returned")
        .alias("came_as"),
        F.when(~days_until_next.eqNullSafe(7), "lost").alias("left_as"),
    )
    weekly_counts = transitions.groupBy("week").agg(
        *(
            F.count_if(F.col("came_as") == name).alias(name)
            for name in ("new_users", "retained", "returned")
        ),
        F.count("left_as").alias("leaving"),
    )
    all_weeks = fill_missing_dates(weekly_counts, "week", step_days=7)
    churned = all_weeks.select(
        F.date_add("week", 7).alias("week"), F.col("leaving").alias("lost")
    )
    flow = all_weeks.drop("leaving").join(churned, "week", "left").fillna(0)
    return flow.withColumnRenamed("week", "week_start")


def user_profile_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build each user's profile history (SCD Type 2), with no gaps or overlaps between periods.

    The current period has a null ``valid_to``. Each day takes the profile of its latest event,
    and inactive days do not close a period.
    """
    window = Window.partitionBy("user_id").orderBy("day", "time", *PROFILE_COLUMNS)
    daily_profiles = (
        with_day(filter_valid_events(union_event_counts(feed, messages)))
        .groupBy("user_id", "day", *PROFILE_COLUMNS)
        .agg(F.max("time").alias("time"))
        .withColumn("is_latest", ~F.col("day").eqNullSafe(F.lead("day").over(window)))
        .filter("is_latest")
        .withColumn("profile", F.struct(*PROFILE_COLUMNS))
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_profiles.withColumns(
        {
            "changed": ~F.col("profile").eqNullSafe(F.lag("profile").over(window)),
            "days_left": F.count("*").over(unbounded_window)
            - F.row_number().over(window)
            + 1,
        }
    ).filter("changed")
    return period_starts.select(
        "user_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        "profile.*",
        (F.col("days_left") - F.lead("days_left", default=0).over(window)).alias(
            "active_days"
        ),
    )


def user_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one ``(time, metric, user_id)`` row per view, like, sent and received message."""
    metric = F.when(F.col("action") == "view", "views").when(
        F.col("action") == "like", "likes"
    )
    endpoints = messages.select(
        "time",
        F.col("user_id").alias("messages_sent"),
        F.col("receiver_id").alias("messages_received"),
    )
    return (
        feed.select("time", metric.alias("metric"), "user_id")
        .unionByName(endpoints.unpivot("time", None, "metric", "user_id"))
        .filter(F.isnotnull("user_id"))
    )


def top_daily_users(feed: DataFrame, messages: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` users by views, likes, sent messages and received messages.

    The four metrics are aggregated into one row per user and day. Only users who meet their
    leaderboard's threshold are then sorted, which is roughly ``k`` users for any audience size.
    """
    actions = with_day(user_actions(feed, messages).filter(F.isnotnull("metric")))
    counters = (
        F.count_if(F.col("metric") == name).alias(name) for name in LEADERBOARD_METRICS
    )
    user_metrics = (
        materialize(actions.groupBy("day", "user_id").agg(*counters), "user-actions")
        .unpivot(["day", "user_id"], list(LEADERBOARD_METRICS), "metric", "value")
        .filter(F.col("value") > 0)
    )
    # Safe to broadcast: there is only one row per day and metric.
    thresholds = F.broadcast(
        materialize(_totals_and_thresholds(user_metrics, k), "charts")
    )
    candidates = user_metrics.join(thresholds, LEADERBOARD_KEYS).filter(
        F.isnull("bar") | (_rank_sort_key() <= F.col("bar"))
    )
    share = F.col("value") / F.col("total")
    return (
        _with_rank(candidates)
        .filter(F.col("position") <= k)
        .select(*LEADERBOARD_KEYS, "position", "user_id", "value", share.alias("share"))
    )


def _totals_and_thresholds(user_metrics: DataFrame, k: int) -> DataFrame:
    """Compute each leaderboard's ``total`` and a threshold (``bar``) that its top ``k`` all meet.

    Users with equal values are hashed into a few buckets. The threshold is the ``k``-th best sort
    key among each bucket's top user, so at least ``k`` users meet it. It is null if fewer than
    ``k`` buckets are populated.
    """
    hash_bucket = F.pmod(F.xxhash64("user_id"), 2 * max(k, 1))
    top_per_bucket = user_metrics.groupBy(*LEADERBOARD_KEYS, "value", hash_bucket).agg(
        F.min("user_id").alias("user_id"), F.sum("value").alias("total")
    )
    threshold = F.max(F.when(F.col("position") == k, _rank_sort_key()))
    return (
        _with_rank(top_per_bucket)
        .groupBy(*LEADERBOARD_KEYS)
        .agg(F.sum("total").alias("total"), threshold.alias("bar"))
    )


def _with_rank(user_metrics: DataFrame) -> DataFrame:
    return user_metrics.withColumn(
        "position",
        F.row_number().over(series_window(LEADERBOARD_KEYS, _rank_sort_key())),
    )


def _rank_sort_key() -> Column:
    """Return a sort key that orders by ``value`` descending and breaks ties by ``user_id``."""
    return F.struct((-F.col("value")).alias("negated_value"), "user_id")
