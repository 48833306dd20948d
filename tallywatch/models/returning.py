"""Predict whether a new user will return within a week from their first-day activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import sum_columns
from tallywatch.functions.times import seconds_between
from tallywatch.models.logistic import fit_logistic_regression
from tallywatch.operators.acquisition import filter_valid_events
from tallywatch.operators.filters import DAY, filter_before
from tallywatch.operators.metrics import with_day
from tallywatch.operators.series import series_window
from tallywatch.operators.tallies import EVENT_COUNT_COLUMNS, union_event_counts
from tallywatch.storage import materialize

RETURN_WINDOW_DAYS = 7
FEATURES = (*EVENT_COUNT_COLUMNS, "minutes_active", "from_ads")


def new_user_return_model(
    feed: DataFrame, messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Score the users who started from ``first_day`` to ``last_day``.

    The result has the ``returned`` label and its predicted ``probability``. The model is trained
    only on users whose first week ended before ``first_day``.
    """
    horizon = last_day + (RETURN_WINDOW_DAYS + 1) * DAY
    users = materialize(
        _build_first_day_features(
            filter_before(feed, horizon), filter_before(messages, horizon)
        ),
        "first-days",
    )
    examples = users.filter(
        F.col("start_day") < F.lit(first_day - RETURN_WINDOW_DAYS * DAY)
    )
    probability = fit_logistic_regression(examples, FEATURES, "returned")
    return users.filter(F.col("start_day").between(first_day, last_day)).select(
        "user_id", "start_day", "returned", probability.alias("probability")
    )


def _build_first_day_features(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per feed user with their first-day features and the ``returned`` label."""
    daily_activity = (
        with_day(filter_valid_events(union_event_counts(feed, messages)))
        .groupBy("user_id", "day")
        .agg(
            *sum_columns(EVENT_COUNT_COLUMNS),
            (seconds_between(F.min("time"), F.max("time")) / 60).alias(
                "minutes_active"
            ),
            F.max(F.col("source").eqNullSafe("ads").cast("double")).alias("from_ads"),
        )
        .filter(F.col("feed_rows") > 0)
    )
    window = series_window(["user_id"], "day")
    has_returned = F.datediff(F.lead("day").over(window), "day") <= RETURN_WINDOW_DAYS
    return (
        daily_activity.withColumns(
            {
                "returned": F.when(has_returned, 1).otherwise(0),
                "number": F.row_number().over(window),
            }
        )
        .filter(F.col("number") == 1)
        .withColumns(
            {name: F.log1p(name) for name in (*EVENT_COUNT_COLUMNS, "minutes_active")}
        )
        .select("user_id", F.col("day").alias("start_day"), "returned", *FEATURES)
    )
