"""Anomaly detectors that compare each value in a series with the preceding values.

The input has a ``value`` column, an ordering column and the keys that identify each series. Window
frames are row-based, not time-based: an empty bucket has no row, so the frame extends further back.
Comparisons are strict and are false when a fence is null. A series therefore cannot alert until it
has ``n`` earlier values, and any change after ``n`` equal values triggers an alert.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import abs_deviation
from tallywatch.operators.series import (
    METRIC_KEYS,
    series_window,
    get_latest_row,
    previous_value,
)

IQR_MULTIPLIER = 3
HISTORY_LENGTH = 5

# Prevents floating-point error from triggering alerts when values or fences are not integers.
FLOAT_TOLERANCE = 1e-9

ANOMALY_COLUMNS = ("value", "up", "low", "deviation", "is_alert")


def required_history_length(n: int = HISTORY_LENGTH) -> int:
    """Return the number of preceding values that can affect a row's detection result."""
    return n + n // 2


def rolling_quartiles(
    series: DataFrame,
    n: int = HISTORY_LENGTH,
    keys: Sequence[str] = METRIC_KEYS,
    order_col: str = "ts",
) -> DataFrame:
    """Add interpolated ``q25`` and ``q75`` of the ``n`` preceding values; null if fewer exist."""
    if n < 1:
        raise ValueError(f"the history length must be positive, got {n}")
    window = series_window(keys, order_col)
    history = F.sort_array(
        F.array(*(F.lag("value", k).over(window) for k in range(1, n + 1)))
    )
    sorted_history = F.col("_history")
    # Nulls sort first, so the history is complete if its first element is not null.
    has_full_history = sorted_history[0].isNotNull()
    quartiles = {
        "q25": F.when(has_full_history, _interpolate(sorted_history, 0.25 * (n - 1))),
        "q75": F.when(has_full_history, _interpolate(sorted_history, 0.75 * (n - 1))),
    }
    return (
        series.withColumn("_history", history).withColumns(quartiles).drop("_history")
    )


def iqr_fences(quartiles: DataFrame, a: float | Column = IQR_MULTIPLIER) -> DataFrame:
    """Add ``iqr`` and the unsmoothed fences ``up`` and ``low``, ``a`` IQRs beyond the quartiles."""
    q25, q75 = F.col("q25"), F.col("q75")
    iqr = q75 - q25
    return quartiles.withColumns(
        {"iqr": iqr, "up": q75 + iqr * a, "low": q25 - iqr * a}
    )


def smooth_fences(
    fences: DataFrame,
    n: int = HISTORY_LENGTH,
    causal: bool = False,
    keys: Sequence[str] = METRIC_KEYS,
    order_col: str = "ts",
) -> DataFrame:
    """Smooth each fence with a centred moving average over ``n`` rows, ignoring nulls.

    The latest row has no following rows, so it averages only the first half of the frame. With
    ``causal``, every row uses that half frame, which avoids lookahead and is required for replays.
    """
    frame = series_window(keys, order_col).rowsBetween(
        -(n // 2), 0 if causal else (n - 1) // 2
    )
    return fences.withColumns(
        {fence: F.avg(fence).over(frame) for fence in ("up", "low")}
    )


def outside_fences(slack: float = 0.0) -> Column:
    """Return 1 if ``value`` is more than ``slack`` below ``low`` or above ``up``, else 0."""
    value = F.col("value")
    return F.when(
        (value < F.col("low") - slack) | (value > F.col("up") + slack), 1
    ).otherwise(0)


def iqr_anomaly(
    series: DataFrame,
    a: float | Column = IQR_MULTIPLIER,
    n: int = HISTORY_LENGTH,
    keys: Sequence[str] = METRIC_KEYS,
    order_col: str = "ts",
    slack: float = 0.0,
    causal: bool = True,
) -> DataFrame:
    """Flag values outside the smoothed IQR fences, using one shuffle and one sort.

    Adds the quartiles, the fences, ``is_alert``, and the ``deviation`` from the ``previous`` value.
    """
    quartiles = rolling_quartiles(
        previous_value(series, keys, order_col), n, keys, order_col
    )
    return smooth_fences(
        iqr_fences(quartiles, a), n, causal, keys, order_col
    ).withColumns(
        {
            "deviation": abs_deviation("value", "previous"),
            "is_alert": outside_fences(slack),
        }
    )


def latest_anomaly(
    series: DataFrame,
    a: float = IQR_MULTIPLIER,
    n: int = HISTORY_LENGTH,
    keys: Sequence[str] = METRIC_KEYS,
) -> DataFrame:
    """Return the IQR detection result for the latest row of each series."""
    return get_latest_row(iqr_anomaly(series, a, n, keys), "ts", keys).select(
        *keys, "ts", *ANOMALY_COLUMNS
    )


def sigma_anomaly(
    series: DataFrame,
    a: float | Column = IQR_MULTIPLIER,
    n: int = HISTORY_LENGTH,
    keys: Sequence[str] = METRIC_KEYS,
    order_col: str = "ts",
) -> DataFrame:
    """Flag values more than ``a`` sample standard deviations from the mean of the prior ``n``."""
    frame = series_window(keys, order_col).rowsBetween(-n, -1)
    has_full_history = F.count("value").over(frame) == n
    with_stats = series.withColumns(
        {
            "mean": F.when(has_full_history, F.avg("value").over(frame)),
            "stddev": F.when(has_full_history, F.stddev_samp("value").over(frame)),
        }
    )
    is_outlier = (
        F.abs(F.col("value") - F.col("mean")) > F.col("stddev") * a + FLOAT_TOLERANCE
    )
    return with_stats.withColumn("is_alert", F.when(is_outlier, 1).otherwise(0))


def filter_alerts(scored: DataFrame) -> DataFrame:
    """Keep only the rows flagged as alerts."""
    return scored.filter(F.col("is_alert") == 1)


def _interpolate(sorted_values: Column, position: float) -> Column:
    lower_idx = math.floor(position)
    upper_idx = math.ceil(position)
    if lower_idx == upper_idx:
        return sorted_values[lower_idx]
    return sorted_values[lower_idx] + (
        sorted_values[upper_idx] - sorted_values[lower_idx]
    ) * (position - lower_idx)
