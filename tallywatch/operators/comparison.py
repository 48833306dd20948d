"""Week-over-week and month-over-month comparisons of daily metrics.

Baseline days are looked up by exact date. A missing baseline gives null, with no fallback day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import pct_change, round_half_even
from tallywatch.functions.times import day_offset
from tallywatch.operators.filters import (
    KPI_OFFSETS,
    NEW_USER_OFFSETS,
    filter_offset_days,
    filter_cohort_offset_days,
)
from tallywatch.operators.metrics import KPIS, daily_kpis, with_day
from tallywatch.operators.series import series_window, unpivot_metrics
from tallywatch.operators.tallies import (
    SLICE_KEYS,
    union_event_counts,
    aggregate_per_user_and_slice,
)

CHANGE_COLUMNS = ("pct_vs_week", "pct_vs_month")
REPORTED_SOURCES = ("ads", "organic")


def new_user_metric_name(source: str) -> str:
    return f"new_users_{source}"


def compare_days(
    daily: DataFrame,
    metrics: Sequence[str],
    as_of: date,
    offsets: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one ``(metric, value, pct_vs_week, pct_vs_month)`` row per metric and ``keys``.

    ``offsets`` give the report day and its two baselines, in days before ``as_of``. Without keys,
    every metric gets a row even if ``daily`` is empty. With keys, only the groups present on the
    report day are returned.
    """
    _validate_offsets(offsets)
    day_conditions = [F.col("day") == day_offset(as_of, offset) for offset in offsets]

    def build_comparison(metric: str) -> Column:
        value, *baselines = (
            F.max(F.when(is_day, F.col(metric).cast("double")))
            for is_day in day_conditions
        )
        changes = (
            pct_change(value, baseline).alias(name)
            for name, baseline in zip(CHANGE_COLUMNS, baselines)
        )
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"), *changes)

    comparisons = daily.groupBy(*keys).agg(
        F.array(*map(build_comparison, metrics)).alias("rows"),
        F.bool_or(day_conditions[0]).alias("reported"),
    )
    return (comparisons.filter("reported") if keys else comparisons).select(
        *keys, F.inline("rows")
    )


def kpi_period_comparison(
    daily: DataFrame, as_of: date, offsets: Sequence[int] = KPI_OFFSETS
) -> DataFrame:
    """Compare the five KPIs with their baselines, rounding only the results to two decimals."""
    return _round_comparison(compare_days(daily, KPIS, as_of, offsets))


def new_user_comparison(
    new_users: DataFrame,
    as_of: date,
    offsets: Sequence[int] = NEW_USER_OFFSETS,
    sources: Sequence[str] = REPORTED_SOURCES,
) -> DataFrame:
    """Compare new users per source with their baselines, as ``new_users_<source>`` metrics."""
    counts = {
        new_user_metric_name(source): F.when(
            F.col("source") == source, F.col("new_users")
        )
        for source in sources
    }
    daily = filter_cohort_offset_days(new_users, as_of, offsets).withColumnRenamed(
        "start_day", "day"
    )
    return _round_comparison(
        compare_days(daily.withColumns(counts), list(counts), as_of, offsets)
    )


def kpi_comparison_by_slice(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    offsets: Sequence[int] = KPI_OFFSETS,
) -> DataFrame:
    """Compute the unrounded KPI comparison for each gender, OS and age seen on the report day."""
    events = union_event_counts(
        *(filter_offset_days(df, as_of, offsets) for df in (feed, messages))
    )
    daily = daily_kpis(
        aggregate_per_user_and_slice(with_day(events), "day"), *SLICE_KEYS, "day"
    )
    return compare_days(daily, KPIS, as_of, offsets, SLICE_KEYS)


def changes_over_time(
    series: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
    offsets: Sequence[int],
) -> DataFrame:
    """Add both unrounded percentage changes, treating each daily row as the report day."""
    _validate_offsets(offsets)
    window = series_window(keys, F.unix_date(day_col))
    changes = {}
    for name, offset in zip(CHANGE_COLUMNS, offsets[1:]):
        relative_offset = offsets[0] - offset
        changes[name] = pct_change(
            value_col,
            F.max(value_col).over(
                window.rangeBetween(relative_offset, relative_offset)
            ),
        )
    return series.withColumns(changes)


def kpi_comparison_history(
    daily: DataFrame, offsets: Sequence[int] = KPI_OFFSETS
) -> DataFrame:
    """Compute the KPI comparison for every day in ``daily``."""
    series = unpivot_metrics(daily, ["day"], KPIS)
    return changes_over_time(series, ["metric"], "day", "value", offsets)


def _round_comparison(comparison: DataFrame) -> DataFrame:
    return comparison.withColumns(
        {name: round_half_even(name, 2) for name in ("value", *CHANGE_COLUMNS)}
    )


def _validate_offsets(offsets: Sequence[int]) -> None:
    if len(offsets) != 1 + len(CHANGE_COLUMNS):
        raise ValueError(
            f"expected the reported day and its two bases, got offsets {offsets}"
        )
