"""Exact quantiles for groups too large for one task."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.storage import materialize


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int = 2**20
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group, ignoring nulls.

    For an even number of values, the median is the mean of the middle two.
    """
    return exact_quantiles(df, keys, value_col, {"median": 0.5}, bin_width=bin_width)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    copies: str | None = None,
    bin_width: int = 2**20,
) -> DataFrame:
    """Compute linearly interpolated quantiles of an integer column per group, ignoring nulls.

    The result has one column per entry in ``probabilities``. ``copies`` optionally names a
    frequency weight column; without it, each row counts once.

    The built-in percentile loads a whole group into one task's memory. This function first builds a
    histogram to find the bins containing the target ranks, then counts individual values only in
    those bins. A task sorts one row per bin of a group, or at most ``bin_width`` rows, regardless
    of group size.
    """
    binned_values = df.filter(F.isnotnull(value_col)).select(
        F.struct(*keys).alias("group"),
        F.call_function("div", F.col(value_col), F.lit(bin_width)).alias("bin"),
        F.col(value_col).alias("value"),
        (F.col(copies) if copies else F.lit(1)).alias("count"),
    )
    count_agg = F.sum("count").alias("count")
    group_window = Window.partitionBy("group")
    positions = {
        name: probability * (F.col("size") - 1)
        for name, probability in probabilities.items()
    }
    target_ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins = (
        binned_values.groupBy("group", "bin")
        .agg(count_agg)
        .withColumn("below", _count_preceding(group_window.orderBy("bin")))
        .withColumn("size", F.sum("count").over(group_window))
        .filter(functools.reduce(operator.or_, map(_contains_rank, target_ranks)))
        .drop("count")
    )
    ranked_values = (
        binned_values.join(materialize(target_bins, "wanted-bins"), ["group", "bin"])
        .groupBy(*target_bins.columns, "value")
        .agg(count_agg)
        .withColumn(
            "below",
            F.col("below")
            + _count_preceding(Window.partitionBy("group", "bin").orderBy("value")),
        )
    )

    def interpolate(position: Column) -> Column:
        bounds = (
            F.when(_contains_rank(round_fn(position)), F.col("value"))
            for round_fn in (F.floor, F.ceil)
        )
        lower, upper = (F.max(bound).cast("double") for bound in bounds)
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantiles = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return (
        ranked_values.groupBy("group").agg(*quantiles).select("group.*", *probabilities)
    )


def _count_preceding(window: Window) -> Column:
    return F.sum("count").over(window) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    """Check whether the zero-based ``rank`` is in the row's range ``[below, below + count)``."""
    return (rank >= F.col("below")) & (rank < F.col("below") + F.col("count"))
