"""Multivariate anomaly detection for 15-minute buckets whose individual metrics look normal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.anomaly import (
    IQR_MULTIPLIER,
    FLOAT_TOLERANCE,
    filter_alerts,
    iqr_anomaly,
)
from tallywatch.operators.metrics import (
    APP_METRICS,
    aggregate_slice_bucket_metrics,
    with_bucket,
)
from tallywatch.operators.series import unpivot_metrics
from tallywatch.operators.tallies import DIMENSIONS, SLICE_KEYS, union_event_counts
from tallywatch.storage import materialize

# CTR is the ratio of two of these metrics, so it is redundant as a feature.
FEATURE_METRICS = tuple(name for name in APP_METRICS if name != "ctr")
# Added to every variance to keep the covariance invertible when a metric is constant in a slice.
RIDGE = 0.05
# Weight of the pooled covariance in each slice's estimate, as an equivalent number of buckets.
PRIOR_BUCKETS = 5


def joint_metric_anomalies(
    feed: DataFrame,
    messages: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return the multivariate outlier buckets in which none of the six metrics is an IQR outlier.

    Each slice is modelled by the mean and covariance of the square roots of its counts, which have
    similar variance by day and by night. A bucket is an outlier if its Mahalanobis ``distance``
    exceeds ``threshold``, defined as ``Q3 + iqr_multiplier * IQR`` of the slice's distances. The
    model is fitted once, then refitted without the outliers from the first fit. ``odd_metric`` is
    the count with the largest standardized residual given the other counts.

    The ``total`` slice covers the whole app. Every slice is scored: the fewer buckets it has, the
    more its covariance is shrunk towards the pooled covariance of all slices.
    """
    events = with_bucket(union_event_counts(feed, messages)).withColumn(
        "total", F.lit("all")
    )
    buckets = materialize(
        aggregate_slice_bucket_metrics(events, ["total", *dimensions]), "buckets"
    )
    is_outlier = F.col("distance") > F.col("threshold")
    inliers = _score_buckets(buckets, _fit_gaussians(buckets), iqr_multiplier).filter(
        ~is_outlier
    )
    outliers = _score_buckets(buckets, _fit_gaussians(inliers), iqr_multiplier).filter(
        is_outlier
    )

    series = unpivot_metrics(buckets, [*SLICE_KEYS, "ts"], APP_METRICS).filter(
        F.isnotnull("value")
    )
    iqr_alerts = filter_alerts(
        iqr_anomaly(series, keys=[*SLICE_KEYS, "metric"], slack=FLOAT_TOLERANCE)
    )
    return outliers.join(iqr_alerts, [*SLICE_KEYS, "ts"], "left_anti")


def _fit_gaussians(buckets: DataFrame) -> DataFrame:
    """Estimate each slice's mean (``centre``) and flattened inverse covariance (``precision``)."""
    sqrt_counts = [F.sqrt(name) for name in FEATURE_METRICS]
    size = len(FEATURE_METRICS)
    index_pairs = [sorted(divmod(index, size)) for index in range(size * size)]
    slice_stats = materialize(
        buckets.groupBy(*SLICE_KEYS).agg(
            (F.count("*") / (F.count("*") + PRIOR_BUCKETS)).alias("trust"),
            F.array(*map(F.avg, sqrt_counts)).alias("centre"),
            F.array(
                *(F.covar_pop(sqrt_counts[i], sqrt_counts[j]) for i, j in index_pairs)
            ).alias("covariance"),
        ),
        "patterns",
    )
    weight = F.col("trust")
    covariance = F.col("covariance")
    pooled = slice_stats.agg(
        *(
            F.sum(weight * covariance[n]) / F.sum(weight)
            for n in range(len(index_pairs))
        )
    )
    shrunk = (
        weight * covariance[n] + (1 - weight) * (pooled_cov or 0.0) + RIDGE * (i == j)
        for n, ((i, j), pooled_cov) in enumerate(zip(index_pairs, pooled.first()))
    )
    return slice_stats.select(
        *SLICE_KEYS,
        "centre",
        invert_symmetric(F.array(*shrunk), size).alias("precision"),
    )


def _score_buckets(
    buckets: DataFrame, gaussians: DataFrame, iqr_multiplier: float
) -> DataFrame:
    size = len(FEATURE_METRICS)
    precision = F.col("precision")
    deviations = {
        f"offset_{i}": F.sqrt(name) - F.col("centre")[i]
        for i, name in enumerate(FEATURE_METRICS)
    }
    weighted_deviations = {
        f"strain_{i}": sum(
            precision[i * size + j] * F.col(name) for j, name in enumerate(deviations)
        )
        for i in range(size)
    }
    squared_distance = sum(
        F.col(dev) * F.col(weighted)
        for dev, weighted in zip(deviations, weighted_deviations)
    )
    standardized_residuals = (
        F.struct(
            F.abs(weighted) / F.sqrt(precision[i * size + i]), F.lit(name).alias("name")
        )
        for i, (weighted, name) in enumerate(zip(weighted_deviations, FEATURE_METRICS))
    )
    quartiles = F.col("quartiles")
    slice_window = Window.partitionBy(*SLICE_KEYS)
    return (
        buckets.join(gaussians, list(SLICE_KEYS))
        .withColumns(deviations)
        .withColumns(weighted_deviations)
        .select(
            *buckets.columns,
            F.greatest(*standardized_residuals)["name"].alias("odd_metric"),
            F.sqrt(F.abs(squared_distance)).alias("distance"),
        )
        .withColumn(
            "quartiles", F.percentile("distance", [0.25, 0.75]).over(slice_window)
        )
        .withColumn(
            "threshold", quartiles[1] + iqr_multiplier * (quartiles[1] - quartiles[0])
        )
        .drop("quartiles")
    )


def invert_symmetric(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix stored as a flat array in row-major order.

    Applying the sweep operator once to every pivot yields the negated inverse (Goodnight, "A
    tutorial on the SWEEP operator", 1979).
    """

    def sweep(entries: Column, k: Column) -> Column:
        def update_entry(entry: Column, index: Column) -> Column:
            row = F.floor(index / size)
            column = index % size
            pivot = entries[k * size + k]
            return (
                F.when((row == k) & (column == k), -1 / pivot)
                .when((row == k) | (column == k), entry / pivot)
                .otherwise(
                    entry - entries[row * size + k] * entries[k * size + column] / pivot
                )
            )

        return F.transform(entries, update_entry)

    pivots = F.sequence(F.lit(0), F.lit(size - 1))
    return F.transform(F.aggregate(pivots, matrix, sweep), lambda entry: -entry)
