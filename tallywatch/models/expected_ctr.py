"""Expected CTR for a given audience mix, assuming user behaviour is unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import total
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.filters import DAY, filter_before
from tallywatch.operators.tallies import add_feed_counts
from tallywatch.sources.schemas import FEED_COUNTERS, PROFILE_COLUMNS
from tallywatch.storage import materialize

SEGMENT_KEYS = (*PROFILE_COLUMNS, "source")
AGE_BAND_YEARS = 5


def expected_ctr_model(
    feed: DataFrame, start: date, days: int = 7, prior_views: float = 1000.0
) -> DataFrame:
    """Estimate ``expected_ctr`` per OS, gender, age and source seen in the ``days`` from ``start``.

    The model is trained on the rows before ``start``. Each of the four features adds its marginal
    effect to the overall log-odds of a like. The result is a prior, weighted as ``prior_views``
    views and blended with the segment's own history, which dominates once it is large. A feature
    value with no history has no effect.
    """
    is_train = F.col("time") < timestamp_literal(start)
    counts = (
        add_feed_counts(filter_before(feed, start + days * DAY))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *(
                total(F.when(~is_train, F.col(name))).alias(name)
                for name in FEED_COUNTERS
            ),
            *(
                total(F.when(is_train, F.col(name))).alias(f"past_{name}")
                for name in FEED_COUNTERS
            ),
        )
    )
    segments = materialize(counts, "cells")
    past_views = total("past_views")
    past_likes = F.least(total("past_likes"), past_views)
    base_ctr = F.lit(segments.agg((past_likes + 1) / (past_views + 2)).first()[0])

    features = {name: F.col(name) for name in SEGMENT_KEYS} | {
        "age": F.floor(F.col("age") / AGE_BAND_YEARS)
    }
    scored = segments.filter(F.col("views") > 0)
    log_odds = _log_odds(base_ctr)
    for name, feature in features.items():
        effect = _log_odds(
            _smooth_rate(past_likes, past_views, base_ctr, prior_views)
        ) - _log_odds(base_ctr)
        effects = segments.groupBy(feature.alias("trait")).agg(
            effect.alias(f"{name}_shift")
        )
        scored = scored.join(effects, feature.eqNullSafe(F.col("trait"))).drop("trait")
        log_odds += F.col(f"{name}_shift")

    segment_likes = F.least("past_likes", "past_views")
    prior_ctr = 1 / (1 + F.exp(-log_odds))
    expected = _smooth_rate(segment_likes, F.col("past_views"), prior_ctr, prior_views)
    return scored.select(*SEGMENT_KEYS, *FEED_COUNTERS, expected.alias("expected_ctr"))


def _smooth_rate(
    likes: Column, views: Column, prior_rate: Column, prior_views: float
) -> Column:
    return (likes + prior_rate * prior_views) / (views + prior_views)


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
