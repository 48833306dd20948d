"""Statistical significance of KPI changes relative to between-user variance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.numbers import ctr, total
from tallywatch.operators.acquisition import filter_valid_events
from tallywatch.operators.metrics import KPIS, with_day
from tallywatch.operators.tallies import union_event_counts, aggregate_per_user
from tallywatch.session import spread_for_fan_out
from tallywatch.storage import materialize

# A change must exceed its threshold by this margin, so rounding error cannot flip the result.
FLOAT_TOLERANCE = 1e-9


def kpi_change_significance(
    feed: DataFrame,
    messages: DataFrame,
    lags: Sequence[int] = (7, 28),
    z_critical: float = 1.96,
) -> DataFrame:
    """Test each KPI's ``change`` over each of ``lags`` days against ``z_critical`` standard errors.

    The test is paired: a KPI is a sum of one term per user, and the variance of its change is the
    sum of the squared per-user differences. CTR is a ratio, so its terms come from the delta
    method. Only days on which both products have events from known users are compared.
    """
    user_counts = materialize(
        aggregate_per_user(
            with_day(filter_valid_events(union_event_counts(feed, messages))), "day"
        ),
        "users",
    )
    daily_totals = (
        user_counts.groupBy("day")
        .agg(
            ctr(total("likes"), total("views")).alias("day_ctr"),
            total("views").alias("day_views"),
            ((total("feed_rows") > 0) & (total("message_rows") > 0)).alias("has_both"),
        )
        .filter("has_both")
    )
    kpi_terms = {
        "dau": F.sign("feed_rows"),
        "views": F.col("views"),
        "likes": F.col("likes"),
        "ctr": F.try_divide(
            F.col("likes") - F.col("day_ctr") * F.col("views"), "day_views"
        ),
        "messages": F.col("message_rows"),
    }

    def build_comparison_side(lag: int, sign: int) -> Column:
        later_day = F.date_add("day", 0 if sign > 0 else lag)
        return F.struct(
            later_day.alias("later"), F.lit(lag).alias("lag"), F.lit(sign).alias("sign")
        )

    comparison_sides = F.inline(
        F.array(*(build_comparison_side(lag, sign) for lag in lags for sign in (1, -1)))
    )
    sign = F.col("sign")
    daily_totals = materialize(daily_totals, "days")
    # The date range bounds both the size of the broadcast table and the number of rows per user.
    change_stats = (
        user_counts.join(F.broadcast(daily_totals), "day")
        .transform(spread_for_fan_out, 2 * len(lags) * user_counts.count(), "user_id")
        .select("*", comparison_sides)
        .groupBy("user_id", "later", "lag")
        .agg(
            *(F.sum(sign * kpi_terms[name].cast("double")).alias(name) for name in KPIS)
        )
        .groupBy("later", "lag")
        .agg(
            *(
                F.array(F.sum(name), F.sqrt(F.sum(F.col(name) ** 2))).alias(name)
                for name in KPIS
            )
        )
    )
    valid_day_pairs = (
        daily_totals.select("day_ctr", comparison_sides)
        .groupBy("later", "lag")
        .agg(
            F.count("*").alias("days"),
            F.when(F.count("day_ctr") == 2, F.sum(sign * F.col("day_ctr"))).alias(
                "ctr_change"
            ),
        )
        .filter(F.col("days") == 2)
    )
    ctr_stats = F.when(
        F.isnotnull("ctr_change"), F.array("ctr_change", F.col("ctr")[1])
    )
    change = F.col("test")[0]
    std_error = F.col("test")[1]
    return (
        change_stats.join(valid_day_pairs, ["later", "lag"])
        .withColumn("ctr", ctr_stats)
        .unpivot(["later", "lag"], list(KPIS), "metric", "test")
        .select(
            F.col("later").alias("day"),
            F.date_sub("later", F.col("lag")).alias("base_day"),
            "metric",
            change.alias("change"),
            std_error.alias("std_error"),
            (F.abs(change) > z_critical * std_error + FLOAT_TOLERANCE).alias(
                "significant"
            ),
        )
    )
