"""Reconciliation of outbox messages against delivery receipts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import timestamp_literal
from tallywatch.sources.schemas import MESSAGE_KEY

GRACE_PERIOD = timedelta(minutes=30)


def audit_deliveries(
    outbox: DataFrame,
    receipts: DataFrame,
    now: datetime,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Count outbox entries, deliveries and failures per message in either table; add ``status``.

    The status is the first that applies: ``unexpected`` (never queued), ``duplicate``,
    ``delivered``, ``pending`` (due for less than ``grace_period``) or ``lost``. Identical receipts
    are deduplicated. The tables are unioned and aggregated rather than joined, so null keys match
    and a message stuck in a retry loop does not become a hot key.
    """
    outbox_entries = outbox.select(*MESSAGE_KEY, F.lit(True).alias("is_entry"))
    attempts = receipts.select(*MESSAGE_KEY, "delivered_at", "outcome").distinct()
    is_delivered = F.col("outcome").eqNullSafe("delivered")
    delivery_count = F.col("deliveries")
    status = (
        F.when(F.col("queued") == 0, "unexpected")
        .when(delivery_count > 1, "duplicate")
        .when(delivery_count == 1, "delivered")
        .when(F.col("report_ts") > timestamp_literal(now - grace_period), "pending")
        .otherwise("lost")
    )
    return (
        outbox_entries.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.count("is_entry").alias("queued"),
            F.count_if(is_delivered).alias("deliveries"),
            F.count_if(F.isnull("is_entry") & ~is_delivered).alias("failures"),
            F.min(F.when(is_delivered, F.col("delivered_at"))).alias(
                "first_delivered_at"
            ),
        )
        .withColumn("status", status)
    )
