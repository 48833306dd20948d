"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.session import estimate_num_partitions

SALT_COLUMN = "_salt"
MAX_SALT_BUCKETS = 1000
MERGE_GROUPS = 256


def find_frequent_keys(
    df: DataFrame, key: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find non-null keys with at least ``min_share`` of their group's rows in one sketch pass.

    There are no false negatives, no key below half the threshold is reported, and the error in
    ``estimated_rows`` is less than a quarter of the threshold. Partial sketches are merged in two
    stages, so no single task has to read a sketch from every file of the table.
    """
    # A frequent-items sketch with m counters has a count error of at most 3.5 / m of the rows.
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        df.filter(F.isnotnull(key))
        .withColumn("_part", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(*by, "_part")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{key}`, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy(*by, F.lit(True).alias("has_rows")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    frequent_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketches.select(
        *by, frequent_items.alias(key, "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))


@dataclass(frozen=True)
class KeySalter:
    """Salts the hot values of a large table's join ``key`` to spread them across partitions.

    The lookup side, which has one row per key, is replicated only for the hot keys. Adaptive query
    execution cannot handle the skew when a join input is already partitioned, as with an aggregation
    result or a cached table. If there are no hot keys, both sides are left unchanged.
    """

    key: str
    hot_keys: tuple[int, ...]
    parts: int

    @classmethod
    def detect(cls, df: DataFrame, key: str) -> KeySalter:
        """Build a salter for the keys that account for at least one partition's share of ``df``.

        At most ``2 * MAX_SALT_BUCKETS`` keys are collected, regardless of table size.
        """
        num_salt_buckets = min(estimate_num_partitions(df), MAX_SALT_BUCKETS)
        hot_key_rows = find_frequent_keys(df, key, 1 / num_salt_buckets).collect()
        return cls(key, tuple(row[key] for row in hot_key_rows), num_salt_buckets)

    @property
    def columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [self.key, SALT_COLUMN] if self.hot_keys else [self.key]

    def spread(self, large_df: DataFrame) -> DataFrame:
        """Salt the large side. The salt is a hash of the row, so task retries are deterministic."""
        return self._salted(
            large_df, self._if_hot(F.pmod(F.xxhash64(*large_df.columns), self.parts))
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Salt the lookup side, replicating each hot key's row once per salt value."""
        return self._salted(
            lookup_df, F.explode(F.sequence(F.lit(0), self._if_hot(self.parts - 1)))
        )

    def join(
        self, large_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt and join both sides. Unmatched rows can only be preserved from the large side."""
        return (
            self.spread(large_df)
            .join(self.replicate(lookup_df), self.columns, how)
            .drop(SALT_COLUMN)
        )

    def _if_hot(self, value: Column | int) -> Column:
        return (
            F.when(F.col(self.key).isin(list(self.hot_keys)), value)
            .otherwise(0)
            .cast("int")
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn(SALT_COLUMN, salt) if self.hot_keys else df


def salted_join(
    large_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``large_df`` to ``lookup_df``, salting the hot keys.

    ``large_df`` should have distinct rows, and ``lookup_df`` one row per ``key``.
    """
    return KeySalter.detect(large_df, key).join(large_df, lookup_df, how)
