"""Join and materialization helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.session import SHUFFLE_PARTITIONS, overridden
from tallywatch.storage import materialize

BROADCAST_BYTES = 64 << 20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 64
# Maximum number of duplicate rows that may share a join key, and therefore a task.
MAX_SALT_BUCKETS = 64
ID_BUCKETS = 4096


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to shared storage and let Spark clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def keyed(docs: DataFrame) -> DataFrame:
    """Pack each row with ``pack_row``, alongside its ``text`` and a ``document`` join key.

    The key is never null or skewed. Its ``version`` field distinguishes different texts with the
    same id. For a hot id (including null), its ``serial`` field also distinguishes duplicate rows:
    every row in that id's hash bucket gets a unique number, which is materialized so that it stays
    stable across task retries.
    """

    def add_key(df: DataFrame, serial: Column) -> DataFrame:
        key = F.struct(
            "doc_id", F.xxhash64("text").alias("version"), serial.alias("serial")
        )
        return pack_row(df, key.alias("document"), F.col("text"))

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    default_serial = F.lit(0).cast("long")
    skewed_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > MAX_SALT_BUCKETS)
    )
    skewed_buckets = skewed_ids.agg(F.collect_set(bucket)).first()[0]
    if not skewed_buckets:
        return add_key(docs, default_serial)
    is_skewed = bucket.isin(skewed_buckets)
    numbered_df = store(
        add_key(docs.filter(is_skewed), F.monotonically_increasing_id()), "numbered"
    )
    return add_key(docs.filter(~is_skewed), default_serial).union(numbered_df)


def salt(df: DataFrame, salt_by: Column | str) -> Column:
    """Return a salt column with one bucket per shuffle partition, deterministic across retries."""
    return F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df))).alias("salt")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    can_broadcast: bool,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed on ``key``, with ``lookup_df``.

    Uses a broadcast join if the caller has measured the lookup table and set ``can_broadcast``.
    Otherwise ``df`` is salted, and each lookup row is replicated only to the salt buckets that
    occur for its key.
    """
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), key, how)
    salted_df = df.withColumn("salt", salt(df, salt_by))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def pack_row(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending ``result_cols`` by name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in (result_cols or {}).items()}
    return df.select(*columns.values())
