"""Helpers for creating and sharing a Spark session. The library works with any session."""

from __future__ import annotations

import contextlib
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_PARTITION = 1_000_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only when not already set in the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming metrics keep one state row per user, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_OVERRIDE_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallywatch").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextlib.contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes these blocks across threads."""
    with _OVERRIDE_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count for a shuffle that adaptive query execution cannot coalesce.

    Scales with the row count from one partition per core, capped at the session's shuffle
    partition setting.
    """
    spark = dfs[0].sparkSession
    max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    cores = spark.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    return min(
        max_partitions, max(cores, sum(df.count() for df in dfs) // ROWS_PER_PARTITION)
    )


def spread_for_fan_out(rows: DataFrame, fanned_out: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` before a step that outputs up to ``fanned_out`` rows.

    Adaptive query execution sizes tasks by compressed input bytes, not by output size. Scaling the
    partition count with the output row count keeps per-task memory stable.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(cores, math.ceil(fanned_out / ROWS_PER_PARTITION)), *keys
    )


def run_concurrently(spark: SparkSession, job: Callable, *iterables: Iterable) -> list:
    """Map ``job`` over ``iterables`` in threads so that independent Spark jobs can use idle cores.

    Each job inherits the caller's job group and scheduler pool. All jobs finish before any
    exception is raised.
    """
    with ThreadPoolExecutor() as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(job), *args)
            for args in zip(*iterables, strict=True)
        ]
    return [future.result() for future in futures]
