"""Replay historical events through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import timestamp_literal
from tallywatch.session import (
    ROWS_PER_PARTITION,
    SHUFFLE_PARTITIONS,
    overridden,
    estimate_num_partitions,
)
from tallywatch.sinks.tables import create_empty_df
from tallywatch.sources.schemas import Schema
from tallywatch.storage import Folder
from tallywatch.streaming.job import StreamingJob, stream_events

DELIVERY_COLUMN = "delivery"
MIN_BATCHES = 3
SAMPLES_PER_BATCH = 1000
# Whether a stream runs an extra no-data micro-batch to emit results closed by the last watermark.
FLUSH_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay(
    job: StreamingJob,
    tables: Sequence[DataFrame],
    cutoffs: Sequence[datetime] | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Run ``job`` over event tables in arrival order and return its output table.

    Batches are split at the arrival times in ``cutoffs``, which default to the result of
    ``compute_arrival_cutoffs``. A watermark advances only between batches, so ``batch_rows`` also
    bounds the state of a job that closes buckets. It defaults to a million rows per state partition.

    An interrupted replay resumes where it stopped when called again. The number of state
    partitions is estimated from the size of the input tables.
    """
    num_partitions = estimate_num_partitions(*tables)
    if cutoffs is None:
        cutoffs = compute_arrival_cutoffs(
            tables, batch_rows or num_partitions * ROWS_PER_PARTITION
        )
    input_folders = [
        _get_input_folder(job, input_index) for input_index in range(len(tables))
    ]
    streams = []
    for events, input_folder in zip(tables, input_folders):
        schema = {
            name: data_type for name, data_type in events.dtypes if name in job.reads
        }
        _stage_batches(events, schema, cutoffs, input_folder)
        streams.append(stream_events(input_folder / "landing", schema))
    for is_last in deliver_batches(input_folders):
        # A query copies the session config at startup.
        with overridden(
            job.output.spark,
            {SHUFFLE_PARTITIONS: num_partitions, FLUSH_SETTING: is_last},
        ):
            query = job.start(*streams)
        query.awaitTermination()
    return job.read()


def compute_arrival_cutoffs(
    tables: Sequence[DataFrame], batch_rows: int
) -> list[datetime]:
    """Return arrival times that split the tables into equal batches of about ``batch_rows`` rows.

    The cutoffs are quantiles of a sample, chosen for at least three batches. Rows with the same
    arrival time stay in the same batch.
    """
    arrivals = functools.reduce(
        DataFrame.union, (df.select("arrived_at") for df in tables)
    )
    num_rows = arrivals.count()
    num_batches = max(math.ceil(num_rows / batch_rows), MIN_BATCHES)
    sample = arrivals.sample(
        min(SAMPLES_PER_BATCH * num_batches / max(num_rows, 1), 1.0), seed=0
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = sample.agg(
        F.percentile_approx("arrived_at", probabilities, 50 * num_batches)
    ).first()[0]
    return sorted(set(cutoffs or ()))


def get_landing_folder(job: StreamingJob, input_index: int = 0) -> Folder:
    """Return the folder where live input files must land to continue from the replayed state."""
    return _get_input_folder(job, input_index) / "landing"


def deliver_batches(input_folders: Sequence[Folder]) -> Iterator[bool]:
    """Move each ``waiting/delivery=<n>`` folder to ``landing``, and yield whether it is the last.

    The caller runs its stream between moves, so the stream never sees a partial batch. If no
    batches are pending, yield once so that the stream still runs.
    """
    pending_batches = {
        int(name.removeprefix(f"{DELIVERY_COLUMN}="))
        for input_folder in input_folders
        for name in (input_folder / "waiting").names()
        if name.startswith(f"{DELIVERY_COLUMN}=")
    }
    for batch_number in sorted(pending_batches):
        for input_folder in input_folders:
            batch_folder = input_folder / f"waiting/{DELIVERY_COLUMN}={batch_number}"
            if batch_folder.exists():
                batch_folder.move_to(
                    (input_folder / "landing").create()
                    / f"{DELIVERY_COLUMN}_{batch_number}"
                )
        yield batch_number == max(pending_batches)
    if not pending_batches:
        yield True


def _stage_batches(
    events: DataFrame, schema: Schema, cutoffs: Sequence[datetime], input_folder: Folder
) -> None:
    """Stage the ``schema`` columns once, partitioned by batch number, without a shuffle."""
    if input_folder.has("_staged"):
        # The last run may have stopped just before the flush, and only a new file triggers a batch.
        create_empty_df(input_folder.spark, schema).write.mode("append").parquet(
            (input_folder / "landing").path
        )
        return
    batched = events.select(
        *schema, _assign_batch_number(cutoffs).alias(DELIVERY_COLUMN)
    )
    batched.write.partitionBy(DELIVERY_COLUMN).mode("overwrite").parquet(
        (input_folder / "waiting").path
    )
    input_folder.mark("_staged")


def _assign_batch_number(cutoffs: Sequence[datetime], first_batch: int = 1) -> Column:
    """Return each row's batch number, using a binary search over the ascending ``cutoffs``."""
    if not cutoffs:
        return F.lit(first_batch)
    middle = len(cutoffs) // 2
    earlier = _assign_batch_number(cutoffs[:middle], first_batch)
    later = _assign_batch_number(cutoffs[middle + 1 :], first_batch + middle + 1)
    return F.when(
        F.col("arrived_at") < timestamp_literal(cutoffs[middle]), earlier
    ).otherwise(later)


def _get_input_folder(job: StreamingJob, input_index: int) -> Folder:
    return job.folder / f"replay/input_{input_index}"
