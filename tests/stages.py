"""Context managers that capture Spark stage metrics for a block of code."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


@contextlib.contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts.extend(stage.numTasks for stage in stages if stage)


@contextlib.contextmanager
def rows_read_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input row count of each stage in the block.

    Stages are tracked by ID because a streaming query runs its micro-batches in its own job group.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    row_counts = []
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    yield row_counts
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    row_counts.extend(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )
