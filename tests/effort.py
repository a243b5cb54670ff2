"""Collect task metrics for a block of code from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@dataclass
class ExecutionMetrics:
    """Total shuffle records written, and total peak execution memory of tasks that wrote files."""

    shuffled_rows: int = 0
    writing_memory: int = 0


@contextmanager
def effort_of(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect execution metrics for the block, with automatic broadcast joins disabled."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    assert jobs
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = status_store.lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        if stage.outputRecords():
            metrics.writing_memory += stage.peakExecutionMemory()
