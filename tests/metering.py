"""Collect input and shuffle metrics for a block of code from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Total input rows and shuffle rows written, plus the per-task maximum of shuffle rows read and input bytes."""

    scanned: int = 0
    shuffled: int = 0
    largest_task: int = 0
    largest_read_bytes: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Collect metrics for the jobs this thread starts in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    workload = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield workload
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for task_metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if task_metrics.isDefined():
                workload.scanned += task_metrics.get().inputMetrics().recordsRead()
                workload.shuffled += (
                    task_metrics.get().shuffleWriteMetrics().recordsWritten()
                )
                workload.largest_task = max(
                    workload.largest_task,
                    task_metrics.get().shuffleReadMetrics().recordsRead(),
                )
                workload.largest_read_bytes = max(
                    workload.largest_read_bytes,
                    task_metrics.get().inputMetrics().bytesRead(),
                )
