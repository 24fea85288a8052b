"""Collect Spark metrics for a block of code: rows read, shuffled and written, and task count."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Cost:
    read: int = 0
    shuffled: int = 0
    written: int = 0
    tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Yield a ``Cost`` that is populated on exit with the metrics of all stages started in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    cost = Cost()

    def get_next_job_id() -> int:
        return jvm_context.dagScheduler().nextJobId()

    first_job_id = get_next_job_id()
    yield cost
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage_id
        for job_id in range(first_job_id, get_next_job_id())
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
        cost.read += metrics.inputRecords()
        cost.shuffled += metrics.shuffleWriteRecords()
        cost.written += metrics.outputRecords()
        cost.tasks += metrics.numCompleteTasks()
