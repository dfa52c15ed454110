"""Collect shuffle and output metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of I/O metrics for the Spark jobs run inside the block.

    `shuffled_rows`, `shuffled_bytes` and `written_bytes` are populated only after the block exits.
    """
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = status_store.lastStageAttempt(stage_id)
        totals["shuffled_rows"] += attempt.shuffleWriteRecords()
        totals["shuffled_bytes"] += attempt.shuffleWriteBytes()
        totals["written_bytes"] += attempt.outputBytes()
