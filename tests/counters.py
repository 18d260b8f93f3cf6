"""Count the rows that Spark reads and shuffles within a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class RowCounts:
    read: int = 0
    shuffled: int = 0


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[RowCounts]:
    """Yield row counts for all Spark jobs started in the block. Counts are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = RowCounts()
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: long-running sessions evict skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            counts.read += stage.inputRecords()
            counts.shuffled += stage.shuffleWriteRecords()
