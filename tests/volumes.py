"""Measure the shuffle, spill and task counts of Spark actions using stage metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from shelfline.session import new_id

STAGE_METRICS = (
    "shuffleWriteBytes",
    "shuffleWriteRecords",
    "diskBytesSpilled",
    "numCompleteTasks",
)


@contextmanager
def moved(spark) -> Iterator[Counter]:
    """Yield a counter that, on exit, holds `STAGE_METRICS` summed over the stages the block ran."""
    sc = spark.sparkContext
    job_group_id = new_id()
    totals = Counter()
    sc.setJobGroup(job_group_id, "measured")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(
        status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group_id)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if status_tracker.getStageInfo(stage_id):
            attempt = status_store.lastStageAttempt(stage_id)
            totals.update(
                {metric: getattr(attempt, metric)() for metric in STAGE_METRICS}
            )
