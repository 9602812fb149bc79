"""Fault injection that simulates executor loss in local mode."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor


def run_with_shuffle_loss(spark, action):
    """Run ``action()`` and return its result, dropping all shuffle output once during each job."""
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    faulted_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not future.done():
            if new_job_ids := set(tracker.getActiveJobsIds()) - faulted_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                faulted_job_ids |= new_job_ids
            time.sleep(0.02)
    result = future.result()
    jobs = filter(None, map(tracker.getJobInfo, faulted_job_ids))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no stage had to be run again"
    return result
