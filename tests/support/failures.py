"""Fault injection that simulates executor loss during a running job in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job. Yield a set that is populated with the retried stage IDs on exit."""
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    affected_jobs = set()
    retried_stages = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_jobs.update(new_jobs)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    stage_ids = (
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, affected_jobs))
        for stage_id in job.stageIds
    )
    retried_stages.update(
        info.stageId
        for info in filter(None, map(status_tracker.getStageInfo, stage_ids))
        if info.currentAttemptId
    )
