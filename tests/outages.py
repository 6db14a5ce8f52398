"""Simulate executor loss in a single-executor Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from tillworks.session import temporary_settings


def run_with_shuffle_loss(spark: SparkSession, compute: Callable[[], list]) -> list:
    """Return the result of a run with stage retries. A short run may finish before the fault and is then rerun."""
    for _ in range(20):
        with _inject_shuffle_loss(spark) as retried_stages:
            result = compute()
        if retried_stages:
            return result
    raise AssertionError("no stage had to run again")


@contextmanager
def _inject_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job, while a stage is partially complete.

    Yields the set of retried stage IDs. Stages get more tasks than there are cores, so that
    some tasks read the original shuffle output and others read the recomputed output.
    """
    sc = spark.sparkContext
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()
    stop_event = Event()
    affected_jobs = set()
    retried_stages = set()
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(2 * sc.defaultParallelism + 1),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def inject_faults() -> None:
        while not stop_event.wait(0.002):
            active_jobs = set(status_tracker.getActiveJobsIds())
            stages = list(
                filter(
                    None,
                    map(
                        status_tracker.getStageInfo, status_tracker.getActiveStageIds()
                    ),
                )
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            if active_jobs - affected_jobs and any(
                0 < stage.numCompletedTasks < stage.numTasks for stage in stages
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.update(active_jobs)

    with temporary_settings(spark, shuffle_settings), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield retried_stages
        finally:
            stop_event.set()
    future.result()
