"""Verify that jobs with shuffles return the same rows when shuffle outputs are lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from evenhand.llm import queries
from tests.helpers import simulate_executor_loss

JOBS_BETWEEN_LOSSES = 4


@contextmanager
def repeated_losses(spark):
    """Simulate executor loss every few Spark jobs, while a job is active. Yield the IDs of the affected jobs."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = []

    def inject_failures():
        while not stop_event.wait(0.005):
            job_id = max(tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_jobs or job_id >= affected_jobs[-1] + JOBS_BETWEEN_LOSSES
            ):
                simulate_executor_loss(spark)
                affected_jobs.append(job_id)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "job",
    [
        queries.find_secrets,
        queries.remove_repeated_line_runs,
        queries.shard_by_metadata,
        queries.mix_to_target_weights,
        queries.remove_repeated_substrings,
        queries.link_near_duplicates,
        queries.mark_near_duplicates,
        queries.align_tokenizers,
    ],
)
def test_lost_shuffle_outputs_do_not_change_results(spark, data_root, job):
    folder = str(data_root / "sf0.001")
    expected = sorted(job(spark, folder).collect())
    with repeated_losses(spark) as affected_jobs:
        actual = sorted(job(spark, folder).collect())
    assert len(affected_jobs) > 1 and actual == expected
