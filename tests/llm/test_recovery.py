"""Tests that stage retries after shuffle data loss do not change job results."""

import pytest

from tests.llm.corpus import sorted_tuples
from tests.outages import run_with_shuffle_loss
from tillworks.llm.jobs import JOBS

SHUFFLING_JOBS = sorted(JOBS.keys() - {"sampled_pieces"})


@pytest.mark.parametrize("name", SHUFFLING_JOBS)
def test_job_returns_same_rows_after_shuffle_loss(spark, corpus_dir, name):
    def run_job():
        rows = JOBS[name](spark, corpus_dir("sf0.001")).collect()
        return sorted_tuples(
            [round(value, 6) if isinstance(value, float) else value for value in row]
            for row in rows
        )

    assert run_with_shuffle_loss(spark, run_job) == run_job()
