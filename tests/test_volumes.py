"""Tests that jobs on large feeds match their SQL definitions without shuffling an entire feed."""

from functools import partial

import pytest

from tests.bulky_shop import (
    FEED_PAYLOAD_BYTES,
    run_with_shuffle_metrics,
    write_wide_row_dataset,
)
from tests.support import CLUSTER_SETTINGS, assert_same_table, run_sql
from tillworks.definitions import load_sql_definition
from tillworks.jobs import JOBS

FILTERING_JOBS = [
    "row_loss_ledger",
    "next_delivery_impact",
    "dedupe_casualties",
    "sales_star_schema",
    "product_pair_affinity",
    "double_submitted_orders",
    "gold_reconciliation",
    "order_lines",
    "customer_sales_merge",
]


@pytest.fixture(scope="module")
def bulky_shop(tmp_path_factory):
    return write_wide_row_dataset(tmp_path_factory.mktemp("bulky"))


@pytest.fixture(scope="module")
def metered(spark, session_with, bulky_shop):
    def run_job(job):
        return JOBS[job](session_with(CLUSTER_SETTINGS), bulky_shop).toArrow()

    return run_with_shuffle_metrics(
        spark, {job: partial(run_job, job) for job in FILTERING_JOBS}
    )


@pytest.mark.parametrize("job", FILTERING_JOBS)
def test_job_does_not_shuffle_entire_feed(metered, bulky_shop, job):
    results, total_shuffle_bytes = metered
    assert_same_table(
        results[job].result(), run_sql(load_sql_definition(job), bulky_shop)
    )
    assert 0 < total_shuffle_bytes < FEED_PAYLOAD_BYTES / 2
