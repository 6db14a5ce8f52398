"""Verify that results are unchanged when stages are recomputed after shuffle data is lost."""

import pytest

from tests.outages import run_with_shuffle_loss
from tillworks.audits.losses import row_loss_ledger
from tillworks.plans.gold import gold_customer_sales
from tillworks.plans.silver import silver_quarantine


@pytest.mark.parametrize(
    "job", [gold_customer_sales, silver_quarantine, row_loss_ledger]
)
def test_job_returns_same_rows_after_shuffle_loss(cluster, data_dirs, job):
    def run_and_collect():
        result_df = job(cluster, data_dirs["sample"])
        timestamp_columns = [
            name for name in result_df.columns if name.endswith("_timestamp")
        ]
        return sorted(result_df.drop(*timestamp_columns).collect(), key=repr)

    assert run_with_shuffle_loss(cluster, run_and_collect) == run_and_collect()
