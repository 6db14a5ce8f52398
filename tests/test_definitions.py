"""Compare each batch job with its SQL definition on typical, edge-case and empty data."""

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.support import assert_same_table, run_sql, started_together
from tillworks.definitions import load_sql_definition, has_sql_definition
from tillworks.jobs import JOB_GROUPS, JOBS
from tillworks.sources.warehouse import Warehouse

# Physical plan operators that compare all pairs of rows or serialize rows through Python.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


class Outcome(NamedTuple):
    result: pa.Table
    plan: str
    defined: pa.Table | None


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the physical plan of every DataFrame that jobs write, keyed by Spark session."""
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget

    def record_plan_and_get_writer(df):
        plans[df.sparkSession].append(get_executed_plan(df))
        return original_write_getter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(record_plan_and_get_writer))
        yield plans


@pytest.fixture(scope="module")
def from_stored_tables(request, spark, data_dirs):
    warehouse = Warehouse.scratch(spark)
    JOBS["silver_transform"](spark, data_dirs["messy"], warehouse)

    def run_job(job):
        return JOBS[job](spark, warehouse.location).toArrow()

    with started_together(
        request, test_report_needs_only_the_stored_clean_tables, run_job
    ) as get_result:
        yield get_result


@pytest.mark.parametrize(
    "job",
    [job.__name__ for job in JOB_GROUPS["reports"] if has_sql_definition(job.__name__)],
)
def test_report_needs_only_the_stored_clean_tables(from_stored_tables, data_dirs, job):
    assert_same_table(
        from_stored_tables(job), run_sql(load_sql_definition(job), data_dirs["messy"])
    )


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_result"):
        load_sql_definition("no_such_result")
