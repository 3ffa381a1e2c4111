"""Test that every exact table job matches its reference SQL query."""

import importlib
from importlib.util import find_spec

import pytest

from merloom.cli import discover_table_jobs
from tests.comparison import assert_same_table, plan, run_sql

JOBS = discover_table_jobs()
REFERENCE_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(module := f"{job.__module__}_sql")
    and (statement := getattr(importlib.import_module(module), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    """Collect each job's rows and query plan in a time zone with a fractional-hour UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")

    def run_job(name: str):
        result_df = JOBS[name](session, data_dir)
        return result_df.toArrow(), plan(result_df)

    return side_by_side(run_job)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_sql_on_edge_cases(results, data_dir, name):
    table, query_plan = results[name].result()
    assert_same_table(table, run_sql(REFERENCE_QUERIES[name], data_dir))
    assert table.num_rows > 0
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in query_plan
