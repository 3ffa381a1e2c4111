"""Tests that jobs return the same results when forced to use the plans for very large inputs."""

import pytest

from merloom.session import BATCH_BYTES, BROADCAST_BYTES
from tests.comparison import assert_same_table, run_sql
from tests.test_exact_jobs import JOBS, REFERENCE_QUERIES


@pytest.fixture(scope="module")
def results(spark, sample_data, side_by_side):
    """Run jobs without broadcasts, with bins small enough to need two shuffles and overflow."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_BYTES, 0)
    session.conf.set(BATCH_BYTES, 8192)
    return side_by_side(
        lambda name: JOBS[name](session, f"{sample_data}/sf0.001").toArrow()
    )


@pytest.mark.parametrize(
    "name",
    [
        "genome_record_counts",
        "genome_jaccard_pairs",
    ],
)
def test_matches_reference_sql_on_sample_data(results, sample_data, name):
    assert_same_table(
        results[name].result(),
        run_sql(REFERENCE_QUERIES[name], f"{sample_data}/sf0.001"),
    )
