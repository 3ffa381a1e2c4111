"""Test that every table job handles empty input tables."""

import pytest

from merloom.cli import discover_table_jobs
from tests import made_up


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    data_dir = made_up.write(tmp_path_factory.mktemp("empty"))
    jobs = discover_table_jobs()
    return side_by_side(lambda name: jobs[name](spark, data_dir).collect())


@pytest.mark.parametrize("name", discover_table_jobs())
def test_empty_input_returns_no_rows(results, name):
    assert results[name].result() == []
