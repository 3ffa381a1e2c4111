"""Tests that intermediate tables are staged in the shared folder and cleanup removes only them."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from merloom import scratch
from merloom.session import LISTING_TASKS, default_setting


def test_scope_cleans_up_only_its_own_staged_tables(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scope(spark):
        path = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_default_setting_is_temporary_and_preserves_explicit_value(spark, configure):
    with default_setting(spark, LISTING_TASKS, 3):
        assert spark.conf.get(LISTING_TASKS) == "3"
    assert spark.conf.get(LISTING_TASKS, None) is None
    configure(LISTING_TASKS, 5)
    with default_setting(spark, LISTING_TASKS, 3):
        assert spark.conf.get(LISTING_TASKS) == "5"
