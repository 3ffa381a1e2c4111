"""Tests that skew-aware joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from merloom.operators import joins
from merloom.session import BROADCAST_BYTES
from tests.comparison import plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 99 > 0 THEN id % 50 END"
    return spark.range(2000).selectExpr(f"{key_expr} AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, configure, how):
    configure(BROADCAST_BYTES, 0)
    lookup = joins.build_group_lookup(
        skewed.filter("key < 30"), ["key"], last=F.max("id")
    )
    assert rows(lookup.attach(skewed, how)) == rows(
        skewed.join(lookup.table, "key", how)
    )


@pytest.mark.parametrize(
    ("length", "strategy"),
    [
        (10, "BroadcastHashJoin"),
        (10_000, "ShuffledHashJoin"),
        (100_000, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_lookup_size(
    spark, skewed, configure, length, strategy
):
    configure(BROADCAST_BYTES, 10_000)
    lookup_df = spark.range(5).selectExpr("id AS key", f"repeat('a', {length}) AS text")
    assert strategy in plan(joins.Lookup(lookup_df, ["key"]).attach(skewed))


def test_hot_key_is_distributed_across_partitions(skewed, configure):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = joins.with_group_aggregates(skewed, ["key"], size=count("*"))
    assert (
        max(
            n_rows
            for _, n_rows in rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 400
    )


def test_block_join_matches_plain_join_and_bounds_block_size(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 16)
    left = skewed.filter("id < 200")
    right = spark.range(90).selectExpr("if(id < 60, 0, id - 60) AS key", "id AS other")
    assert rows(joins.block_join(left, right, ["key"])) == rows(left.join(right, "key"))
    left_blocks, _, block_keys = joins.into_blocks(left, right, ["key"], 16)
    assert left_blocks.groupBy(*block_keys).count().agg(F.max("count")).first()[0] <= 32
