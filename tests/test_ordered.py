"""Tests that ordered operators match plain window functions for any number of block levels."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from merloom.operators import ordered
from tests.comparison import max_shuffle_fraction, rows

GROUP_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY position)"


@pytest.fixture
def table(spark):
    rng = Random(5)
    positions = {*range(-40, 300), *rng.sample(range(-(2**40), 2**40), 50)}
    records = [
        (key, pos, rng.randrange(9)) for pos in positions for key in "ab" if pos % 11
    ]
    return spark.createDataFrame(
        [*records, ("c", 7, 1)], "key string, position bigint, value int"
    )


@pytest.mark.parametrize("block_bits", [(3, 5, 7, 30), ordered.BLOCK_BITS])
def test_lead_matches_window_function(table, monkeypatch, block_bits):
    monkeypatch.setattr(ordered, "BLOCK_BITS", block_bits)
    result = ordered.with_lead(table, ["key"], "position", following=col("value"))
    assert rows(result) == rows(
        table.withColumn("following", expr(f"lead(value) {GROUP_WINDOW_SQL}"))
    )


@pytest.mark.parametrize("block_bits", [(3, 5, 7, 30), ordered.BLOCK_BITS])
def test_running_totals_match_window_function(table, monkeypatch, block_bits):
    monkeypatch.setattr(ordered, "BLOCK_BITS", block_bits)
    result = ordered.with_running_totals(table, ["key"], "position", total=col("value"))
    assert rows(result) == rows(
        table.withColumn("total", expr(f"sum(value) {GROUP_WINDOW_SQL}"))
    )


def test_rows_are_numbered_across_partitions(table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = ordered.with_row_number(table, ["key", "position"], "number")
    assert rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(rows(table))
    ]


def test_consecutive_runs_span_bitmask_word_boundaries(spark):
    runs = [("a", -3, 5), ("a", 63, 1), ("a", 65, 63), ("a", 192, 200), ("b", 64, 64)]
    positions = [
        (key, pos)
        for key, start, length in runs
        for pos in range(start, start + length)
    ]
    df = spark.createDataFrame(positions, "key string, position bigint")
    assert rows(ordered.find_consecutive_runs(df, ["key"], "position")) == runs


@pytest.mark.parametrize("step", [1, 4096, 2**30])
def test_single_group_is_distributed_regardless_of_position_gaps(
    spark, configure, step
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    n_rows, row_id = 200_000, col("id")
    df = spark.range(n_rows).withColumns({"key": lit(1), "position": row_id * step})
    lead_df = ordered.with_lead(df, ["key"], "position", following=row_id)
    totals_df = ordered.with_running_totals(df, ["key"], "position", following=lit(1))
    for result, expected_count in ((lead_df, n_rows - 1), (totals_df, n_rows)):
        match_count_df = result.filter(col("following") == row_id + 1).groupBy().count()
        assert match_count_df.collect()[0][0] == expected_count
        assert max_shuffle_fraction(match_count_df) < 0.4
