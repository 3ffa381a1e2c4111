"""Tests for connected components, chain ranking and ancestor lookup."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from merloom.operators import graphs
from merloom.session import get_task_count
from tests import brute_force
from tests.comparison import rows


@pytest.mark.parametrize("block_edges", [8, 1000])
def test_incremental_components_match_brute_force_on_paths_and_stars(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(graphs, "BLOCK_EDGES", block_edges)
    nodes = Random(2).sample(range(-50, 70), 120)
    edges = [*pairwise(nodes[:70]), *((nodes[80], leaf) for leaf in nodes[80:110])]
    components = graphs.ConnectedComponents(
        spark.createDataFrame(edges[5:], "a bigint, b bigint")
    )
    components.connect(spark.createDataFrame(edges[:9], "b bigint, a bigint"))
    labelled_df = components.label(spark.range(-50, 70), "id", "component")
    assert dict(rows(labelled_df)) == brute_force.components(nodes, edges)


def test_small_edge_set_is_distributed_across_all_tasks(spark, monkeypatch):
    partition_counts = []
    original_stars = graphs._stars

    def spy_stars(edges, n_blocks):
        result = original_stars(edges, n_blocks)
        partition_counts.append(result.select(spark_partition_id()).distinct().count())
        return result

    monkeypatch.setattr(graphs, "_stars", spy_stars)
    components = graphs.ConnectedComponents(
        spark.range(500).selectExpr("id AS a", "id % 5 AS b")
    )
    labelled_df = components.label(spark.range(500), "id", "component")
    assert rows(labelled_df) == [(node, node % 5) for node in range(500)]
    assert partition_counts[0] == get_task_count(spark)


def test_ranks_chains_and_breaks_cycles_at_smallest_node(spark):
    chains = [[5], [30, 12, 44, 7, 19, 3, 61, 28, 9]]
    cycles = [[6], [70, 71], [80, 85, 82, 84], [90, 95, 93, 91, 94]]
    edges = [edge for chain in chains for edge in pairwise([None, *chain])]
    edges += [edge for cycle in cycles for edge in pairwise([cycle[-1], *cycle])]
    nodes = spark.createDataFrame(edges, "previous bigint, node bigint")
    expected = [
        (node, path[0], rank)
        for path in chains + cycles
        for rank, node in enumerate(path)
    ]
    assert rows(graphs.rank_chains(nodes, [])) == sorted(expected)


def test_find_ancestors_handles_cycles_and_missing_parents(spark):
    tree = [
        *((node, node - 1) for node in range(1, 7)),
        (10, 10),
        (20, 21),
        (21, 20),
        (30, None),
    ]
    result = graphs.find_ancestors(
        spark.createDataFrame(tree, "id bigint, up bigint"), "id", "up"
    )
    chain_pairs = [
        (node, ancestor) for node in range(1, 7) for ancestor in range(1, node + 1)
    ]
    assert rows(result) == [
        *chain_pairs,
        (10, 10),
        (20, 20),
        (20, 21),
        (21, 20),
        (21, 21),
        (30, 30),
    ]
