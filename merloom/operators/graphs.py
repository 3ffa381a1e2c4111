"""Graph algorithms: connected components, list ranking and ancestor lookup.

Each takes a number of iterations logarithmic in the longest path. Every iteration is staged, so
query plans stay short and losing an executor costs at most one iteration.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from merloom.operators.joins import Lookup
from merloom.scratch import stage
from merloom.session import get_task_count

BLOCK_EDGES = 1_000_000


class ConnectedComponents:
    """The connected components of a graph, each identified by its smallest node ID."""

    def __init__(self, edges: DataFrame):
        self._merges: Lookup | None = None
        self.connect(edges)

    def connect(self, edges: DataFrame) -> None:
        """Add the undirected edges ``(a, b)``.

        Each iteration first reduces every block of edges to star graphs. It then links every
        component to its smallest neighbour and resolves the links to their roots.
        """
        while n_edges := (edges := self._between_components(edges)).count():
            n_blocks = max(
                math.ceil(n_edges / BLOCK_EDGES), get_task_count(edges.sparkSession)
            )
            stars = _stars(edges, n_blocks)
            self._merge(_resolve_roots(stars.groupBy("node").agg(F.min("centre"))))

    def label(self, df: DataFrame, node: str, name: str) -> DataFrame:
        """Set the column ``name`` to the component ID of ``node``. Isolated nodes keep their ID."""
        df = df.withColumn(name, col(node))
        return df if self._merges is None else _remap_values(df, name, self._merges)

    def _merge(self, merges: Lookup) -> None:
        if self._merges is not None:
            previous_merges = _remap_values(
                self._merges.table.toDF("node", "root"), "root", merges
            )
            merges = Lookup(merges.table.union(previous_merges), ["_old"])
        self._merges = merges

    def _between_components(self, edges: DataFrame) -> DataFrame:
        labelled = self.label(self.label(edges.select("a", "b"), "a", "a"), "b", "b")
        cross_edges = labelled.where(col("a") != col("b"))
        ordered = cross_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return stage(ordered.distinct())


def rank_chains(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its chain's head (``first``) and its 0-based rank (``place``).

    ``previous`` is the node's predecessor, or null; no two nodes share a predecessor. A cycle is
    broken at its smallest node.

    Uses pointer jumping: each node tracks the best candidate head in a span of predecessors that
    doubles every iteration. A node converges when the candidate is a true head, or reappears in
    the next span, which indicates a cycle.
    """
    has_predecessor = col("previous").isNotNull().alias("on_ring")
    start = struct(
        has_predecessor,
        col("node").alias("first"),
        lit(0).cast("bigint").alias("place"),
    )
    pointer = col("previous").alias("behind")
    state = stage(nodes.select(*keys, "node", pointer, start.alias("start")))
    span = 1
    while not state.where(col("behind").isNotNull()).isEmpty():
        predecessor_state = state.toDF(*keys, "behind", "far_behind", "far_start")
        candidate_start = col("far_start").withField(
            "place", col("far_start.place") + span
        )
        is_new_start = col("far_start.first") != col("start.first")
        state = stage(
            state.join(predecessor_state, [*keys, "behind"], "inner")
            .select(
                *keys,
                "node",
                when(is_new_start, col("far_behind")).alias("behind"),
                least("start", candidate_start).alias("start"),
            )
            .unionByName(state.where(col("behind").isNull()))
        )
        span *= 2
    return state.select(*keys, "node", "start.first", "start.place")


def find_ancestors(tree: DataFrame, node: str, parent: str) -> DataFrame:
    """Pair each ``node`` with itself and with every ``ancestor`` that has a row in ``tree``.

    Each iteration doubles the search depth. Cycles, such as a self-referencing root, are allowed.
    """
    self_pairs = tree.select(node, col(node).alias("ancestor"), lit(0).alias("steps"))
    parents = tree.select(node, col(parent).alias("ancestor"), lit(1).alias("steps"))
    parts = [
        self_pairs,
        parents.join(self_pairs.select("ancestor"), "ancestor", "left_semi"),
    ]
    depth = 1
    while True:
        paths = reduce(DataFrame.unionByName, parts)
        closure = stage(
            paths.groupBy(node, "ancestor").agg(F.min("steps").alias("steps"))
        )
        frontier = closure.where(col("steps") == depth).select(
            node, col("ancestor").alias("via")
        )
        if frontier.isEmpty():
            return closure.drop("steps")
        extended = frontier.join(closure.toDF("via", "ancestor", "steps"), "via").drop(
            "via"
        )
        parts = [closure, extended.withColumn("steps", col("steps") + depth)]
        depth = 2 * depth


def _stars(edges: DataFrame, n_blocks: int) -> DataFrame:
    """Link each non-root ``node`` to ``centre``, the smallest node in its block-local component."""

    def to_stars(block: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(block[["a", "b"]].to_numpy(), return_inverse=True)
        centre = np.arange(len(nodes))
        while np.ptp(centre[endpoints], axis=1).any():
            np.minimum.at(
                centre, centre[endpoints].max(axis=1), centre[endpoints].min(axis=1)
            )
            while (centre != centre[centre]).any():
                centre = centre[centre]
        return pd.DataFrame({"node": nodes, "centre": nodes[centre]})[
            nodes != nodes[centre]
        ]

    block_id = pmod(xxhash64("a", "b"), lit(n_blocks)).cast("int")
    blocks = edges.withColumn("block", block_id).repartitionById(n_blocks, "block")
    return blocks.groupBy("block").applyInPandas(to_stars, "node bigint, centre bigint")


def _resolve_roots(parent_links: DataFrame) -> Lookup:
    """Convert the (node, parent) rows of a forest into a lookup from each node to its root."""
    while True:
        parents = Lookup(parent_links.toDF("_old", "_new"), ["_old"])
        if parents.attach(
            parents.table.select(col("_new").alias("_old")), "left_semi"
        ).isEmpty():
            return parents
        parent_links = _remap_values(
            parents.table.toDF("node", "root"), "root", parents
        )


def _remap_values(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Map ``column`` from ``_old`` to ``_new`` using ``mapping``, keeping unmatched values."""
    joined = mapping.attach(df.withColumn("_old", col(column)), "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
