"""Order-dependent columns for groups of any size.

A window over a whole document would send a large genome through one task. Here each window is
partitioned by a block of nearby positions. Cross-block values are computed from one row per block,
level by level until all 64 bits of a position are covered. No window therefore exceeds 2**13 rows,
regardless of the group's size or how sparse its positions are.

Positions are integers that are unique within a group and may have gaps. Rows with a null key or
position belong to no group and are dropped.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from merloom.functions import arrays
from merloom.scratch import stage

# Number of low position bits that vary within a block, for each level below the whole group.
BLOCK_BITS = (12, 25, 38, 51)


def with_lead(
    df: DataFrame, keys: Sequence[str], position: str, **values: Column
) -> DataFrame:
    """Add the next row's value within the group for each of ``values``, which must be non-null.

    The new columns are null in the last row of a group.
    """

    def lead_within_block(df: DataFrame, *block_keys: str) -> DataFrame:
        """Fill in leads. A block's last row stays unresolved and carries its first value."""
        window = Window.partitionBy(*keys, *block_keys).orderBy(position)
        first = F.first("_own").over(window.rowsBetween(Window.unboundedPreceding, 0))
        next_value = coalesce("_next", lead("_own").over(window))
        return df.withColumns({"_own": first, "_next": next_value})

    value_struct = struct(*(value.alias(name) for name, value in values.items()))
    blocked = _with_block(df, keys, position).repartition(*keys, "_block")
    local_leads = lead_within_block(
        blocked.withColumns({"_own": value_struct, "_next": lit(None)}), "_block"
    )
    is_unresolved = col("_next").isNull()
    last_rows = local_leads.filter(is_unresolved)
    long_position = col(position).cast("bigint")
    for block in (
        *(shiftright(long_position, bits) for bits in BLOCK_BITS[1:]),
        lit(0),
    ):
        # Resolved rows keep their block; its unresolved last row moves up to the next level.
        updates = {
            "_open": is_unresolved,
            "_block": when(is_unresolved, block).otherwise(col("_block")),
        }
        last_rows = lead_within_block(last_rows.withColumns(updates), "_open", "_block")
    combined = local_leads.filter(~is_unresolved).union(
        last_rows.select(*local_leads.columns)
    )
    lead_columns = {name: col("_next")[name] for name in values}
    return combined.withColumns(lead_columns).drop("_block", "_own", "_next")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], position: str, **amounts: Column
) -> DataFrame:
    """Add the cumulative sum of each of ``amounts`` within the group, including the current row.

    A block's offset is the sum, over all levels, of its own and its ancestors' preceding siblings.
    """

    def sum_amounts(groups: GroupedData) -> DataFrame:
        return groups.agg(*(F.sum(name).alias(name) for name in sum_columns))

    def running_window(*block_keys: Column | str, order: str) -> WindowSpec:
        window = Window.partitionBy(*keys, *block_keys).orderBy(order)
        return window.rowsBetween(Window.unboundedPreceding, 0)

    def sum_preceding(
        nodes: DataFrame, *parent_keys: Column | str, order: str
    ) -> DataFrame:
        window = running_window(*parent_keys, order=order)
        zero = lit(0)
        sums = {
            name: F.sum(name).over(window) - coalesce(name, zero)
            for name in sum_columns
        }
        return nodes.withColumns(sums)

    def explode_ancestors(blocks: DataFrame) -> DataFrame:
        ancestors = [
            shiftright("_block", bits - BLOCK_BITS[0]) for bits in BLOCK_BITS[1:]
        ]
        levels = (
            struct(
                lit(level).alias("_level"), parent.alias("_parent"), node.alias("_node")
            )
            for level, (node, parent) in enumerate(pairwise([*ancestors, lit(0)]))
        )
        return blocks.select("*", inline(array(*levels)))

    blocked = _with_block(df, keys, position)
    block_keys = [*keys, "_block"]
    sum_columns = {f"_sum_{name}": amount for name, amount in amounts.items()}
    block_totals = sum_amounts(blocked.withColumns(sum_columns).groupBy(*block_keys))
    sibling_offsets = sum_preceding(
        block_totals,
        shiftright("_block", BLOCK_BITS[1] - BLOCK_BITS[0]),
        order="_block",
    )
    node_keys = [*keys, "_level", "_parent", "_node"]
    ancestor_offsets = sum_preceding(
        sum_amounts(explode_ancestors(block_totals).groupBy(*node_keys)),
        "_level",
        "_parent",
        order="_node",
    )
    block_offsets = (
        explode_ancestors(sibling_offsets)
        .join(
            ancestor_offsets.select(*node_keys, struct(*sum_columns).alias("_far")),
            node_keys,
        )
        .groupBy(*block_keys)
        .agg(
            *(
                (F.max(name) + F.sum(col("_far")[name])).alias(name)
                for name in sum_columns
            )
        )
    )
    block_window = running_window("_block", order=position)
    return (
        blocked.repartition(*block_keys)
        .withColumns(
            {name: F.sum(amount).over(block_window) for name, amount in amounts.items()}
        )
        .join(block_offsets, block_keys, "left")
        .withColumns({name: col(name) + col(f"_sum_{name}") for name in amounts})
        .drop("_block", *sum_columns)
    )


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row number ``name`` in the given order, without a global window."""
    # A generated id holds the partition in its upper bits and the row index in its lower 33.
    # Staging pins the ids, which would otherwise depend on how the sort is partitioned.
    with_ids = stage(df.orderBy(*order).withColumn(name, monotonically_increasing_id()))
    partition = shiftright(name, 33).cast("int")
    sizes = dict(with_ids.groupBy(partition).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return with_ids.withColumn(
        name, arrays.bigints(offsets)[partition] + col(name) % 2**33
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: str, length: Column | int = 1
) -> DataFrame:
    """Return the maximal runs of consecutive positions in each group, as ``start`` and ``length``.

    Each row covers ``length`` positions, starting at its own.
    Positions are aggregated into 64-bit masks before the shuffle. Each mask yields the boundaries
    where a run starts or ends; an end and a start that coincide between two masks cancel out.
    """
    mask = col("mask")
    bit = col("bit")
    first = col(position)
    start_mask = expr("shiftleft(-1L, int(greatest(_first - 64 * word, 0)))")
    end_mask = expr("shiftrightunsigned(-1L, int(greatest(64 * word + 63 - _last, 0)))")
    word_indices = sequence(shiftright("_first", 6), shiftright("_last", 6))
    masks = (
        df.withColumns({"_first": first, "_last": first + (length - 1)})
        .withColumn("word", explode(word_indices))
        .groupBy(*keys, "word")
        .agg(bit_or(start_mask.bitwiseAND(end_mask)).alias("mask"))
    )
    current_bit = when(bit < 64, getbit(mask, bit)).otherwise(0)
    previous_bit = when(bit > 0, getbit(mask, bit - 1)).otherwise(0)
    boundaries = (
        masks.withColumn("bit", explode(sequence(lit(0), lit(64))))
        .filter(current_bit != previous_bit)
        .groupBy(*keys, (col("word") * 64 + bit).alias("start"))
        .agg(F.sum(current_bit - previous_bit).alias("change"))
        .filter(col("change") != 0)
    )
    runs = with_lead(boundaries, keys, "start", stop=col("start")).filter(
        col("change") > 0
    )
    return runs.select(*keys, "start", (col("stop") - col("start")).alias("length"))


def chain_positions(
    df: DataFrame, keys: Sequence[str], position: str, max_gap: int
) -> DataFrame:
    """Return ``first``, ``last`` and ``n_rows`` per chain of positions at most ``max_gap`` apart.

    Positions guaranteed to be in the same chain are pre-aggregated before the shuffle.
    """
    bucket = expr(f"`{position}` - pmod(`{position}`, {max_gap + 1})").alias("cell")
    buckets = df.groupBy(*keys, bucket).agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        count("*").alias("n_rows"),
    )
    with_next = stage(with_lead(buckets, keys, "cell", following=col("first")))
    ends_chain = coalesce(col("following") - col("last") > max_gap, lit(True)).cast(
        "int"
    )
    return (
        with_running_totals(with_next, keys, "cell", closed=ends_chain)
        .groupBy(*keys, (col("closed") - ends_chain).alias("chain"))
        .agg(F.min("first"), F.max("last"), F.sum("n_rows"))
        .drop("chain")
        .toDF(*keys, "first", "last", "n_rows")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and number them from 1 as ``rank_no``.

    Spark applies a limit of up to 1000 in every task before the shuffle, so even a large group
    shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def _with_block(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    # Filter nulls up front. Otherwise the optimiser may add a null filter to just one consumer of
    # a shuffle, which prevents exchange reuse and runs the shuffle twice.
    non_null = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in [*keys, position])
    )
    block = coalesce(shiftright(col(position).cast("bigint"), BLOCK_BITS[0]), lit(0))
    return non_null.withColumn("_block", block)
