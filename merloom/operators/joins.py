"""Joins that keep partitions balanced when the join key is skewed.

Spark estimates a k-mer table to be as small as its source text, and would broadcast billions of
rows. Joins on k-mer tables therefore go through this module, which broadcasts a table only after
measuring its size.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from merloom.scratch import stage
from merloom.session import broadcast_bytes, get_shuffle_partitions, get_task_count

# Target number of rows per key from each side in one block of a many-to-many join.
BLOCK_ROWS = 512


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on a side that grows with the data, so neither side is broadcast."""
    return df.hint("merge")


class Lookup:
    """A lookup table, materialized and measured once, to be joined onto much larger tables.

    It is broadcast if its size is at most ``spark.merloom.broadcastBytes``. Otherwise it uses a
    shuffle hash join if each partition fits that limit, or else a sort-merge join. For a table
    with one row per key, ``load`` estimates how many rows will match each key; hot keys are then
    salted across several tasks. Without it, hot keys are left to Spark's adaptive skew join.

    ``n_rows`` holds the row count, and ``sums`` the total of each column in ``summed``.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        load: Column | None = None,
        summed: Sequence[str] = (),
    ):
        self._on = list(on)
        self._staged = stage(
            table.withColumn("_load", lit(0) if load is None else load)
        )
        self.table = self._staged.drop("_load")
        fields = self.table.schema
        size_exprs = [_row_size_sql(fields), _row_size_sql(fields[name] for name in on)]
        sum_exprs = (f"sum({expr})" for expr in [*size_exprs, "_load", *summed])
        stats = self._staged.selectExpr("count(*)", "max(_load)", *sum_exprs).first()
        self.n_rows, self._max_load, self._size, self._key_size, total_load, *totals = (
            value or 0 for value in stats
        )
        self.sums = dict(zip(summed, totals, strict=True))
        self.is_small = self._size <= broadcast_bytes(table.sparkSession)
        self._fair_load = math.ceil(total_load / get_task_count(table.sparkSession))

    def attach(
        self, df: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the table onto ``df``; ``how`` is inner, left, left_semi or left_anti.

        ``on`` overrides the table's default join key.
        """
        size = (
            self._key_size
            if how in ("left_semi", "left_anti") and not on
            else self._size
        )
        if size <= broadcast_bytes(df.sparkSession):
            return df.join(broadcast(self.table), list(on or self._on), how)
        return self.attach_by_shuffle(df, how, on)

    def attach_by_shuffle(
        self, df: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join without broadcasting, for a table that holds a fixed share of the keys in ``df``."""
        spark = df.sparkSession
        keys = list(on or self._on)
        fits_in_memory = self._size <= broadcast_bytes(spark) * get_shuffle_partitions(
            spark
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        if self._max_load <= self._fair_load:
            return df.join(self.table.hint(strategy), keys, how)

        n_salts = greatest(ceil(col("_load") / self._fair_load), lit(1))
        table = self._staged.withColumn("_salts", n_salts).drop("_load")
        # Safe to broadcast: there are fewer keys above the average load per task than tasks.
        hot_keys = broadcast(table.filter(col("_salts") > 1).select(*keys, "_salts"))
        salted = df.join(hot_keys, keys, "left").withColumn(
            "_salt", deterministic_salt(df, "_salts")
        )
        replicated = table.withColumn("_salt", explode_salts("_salts")).drop("_salts")
        return salted.join(replicated.hint(strategy), [*keys, "_salt"], how).drop(
            "_salt", "_salts"
        )


def build_group_lookup(
    input_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> Lookup:
    """Aggregate ``input_df`` by ``keys`` into a lookup, using each key's row count as its load."""
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return Lookup(
        input_df.groupBy(*keys).agg(F.count("*").alias("_load"), *agg_exprs),
        keys,
        col("_load"),
    )


def with_group_aggregates(
    input_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    ``input_df`` is read twice, so stage it first if expensive. Rows with a null key are dropped.
    """
    return build_group_lookup(input_df, keys, **aggregates).attach(input_df)


def block_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, distributing each hot key's matches across tasks."""
    left, right, block_keys = into_blocks(left, right, on, BLOCK_ROWS)
    return left.join(hint_shuffle_join(right), block_keys).drop("_left", "_right")


def into_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides partitioned into blocks of about ``size`` rows each, and the block keys.

    Any left and right row with equal ``on`` share exactly one block. Both sides are read twice, so
    stage them first if they are expensive to compute.
    """
    tagged_keys = left.select(*on, lit(True).alias("is_left")).unionByName(
        right.select(*on, lit(False).alias("is_left"))
    )
    salt_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if(col("is_left")) / size).alias("_lefts"),
        ceil(count_if(~col("is_left")) / size).alias("_rights"),
    )
    hot_keys = Lookup(salt_counts.filter(greatest("_lefts", "_rights") > 1), on)
    block_keys = [*on, "_left", "_right"] if hot_keys.n_rows else list(on)

    def salt_and_repartition(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        if hot_keys.n_rows:
            df = (
                hot_keys.attach(df, "left")
                .filter(~col(f"{other_salt_col}s").eqNullSafe(0))
                .withColumn(salt_col, deterministic_salt(df, f"{salt_col}s"))
                .withColumn(other_salt_col, explode_salts(f"{other_salt_col}s"))
                .drop("_lefts", "_rights")
            )
        return df.repartition(get_task_count(df.sparkSession), *block_keys)

    return (
        salt_and_repartition(left, "_left", "_right"),
        salt_and_repartition(right, "_right", "_left"),
        block_keys,
    )


def deterministic_salt(df: DataFrame, count: str) -> Column:
    """Return a salt in ``[0, count)`` from the row's hash, so it is stable across task retries."""
    return coalesce(pmod(xxhash64(*df.columns), col(count)), lit(0))


def explode_salts(count: str) -> Column:
    """Generate one row per salt in ``[0, count)``, treating a null ``count`` as 1."""
    return explode(sequence(lit(0), coalesce(col(count), lit(1)) - 1))


def _row_size_sql(fields: Iterable[StructField], prefix: str = "") -> str:
    """Build SQL estimating the in-memory size of a row of scalars, strings, arrays and structs."""
    size_exprs = (
        _value_size_sql(f"{prefix}`{field.name}`", field.dataType) for field in fields
    )
    return " + ".join(["8L", *size_exprs])


def _value_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return f"8 + {_row_size_sql(kind, f'{value}.')}"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24 + 8L * coalesce(array_size({value}), 0)"
    if isinstance(kind, ArrayType):
        item_size = _value_size_sql("_item", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (_total, _item) -> _total + {item_size}), 8)"
    return "8"
