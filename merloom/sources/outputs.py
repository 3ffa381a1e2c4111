"""Read and write plain Parquet outputs and their accompanying job reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from merloom.session import LISTING_TASKS, default_setting

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 5


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet folder ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_datasets(df: DataFrame, root: str, key: str, *, keep_others: bool) -> None:
    """Overwrite the partition ``<root>/dataset=<value>`` for each value of ``key``.

    The files contain every column, including ``key``, so each partition can be read on its own.
    Small datasets get one file each, and large ones are written by several tasks.
    """
    (
        df.hint("rebalance", key)
        .withColumn("dataset", col(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy("dataset")
        .parquet(root)
    )


def read_datasets(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under ``path``, without inferring partition columns."""
    with default_setting(spark, LISTING_TASKS, spark.sparkContext.defaultParallelism):
        return (
            spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
        )


def write_report(
    df: DataFrame, output_dir: str, name: str, level: int = logging.WARNING
) -> DataFrame:
    """Save ``df`` to ``<output_dir>/_reports/<name>`` and log its first few rows, if any.

    The leading underscore makes Spark skip the folder when reading ``output_dir`` as data.
    """
    path = f"{output_dir}/_reports/{name}"
    report_df = save_table(df, path)
    if logger.isEnabledFor(level) and (sample_rows := report_df.take(_MAX_LOGGED_ROWS)):
        logger.log(
            level,
            "%s, all in %s: %s",
            name,
            path,
            [row.asDict() for row in sample_rows],
        )
    return report_df
