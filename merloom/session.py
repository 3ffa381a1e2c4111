"""Spark session defaults for k-mer workloads, and merloom's own configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.merloom.broadcastBytes"
BATCH_BYTES = "spark.merloom.batchBytes"

# Built-in Spark settings: the number of sketches or vectors a task holds before falling back to
# sort-based aggregation, and the parallelism for listing a large number of folders.
OBJECTS_PER_TASK = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Built-in Spark setting: whether to delete a query's shuffle files when it finishes.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sorting or aggregating this many narrow rows takes about 250 MB of memory.
ROWS_PER_TASK = 2_000_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming deduplication state grows too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job's stages share a lot of generated code, so a larger cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("merloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size, in bytes.

    Building a broadcast takes several times that much memory, so a small heap lowers the default.
    """
    heap_bytes = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return int(spark.conf.get(BROADCAST_BYTES, str(min(64 * 2**20, heap_bytes // 32))))


def batch_bytes(spark: SparkSession) -> int:
    """Return the k-mer batch size for Python workers, in bytes."""
    return int(spark.conf.get(BATCH_BYTES, str(16 * 2**20)))


def get_split_bytes(spark: SparkSession) -> int:
    """Return the input split size for large files, in bytes."""
    return min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(), 2**23
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose output is far larger than its input.

    Adaptive query execution sizes tasks by input bytes, so it would give such a stage too few.
    """
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to process ``n_rows`` narrow rows without spilling."""
    return max(get_task_count(spark), 1 + n_rows // ROWS_PER_TASK)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    Otherwise they accumulate across queries until the driver runs garbage collection.
    """
    return default_setting(spark, SHUFFLE_CLEANUP, True)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily set the config ``name`` to ``value``, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
