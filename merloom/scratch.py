"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A table that a job reads more than once is written there. It then survives the loss of any
executor, its lineage is cut, and Spark knows its true size. Only folders that this module created
in the running application are ever removed.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from merloom.sources import filesystem

logger = logging.getLogger(__name__)

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="merloom-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, or a new persistent path for the job in the shared folder."""
    if output_dir:
        return output_dir
    folder = f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    logger.info("%s writes to %s", job_name, folder)
    return folder


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch table and read it back in ``spark`` or its own session."""
    spark = spark or df.sparkSession
    return _materialize(df, spark, _get_current_folder(spark))


@contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged inside the block on exit, rather than at application shutdown.

    Yields a function that stages a result in the parent scope so that it outlives the block.
    """
    parent_scope_folder = _get_current_folder(spark)
    folder = f"{_get_application_folder(spark)}/{uuid.uuid4().hex}"
    token = _scope_folder.set(folder)
    try:
        yield lambda df: _materialize(df, spark, parent_scope_folder)
    finally:
        _scope_folder.reset(token)
        file_system, path = filesystem.resolve_path(spark, folder)
        file_system.delete(path, True)


def _materialize(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        folder = f"{shared_folder}/merloom-scratch-{uuid.uuid4().hex}"
        file_system, path = filesystem.resolve_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[key] = folder
    return _application_folders[key]
