"""Selectively overwrite Parquet folders named by key under a root, leaving the others untouched.

Spark's dynamic partition overwrite only supports Hive-style ``column=value`` names. Here, tasks
first write all new files to a hidden staging folder. Once that succeeds, a second step swaps them
in folder by folder. The swap is idempotent, so tasks can be retried. Nothing is deleted: replaced
files are archived under ``<root>/_replaced/_<run>``, which readers of the root skip.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sha2,
    substr,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from merloom import scratch
from merloom.kernels import files
from merloom.session import get_task_count
from merloom.sources import filesystem

_ESCAPE_PREFIX = "escaped."
_MAX_NAME_BYTES = 255


def encode_folder_name(key: Column) -> Column:
    """Encode ``key`` as a folder name, escaping invalid or hidden names and hashing long ones."""
    needs_escaping = key.rlike(r"^(\z|[._])|[/\x00]") | key.startswith(_ESCAPE_PREFIX)
    name = when(needs_escaping, concat(lit(_ESCAPE_PREFIX), url_encode(key))).otherwise(
        key
    )
    hashed_name = concat(lit(_ESCAPE_PREFIX), sha2(key, 256))
    return when(octet_length(name) > _MAX_NAME_BYTES, hashed_name).otherwise(name)


def decode_folder_name(name: Column) -> Column:
    """Invert ``encode_folder_name``, returning the key, or its digest if it was too long."""
    decoded_key = try_url_decode(substr(name, lit(len(_ESCAPE_PREFIX) + 1)))
    return coalesce(when(name.startswith(_ESCAPE_PREFIX), decoded_key), name)


def replace_folders(
    df: DataFrame,
    root: str,
    key: str,
    columns: list[str],
    keys_to_clear: DataFrame | None = None,
) -> None:
    """Overwrite ``<root>/<key>`` for each ``key`` value with the ``columns`` of its rows.

    Folders for keys in ``keys_to_clear`` that have no rows in ``df`` are emptied. Small folders get
    one file each, and large ones are written by several tasks.
    """
    spark = df.sparkSession
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    uri = filesystem.to_uri(spark, root)
    staging_folder = f"_pending-{run_id}"
    with scratch.scope(spark), filesystem.temporary_folder(
        spark, f"{root}/{staging_folder}"
    ):
        manifest_df = scratch.stage(
            _write_files_by_key(df, key, columns, f"{uri}/{staging_folder}")
        )
        if keys_to_clear is not None:
            manifest_df = manifest_df.union(keys_to_clear.select(key, lit(None)))
        targets_df = manifest_df.withColumn("folder", encode_folder_name(col("key")))
        by_folder = targets_df.repartition(get_task_count(spark), "folder").groupBy(
            "folder"
        )
        folders_df = by_folder.agg(collect_list("file").alias("files"))
        _swap_folders(folders_df, uri, staging_folder, f"_replaced/_{run_id}")


def _write_files_by_key(
    df: DataFrame, key: str, columns: list[str], uri: str
) -> DataFrame:
    """Write one file per task and ``key`` value, and return a manifest of ``key`` and ``file``."""
    schema = to_arrow_schema(df.select(columns).schema.toNullable())

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch[key])
            payload = batch.select(columns).cast(schema)
            bounds = pairwise([0, *key_runs.run_ends.to_pylist()])
            for value, (start, stop) in zip(
                key_runs.values.to_pylist(), bounds, strict=True
            ):
                yield value, payload[start:stop]

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = files.resolve_uri(uri)
        attempt_id, written_files = uuid.uuid4().hex, []
        file_system.create_dir(f"{path}/{attempt_id}")
        for file_index, (value, chunks) in enumerate(
            groupby(split_by_key(batches), itemgetter(0))
        ):
            file = f"{attempt_id}/part-{attempt_id}-{file_index}.parquet"
            with pq.ParquetWriter(
                f"{path}/{file}", schema, file_system, store_schema=False
            ) as writer:
                for _, chunk in chunks:
                    writer.write_batch(chunk)
            written_files.append({"key": value, "file": file})
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)

    clustered_df = df.hint("rebalance", key).sortWithinPartitions(xxhash64(key))
    return clustered_df.mapInArrow(write_partition, "key string, file string")


def _swap_folders(
    folders_df: DataFrame, uri: str, staging_folder: str, archive_folder: str
) -> None:
    def swap_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = files.resolve_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                target_path, archive_path = (
                    f"{root}/{row['folder']}",
                    f"{root}/{archive_folder}/{row['folder']}",
                )
                staged_files = {
                    file.rpartition("/")[2]: f"{root}/{staging_folder}/{file}"
                    for file in row["files"]
                }
                existing_files = {
                    file.base_name
                    for file in files.list_folder_files(file_system, target_path)
                }
                for name in existing_files - staged_files.keys():
                    file_system.create_dir(archive_path)
                    file_system.move(f"{target_path}/{name}", f"{archive_path}/{name}")
                for name in staged_files.keys() - existing_files:
                    file_system.create_dir(target_path)
                    file_system.move(staged_files[name], f"{target_path}/{name}")
            yield batch

    folders_df.mapInArrow(swap_files, folders_df.schema).write.format("noop").mode(
        "append"
    ).save()
