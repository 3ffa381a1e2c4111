"""Binary shards of token ids, with per-shard grammar compression and random access.

A folder holds the shard files, whose names sort in ``doc_id`` order, and the Parquet table
``index`` with one row per shard. The index is written last, so a folder without one is incomplete.
See ``merloom.llm.kernels.grammar`` for the file format.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from merloom import scratch
from merloom.kernels.files import create_file, open_file
from merloom.llm.corpus import WorkerSingleton, select_texts
from merloom.llm.kernels.batches import (
    balanced_slices,
    split_by_text_bytes,
    to_list_array,
)
from merloom.llm.kernels.grammar import ShardReader, write_shard
from merloom.llm.kernels.words import WordCache
from merloom.llm.tokenizer import JsonTokenizer, read_tokenizer_file
from merloom.session import get_task_count
from merloom.sources import filesystem

SHARD_SCHEMA = (
    "task int, file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, "
    "start bigint, n_tokens bigint, n_bytes bigint"
)
ENCODE_BYTES = 4 * 2**20
DECODE_TOKENS = 2**18


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Encode ``docs`` with a ``.json`` tokenizer into the new ``folder``, and return its index.

    Each document ends with ``end_id``. Documents are range-partitioned and sorted in one shuffle.
    Each task closes a shard once it reaches ``shard_tokens``, without ever splitting a document.
    Task retries are idempotent: they rewrite the same files.

    Null or empty text is encoded as just ``end_id``. Null ids sort first, ties are broken by a hash
    of the text, and duplicate rows are preserved. Extra columns are ignored, and empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    cache = WorkerSingleton(
        spark, _build_word_cache, read_tokenizer_file(tokenizer_path)
    )
    uri = filesystem.create_empty_folder(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        encoded = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": cache.get().encode(batch["text"])}
            )
            for batch in split_by_text_bytes(batches, ENCODE_BYTES)
        )
        for shard_number, rows in enumerate(_group_into_shards(encoded, shard_tokens)):
            filename = f"tokens-{partition_id:07d}-{shard_number:05d}.bin"
            sizes = _doc_token_counts(rows)
            ids = np.insert(
                rows["ids"].flatten().to_numpy(), np.cumsum(sizes - 1), end_id
            )
            with create_file(f"{uri}/{filename}") as file:
                write_shard(file, rows["doc_id"], sizes, ids)
                n_bytes = file.tell()
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "file": [filename],
                    "first_doc_id": pa.array(
                        [pc.min(rows["doc_id"]).as_py()], pa.int64()
                    ),
                    "last_doc_id": rows["doc_id"][-1:],
                    "n_docs": [len(rows)],
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "n_bytes": [n_bytes],
                }
            )
            start += len(ids)

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch.scope(spark):
        shards = scratch.stage(sorted_docs.mapInArrow(write_partition, SHARD_SCHEMA))
        _with_global_offsets(shards).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, and token ``ids``.

    ``doc_ids`` is an inclusive id range; only the blocks that contain it are read and
    decompressed. With ``packed``, ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    if doc_ids:
        first, last = doc_ids
        index = index.filter(
            (col("last_doc_id") >= first) & (col("first_doc_id") <= last)
        )
    read_partition = partial(
        _read_shards, filesystem.to_uri(spark, folder), doc_ids, packed
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return (
        index.select("file", "start")
        .repartition(get_task_count(spark))
        .mapInArrow(read_partition, schema)
    )


def _build_word_cache(content: bytes) -> WordCache:
    tokenizer = JsonTokenizer(content)
    return WordCache(tokenizer.ids, tokenizer.breaks)


def _doc_token_counts(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(batch["ids"]).to_numpy().astype(np.int64) + 1


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into shards whose boundaries are independent of the input batch boundaries."""
    buffered, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(_doc_token_counts(batch))
            n_rows = min(
                int(cumulative_tokens.searchsorted(remaining_tokens)) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                shard = pa.concat_batches(buffered)
                buffered = []
                remaining_tokens = shard_tokens
                yield shard
    if buffered:
        yield pa.concat_batches(buffered)


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Offset each ``start`` by the token count of prior tasks. The window has one row per task."""
    totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    joined = shards.join(totals.select("task", task_offset.alias("earlier")), "task")
    return joined.withColumn("start", col("start") + col("earlier")).drop(
        "task", "earlier"
    )


def _read_shards(
    uri: str,
    doc_ids: tuple[int, int] | None,
    packed: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{uri}/{entry['file']}") as file:
            shard = ShardReader(file)
            shard_doc_ids, offsets = shard.doc_ids, shard.offsets
            if doc_ids:
                non_null_ids = shard_doc_ids.drop_null().to_numpy()
                first = shard_doc_ids.null_count + non_null_ids.searchsorted(doc_ids[0])
                end = shard_doc_ids.null_count + non_null_ids.searchsorted(
                    doc_ids[1], "right"
                )
                shard_doc_ids, offsets = (
                    shard_doc_ids[first:end],
                    offsets[first : end + 1],
                )
            for row_slice in balanced_slices(np.diff(offsets), DECODE_TOKENS):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                ids = _build_id_array(
                    shard.tokens(bounds[0], bounds[-1]), bounds - bounds[0], packed
                )
                starts = entry["start"] + bounds[:-1]
                yield pa.record_batch(
                    {"doc_id": shard_doc_ids[row_slice], "start": starts, "ids": ids}
                )


def _build_id_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return to_list_array(ids.astype(np.int32), offsets)
    buffers = [None, pa.array(4 * offsets, pa.int32()).buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
