"""Read a FASTA file, or a folder of them, as a table with one row per line.

Spark's built-in text source lists every subfolder, skips empty files and cannot open names such as
``chr1:100-200.fa``. Instead, one task lists the folder non-recursively and other tasks read the
files in byte-range splits.
"""

import posixpath
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from merloom.functions import names
from merloom.functions.names import FASTA_EXTENSIONS
from merloom.kernels import files
from merloom.operators.versions import mark_current
from merloom.scratch import stage
from merloom.session import get_split_bytes, get_task_count
from merloom.sources import filesystem

_BATCH_BYTES = 2**22


class FastaFolder:
    """Reader for the sequence files directly inside ``path``, or for a single file at ``path``.

    Files in a folder are filtered by ``extensions`` (case-sensitive); names that start with ``.``
    or ``_`` are skipped. When files share a document id, the most recently modified one is current.
    If the files were transferred without preserving modification times, pass a ``manifest`` to
    order them instead, with one row per ``file_path`` and its ``modified_at`` and ``upload_id``.

    ``files`` lists ``file_path``, ``id_file``, ``size_bytes``, ``n_same_id`` and ``is_current``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extensions: Sequence[str] = FASTA_EXTENSIONS,
        manifest: DataFrame | None = None,
    ):
        if isinstance(extensions, str) or not extensions:
            raise ValueError(
                f"expected a list of one or more extensions, got {extensions!r}"
            )
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(path)
        self.spark = spark
        uri = filesystem.to_uri(spark, path)
        is_file = filesystem.is_file(spark, path)
        self._folder = posixpath.dirname(uri) if is_file else uri

        file_name = col("file_path")
        files_df = _list_files(spark, uri, is_file).withColumn(
            "id_file", names.document_id(file_name)
        )
        files_df = (
            files_df
            if is_file
            else files_df.filter(names.is_sequence_file(file_name, extensions))
        )
        order_by = ["modified_at", "file_path"]
        if manifest is not None:
            order_by = ["modified_at", "upload_id", "file_path"]
            files_df = files_df.drop("modified_at").join(
                manifest.select(*order_by), "file_path", "left"
            )
        self.files = mark_current(stage(files_df), "id_file", order_by).select(
            "file_path", "id_file", "size_bytes", "n_same_id", "is_current"
        )

    def documents(self) -> DataFrame:
        """Return one row per ``id_file``."""
        return self.files.filter("is_current").select("id_file")

    def name_clashes(self) -> DataFrame:
        """Return the files with duplicate document ids."""
        return self.files.filter(col("n_same_id") > 1)

    def lines(self) -> DataFrame:
        """Read the current files' physical lines as ``id_file``, ``line_no`` and ``line_text``.

        Files are UTF-8 with any line ending; a byte order mark is skipped. Large files are split
        across tasks. ``line_no`` preserves line order but has gaps between splits.
        """
        uri = self._folder
        split_bytes = get_split_bytes(self.spark)
        is_compressed = names.ends_with_any(col("file_path"), files.COMPRESSED_SUFFIXES)
        last_start = when(is_compressed, 0).otherwise(col("size_bytes") - 1)
        splits_df = (
            self.files.filter(col("is_current") & (col("size_bytes") > 0))
            .withColumn(
                "start", explode(sequence(lit(0), last_start, lit(split_bytes)))
            )
            .withColumn("stop", least(col("start") + split_bytes, "size_bytes"))
            .repartition(get_task_count(self.spark), "file_path", "start")
        )

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = files.resolve_uri(uri)
            buffer, buffer_bytes = [], 0
            for split in (row for batch in batches for row in batch.to_pylist()):
                path = f"{folder}/{split['file_path']}"
                line_no = split["start"]
                # A split has no more lines than bytes, so line numbers never overlap across splits.
                for lines in files.read_line_batches(
                    file_system, path, split["start"], split["stop"]
                ):
                    line_numbers = line_no + np.arange(len(lines))
                    columns = [
                        pa.repeat(split["id_file"], len(lines)),
                        line_numbers,
                        lines,
                    ]
                    buffer.append(
                        pa.record_batch(columns, ["id_file", "line_no", "line_text"])
                    )
                    line_no = line_no + len(lines)
                    buffer_bytes = buffer_bytes + lines.nbytes
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.concat_batches(buffer)
                        buffer, buffer_bytes = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

        return splits_df.mapInArrow(
            read_splits, "id_file string, line_no bigint, line_text string"
        )


def _list_files(spark: SparkSession, uri: str, is_file: bool) -> DataFrame:
    """List file names, sizes and modification times in one call, without opening the files."""

    def list_files(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = files.resolve_uri(uri)
        file_infos = (
            [file_system.get_file_info(path)]
            if is_file
            else files.list_folder_files(file_system, path)
        )
        yield pa.record_batch(
            {
                "file_path": pa.array(
                    [file.base_name for file in file_infos], pa.string()
                ),
                "size_bytes": pa.array([file.size for file in file_infos], pa.int64()),
                "modified_at": pa.array(
                    [file.mtime_ns for file in file_infos], pa.int64()
                ),
            }
        )

    schema = "file_path string, size_bytes bigint, modified_at bigint"
    return spark.range(1, numPartitions=1).mapInArrow(list_files, schema)
