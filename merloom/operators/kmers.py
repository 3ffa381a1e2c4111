"""Extract one row per k-mer occurrence, for jobs that need positions or do not group by k-mer.

For k-mer counts or document frequencies, use ``merloom.operators.index``.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)
from pyspark.sql.types import StructType

from merloom.functions import dna
from merloom.functions.text import RECORD_SEPARATOR
from merloom.kernels import windows
from merloom.operators.lines import check_k
from merloom.operators.segments import SEGMENT_COLUMNS, segment_kmer_count
from merloom.session import batch_bytes

KmerLengths = int | Sequence[int]


def check_lengths(k: KmerLengths) -> list[int]:
    """Validate one or more k-mer lengths and return them deduplicated, in ascending order."""
    lengths = list(k) if isinstance(k, Sequence) else [k]
    if not lengths:
        raise ValueError("the range of k-mer lengths is empty")
    for length in lengths:
        check_k(length)
    return sorted(set(lengths))


def check_packable(k: int) -> None:
    """Raise ``ValueError`` if DNA k-mers of length ``k`` do not fit in a bigint."""
    if k > dna.MAX_PACKED_BASES:
        raise ValueError(
            f"packed k-mers hold at most {dna.MAX_PACKED_BASES} bases, got k={k}"
        )


def extract_text_kmers(segments: DataFrame, k: int) -> DataFrame:
    """Extract k-mers of any characters as the segments' keys, ``kmers`` and 1-based ``start_pos``.

    Exploding start positions instead of k-mer arrays keeps the work in whole-stage codegen.
    """
    keys = segments.drop(*SEGMENT_COLUMNS).columns
    text = col("text")
    index = col("index")
    # Slicing bytes takes constant time, whereas slicing by code point scans from the start.
    as_bytes = when(F.length(text) == octet_length(text), text.cast("binary"))
    kmer = coalesce(
        substring("bytes", index, k).cast("string"), substring(text, index, k)
    )
    return (
        segments.withColumns({"bytes": as_bytes, "starts": segment_kmer_count(k)})
        .where(col("starts") > 0)
        .withColumn("index", explode(sequence(lit(1), "starts")))
        .select(*keys, kmer.alias("kmers"), (col("offset") + index).alias("start_pos"))
    )


def extract_dna_kmers(
    segments: DataFrame, keys: Sequence[str], k: int, *, once_per_segment: bool = False
) -> DataFrame:
    """Extract k-mers of only a, c, g and t as ``keys``, ``kmers`` and 1-based ``start_pos``.

    K-mers are packed in canonical form: the smaller of the k-mer and its reverse complement. With
    ``once_per_segment``, only the first occurrence in each segment is kept.
    """
    check_packable(k)
    keys = list(keys)
    chunk_size = max(1, batch_bytes(segments.sparkSession) // (8 * (len(keys) + 2)))

    def generate_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in windows.chunk_segments(batches, chunk_size):
            kmer_windows = windows.KmerWindows(chunk, k)
            rows, index = (
                kmer_windows.row[kmer_windows.is_packable],
                kmer_windows.index[kmer_windows.is_packable],
            )
            kmers = kmer_windows.packed(canonical=True)
            if once_per_segment:
                is_first = (
                    ~pd.DataFrame({"row": rows, "kmers": kmers}).duplicated().to_numpy()
                )
                rows, index, kmers = rows[is_first], index[is_first], kmers[is_first]
            columns = {key: chunk[key].take(rows) for key in keys} | {"kmers": kmers}
            columns["start_pos"] = chunk["offset"].to_numpy()[rows] + index + 1
            yield pa.record_batch(columns)

    schema = StructType([segments.schema[key] for key in keys])
    schema = schema.add("kmers", "long").add("start_pos", "long")
    return segments.select(*keys, *SEGMENT_COLUMNS).mapInArrow(generate_kmers, schema)


def decode_kmers(df: DataFrame, k: int) -> DataFrame:
    """Decode the packed ``kmers`` column to strings."""
    return df.withColumn("kmers", dna.unpack(col("kmers"), k))


def drop_separator_kmers(df: DataFrame) -> DataFrame:
    """Drop text k-mers containing ``*``, whether it marks a record separator or a stop codon."""
    return df.where(~col("kmers").contains(RECORD_SEPARATOR))


def count_kmers(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each k-mer in each document as ``kmer_count``."""
    return occurrences.groupBy(*keys, "kmers").agg(count("*").alias("kmer_count"))
