"""Jobs that count k-mers per genome file. All characters count, including ``n`` and whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when

from merloom.functions import text
from merloom.operators.index import KmerIndex, count_text_kmers
from merloom.operators.joins import Lookup
from merloom.operators.kmers import drop_separator_kmers
from merloom.operators.lines import (
    HeaderMode,
    build_boundary_lines,
    check_k,
    clean_lines,
    with_record_no,
)
from merloom.operators.segments import (
    line_segments,
    line_partition_key,
    sequence_segments,
    unwrapped_segments,
)
from merloom.plans.corpus import FILE_KEYS, build_genome_index, genome_lines
from merloom.session import eager_shuffle_cleanup
from merloom.sources.tables import read_table


def genome_record_counts(
    spark: SparkSession, data_dir: str, *, k: int = 6
) -> DataFrame:
    """Count each file's k-mers across line breaks, but never across a header or a ``*``."""
    lines = clean_lines(
        read_table(spark, data_dir, "genome_lines"), HeaderMode.SEPARATE
    )
    return drop_separator_kmers(
        count_text_kmers(line_segments(lines, FILE_KEYS, k), FILE_KEYS, k)
    )


def kmer_counts_by_origin(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Split each file's k-mer counts into occurrences within a line and across a line break."""
    lines = genome_lines(spark, data_dir)
    boundary_lines = build_boundary_lines(lines, FILE_KEYS, k).withColumn(
        "is_bridge", lit(1)
    )
    all_lines = lines.unionByName(boundary_lines, allowMissingColumns=True)
    with_region = all_lines.withColumn("region", line_partition_key("line_no"))
    segments = sequence_segments(
        with_region, [*FILE_KEYS, "region", "is_bridge"], col("line_text"), k
    )
    index = KmerIndex(segments, FILE_KEYS, k, member=col("is_bridge"))
    return index.entries("kmers", "kmer_count", "member_count").select(
        *FILE_KEYS,
        "kmers",
        (col("kmer_count") - col("member_count")).alias("simple_count"),
        col("member_count").alias("bridge_count"),
        "kmer_count",
    )


def kmer_count_range(
    spark: SparkSession, data_dir: str, *, min_k: int = 1, max_k: int = 5
) -> DataFrame:
    """Count k-mers for every k from ``min_k`` to ``max_k`` in a single pass.

    The counts match those of a separate run for each k.
    """
    return build_genome_index(spark, data_dir, range(min_k, max_k + 1)).counts()


def line_wrap_differences(
    spark: SparkSession, data_dir: str, *, k: int = 21
) -> DataFrame:
    """List the k-mers whose line-wise count differs from their count in unwrapped records.

    Line-wise counting misses k-mers that span three lines and yields spurious ones across headers.
    """
    check_k(k)
    with eager_shuffle_cleanup(spark):
        lines = _filter_unevenly_wrapped_files(
            read_table(spark, data_dir, "genome_lines"), k
        )
        record_lines = clean_lines(with_record_no(lines, FILE_KEYS))
        record_segments = unwrapped_segments(record_lines, [*FILE_KEYS, "record_no"], k)
        all_segments = line_segments(clean_lines(lines), FILE_KEYS, k).unionByName(
            record_segments.withColumn("whole", lit(1)), allowMissingColumns=True
        )
        index = KmerIndex(all_segments, FILE_KEYS, k, member=col("whole"))
    return (
        index.entries("kmers", "kmer_count", "member_count")
        .select(
            *FILE_KEYS,
            "kmers",
            (col("kmer_count") - col("member_count")).alias("line_count"),
            col("member_count").alias("record_count"),
        )
        .filter(col("line_count") != col("record_count"))
    )


def _filter_unevenly_wrapped_files(raw_lines: DataFrame, k: int) -> DataFrame:
    """Keep all lines of the files whose line-wise and record-wise counts can differ.

    This requires a header after a sequence line, or a non-final line shorter than ``k - 1``.
    """
    line = col("line_text")
    line_no = col("line_no")
    seq_line_no = when(text.is_sequence(line), line_no)
    header_line_no = when(text.is_header(line), line_no)
    short_line_no = when(length(line) < k - 1, seq_line_no)
    can_differ = (F.max(header_line_no) >= F.min(seq_line_no)) | (
        F.min(short_line_no) < F.max(seq_line_no)
    )
    files = raw_lines.groupBy(*FILE_KEYS).agg(
        can_differ.alias("can_differ"), count("*").alias("n")
    )
    return Lookup(files.filter("can_differ"), FILE_KEYS, load=col("n")).attach(
        raw_lines, "left_semi"
    )
