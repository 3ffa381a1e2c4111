"""Shared helpers that load the input tables and build segments and k-mer indexes for table jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lower, split

from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import Lookup
from merloom.operators.kmers import KmerLengths, check_lengths
from merloom.operators.lines import clean_lines
from merloom.operators.segments import line_segments, sequence_segments
from merloom.sources.tables import read_table

FILE_KEYS = ("file_id",)
SAMPLE_KEYS = ("sample_id",)
PROTEIN_KEYS = ("protein_id",)
STOP_SYMBOL = "*"


def genome_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lowercased sequence lines of all genome files."""
    return clean_lines(read_table(spark, data_dir, "genome_lines"))


def load_file_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Load ``file_id`` and ``label_col`` from the catalogue, skipping files with a null label."""
    files = read_table(spark, data_dir, "genome_files")
    return files.filter(col(label_col).isNotNull()).select("file_id", label_col)


def load_labelled_lines(
    spark: SparkSession, data_dir: str, labels: DataFrame
) -> DataFrame:
    """Load ``genome_lines`` and inner join them with ``labels`` on ``file_id``.

    If ``labels`` is too large to broadcast, large files are spread across tasks to avoid skew.
    """
    lookup = Lookup(labels, FILE_KEYS)
    if not lookup.is_small:
        line_counts = (
            read_table(spark, data_dir, "genome_lines").groupBy(*FILE_KEYS).count()
        )
        lookup = Lookup(
            lookup.table.join(line_counts, "file_id"), FILE_KEYS, load=col("count")
        )
    return lookup.attach(genome_lines(spark, data_dir)).drop("count")


def load_genome_segments(
    spark: SparkSession, data_dir: str, k: int, label_col: str | None = None
) -> DataFrame:
    """Load line-wise genome segments. With ``label_col``, add it and skip unlabelled files."""
    if label_col is None:
        return line_segments(genome_lines(spark, data_dir), FILE_KEYS, k)
    labelled = load_labelled_lines(
        spark, data_dir, load_file_labels(spark, data_dir, label_col)
    )
    return line_segments(labelled, [*FILE_KEYS, label_col], k)


def build_genome_index(
    spark: SparkSession, data_dir: str, k: KmerLengths, kind: KmerKind = KmerKind.TEXT
) -> KmerIndex:
    """Build a k-mer index with one document per genome file."""
    return KmerIndex(
        load_genome_segments(spark, data_dir, check_lengths(k)[-1]), FILE_KEYS, k, kind
    )


def build_label_index(
    spark: SparkSession,
    data_dir: str,
    k: int,
    label_col: str,
    kind: KmerKind = KmerKind.CANONICAL,
) -> KmerIndex:
    """Build a k-mer index with one document per ``label_col`` value and its files as members."""
    segments = load_genome_segments(spark, data_dir, k, label_col)
    return KmerIndex(segments, [label_col], k, kind, member=col("file_id"))


def load_distinct_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``read_id``, ``sample_id`` and ``bases``, deduplicating redelivered reads."""
    reads = read_table(spark, data_dir, "sample_reads")
    return reads.select("read_id", "sample_id", "bases").distinct()


def segment_reads(reads: DataFrame, k: int) -> DataFrame:
    """Split the lowercased ``bases`` of each read into segments, keeping all other columns."""
    return sequence_segments(reads, reads.drop("bases").columns, lower("bases"), k)


def load_sample_segments(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Load and segment the distinct reads that have a non-null ``sample_id``."""
    return segment_reads(
        load_distinct_reads(spark, data_dir).filter(col("sample_id").isNotNull()), k
    )


def build_sample_index(spark: SparkSession, data_dir: str, k: int) -> KmerIndex:
    """Build a canonical k-mer index of the reads, with one document per sample."""
    return KmerIndex(
        load_sample_segments(spark, data_dir, k), SAMPLE_KEYS, k, KmerKind.CANONICAL
    )


def load_family_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the proteins with a non-null ``family_name`` and non-empty ``residues``."""
    proteins = read_table(spark, data_dir, "protein_records")
    return proteins.filter(col("family_name").isNotNull() & (col("residues") != ""))


def segment_proteins(proteins: DataFrame, k: int) -> DataFrame:
    """Segment the lowercased residues between stop symbols, keeping the protein ID and family."""
    fragment = explode(split(lower("residues"), f"[{STOP_SYMBOL}]"))
    fragments = proteins.withColumn("stretch", fragment)
    return sequence_segments(
        fragments, [*PROTEIN_KEYS, "family_name"], col("stretch"), k
    )
