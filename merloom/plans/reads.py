"""Jobs over sequencing reads. Reads are deduplicated, and k-mers are canonical and ACGT-only."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from merloom import scratch
from merloom.functions.weights import chi_square
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.kmers import extract_dna_kmers, decode_kmers
from merloom.operators.sketches import find_frequent_kmers
from merloom.operators.tfidf import tf_idf
from merloom.plans.corpus import (
    SAMPLE_KEYS,
    load_distinct_reads,
    segment_reads,
    build_sample_index,
)
from merloom.sources.outputs import save_table
from merloom.sources.tables import read_table

COHORTS = ("case", "control")


def sample_tfidf(spark: SparkSession, data_dir: str, *, k: int = 8) -> DataFrame:
    """Compute TF-IDF, treating each sample's reads as one document. No k-mer spans two reads."""
    return decode_kmers(tf_idf(build_sample_index(spark, data_dir, k)), k)


def read_kmer_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 31,
    min_count: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Count long k-mers across all reads and save them as ``kmer_counts``.

    K-mers below ``min_count`` are filtered out, since singletons are usually sequencing errors.
    """
    segments = segment_reads(load_distinct_reads(spark, data_dir), k)
    pooled_segments = segments.withColumn("pool", lit(0).cast("bigint"))
    output_dir = scratch.resolve_output_folder(spark, output_dir, "read_kmer_counts")
    with scratch.scope(spark):
        counts = (
            KmerIndex(
                pooled_segments,
                ["pool"],
                k,
                KmerKind.CANONICAL,
                member=col("sample_id"),
            )
            .entries("kmers", "kmer_count", "n_members")
            .filter(col("kmer_count") >= min_count)
            .select("kmers", "kmer_count", col("n_members").alias("n_samples"))
        )
        return save_table(decode_kmers(counts, k), f"{output_dir}/kmer_counts")


def sample_kmer_spectrum(
    spark: SparkSession, data_dir: str, *, k: int = 21
) -> DataFrame:
    """Compute each sample's k-mer abundance histogram, which indicates coverage and error rate."""
    occurrences = col("multiplicity") * col("n_kmers")
    share = occurrences / F.sum(occurrences).over(Window.partitionBy(*SAMPLE_KEYS))
    return (
        build_sample_index(spark, data_dir, k)
        .counts()
        .groupBy(*SAMPLE_KEYS, col("kmer_count").alias("multiplicity"))
        .agg(count("*").alias("n_kmers"))
        .withColumn("occurrence_share", share)
    )


def approx_frequent_kmers(
    spark: SparkSession, data_dir: str, *, k: int = 21, share: float = 0.0001
) -> DataFrame:
    """Find over-represented k-mers, such as adapters and repeats, without counting every k-mer."""
    segments = scratch.stage(segment_reads(load_distinct_reads(spark, data_dir), k))
    frequent_kmers = find_frequent_kmers(extract_dna_kmers(segments, [], k), share)
    return decode_kmers(frequent_kmers, k).withColumnRenamed(
        "kmer_count", "count_estimate"
    )


def cohort_kmer_contrast(
    spark: SparkSession, data_dir: str, *, k: int = 21
) -> DataFrame:
    """Score the case-control association of each k-mer present in at least two samples."""
    samples = read_table(spark, data_dir, "read_samples")
    return decode_kmers(
        contrast_cohorts(load_distinct_reads(spark, data_dir), samples, k), k
    )


def contrast_cohorts(reads: DataFrame, samples: DataFrame, k: int) -> DataFrame:
    """Compute the 2x2 contingency table, chi-square and odds ratio for each packed k-mer.

    Only ``samples`` with at least one k-mer and a ``cohort`` in ``COHORTS`` are counted. K-mers
    present in fewer than two of those samples are dropped.
    """
    is_case = (col("cohort") == "case").cast("bigint").alias("is_case")
    labels = samples.filter(col("cohort").isin(*COHORTS)).select(*SAMPLE_KEYS, is_case)
    segments = segment_reads(reads.join(labels, "sample_id"), k)
    index = KmerIndex(
        segments, ["is_case"], k, KmerKind.CANONICAL, member=col("sample_id")
    )
    cohort_sizes = Counter(
        dict(index.documents.select("is_case", "doc_members").take(len(COHORTS)))
    )

    n_present = col("total_members")
    a = col("is_case") * col("n_members")
    b = cohort_sizes[1] - a
    c = n_present - a
    d = cohort_sizes[0] - n_present + a
    return (
        index.entries("kmers", "n_members", "total_members", "last_doc")
        .filter((col("is_case") == col("last_doc")) & (n_present >= 2))
        .select(
            "kmers",
            a.alias("case_with"),
            b.alias("case_without"),
            c.alias("control_with"),
            d.alias("control_without"),
            chi_square(a, b, c, d).alias("chi_square"),
            ((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("odds_ratio"),
        )
    )
