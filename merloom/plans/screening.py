"""Jobs that match sequencing reads against the genome collection, on either strand."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from merloom.functions import weights
from merloom.kernels import holders
from merloom.operators.index import compare_docs_by_kmer
from merloom.operators.joins import Lookup, hint_shuffle_join, with_group_aggregates
from merloom.operators.segments import segment_dna_kmer_count
from merloom.operators.sketches import SequenceBloomFilter
from merloom.plans.corpus import (
    FILE_KEYS,
    SAMPLE_KEYS,
    load_distinct_reads,
    load_genome_segments,
    segment_reads,
    load_sample_segments,
)
from merloom.scratch import stage

_READ = ("read_id",)
_TIE_TOLERANCE = 1e-9


def read_taxon_assignment(
    spark: SparkSession, data_dir: str, *, k: int = 21
) -> DataFrame:
    """Assign each read to the taxon with the highest total TF-IDF over the read's distinct k-mers.

    Ties go to the smallest taxon ID. Reads with no positive score get a null taxon and a score of 0.
    Partial scores are computed within each k-mer bin, then summed per read and taxon.
    """
    reads = load_distinct_reads(spark, data_dir)
    genomes = stage(load_genome_segments(spark, data_dir, k, "taxon_id"))
    taxon_sizes = genomes.groupBy("taxon_id").agg(
        F.sum(segment_dna_kmer_count(k)).alias("kmers_doc")
    )
    taxa = Lookup(
        taxon_sizes.filter(col("kmers_doc") > 0), ["taxon_id"], load=col("kmers_doc")
    )
    taxon_segments = taxa.attach(genomes).selectExpr(
        "taxon_id AS doc", "kmers_doc", "text", "starts"
    )
    read_segments = stage(segment_reads(reads, k)).selectExpr(
        "read_id", "0L", "text", "starts"
    )
    partial_scores = compare_docs_by_kmer(
        taxon_segments.union(read_segments),
        ["doc", "kmers_doc"],
        k,
        "read_id bigint, taxon_id bigint, score double",
        in_bin=partial(holders.read_scores, taxa.n_rows),
        if_crowded=partial(_score_reads_by_join, taxa.n_rows),
    )
    best_matches = (
        partial_scores.groupBy(*_READ, "taxon_id")
        .agg(F.sum("score").alias("score"))
        .withColumn("top", F.max("score").over(Window.partitionBy(*_READ)))
        .filter(col("score") >= col("top") * (1 - _TIE_TOLERANCE))
        .groupBy(*_READ)
        .agg(
            F.min("taxon_id").alias("taxon_id"),
            min_by("score", "taxon_id").alias("score"),
        )
    )
    return (
        reads.drop("bases")
        .join(hint_shuffle_join(best_matches), "read_id", "left")
        .fillna({"score": 0.0})
    )


def sample_genome_screen(
    spark: SparkSession, data_dir: str, *, k: int = 21, min_kmers: int = 10
) -> DataFrame:
    """Detect the genomes in each sample using private k-mers (those unique to one genome)."""
    genome_segments = load_genome_segments(spark, data_dir, k).selectExpr(
        "file_id AS doc", "1L AS is_genome", "text", "starts"
    )
    sample_segments = load_sample_segments(spark, data_dir, k).selectExpr(
        *SAMPLE_KEYS, "0L", "text", "starts"
    )
    partial_hits = compare_docs_by_kmer(
        stage(genome_segments.union(sample_segments)),
        ["doc", "is_genome"],
        k,
        "doc bigint, is_genome bigint, file_id bigint, kmers_found bigint, occurrences bigint",
        in_bin=holders.private_hits,
        if_crowded=_count_private_hits_by_join,
    )
    count_cols = ("kmers_found", "occurrences")
    is_genome = col("is_genome") == 1
    sum_exprs = (F.sum(name).alias(name) for name in count_cols)
    hits = stage(partial_hits.groupBy("doc", "is_genome", *FILE_KEYS).agg(*sum_exprs))
    private_counts = hits.filter(is_genome).select(
        *FILE_KEYS, col("kmers_found").alias("private_kmers")
    )
    matches = hits.filter(~is_genome & (col("kmers_found") >= min_kmers)).select(
        col("doc").alias("sample_id"), *FILE_KEYS, *count_cols
    )
    return matches.join(hint_shuffle_join(private_counts), "file_id").select(
        *matches.columns, "private_kmers"
    )


def approx_read_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    set_name: str = "reference_panel"
) -> DataFrame:
    """Flag the reads that have at least half of their k-mers in the given genome set.

    The set is summarised in a Bloom filter, so ``hits_estimate`` may be too high, never too low.
    """
    genomes = load_genome_segments(spark, data_dir, k, "set_name")
    panel = stage(genomes.filter(col("set_name") == set_name))
    reads = load_distinct_reads(spark, data_dir)
    segments = stage(segment_reads(reads, k))
    kmer_counts = segments.groupBy(*_READ).agg(
        F.sum(segment_dna_kmer_count(k)).alias("n_kmers")
    )
    hit_estimates = (
        SequenceBloomFilter(panel, k)
        .hits(segments, "read_id")
        .toDF(*_READ, "hits_estimate")
    )
    hits = col("hits_estimate")
    return (
        reads.select(*_READ)
        .join(hint_shuffle_join(kmer_counts), "read_id", "left")
        .join(hint_shuffle_join(hit_estimates), "read_id", "left")
        .fillna(0)
        .withColumn("is_flagged", (hits > 0) & (2 * hits >= col("n_kmers")))
    )


def _score_reads_by_join(n_taxa: int, entries: DataFrame) -> DataFrame:
    """Compute the same scores as ``holders.read_scores`` using a join.

    Collecting each k-mer's taxa into one row lets the join spread a skewed k-mer (one that occurs
    in many reads and taxa) across tasks.
    """
    is_taxon = col("kmers_doc") > 0
    doc_freq = size("taxa")
    posting = struct("doc", try_divide("kmer_count", "kmers_doc").alias("tf"))
    informative_kmers = (
        entries.groupBy("kmers")
        .agg(
            collect_list(when(is_taxon, posting)).alias("taxa"),
            count_if(~is_taxon).alias("n_reads"),
        )
        .filter((col("n_reads") > 0) & (doc_freq > 0) & (doc_freq < n_taxa))
    )
    idf = weights.idf(lit(n_taxa), doc_freq).alias("idf")
    return (
        Lookup(informative_kmers, ["kmers"], load=col("n_reads") * doc_freq)
        .attach(entries.filter(~is_taxon).selectExpr("doc AS read_id", "kmers"))
        .select(*_READ, idf, inline("taxa"))
        .selectExpr(*_READ, "doc AS taxon_id", "tf * idf AS score")
    )


def _count_private_hits_by_join(entries: DataFrame) -> DataFrame:
    """Compute the same counts as ``holders.private_hits`` using a join."""
    unique_genome_id = when(F.sum("is_genome") == 1, max_by("doc", "is_genome"))
    private_entries = with_group_aggregates(
        entries, ["kmers"], file_id=unique_genome_id
    ).dropna()
    return private_entries.selectExpr(
        "doc", "is_genome", *FILE_KEYS, "1L AS kmers_found", "kmer_count AS occurrences"
    )
