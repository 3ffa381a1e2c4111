"""Detect genome regions that may have been horizontally transferred from another taxon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, size

from merloom import scratch
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import Lookup, hint_shuffle_join
from merloom.operators.kmers import extract_dna_kmers
from merloom.operators.ordered import chain_positions
from merloom.operators.segments import unwrapped_segments
from merloom.plans.corpus import FILE_KEYS, load_file_labels, load_labelled_lines

_TAXON_KEYS = ("taxon_id",)


def transferred_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    min_donor_files: int = 3,
    max_gap: int = 42,
    min_hits: int = 30,
) -> DataFrame:
    """Find regions whose k-mers are rare in a genome's own taxon but common in another.

    A position is a hit for a ``donor_taxon`` if its k-mer occurs in at least half of the donor's
    files and in at most a tenth of the other files in the genome's own taxon. Hits at most
    ``max_gap`` apart are chained. Returns one row per chain with at least ``min_hits`` hits.
    Positions are 1-based.
    """
    lines = load_labelled_lines(
        spark, data_dir, load_file_labels(spark, data_dir, "taxon_id")
    )
    segments = scratch.stage(unwrapped_segments(lines, [*FILE_KEYS, *_TAXON_KEYS], k))
    index = KmerIndex(
        segments, _TAXON_KEYS, k, KmerKind.CANONICAL, member=col("file_id")
    )
    n_files_with_kmer = col("n_members")
    n_files = col("doc_members")
    is_common = (n_files >= min_donor_files) & (2 * n_files_with_kmer >= n_files)
    is_rare = 10 * (n_files_with_kmer - 1) <= n_files - 1
    entries = index.entries(
        "kmers", "kmer_count", "n_members", "doc_members", "count_shared"
    )
    shared_kmers = scratch.stage(
        entries.filter((col("count_shared") > 1) & (is_common | is_rare))
    )

    common_kmers = shared_kmers.filter(is_common).groupBy("kmers")
    donors = common_kmers.agg(collect_list("taxon_id").alias("donors"))
    candidates = shared_kmers.filter(is_rare).join(hint_shuffle_join(donors), "kmers")
    hits = (
        Lookup(
            candidates, [*_TAXON_KEYS, "kmers"], load=col("kmer_count") * size("donors")
        )
        .attach(extract_dna_kmers(segments, [*FILE_KEYS, *_TAXON_KEYS], k))
        .withColumn("donor_taxon", explode("donors"))
        .filter(col("donor_taxon") != col("taxon_id"))
    )
    chains = chain_positions(hits, [*FILE_KEYS, "donor_taxon"], "start_pos", max_gap)
    return chains.filter(col("n_rows") >= min_hits).select(
        *FILE_KEYS,
        "donor_taxon",
        col("first").alias("start_pos"),
        (col("last") + (k - 1)).alias("end_pos"),
        col("n_rows").alias("n_hits"),
    )
