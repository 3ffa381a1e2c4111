"""Jobs over protein records. Residues are lowercased, and peptides never span a stop symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, pmod, xxhash64

from merloom.functions.weights import ranking_score
from merloom.operators.index import KmerIndex
from merloom.operators.kmers import (
    count_kmers,
    extract_text_kmers,
    drop_separator_kmers,
)
from merloom.operators.ordered import top_n_per_group
from merloom.operators.segments import sequence_segments
from merloom.operators.tfidf import count_documents, tf_idf, add_tf, add_tf_idf
from merloom.plans.corpus import PROTEIN_KEYS, load_family_proteins, segment_proteins
from merloom.scratch import stage
from merloom.sources.tables import read_table

_FAMILY_KEYS = ("family_name",)


def protein_kmer_positions(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """List every k-mer occurrence with its 1-based position, for seeding peptide lookups."""
    occurrences = _occurrences(read_table(spark, data_dir, "protein_records"), k)
    return occurrences.select(*PROTEIN_KEYS, "start_pos", "kmers")


def protein_family_top_kmers(
    spark: SparkSession, data_dir: str, *, k: int = 4, limit: int = 50
) -> DataFrame:
    """Return the top peptides per family by TF-IDF, treating each family as one document."""
    segments = segment_proteins(load_family_proteins(spark, data_dir), k)
    scores = tf_idf(
        KmerIndex(segments, _FAMILY_KEYS, k, member=col("protein_id")), "n_members"
    )
    top_kmers = top_n_per_group(
        scores, _FAMILY_KEYS, [ranking_score().desc(), "kmers"], limit
    )
    n_proteins = col("n_members").alias("n_proteins")
    return top_kmers.select(
        *_FAMILY_KEYS, "rank_no", "kmers", "kmer_count", n_proteins, "tf_idf"
    )


def hashed_protein_tfidf(
    spark: SparkSession, data_dir: str, *, k: int = 5, n_buckets: int = 2**20
) -> DataFrame:
    """Compute fixed-width k-mer TF-IDF using feature hashing, so no vocabulary is needed."""
    bucket = pmod(xxhash64("kmers"), lit(n_buckets)).cast("int")
    occurrences = _occurrences(read_table(spark, data_dir, "protein_records"), k)
    counts = stage(count_kmers(occurrences.withColumn("kmers", bucket), PROTEIN_KEYS))
    return add_tf_idf(
        add_tf(counts, PROTEIN_KEYS), count_documents(counts, PROTEIN_KEYS)
    ).select(
        *PROTEIN_KEYS,
        col("kmers").alias("bucket_no"),
        col("kmer_count").alias("bucket_count"),
        "kmers_doc",
        "n_docs",
        "tf_idf",
    )


def _occurrences(proteins: DataFrame, k: int) -> DataFrame:
    """Extract k-mers and their positions in the full protein, skipping any with a stop symbol."""
    segments = sequence_segments(proteins, PROTEIN_KEYS, lower("residues"), k)
    return drop_separator_kmers(extract_text_kmers(segments, k))
