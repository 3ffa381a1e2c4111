"""Jobs that find related genomes by the long canonical k-mers they share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, ln, max_by, min_by, struct

from merloom import scratch
from merloom.functions import weights
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import Lookup, with_group_aggregates
from merloom.operators.kmers import extract_dna_kmers
from merloom.operators.lines import clean_lines
from merloom.operators.segments import line_segments
from merloom.operators.similarity import (
    SimilarityJoin,
    containment,
    cosine,
    jaccard,
    sharing_classes,
)
from merloom.operators.sketches import minhash_signatures, find_similar_signatures
from merloom.plans.corpus import (
    FILE_KEYS,
    load_file_labels,
    build_genome_index,
    load_genome_segments,
)
from merloom.sources.outputs import save_table
from merloom.sources.tables import read_table

# With 128 LSH bands of 6 bins, 99.8% of pairs with similarity 0.6 become candidates, versus 0.01%
# of pairs with similarity 0.1. An estimate from 768 bins has a standard error below 0.02.
_BAND_SIZE = 6
_BANDS = 128

_PAIR_COLUMN_NAMES = {"a": "file_a", "b": "file_b"}


def genome_jaccard_pairs(
    spark: SparkSession, data_dir: str, *, k: int = 21, threshold: float = 0.5
) -> DataFrame:
    """Find all genome pairs whose k-mer sets have a Jaccard similarity of at least ``threshold``.

    ``divergence`` is the Mash distance, which estimates the fraction of bases that differ.
    """
    similarity_join = _build_jaccard_join(spark, data_dir, k, threshold)
    similarity = col("similarity")
    return (
        similarity_join.pairs()
        .join(similarity_join.sizes.toDF("a", "kmers_a"), "a", "left")
        .join(similarity_join.sizes.toDF("b", "kmers_b"), "b", "left")
        .withColumnsRenamed(_PAIR_COLUMN_NAMES)
        .select(
            *_PAIR_COLUMN_NAMES.values(),
            "kmers_a",
            "kmers_b",
            "shared_kmers",
            similarity.alias("jaccard"),
            (ln((1 + similarity) / (2 * similarity)) / k).alias("divergence"),
        )
    )


def genome_cosine_pairs(
    spark: SparkSession, data_dir: str, *, k: int = 21, threshold: float = 0.5
) -> DataFrame:
    """Find all genome pairs with a TF-IDF cosine similarity of at least ``threshold``."""
    measure = cosine(threshold)
    index = build_genome_index(spark, data_dir, k, KmerKind.CANONICAL)
    # Cosine similarity is scale-invariant, so raw counts give the same result as term frequencies.
    weight = col("kmer_count") * weights.idf(lit(index.n_docs), col("count_shared"))
    pairs = SimilarityJoin(
        scratch.stage(sharing_classes(index)), weight, measure
    ).pairs()
    return pairs.withColumnsRenamed(_PAIR_COLUMN_NAMES).select(
        *_PAIR_COLUMN_NAMES.values(),
        least("similarity", lit(1.0)).alias("cosine"),
        "shared_kmers",
    )


def genome_containment_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    threshold: float = 0.5,
    size_factor: float = 2,
    min_shared: int = 100,
) -> DataFrame:
    """Find small genomes, such as plasmids, whose k-mers are mostly contained in a much larger one.

    Files found only in ``small_genome_lines`` are unioned with ``genome_lines``, and any file can
    be on either side of a pair. The outer (containing) file must have more than ``size_factor``
    times as many distinct k-mers as the inner (contained) file.
    """
    measure = containment(threshold)
    main_lines = read_table(spark, data_dir, "genome_lines")
    main_file_lookup = Lookup(main_lines.select(*FILE_KEYS).distinct(), FILE_KEYS)
    extra_lines = main_file_lookup.attach(
        read_table(spark, data_dir, "small_genome_lines"), "left_anti"
    )
    segments = line_segments(
        clean_lines(main_lines.unionByName(extra_lines)), FILE_KEYS, k
    )
    kmer_classes = sharing_classes(
        KmerIndex(segments, FILE_KEYS, k, KmerKind.CANONICAL)
    )
    similarity_join = SimilarityJoin(scratch.stage(kmer_classes), lit(1), measure)
    return (
        similarity_join.pairs_with_larger(size_factor, min_size=min_shared)
        .filter(col("shared_kmers") >= min_shared)
        .join(similarity_join.sizes.toDF("a", "kmers_inner"), "a")
        .join(similarity_join.sizes.toDF("b", "kmers_outer"), "b")
        .select("a", "b", "kmers_inner", "kmers_outer", "shared_kmers", "similarity")
        .withColumnsRenamed(
            {"a": "inner_id", "b": "outer_id", "similarity": "containment"}
        )
    )


def strain_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 21, threshold: float = 0.5
) -> DataFrame:
    """Cluster genomes into connected components, linking pairs with Jaccard >= ``threshold``.

    A cluster's id is its smallest ``file_id``, and its representative is the file with the most
    distinct k-mers.
    """
    similarity_join = _build_jaccard_join(spark, data_dir, k, threshold)
    files = read_table(spark, data_dir, "genome_lines").select(*FILE_KEYS).distinct()
    kmer_set_sizes = files.join(
        similarity_join.sizes.toDF("file_id", "size"), "file_id", "left"
    ).fillna(0)
    members = scratch.stage(
        similarity_join.components().label(kmer_set_sizes, "file_id", "cluster_id")
    )
    return with_group_aggregates(
        members,
        ["cluster_id"],
        cluster_size=count("*"),
        representative_id=min_by("file_id", struct(-col("size"), "file_id")),
    ).select(*FILE_KEYS, "cluster_id", "cluster_size", "representative_id")


def suspect_taxon_labels(
    spark: SparkSession, data_dir: str, *, k: int = 21, threshold: float = 0.5
) -> DataFrame:
    """List the genomes whose submitted taxon differs from their strain cluster's majority taxon.

    A majority is more than half of the cluster's labelled files. Unlabelled files take part in
    clustering but not in the majority vote.
    """
    labels = load_file_labels(spark, data_dir, "taxon_id").toDF(
        *FILE_KEYS, "submitted_taxon"
    )
    clusters = _build_jaccard_join(spark, data_dir, k, threshold).components()
    members = scratch.stage(clusters.label(labels, "file_id", "cluster_id"))
    majority_taxa = (
        members.groupBy("cluster_id", "submitted_taxon")
        .count()
        .groupBy("cluster_id")
        .agg(
            max_by("submitted_taxon", "count").alias("majority_taxon"),
            F.max("count").alias("n_majority"),
            F.sum("count").alias("n_labelled"),
        )
        .filter(2 * col("n_majority") > col("n_labelled"))
    )
    return (
        Lookup(majority_taxa, ["cluster_id"], load=col("n_labelled"))
        .attach(members)
        .filter(col("submitted_taxon") != col("majority_taxon"))
        .select(*FILE_KEYS, "cluster_id", "submitted_taxon", *majority_taxa.columns[1:])
    )


def approx_related_genomes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    min_estimate: float = 0.45,
    output_dir: str | None = None,
) -> DataFrame:
    """Find closely related genomes using fixed-size MinHash signatures, saved as ``signatures``.

    Nearly all pairs with a Jaccard similarity of 0.6 are found; the default ``min_estimate`` is
    eight standard errors below 0.6 and the same distance above 0.3.
    """
    output_dir = scratch.resolve_output_folder(
        spark, output_dir, "approx_related_genomes"
    )
    occurrences = extract_dna_kmers(
        load_genome_segments(spark, data_dir, k), FILE_KEYS, k
    )
    signatures = minhash_signatures(occurrences, "file_id", _BANDS * _BAND_SIZE)
    saved_signatures = save_table(
        signatures, f"{output_dir}/signatures"
    ).withColumnRenamed("file_id", "doc")
    pairs = find_similar_signatures(saved_signatures, _BAND_SIZE, min_estimate)
    return pairs.withColumnsRenamed(
        {**_PAIR_COLUMN_NAMES, "estimate": "jaccard_estimate"}
    )


def _build_jaccard_join(
    spark: SparkSession, data_dir: str, k: int, threshold: float
) -> SimilarityJoin:
    measure = jaccard(threshold)
    kmer_classes = sharing_classes(
        build_genome_index(spark, data_dir, k, KmerKind.CANONICAL)
    )
    return SimilarityJoin(scratch.stage(kmer_classes), lit(1), measure)
