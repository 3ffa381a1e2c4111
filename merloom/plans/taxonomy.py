"""Jobs that aggregate genomes by taxon, using canonical DNA k-mers."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from merloom import scratch
from merloom.functions import arrays, weights
from merloom.operators.graphs import find_ancestors
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import (
    BLOCK_ROWS,
    Lookup,
    build_group_lookup,
    hint_shuffle_join,
)
from merloom.operators.kmers import decode_kmers
from merloom.operators.ordered import with_row_number
from merloom.operators.segments import line_segments
from merloom.operators.tfidf import add_tf
from merloom.operators.vectors import kmer_profiles
from merloom.plans.corpus import (
    FILE_KEYS,
    load_file_labels,
    load_genome_segments,
    load_labelled_lines,
)
from merloom.session import get_task_count
from merloom.sources.outputs import save_table
from merloom.sources.tables import read_table

_TAXON_KEYS = ("taxon_id",)


def taxon_tree_tfidf(spark: SparkSession, data_dir: str, *, k: int = 7) -> DataFrame:
    """Roll k-mer counts up the taxonomy tree and score each taxon against its siblings by TF-IDF.

    Root taxa are treated as siblings. Files with an unknown taxon are ignored.
    """
    taxa = read_table(spark, data_dir, "taxa")
    sibling_key = coalesce(col("parent_id").cast("string"), lit("roots")).alias(
        "siblings"
    )
    lineages = find_ancestors(taxa, "taxon_id", "parent_id").join(
        taxa.select(col("taxon_id").alias("ancestor"), sibling_key), "ancestor"
    )
    segments = load_genome_segments(spark, data_dir, k, "taxon_id")
    counts = scratch.stage(
        Lookup(lineages, _TAXON_KEYS)
        .attach(KmerIndex(segments, _TAXON_KEYS, k, KmerKind.CANONICAL).counts())
        .groupBy(col("ancestor").alias("taxon_id"), "siblings", "kmers")
        .agg(F.sum("kmer_count").alias("kmer_count"))
    )
    doc_freqs = build_group_lookup(
        counts, ["siblings", "kmers"], count_shared=count("*")
    )
    doc_counts = build_group_lookup(
        counts, ["siblings"], n_docs=count_distinct("taxon_id")
    )
    return (
        decode_kmers(
            doc_counts.attach(doc_freqs.attach(add_tf(counts, _TAXON_KEYS))), k
        )
        .select(*_TAXON_KEYS, "kmers", "kmer_count", "tf", "count_shared", "n_docs")
        .withColumn(
            "tf_idf", col("tf") * weights.idf(col("n_docs"), col("count_shared"))
        )
    )


def kmer_common_taxon(
    spark: SparkSession, data_dir: str, *, k: int = 21, output_dir: str | None = None
) -> DataFrame:
    """Find the lowest common ancestor (LCA) of the genomes containing each k-mer.

    With taxa sorted by their path from the root, the LCA of the first and last is the LCA of all.
    Each k-mer therefore needs only a minimum and a maximum, however many genomes contain it.
    The result is saved as ``common_taxon``.
    """
    taxa = read_table(spark, data_dir, "taxa")
    output_dir = scratch.resolve_output_folder(spark, output_dir, "kmer_common_taxon")
    with scratch.scope(spark):
        paths = with_row_number(_build_lineage_paths(taxa), ["path"], "place")
        file_lineages = load_file_labels(spark, data_dir, "taxon_id").join(
            paths, "taxon_id"
        )
        lines = load_labelled_lines(
            spark, data_dir, file_lineages.select(*FILE_KEYS, "place")
        )
        segments = line_segments(lines, [*FILE_KEYS, "place"], k)
        ranges = (
            KmerIndex(segments, ["place"], k, KmerKind.CANONICAL, member=col("file_id"))
            .vocabulary("spelling", "total_members", "first_doc", "last_doc")
            .toDF("kmers", "n_files", "first", "last")
        )
        path_lookup = Lookup(paths.select("place", "path"), ["place"])
        for bound in ("first", "last"):
            with_path = path_lookup.attach(ranges.withColumn("place", col(bound)))
            ranges = with_path.withColumnRenamed("path", f"{bound}_path")
        common_path = when(col("first") == col("last"), col("first_path")).otherwise(
            array_intersect("first_path", "last_path")
        )
        with_lca = ranges.withColumn("taxon_id", try_element_at(common_path, lit(-1)))
        with_rank = Lookup(taxa.select(*_TAXON_KEYS, "taxon_rank"), _TAXON_KEYS).attach(
            with_lca, "left"
        )
        result = with_rank.select("kmers", "n_files", *_TAXON_KEYS, "taxon_rank")
        return save_table(result, f"{output_dir}/common_taxon")


def taxon_distance_matrix(
    spark: SparkSession, data_dir: str, *, k: int = 6
) -> DataFrame:
    """Compute pairwise alignment-free distances between the k-mer profiles of all taxa.

    Returns cosine similarity, Euclidean distance and Jensen-Shannon divergence in bits. Genomes are
    aggregated by taxon first, so the number of pairs depends only on the number of taxa. Pairs are
    computed in blocks.
    """
    vectors = kmer_profiles(
        load_genome_segments(spark, data_dir, k, "taxon_id"), _TAXON_KEYS, k
    )
    profiles = scratch.stage(vectors.select(*_TAXON_KEYS, "vector"))
    n_taxa = profiles.count()
    # Use enough blocks to give each task several block pairs and keep each block small.
    n_blocks = max(
        math.isqrt(8 * get_task_count(spark)), math.ceil(n_taxa / BLOCK_ROWS)
    )
    block = pmod(xxhash64(*_TAXON_KEYS), lit(n_blocks)).cast("int")
    other_block = explode(sequence(lit(0), lit(n_blocks - 1)))
    left = profiles.select("*", block, other_block).toDF(
        "taxon_a", "a", "row", "column"
    )
    right = profiles.select("*", other_block, block).toDF(
        "taxon_b", "b", "row", "column"
    )
    left, right = (
        side.repartition(get_task_count(spark), "row", "column")
        for side in (left, right)
    )
    pairs = left.join(hint_shuffle_join(right), ["row", "column"]).filter(
        col("taxon_a") < col("taxon_b")
    )

    def sum_terms(term: Callable[[Column, Column], Column]) -> Column:
        return arrays.total(zip_with("a", "b", term))

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def clip_to_unit_interval(value: Column) -> Column:
        return greatest(least(value, lit(1.0)), lit(0.0))

    norm_product = sqrt(sum_terms(lambda p, _: p * p) * sum_terms(lambda _, q: q * q))
    divergence = sum_terms(lambda p, q: kl_term(p, q) + kl_term(q, p)) / 2
    return pairs.select(
        "taxon_a",
        "taxon_b",
        clip_to_unit_interval(sum_terms(lambda p, q: p * q) / norm_product).alias(
            "cosine"
        ),
        sqrt(sum_terms(lambda p, q: (p - q) * (p - q))).alias("euclidean"),
        clip_to_unit_interval(divergence).alias("js_divergence"),
    )


def _build_lineage_paths(taxa: DataFrame) -> DataFrame:
    """Return each taxon's lineage as the array ``path``, ordered from the root down."""
    lineages = find_ancestors(taxa, "taxon_id", "parent_id")
    depths = lineages.groupBy("taxon_id").count().toDF("ancestor", "depth")
    # Depths tie only within a cycle, where the smallest ID is treated as the deepest.
    node = struct("depth", bitwise_not("ancestor").alias("descending_id"), "ancestor")
    path = sort_array(collect_list(node))["ancestor"]
    return lineages.join(depths, "ancestor").groupBy("taxon_id").agg(path.alias("path"))
