"""Jobs that measure the size of the k-mer vocabulary and how widely it is shared."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from merloom import scratch
from merloom.functions import times, weights
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import hint_shuffle_join
from merloom.operators.kmers import check_lengths, extract_text_kmers
from merloom.operators.segments import line_segments
from merloom.operators.sketches import build_hll_sketches
from merloom.plans.corpus import (
    FILE_KEYS,
    load_file_labels,
    load_genome_segments,
    build_label_index,
    load_labelled_lines,
)
from merloom.session import eager_shuffle_cleanup
from merloom.sources.tables import read_table


def k_selection_sweep(
    spark: SparkSession, data_dir: str, *, lengths: Sequence[int] = (4, 8, 12, 16, 20)
) -> DataFrame:
    """Compare vocabulary size and sharing across values of k, to choose one before a full run."""
    lengths = check_lengths(lengths)
    doc_freq = col("count_shared")
    n_kmers = col("n_kmers")
    histograms = []
    with scratch.scope(spark) as retain, eager_shuffle_cleanup(spark):
        base_index = KmerIndex(
            load_genome_segments(spark, data_dir, lengths[-1]), FILE_KEYS, lengths[0]
        )
        # Process lengths sequentially so that only one length's k-mers are on disk at a time.
        for k in lengths:
            index = base_index.at_length(k)
            histogram = (
                index.vocabulary("count_shared", "total_count")
                .groupBy(doc_freq)
                .agg(
                    count("*").alias("n_kmers"),
                    F.sum("total_count").alias("occurrences"),
                )
                .withColumns({"k": lit(k), "n_docs": lit(index.n_docs).cast("bigint")})
            )
            histograms.append(retain(histogram))
    idf_sum = F.sum(n_kmers * weights.idf(col("n_docs"), doc_freq))
    return (
        reduce(DataFrame.union, histograms)
        .groupBy("k", "n_docs")
        .agg(
            F.sum("occurrences").alias("total_kmers"),
            F.sum(n_kmers).alias("vocabulary"),
            F.sum(n_kmers * doc_freq).alias("tf_rows"),
            F.sum(when(doc_freq == 1, n_kmers).otherwise(0)).alias("private_kmers"),
            (idf_sum / F.sum(n_kmers)).alias("mean_idf"),
        )
    )


def set_sharing_spectrum(
    spark: SparkSession, data_dir: str, *, k: int = 21
) -> DataFrame:
    """Count each set's k-mers by how many of its genomes contain them, from private to core."""
    index = build_label_index(spark, data_dir, k, "set_name")
    set_sizes = index.documents.select(
        "set_name", col("doc_members").alias("set_files")
    )
    return (
        index.entries("n_members")
        .groupBy("set_name", col("n_members").alias("n_holders"))
        .agg(count("*").alias("n_kmers"))
        .join(hint_shuffle_join(set_sizes), "set_name")
    )


def vocabulary_growth(spark: SparkSession, data_dir: str, *, k: int = 21) -> DataFrame:
    """Count the new k-mers deposited each month, to show whether the collection is saturating."""
    month_start = unix_date(times.utc_month(col("deposited_at"))).cast("bigint")
    files = read_table(spark, data_dir, "genome_files").select(
        *FILE_KEYS, month_start.alias("month")
    )
    segments = line_segments(
        load_labelled_lines(spark, data_dir, files), files.columns, k
    )
    kmer_counts = (
        KmerIndex(segments, ["month"], k, KmerKind.CANONICAL)
        .entries("first_doc")
        .groupBy("month")
        .agg(
            count("*").alias("distinct_kmers"),
            count_if(col("month") == col("first_doc")).alias("new_kmers"),
        )
    )
    file_counts = files.groupBy("month").agg(count("*").alias("n_files"))
    # An unpartitioned window is safe here: there is only one row per calendar month.
    return (
        file_counts.join(hint_shuffle_join(kmer_counts), "month", "left")
        .fillna(0)
        .withColumn("vocabulary", F.sum("new_kmers").over(Window.orderBy("month")))
        .withColumn("month", date_from_unix_date(col("month").cast("int")))
        .withColumnRenamed("month", "month_start")
    )


def approx_distinct_kmers(
    spark: SparkSession, data_dir: str, *, k: int = 31
) -> DataFrame:
    """Estimate distinct k-mer counts for each file, each set and the corpus, to size a run.

    Builds and merges per-file HyperLogLog sketches, so no k-mers are shuffled.
    """
    file_sketches = build_hll_sketches(
        extract_text_kmers(load_genome_segments(spark, data_dir, k), k), "file_id"
    )

    def build_group_key(kind: str, group_id: Column) -> Column:
        return struct(
            lit(kind).alias("group_kind"), group_id.cast("string").alias("group_id")
        )

    group_keys = array(
        build_group_key("file", col("file_id")),
        build_group_key("set", col("set_name")),
        build_group_key("corpus", lit("all")),
    )
    return (
        file_sketches.join(
            load_file_labels(spark, data_dir, "set_name"), "file_id", "left"
        )
        .select(inline(group_keys), "kmers_doc", "sketch")
        .filter(col("group_id").isNotNull())
        .groupBy("group_kind", "group_id")
        .agg(
            F.sum("kmers_doc").alias("total_kmers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
