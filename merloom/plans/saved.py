"""Jobs that work from previously saved term frequencies, without the source sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from merloom import scratch
from merloom.operators.index import KmerIndex
from merloom.operators.joins import with_group_aggregates
from merloom.operators.lines import check_k
from merloom.operators.segments import file_segments
from merloom.operators.tfidf import (
    TF_COLUMNS,
    count_documents,
    document_frequencies,
    term_frequencies,
    add_idf,
    add_tf,
    add_tf_idf,
)
from merloom.operators.versions import UPLOAD_ORDER, filter_document_uploads, latest
from merloom.sources.datasets import read_tf, replace_tf, write_tf, write_tfidf
from merloom.sources.outputs import write_report, save_table
from merloom.sources.tables import read_table

_TF_TOLERANCE = 1e-12


def score_saved_tf(
    spark: SparkSession,
    tf_dir: str,
    output_dir: str,
    *,
    suffixes: Sequence[str] | None = None,
    smooth: bool = False,
) -> DataFrame:
    """Compute TF-IDF for the datasets under ``tf_dir`` and save the sorted result as ``tf_idf``.

    Saved rows are not deduplicated. A k-mer saved twice for one document is counted twice and
    lowers the IDF, so duplicate (document, k-mer) pairs are reported in ``repeated_kmers``.
    """
    with scratch.scope(spark):
        tf = read_tf(spark, tf_dir, suffixes)
        grouping_id = F.grouping_id("id_file", "kmers")
        # Count rows per k-mer, per document and per (document, k-mer) pair in a single aggregation.
        grouped = tf.groupingSets(
            [["kmers"], ["id_file"], ["id_file", "kmers"]], "id_file", "kmers"
        )
        all_counts = grouped.agg(
            F.count("*").alias("n_rows"), grouping_id.alias("summed")
        )
        counts = scratch.stage(
            all_counts.filter((col("n_rows") > 1) | (col("summed") == 1))
        )
        duplicates, documents, kmers = (
            counts.filter(col("summed") == bitmask) for bitmask in range(3)
        )
        write_report(duplicates.drop("summed"), output_dir, "repeated_kmers")
        doc_frequencies = kmers.select("kmers", col("n_rows").alias("count_shared"))
        scores = add_tf_idf(tf, documents.count(), doc_frequencies, smooth=smooth)
        return write_tfidf(scores, output_dir)


def save_upload_tf(uploads: DataFrame, k: int, tf_dir: str) -> None:
    """Save term frequencies for the latest version of each document in ``uploads``.

    Each document has its own folder under ``tf_dir``. Saving a document again overwrites its
    folder, so it is never double-counted.
    """
    check_k(k)
    with scratch.scope(uploads.sparkSession):
        versions = filter_document_uploads(uploads)
        latest_versions = latest(versions, ["id_file"], UPLOAD_ORDER)
        index = KmerIndex(
            file_segments(latest_versions, ["id_file"], "file_text", k), ["id_file"], k
        )
        replace_tf(
            term_frequencies(index), tf_dir, versions.select("id_file").distinct()
        )


def compute_idf_from_saved_tf(
    spark: SparkSession, tf_dir: str, suffixes: Sequence[str] | None = None
) -> DataFrame:
    """Compute IDF for the sub-corpus whose folders under ``tf_dir`` end in one of ``suffixes``."""
    tf = read_tf(spark, tf_dir, suffixes)
    return add_idf(document_frequencies(tf), count_documents(tf, ["id_file"]))


def saved_tf_audit(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Check each saved dataset for data quality issues that would distort TF-IDF.

    A retried write shows up in ``repeated_kmers``, a partial write or an overflowed total in
    ``bad_total_rows``, a mismatched k in ``bad_length_rows`` and a copied folder in ``n_folders``.
    """
    count = col("kmer_count")
    total = col("kmers_doc")
    tf = col("tf")
    is_tf_valid = (
        (total >= 1)
        & (count >= 1)
        & (F.abs(tf - try_divide(count, total)) <= _TF_TOLERANCE)
    )
    saved_tf = read_table(spark, data_dir, "saved_tf")
    keys = ["dataset_dir", "id_file"]
    dataset_stats = saved_tf.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - count_distinct("kmers")).alias("repeated_kmers"),
        F.sum(count).alias("count_sum"),
        (F.count("*") - count_if(is_tf_valid)).alias("bad_tf_rows"),
        count_if(length("kmers") != k).alias("bad_length_rows"),
    )
    stored_totals = saved_tf.groupBy(*keys, total.alias("count_sum")).agg(
        F.count("*").alias("agreeing")
    )
    audit_stats = dataset_stats.join(
        stored_totals, [*keys, "count_sum"], "left"
    ).withColumn("bad_total_rows", col("n_rows") - coalesce("agreeing", lit(0)))
    error_count_cols = ["bad_total_rows", "bad_tf_rows", "bad_length_rows"]
    is_valid = (col("dataset_dir") == col("id_file")) & (
        greatest("repeated_kmers", *error_count_cols) == 0
    )
    return (
        with_group_aggregates(
            scratch.stage(audit_stats), ["id_file"], n_folders=F.count("*")
        )
        .select(
            *keys,
            "n_rows",
            "repeated_kmers",
            "count_sum",
            *error_count_cols,
            "n_folders",
        )
        .withColumn("is_valid", is_valid)
    )


def saved_counts_to_set_tf(
    spark: SparkSession, data_dir: str, *, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Sum saved counts into one dataset per set under ``tf``; write invalid rows to ``quarantine``.

    A document's set is the suffix after the last underscore in its id, or ``other`` if there is
    none. Rows are deduplicated by keeping the highest count. Totals are recomputed because the
    saved ones may have overflowed.
    """
    output_dir = scratch.resolve_output_folder(
        spark, output_dir, "saved_counts_to_set_tf"
    )
    quarantine_reason = (
        when(col("dataset_dir") != col("id_file"), "foreign_folder")
        .when(length("kmers") != k, "wrong_length")
        .when(col("kmer_count") < 1, "count_below_one")
    )
    saved_tf = read_table(spark, data_dir, "saved_tf").withColumn(
        "reason", quarantine_reason
    )
    save_table(saved_tf.filter(col("reason").isNotNull()), f"{output_dir}/quarantine")

    suffix = regexp_extract("id_file", r"_([^_]+)\z", 1)
    set_counts = (
        saved_tf.filter(col("reason").isNull())
        .groupBy("id_file", "kmers")
        .agg(F.max("kmer_count").alias("kmer_count"))
        .groupBy(
            when(suffix != "", suffix).otherwise("other").alias("id_file"), "kmers"
        )
        .agg(F.sum("kmer_count").alias("kmer_count"))
    )
    with scratch.scope(spark):
        set_tf = write_tf(
            add_tf(scratch.stage(set_counts), ["id_file"]), f"{output_dir}/tf"
        )
    return set_tf.select(col("id_file").alias("set_name"), *TF_COLUMNS)
