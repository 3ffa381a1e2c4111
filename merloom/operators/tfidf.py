"""Term frequency, document frequency and TF-IDF, from a k-mer index or from stored rows.

``keys`` are the columns that identify a document. K-mers may be text or packed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from merloom.functions import weights
from merloom.operators.index import KmerIndex
from merloom.operators.joins import Lookup, with_group_aggregates

TF_COLUMNS = ("kmers", "kmer_count", "kmers_doc", "tf")
IDF_COLUMNS = ("count_shared", "n_docs", "idf")


def term_frequencies(index: KmerIndex) -> DataFrame:
    """Return the keys and ``TF_COLUMNS``: each k-mer's relative frequency in its document."""
    return _add_tf_ratio(index.entries("kmers", "kmer_count", "kmers_doc"))


def idf_table(index: KmerIndex, *, smooth: bool = False) -> DataFrame:
    """Return ``kmers`` and ``IDF_COLUMNS``, with one row per distinct k-mer in the corpus."""
    return add_idf(
        index.vocabulary("kmers", "count_shared"), index.n_docs, smooth=smooth
    )


def tf_idf(index: KmerIndex, *columns: str, smooth: bool = False) -> DataFrame:
    """Return the keys, ``TF_COLUMNS``, ``IDF_COLUMNS``, ``tf_idf`` and extra index ``columns``."""
    entries = index.entries(
        "kmers", "kmer_count", "kmers_doc", "count_shared", *columns
    )
    scores = _weigh(_add_tf_ratio(entries), index.n_docs, smooth)
    return scores.select(*index.keys, *TF_COLUMNS, *IDF_COLUMNS, "tf_idf", *columns)


def add_tf(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``kmers_doc`` and ``tf`` to stored counts."""
    return _add_tf_ratio(
        with_group_aggregates(counts, keys, kmers_doc=F.sum("kmer_count"))
    )


def count_documents(df: DataFrame, keys: Sequence[str]) -> int:
    """Count the distinct documents that have at least one stored row."""
    return df.select(*keys).distinct().count()


def document_frequencies(df: DataFrame) -> DataFrame:
    """Return ``count_shared`` for each k-mer, given one stored row per document and k-mer."""
    return df.groupBy("kmers").agg(count("*").alias("count_shared"))


def add_idf(frequencies: DataFrame, n_docs: int, *, smooth: bool = False) -> DataFrame:
    """Add ``n_docs`` and ``idf`` to rows that have ``count_shared``."""
    corpus_size = lit(n_docs).cast("bigint")
    idf = weights.idf(corpus_size, col("count_shared"), smooth=smooth)
    return frequencies.withColumns({"n_docs": corpus_size, "idf": idf})


def add_tf_idf(
    tf: DataFrame,
    n_docs: int,
    frequencies: DataFrame | None = None,
    *,
    smooth: bool = False
) -> DataFrame:
    """Add ``IDF_COLUMNS`` and ``tf_idf`` to the stored term frequencies of ``n_docs`` documents.

    Document ``frequencies`` are computed from ``tf`` if not provided. Every row counts towards
    ``count_shared``, so duplicate rows can make ``idf`` negative.
    """
    doc_freq = col("count_shared")
    frequencies = document_frequencies(tf) if frequencies is None else frequencies
    # Most long k-mers occur in a single document, so only the others are looked up.
    shared_kmers = Lookup(frequencies.filter(doc_freq > 1), ["kmers"], load=doc_freq)
    return _weigh(
        shared_kmers.attach(tf, "left").fillna({"count_shared": 1}), n_docs, smooth
    )


def build_score_expressions(n_docs: int) -> dict[str, Column]:
    """Build ``tf``, ``n_docs``, ``idf`` and ``tf_idf`` expressions directly from a row's counts."""
    corpus_size = lit(n_docs).cast("bigint")
    tf = col("kmer_count") / col("kmers_doc")
    idf = weights.idf(corpus_size, col("count_shared"))
    return {"tf": tf, "n_docs": corpus_size, "idf": idf, "tf_idf": tf * idf}


def _add_tf_ratio(counts: DataFrame) -> DataFrame:
    return counts.withColumn("tf", col("kmer_count") / col("kmers_doc"))


def _weigh(df: DataFrame, n_docs: int, smooth: bool) -> DataFrame:
    return add_idf(df, n_docs, smooth=smooth).withColumn(
        "tf_idf", col("tf") * col("idf")
    )
