"""Jobs that compute k-mer counts, term frequencies and TF-IDF from FASTA text files.

``path`` is a directory or a single file. ``extensions`` and ``manifest`` select the files and
determine which version of each document is used; see ``FastaFolder``.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from merloom import scratch
from merloom.functions.names import FASTA_EXTENSIONS
from merloom.operators.index import KmerIndex
from merloom.operators.kmers import check_lengths, drop_separator_kmers
from merloom.operators.lines import (
    HeaderMode,
    check_k,
    clean_lines,
    compute_kmer_totals,
    renumber_lines,
)
from merloom.operators.segments import line_segments
from merloom.operators.tfidf import term_frequencies, add_tf_idf
from merloom.plans.saved import score_saved_tf
from merloom.sources.datasets import SHARED_IDS, replace_tf, write_tf_table, write_tfidf
from merloom.sources.fasta import FastaFolder
from merloom.sources.outputs import write_report, save_table

_DOCUMENT_KEYS = ("id_file",)


def count_fasta_kmers(
    spark: SparkSession,
    path: str,
    k: int,
    *,
    report_dir: str | None = None,
    extensions: Sequence[str] = FASTA_EXTENSIONS,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Count each document's k-mers across line breaks, but never across a header or a ``*``.

    If ``report_dir`` is set, also writes the ``document_sizes`` report: each document's line count
    and its within-line, line-spanning and total k-mer counts, including k-mers with a separator.
    """
    check_k(k)
    folder = FastaFolder(spark, path, extensions, manifest)
    lines = clean_lines(folder.lines(), HeaderMode.SEPARATE)
    if report_dir:
        lines = scratch.stage(lines)
        document_sizes = compute_kmer_totals(lines, folder.documents(), k)
        write_report(document_sizes, report_dir, "document_sizes", logging.INFO)
    return drop_separator_kmers(
        KmerIndex(line_segments(lines, _DOCUMENT_KEYS, k), _DOCUMENT_KEYS, k).counts()
    )


def save_fasta_tf(
    spark: SparkSession,
    path: str,
    k: int,
    tf_dir: str,
    *,
    bases_only: bool = False,
    extensions: Sequence[str] = FASTA_EXTENSIONS,
    manifest: DataFrame | None = None,
) -> None:
    """Save each document's term frequencies as a separate dataset under ``tf_dir``.

    Headers are dropped, so k-mers can span records. Existing datasets for other documents are
    preserved, so a corpus can be built over several runs. Files that share a document ID are listed
    in the ``_shared_ids`` report.
    """
    check_k(k)
    with scratch.scope(spark):
        folder = FastaFolder(spark, path, extensions, manifest)
        write_report(folder.name_clashes(), tf_dir, SHARED_IDS)
        segments = line_segments(
            clean_lines(folder.lines(), bases_only=bases_only), _DOCUMENT_KEYS, k
        )
        replace_tf(
            term_frequencies(KmerIndex(segments, _DOCUMENT_KEYS, k)),
            tf_dir,
            folder.documents(),
        )


def score_fasta(
    spark: SparkSession,
    path: str,
    k: int,
    tf_dir: str,
    output_dir: str,
    *,
    bases_only: bool = False,
    smooth: bool = False,
    extensions: Sequence[str] = FASTA_EXTENSIONS,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Run the full pipeline: ``save_fasta_tf``, then ``score_saved_tf`` on all of ``tf_dir``."""
    save_fasta_tf(
        spark,
        path,
        k,
        tf_dir,
        bases_only=bases_only,
        extensions=extensions,
        manifest=manifest,
    )
    return score_saved_tf(spark, tf_dir, output_dir, smooth=smooth)


def score_fasta_range(
    spark: SparkSession,
    path: str,
    min_k: int,
    max_k: int,
    tf_dir: str,
    output_dir: str,
    *,
    extensions: Sequence[str] = FASTA_EXTENSIONS,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Compute TF-IDF for every k from ``min_k`` to ``max_k``, reading and segmenting files once.

    Overwrites the term frequencies in ``<tf_dir>/k=<k>`` and the ``<output_dir>/k=<k>/tf_idf``
    table. Returns the union of the TF-IDF tables with an added ``k`` column.
    """
    lengths = check_lengths(range(min_k, max_k + 1))
    tables = []
    with scratch.scope(spark):
        folder = FastaFolder(spark, path, extensions, manifest)
        write_report(folder.name_clashes(), tf_dir, SHARED_IDS)
        segments = line_segments(clean_lines(folder.lines()), _DOCUMENT_KEYS, max_k)
        min_k_index = KmerIndex(segments, _DOCUMENT_KEYS, min_k)
        for k in lengths:
            index = min_k_index.at_length(k)
            tf = write_tf_table(term_frequencies(index), f"{tf_dir}/k={k}")
            tf_idf = write_tfidf(add_tf_idf(tf, index.n_docs), f"{output_dir}/k={k}")
            tables.append(tf_idf.select(lit(k).alias("k"), "*"))
    return reduce(DataFrame.union, tables)


def save_fasta_lines(
    spark: SparkSession,
    path: str,
    output_dir: str,
    *,
    extensions: Sequence[str] = FASTA_EXTENSIONS,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Save every physical line, unchanged and numbered from 1, to the ``lines`` table."""
    with scratch.scope(spark):
        lines = FastaFolder(spark, path, extensions, manifest).lines()
        return save_table(renumber_lines(lines, _DOCUMENT_KEYS), f"{output_dir}/lines")
