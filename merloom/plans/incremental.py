"""Incrementally update stored term frequencies and TF-IDF without recounting unchanged files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from merloom import scratch
from merloom.operators.index import KmerIndex
from merloom.operators.joins import Lookup
from merloom.operators.lines import clean_lines
from merloom.operators.segments import file_segments, line_segments
from merloom.operators.tfidf import (
    count_documents,
    document_frequencies,
    term_frequencies,
    add_idf,
)
from merloom.operators.versions import UPLOAD_ORDER, filter_document_uploads, latest
from merloom.plans.corpus import FILE_KEYS
from merloom.sources.store import IncrementalStore, KmerStore, TableWriter, sum_deltas
from merloom.sources.tables import read_table

_GENOME_TF_SCHEMA = (
    "file_id bigint, kmers string, kmer_count bigint, kmers_doc bigint, tf double"
)
_IDF_SCHEMA = "count_shared bigint, n_docs bigint, idf double"


class UploadTfStore(KmerStore, IncrementalStore):
    """Term frequency store for the latest uploaded version of each document.

    Upload batches may arrive out of order or be replayed. Each batch counts and writes only the
    documents for which it contains a newer version.
    """

    TABLES = {
        "versions": "id_file string, modified_at timestamp, upload_id bigint",
        "tf": (
            "id_file string, kmers string, upload_id bigint, kmer_count bigint, "
            "kmers_doc bigint, tf double"
        ),
    }

    def versions(self) -> DataFrame:
        """Return the current version of each document, including documents with no k-mers."""
        return latest(self.rows("versions"), ["id_file"], UPLOAD_ORDER)

    def tf(self) -> DataFrame:
        """Return the term frequencies of the current versions."""
        superseded = self.rows("versions").join(
            self.versions(), "upload_id", "left_anti"
        )
        stored_tf = self.rows("tf")
        current_tf = Lookup(superseded.select("upload_id"), ["upload_id"]).attach(
            stored_tf, "left_anti"
        )
        return current_tf.select(*stored_tf.columns)

    def _apply(self, batch: DataFrame, write: TableWriter) -> None:
        stored = self.rows("versions")
        incoming = filter_document_uploads(batch).select(*stored.columns, "file_text")
        # Stored versions have a null file_text and win ties, so replayed uploads are skipped.
        candidates = incoming.unionByName(stored, allowMissingColumns=True).withColumn(
            "is_stored", col("file_text").isNull()
        )
        latest_versions = latest(candidates, ["id_file"], [*UPLOAD_ORDER, "is_stored"])
        updates = scratch.stage(latest_versions.filter(~col("is_stored")))
        if not updates.isEmpty():
            self._replace(updates, write)

    def _replace(self, uploads: DataFrame, write: TableWriter) -> DataFrame:
        """Write ``uploads`` as the current versions and return their term frequencies."""
        keys = ["id_file", "upload_id"]
        write("versions", uploads)
        segments = file_segments(uploads, keys, "file_text", self.k)
        return write("tf", term_frequencies(KmerIndex(segments, keys, self.k)))

    def _condensed(self) -> dict[str, DataFrame]:
        return {"versions": self.versions(), "tf": self.tf()}


class ResumableTfStore(KmerStore):
    """Term frequency store for genome files that supports resuming an interrupted run."""

    TABLES = {"files": "file_id bigint, saved_in_run int", "tf": _GENOME_TF_SCHEMA}

    def run(self, lines: DataFrame, steps: int = 1) -> int:
        """Save term frequencies for the pending files in raw ``lines`` and return the file count.

        Files are committed in ``steps`` batches, so an interruption loses at most one batch.
        """
        completed_files = self.rows("files")
        run_no = (completed_files.agg(F.max("saved_in_run")).first()[0] or 0) + 1
        pending_files = (
            lines.groupBy(*FILE_KEYS)
            .count()
            .join(completed_files, "file_id", "left_anti")
        )
        n_saved = 0
        for step in range(steps):
            with self.change() as write:
                batch_files = pending_files.filter(
                    pmod(xxhash64(*FILE_KEYS), lit(steps)) == step
                )
                batch = Lookup(batch_files, FILE_KEYS, load=col("count"))
                if batch.n_rows:
                    write(
                        "tf",
                        _compute_genome_tf(batch.attach(lines, "left_semi"), self.k),
                    )
                    write("files", batch.table.withColumn("saved_in_run", lit(run_no)))
            n_saved += batch.n_rows
        return n_saved

    def summary(self) -> DataFrame:
        """Return one row per completed file, with the run that saved it and its TF statistics."""
        tf_stats = (
            self.rows("tf")
            .groupBy(*FILE_KEYS)
            .agg(
                count("*").alias("n_rows"),
                F.sum("kmer_count").alias("kmers_doc"),
                F.max("tf").alias("max_tf"),
            )
        )
        return (
            self.rows("files")
            .join(tf_stats, "file_id", "left")
            .fillna(0, ["n_rows", "kmers_doc"])
        )


class VersionedTfidfStore(KmerStore):
    """A versioned TF-IDF table. Each snapshot stays readable until the next one is committed."""

    TABLES = {
        "files": "file_id bigint",
        "tf": _GENOME_TF_SCHEMA,
        "idf": f"kmers string, {_IDF_SCHEMA}",
        "tf_idf": f"{_GENOME_TF_SCHEMA}, {_IDF_SCHEMA}, tf_idf double, old_idf double",
    }
    # Values from the same few documents repeat across consecutive k-mers. Disable dictionary
    # encoding for these columns, as its bit-packed codes would hide the repeats from Zstandard.
    PARQUET_OPTIONS = {"compression": "zstd"} | {
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("file_id", "kmers_doc", "tf")
    }

    def publish(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Publish and return a snapshot containing exactly ``files``.

        Only files missing from the previous snapshot are counted from the raw ``lines``. Document
        frequencies are adjusted for added and removed files; ``old_idf`` is the previous IDF.
        """
        old_tf = self.rows("tf")
        old_idf = self.rows("idf")
        with self.change(replace=True) as write:
            line_counts = write("files", files).join(
                lines.groupBy(*FILE_KEYS).count(), "file_id", "left"
            )
            target_lookup = Lookup(line_counts, FILE_KEYS, load=col("count"))
            added_files = target_lookup.table.join(
                self.rows("files"), "file_id", "left_anti"
            )
            added_lookup = Lookup(added_files, FILE_KEYS, load=col("count"))
            added_tf = _compute_genome_tf(
                added_lookup.attach(lines, "left_semi"), self.k
            )
            tf = write(
                "tf", target_lookup.attach(old_tf, "left_semi").unionByName(added_tf)
            )

            added_doc_freqs = document_frequencies(added_lookup.attach(tf, "left_semi"))
            removed_doc_freqs = document_frequencies(
                target_lookup.attach(old_tf, "left_anti")
            )
            deltas = (
                old_idf.select("kmers", "count_shared")
                .union(added_doc_freqs)
                .union(removed_doc_freqs.select("kmers", -col("count_shared")))
            )
            idf = write(
                "idf",
                add_idf(
                    sum_deltas(deltas, "count_shared"), count_documents(tf, FILE_KEYS)
                ),
            )

            joined_idf = idf.join(
                old_idf.select("kmers", col("idf").alias("old_idf")), "kmers", "left"
            )
            tf_with_idf = Lookup(
                joined_idf, ["kmers"], load=col("count_shared")
            ).attach(tf)
            return write(
                "tf_idf", tf_with_idf.withColumn("tf_idf", col("tf") * col("idf"))
            )


def tfidf_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 6,
    first_snapshot_at: datetime = datetime(2024, 7, 1, tzinfo=UTC),
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the published TF-IDF table to match the catalogued genomes that are not withdrawn.

    An empty ``output_dir`` is first initialised with a snapshot as of ``first_snapshot_at``, which
    serves as the baseline for ``old_idf``.
    """
    store = VersionedTfidfStore(
        spark, scratch.resolve_output_folder(spark, output_dir, "tfidf_refresh"), k
    )
    lines = read_table(spark, data_dir, "genome_lines")
    files = read_table(spark, data_dir, "genome_files")
    never_withdrawn = col("withdrawn_at").isNull()
    if not store.live_commits():
        active_at_baseline = (col("deposited_at") < first_snapshot_at) & (
            never_withdrawn | (col("withdrawn_at") >= first_snapshot_at)
        )
        store.publish(lines, files.filter(active_at_baseline))
    return store.publish(lines, files.filter(never_withdrawn))


def _compute_genome_tf(raw_lines: DataFrame, k: int) -> DataFrame:
    index = KmerIndex(line_segments(clean_lines(raw_lines), FILE_KEYS, k), FILE_KEYS, k)
    return term_frequencies(index.clustered())
