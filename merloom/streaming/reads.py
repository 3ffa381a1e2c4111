"""Process a stream of sequencer reads that may contain duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, lower, when
from pyspark.sql.streaming import StreamingQuery

from merloom.functions import times
from merloom.operators.index import KmerIndex
from merloom.operators.joins import hint_shuffle_join
from merloom.operators.kmers import count_kmers, extract_dna_kmers, decode_kmers
from merloom.operators.probes import ProbePanel
from merloom.operators.sketches import bloom_prefilter
from merloom.operators.tfidf import add_tf
from merloom.operators.versions import latest
from merloom.plans.corpus import SAMPLE_KEYS, segment_reads
from merloom.scratch import stage
from merloom.session import (
    eager_shuffle_cleanup,
    get_task_count,
    estimate_tasks_for_rows,
)
from merloom.sources.outputs import save_table
from merloom.sources.store import IncrementalStore, KmerStore, TableWriter, sum_deltas
from merloom.streaming.runner import follow


class SampleProfileStore(KmerStore, IncrementalStore):
    """Canonical k-mer counts per sample. Each batch appends only its own counts."""

    TABLES = {"counts": "sample_id bigint, kmers string, kmer_count bigint"}

    def profiles(self) -> DataFrame:
        """Return the current term frequencies for each sample."""
        return add_tf(
            stage(sum_deltas(self.rows("counts"), "kmer_count")), ["sample_id"]
        )

    def _apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        reads = batch_df.filter(col("sample_id").isNotNull()).select(
            "read_id", "sample_id", "bases"
        )
        occurrences_df = extract_dna_kmers(
            segment_reads(reads, self.k), SAMPLE_KEYS, self.k
        )
        write("counts", decode_kmers(count_kmers(occurrences_df, SAMPLE_KEYS), self.k))

    def _condensed(self) -> dict[str, DataFrame]:
        return {"counts": sum_deltas(self.rows("counts"), "kmer_count")}


def save_known_kmers(genome_index: KmerIndex, known_dir: str) -> None:
    """Save the distinct k-mers of a canonical k-mer index for use by ``NovelKmerStore``."""
    save_table(genome_index.vocabulary("kmers"), known_dir)


class NovelKmerStore(KmerStore, IncrementalStore):
    """K-mers that occur in at least ``min_reads`` reads and are absent from ``known_dir``.

    Each batch appends its counts to ``tallies``. Only the batch's k-mers whose cumulative read
    count meets the threshold are checked against the known set. Ingest with ``follow_novel_kmers``.
    """

    TABLES = {
        "tallies": "kmers bigint, n_reads bigint, first_seen timestamp, last_seen timestamp",
        "reported": "kmers string, n_reads bigint, first_seen timestamp, last_seen timestamp",
    }

    def __init__(
        self, spark: SparkSession, root: str, k: int, known_dir: str, min_reads: int = 3
    ):
        super().__init__(spark, root, k, min_reads=min_reads)
        self.known_dir = known_dir
        self.min_reads = min_reads

    def reported(self) -> DataFrame:
        """Return each reported k-mer with its total read count and first and last arrival times."""
        return latest(self.rows("reported"), ["kmers"], ["n_reads"])

    def _apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        bases = lower("bases")
        received_at = col("received_at")
        segment_cols = {
            "text": bases,
            "starts": length(bases),
            "offset": lit(0).cast("bigint"),
        }
        reads = batch_df.filter(bases.isNotNull()).repartition(
            get_task_count(self.spark), "read_id"
        )
        occurrences_df = (
            extract_dna_kmers(
                reads.withColumns(segment_cols),
                ["received_at"],
                self.k,
                once_per_segment=True,
            )
            .withColumns(
                {"n_reads": lit(1), "first_seen": received_at, "last_seen": received_at}
            )
            .drop("received_at", "start_pos")
        )
        with eager_shuffle_cleanup(self.spark):
            n_bases = batch_df.agg(F.sum(length("bases"))).first()[0] or 0
            totals_df = batch_counts_df = write(
                "tallies", _merge_kmer_counts(occurrences_df, n_bases)
            )
            if self.live_commits():
                stored_counts_df = self.rows("tallies")
                combined_df = bloom_prefilter(
                    stored_counts_df, batch_counts_df
                ).unionByName(
                    batch_counts_df.withColumn("is_new", lit(True)),
                    allowMissingColumns=True,
                )
                n_rows = stored_counts_df.count() + batch_counts_df.count()
                is_new = F.max("is_new").alias("is_new")
                totals_df = _merge_kmer_counts(combined_df, n_rows, is_new).filter(
                    "is_new"
                )
            frequent_df = stage(totals_df.filter(col("n_reads") >= self.min_reads))
            known_df = self.spark.read.schema("kmers bigint").parquet(self.known_dir)
            novel_df = frequent_df.join(
                hint_shuffle_join(bloom_prefilter(known_df, frequent_df)),
                "kmers",
                "left_anti",
            )
            write("reported", decode_kmers(novel_df, self.k))

    def _condensed(self) -> dict[str, DataFrame]:
        counts_df = self.rows("tallies")
        return {
            "tallies": _merge_kmer_counts(counts_df, counts_df.count()),
            "reported": self.reported(),
        }


def follow_reads(
    reads: DataFrame, store: IncrementalStore, interval: str | None = None
) -> StreamingQuery:
    """Stream reads into ``store``, deduplicated by ``read_id``. No watermark limits lateness."""
    return follow(reads.dropDuplicates(["read_id"]), store, interval)


def follow_novel_kmers(
    reads: DataFrame, store: NovelKmerStore, interval: str | None = None
) -> StreamingQuery:
    """Count each read's k-mers once. The streaming state stores only read ids, not k-mers."""
    return follow_reads(reads.filter(col("bases").isNotNull()), store, interval)


class ProbeWatchStore(IncrementalStore):
    """Counts of reads that match each probe, per UTC hour of sequencing.

    Reads without a sequencing time, or received over ``max_delay_hours`` after it, are quarantined
    in ``set_aside``. Ingest with ``follow_reads``: all remaining reads are counted, however late
    their files arrive.
    """

    TABLES = {
        "hits": "hour_start timestamp, probe_id bigint, n_reads bigint",
        "hours": "hour_start timestamp, hour_reads bigint",
        "set_aside": (
            "read_id bigint, sample_id bigint, sequenced_at timestamp, received_at timestamp, "
            "bases string, reason string"
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        probes: DataFrame,
        max_delay_hours: int = 24,
    ):
        super().__init__(spark, root, max_delay_hours=max_delay_hours)
        self._panel = ProbePanel(probes)
        self._max_delay_hours = max_delay_hours

    def hourly_hits(self) -> DataFrame:
        """Return hourly hit counts per probe with total read counts, including incomplete hours."""
        hourly_totals_df = sum_deltas(self.rows("hours"), "hour_reads")
        return sum_deltas(self.rows("hits"), "n_reads").join(
            hourly_totals_df, "hour_start"
        )

    def _apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        delay = times.hours_between(col("sequenced_at"), col("received_at"))
        reason = when(delay.isNull(), "no_time").when(
            delay > self._max_delay_hours, "late"
        )
        write(
            "set_aside",
            batch_df.withColumn("reason", reason).filter(reason.isNotNull()),
        )

        hour = times.utc_hour(col("sequenced_at")).alias("hour_start")
        reads = batch_df.filter(reason.isNull()).select("read_id", hour, "bases")
        write("hours", reads.groupBy("hour_start").agg(count("*").alias("hour_reads")))
        hits_df = self._panel.hits(segment_reads(reads, self._panel.longest))
        n_reads = count_distinct("read_id").alias("n_reads")
        write("hits", hits_df.groupBy("hour_start", "probe_id").agg(n_reads))

    def _condensed(self) -> dict[str, DataFrame]:
        return {
            "hits": sum_deltas(self.rows("hits"), "n_reads"),
            "hours": sum_deltas(self.rows("hours"), "hour_reads"),
        }


def _merge_kmer_counts(
    counts_df: DataFrame, max_rows: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate counts per k-mer, skipping map-side aggregation as nearly all keys are unique."""
    return (
        counts_df.repartition(
            estimate_tasks_for_rows(counts_df.sparkSession, max_rows), "kmers"
        )
        .groupBy("kmers")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *extra_aggs,
        )
    )
