"""Jobs that analyse k-mer composition and probe matches within each genome."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright

from merloom.functions.bits import low_bits
from merloom.kernels.windows import KmerWindows
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import Lookup
from merloom.operators.kmers import decode_kmers
from merloom.operators.lines import HeaderMode, clean_lines
from merloom.operators.probes import ProbePanel
from merloom.operators.segments import tile_documents, unwrapped_segments
from merloom.plans.corpus import FILE_KEYS, build_genome_index, genome_lines
from merloom.scratch import stage
from merloom.session import eager_shuffle_cleanup, get_task_count
from merloom.sources.tables import read_table

# Windows in the same 2**20-character region are compared with the file's profile as one group.
_REGION_BITS = 20
_BASES_PER_TASK = 50_000_000


def window_composition_scan(
    spark: SparkSession, data_dir: str, *, k: int = 4, width: int = 1000
) -> DataFrame:
    """Measure the distance between each full window's k-mer profile and the genome-wide profile.

    A high ``distance`` (total variation, from 0 to 1) suggests foreign DNA. Files with fewer than
    two windows containing k-mers are excluded.
    """

    def compare_profiles(region: pa.Table, profile: pa.Table) -> pa.Table:
        profile = profile.sort_by("kmers")
        kmer_windows = KmerWindows(region.combine_chunks().to_batches()[0], k)
        kmers = profile["kmers"].to_numpy()
        file_counts = profile["kmer_count"].to_numpy()
        window_ids = kmer_windows.row[kmer_windows.is_packable]
        file_total = file_counts.sum()
        totals = np.bincount(window_ids, minlength=len(region))
        flat_indices = window_ids * len(kmers) + kmers.searchsorted(
            kmer_windows.packed(canonical=False)
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, kmer_indices = np.divmod(flat_indices, len(kmers))
        # Both profiles sum to 1, so half their L1 distance equals the sum of the positive
        # differences, and k-mers absent from a window can be ignored.
        excess = (counts / totals[rows] - file_counts[kmer_indices] / file_total).clip(
            0
        )
        columns = {
            "file_id": region["file_id"],
            "start_pos": region["offset"].to_numpy() + 1,
            "n_kmers": totals,
            "distance": np.bincount(rows, excess, len(region)).astype(float),
        }
        return pa.table(columns).filter((totals > 0) & (totals < file_total))

    with eager_shuffle_cleanup(spark):
        windows = stage(
            tile_documents(genome_lines(spark, data_dir), FILE_KEYS, width)
            .filter(F.length("text") == width)
            .withColumns(
                {"starts": lit(width), "region": shiftright("offset", _REGION_BITS)}
            )
        )
        index = KmerIndex(windows, FILE_KEYS, k, KmerKind.DNA)
    # A window's counts are many times the size of its text, so avoid shuffling them: replicate the
    # file's counts to each of its regions instead.
    region_keys = [*FILE_KEYS, "region"]
    profiles = Lookup(windows.select(*region_keys).distinct(), FILE_KEYS).attach(
        index.counts()
    )
    n_tasks = max(get_task_count(spark), index.n_occurrences // _BASES_PER_TASK)
    texts, counts = (
        df.repartition(n_tasks, *region_keys) for df in (windows, stage(profiles))
    )
    return (
        texts.groupBy(*region_keys)
        .cogroup(counts.groupBy(*region_keys))
        .applyInArrow(
            compare_profiles,
            "file_id bigint, start_pos bigint, n_kmers bigint, distance double",
        )
    )


def kmer_overrepresentation(
    spark: SparkSession, data_dir: str, *, k: int = 4
) -> DataFrame:
    """Compare each genome's observed k-mer counts with those expected from its shorter k-mers.

    ``expected`` is the count of the k-mer's (k - 1)-prefix times that of its (k - 1)-suffix,
    divided by that of their overlap. A ``ratio`` far from 1 indicates over- or underrepresentation.
    """
    counts = stage(
        build_genome_index(spark, data_dir, [k - 2, k - 1, k], KmerKind.DNA).counts()
    )
    packed = col("kmers")

    def join_count(
        df: DataFrame, name: str, length: int, sub_kmer: Column
    ) -> DataFrame:
        sub_counts = counts.filter(col("k") == length).select(
            *FILE_KEYS, "kmers", "kmer_count"
        )
        keyed = df.withColumn("part", low_bits(sub_kmer, 2 * length))
        return keyed.join(
            sub_counts.toDF(*FILE_KEYS, "part", name), [*FILE_KEYS, "part"]
        )

    kmers = join_count(
        counts.filter(col("k") == k), "prefix", k - 1, shiftright(packed, 2)
    )
    kmers = join_count(kmers, "suffix", k - 1, packed)
    kmers = join_count(kmers, "middle", k - 2, shiftright(packed, 2))
    expected = col("prefix").cast("double") * col("suffix") / col("middle")
    return decode_kmers(kmers, k).select(
        *FILE_KEYS,
        "kmers",
        "kmer_count",
        expected.alias("expected"),
        (col("kmer_count") / expected).alias("ratio"),
    )


def probe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per probe and genome on both strands, across line breaks but not headers."""
    panel = ProbePanel(read_table(spark, data_dir, "probe_panel"))
    lines = clean_lines(
        read_table(spark, data_dir, "genome_lines"), HeaderMode.SEPARATE
    )
    is_reverse = col("is_reverse")
    return (
        panel.hits(unwrapped_segments(lines, FILE_KEYS, panel.longest))
        .groupBy(*FILE_KEYS, "probe_id")
        .agg(
            count_if(~is_reverse).alias("forward_hits"),
            count_if(is_reverse).alias("reverse_hits"),
        )
    )
