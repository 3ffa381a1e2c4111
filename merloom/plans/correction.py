"""Correct isolated substitution errors in reads so they are not mistaken for rare k-mers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    overlay,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from merloom import scratch
from merloom.functions import dna
from merloom.kernels import windows
from merloom.kernels.substitutions import find_solid_substitutions
from merloom.operators.index import KmerIndex, KmerKind
from merloom.operators.joins import (
    Lookup,
    explode_salts,
    deterministic_salt,
    hint_shuffle_join,
)
from merloom.operators.kmers import extract_dna_kmers
from merloom.plans.corpus import SAMPLE_KEYS, load_distinct_reads, segment_reads
from merloom.session import (
    eager_shuffle_cleanup,
    get_task_count,
    estimate_tasks_for_rows,
)
from merloom.sources.outputs import save_table

_READ = ("read_id", *SAMPLE_KEYS)
_VARIANT = (*_READ, "position", "base")

# Approximate number of a sample's bases a task loads at once; also caps its solid k-mers.
_BLOCK_SIZE = 4_000_000
_CHUNK_BASES = 100_000


def read_error_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    min_count: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Correct each read using its sample's k-mer counts and save all reads to the ``reads`` table.

    A k-mer is solid if it occurs at least ``min_count`` times in the sample, across both strands.
    A position not covered by any solid k-mer is corrected if exactly one base makes all overlapping
    k-mers solid. Positions are evaluated independently against the original read. Reads without a
    sample are only lowercased.
    """
    output_dir = scratch.resolve_output_folder(
        spark, output_dir, "read_error_correction"
    )
    with scratch.scope(spark), eager_shuffle_cleanup(spark):
        reads = scratch.stage(
            load_distinct_reads(spark, data_dir).withColumn("bases", lower("bases"))
        )
        eligible_reads = reads.filter(
            col("sample_id").isNotNull() & (length("bases") >= k)
        )
        index = KmerIndex(
            segment_reads(eligible_reads, k), SAMPLE_KEYS, k, KmerKind.CANONICAL
        )
        count = col("kmer_count")
        solid_kmers = Lookup(
            index.counts().filter(count >= min_count),
            [*SAMPLE_KEYS, "kmers"],
            load=count,
        )
        fixes = (
            _find_substitutions(eligible_reads, solid_kmers, k)
            .groupBy("read_id", "position")
            .agg(F.min("base").alias("base"), F.count("*").alias("n_bases"))
            .filter(col("n_bases") == 1)
            .groupBy("read_id")
            .agg(collect_list(struct("position", "base")).alias("fixes"))
        )
        corrected_bases = aggregate(
            "fixes", "bases", lambda acc, fix: overlay(acc, fix.base, fix.position)
        )
        result = reads.join(hint_shuffle_join(fixes), "read_id", "left").select(
            *_READ,
            coalesce(corrected_bases, "bases").alias("corrected_bases"),
            coalesce(array_size("fixes"), lit(0)).cast("bigint").alias("n_corrected"),
        )
        return save_table(result, f"{output_dir}/reads")


def _find_substitutions(reads: DataFrame, solid_kmers: Lookup, k: int) -> DataFrame:
    """Find the substitutions that make all k-mers overlapping an uncovered position solid.

    Returns ``read_id``, ``position`` and ``base``. A read has about three variants per base, so to
    avoid shuffling them, a sample's solid k-mers are replicated to each block of its reads and the
    variants are evaluated locally. Only samples with too many solid k-mers shuffle their variants.
    """

    def find_block_substitutions(block: pa.Table, kmers: pa.Table) -> pa.Table:
        sorted_kmers = np.sort(kmers["kmers"].to_numpy())
        alphabet = pa.array(list(bases))
        batches = []
        for chunk in filter(
            len, windows.chunk_segments(block.to_batches(), _CHUNK_BASES)
        ):
            row_indices, positions, base_codes = find_solid_substitutions(
                chunk, sorted_kmers, k
            )
            columns = [
                chunk["read_id"].take(row_indices),
                positions,
                alphabet.take(base_codes),
            ]
            batches.append(pa.record_batch(columns, schema=output_schema))
        return pa.Table.from_batches(batches, output_schema)

    bases = dna.BASES
    output_schema = pa.schema(
        {"read_id": pa.int64(), "position": pa.int32(), "base": pa.string()}
    )
    sample_sizes = (
        reads.groupBy(*SAMPLE_KEYS)
        .agg(F.sum(length("bases")).alias("n_bases"))
        .join(solid_kmers.table.groupBy(*SAMPLE_KEYS).count(), "sample_id")
        .withColumn("blocks", ceil(col("n_bases") / _BLOCK_SIZE))
        .withColumn("too_many", (col("count") > _BLOCK_SIZE).cast("int"))
    )
    samples = Lookup(
        sample_sizes, SAMPLE_KEYS, load=col("n_bases"), summed=["n_bases", "too_many"]
    )
    n_tasks = estimate_tasks_for_rows(reads.sparkSession, samples.sums["n_bases"])

    def group_by_block(df: DataFrame, block_id: Column) -> GroupedData:
        salted = samples.attach(df).filter("too_many = 0").withColumn("block", block_id)
        partitioned = salted.select(*df.columns, "block").repartition(
            n_tasks, *SAMPLE_KEYS, "block"
        )
        return partitioned.groupBy(*SAMPLE_KEYS, "block")

    segments = reads.select(
        *_READ, col("bases").alias("text"), length("bases").alias("starts")
    )
    substitutions = (
        group_by_block(segments, deterministic_salt(segments, "blocks"))
        .cogroup(
            group_by_block(
                solid_kmers.table.select(*SAMPLE_KEYS, "kmers"), explode_salts("blocks")
            )
        )
        .applyInArrow(
            find_block_substitutions, "read_id bigint, position int, base string"
        )
    )
    if not samples.sums["too_many"]:
        return substitutions
    fallback_reads = samples.attach(reads).filter("too_many = 1").select(*reads.columns)
    solid_windows = solid_kmers.attach(
        extract_dna_kmers(segment_reads(fallback_reads, k), _READ, k), "left_semi"
    )
    return substitutions.union(
        _filter_solid_variants(
            _variants(fallback_reads, solid_windows, k), solid_kmers, k
        ).select(*substitutions.columns)
    )


def _variants(reads: DataFrame, solid_windows: DataFrame, k: int) -> DataFrame:
    """Generate a ``variant`` for each uncovered ``position`` and alternative ``base``.

    A variant is the substituted base with up to ``k - 1`` flanking bases on each side.
    """
    solid_starts = solid_windows.groupBy("read_id").agg(
        collect_list("start_pos").alias("starts")
    )
    # Add sentinel windows before and after the read so every uncovered position falls in a gap.
    sentinels = array(lit(1 - k), length("bases") + 1)
    window_starts = sort_array(concat(sentinels, coalesce("starts", array()))).cast(
        "array<int>"
    )

    def get_gap_positions(start: Column, index: Column) -> Column:
        next_start = get("marks", index + 1)
        return when(next_start > start + k, sequence(start + k, next_start - 1))

    position = col("position")
    bases = col("bases")
    left_length = least(position - 1, lit(k - 1))
    left_flank = substring(bases, position - left_length, left_length)
    right_flank = substring(bases, position + 1, k - 1)
    uncovered_positions = flatten(array_compact(transform("marks", get_gap_positions)))
    return (
        reads.repartition(get_task_count(reads.sparkSession), "read_id")
        .join(hint_shuffle_join(solid_starts), "read_id", "left")
        .withColumn("marks", window_starts)
        .withColumn("position", explode(uncovered_positions))
        .withColumn("base", explode(lit(list(dna.BASES))))
        .filter(col("base") != substring(bases, position, 1))
        .select(*_VARIANT, concat(left_flank, "base", right_flank).alias("variant"))
    )


def _filter_solid_variants(
    variants: DataFrame, solid_kmers: Lookup, k: int
) -> DataFrame:
    """Keep the variants whose k-mers are all solid.

    Prefilters on the first k-mer, which eliminates nearly all invalid variants.
    """
    keys = variants.columns
    n_windows = length("variant") - (k - 1)

    def find_solid_windows(df: DataFrame, n_starts: Column) -> DataFrame:
        segment_cols = {
            "text": col("variant"),
            "starts": n_starts,
            "offset": lit(0).cast("bigint"),
        }
        return solid_kmers.attach(
            extract_dna_kmers(df.withColumns(segment_cols), keys, k), "left_semi"
        ).select(keys)

    solid_counts = (
        find_solid_windows(find_solid_windows(variants, lit(1)), n_windows)
        .groupBy(keys)
        .count()
    )
    return solid_counts.filter(col("count") == n_windows)
