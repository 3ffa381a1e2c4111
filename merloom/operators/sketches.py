"""Compact sketches of k-mer sets. All are built by aggregation and do not depend on row order."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_compact,
    array_max,
    array_remove,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zip_with,
)

from merloom.functions import arrays
from merloom.functions.bits import low_bits, single_bit
from merloom.kernels import bloom, windows
from merloom.kernels.bins import digest
from merloom.kernels.stretches import SuperKmerCodec
from merloom.operators.binning import minimizer_length
from merloom.operators.joins import Lookup, into_blocks, hint_shuffle_join
from merloom.operators.kmers import check_packable
from merloom.operators.similarity import Copies, pairs_sharing
from merloom.scratch import stage
from merloom.session import (
    OBJECTS_PER_TASK,
    batch_bytes,
    broadcast_bytes,
    default_setting,
    estimate_tasks_for_rows,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%, and 128 MiB hold this many sketches.
_REGISTER_BITS = 14
_SKETCHES_PER_TASK = 8192

# Memory for a k-mer, its row index and its hash while a task processes a shard.
_KMER_BYTES = 24
_MIN_SHARDS_PER_TASK = 4
_BATCHES_PER_BLOCK = 4


class BloomFilter:
    """A k-mer Bloom filter with a false positive rate of about 0.4% and no false negatives.

    It uses two bytes per distinct k-mer, and all bits of a k-mer lie in one 64-bit word. The words
    are stored in blocks and probed by a join, so the filter can scale beyond one machine. A large
    filter is replicated and the join is salted, to avoid skew from very common k-mers.
    ``kmers`` is read twice.
    """

    _BITS_PER_KMER = bloom.BITS_PER_KMER
    _BITS_SET = bloom.NUM_HASHES
    _BLOCK_WORDS = 512
    _COPIES = 16

    def __init__(self, kmers: DataFrame):
        n_kmers = kmers.agg(approx_count_distinct("kmers")).first()[0]
        n_blocks = max(
            1, math.ceil(n_kmers * self._BITS_PER_KMER / (64 * self._BLOCK_WORDS))
        )
        self._block = pmod(xxhash64("kmers"), lit(n_blocks)).alias("_block")
        self._word = pmod(F.hash("kmers"), lit(self._BLOCK_WORDS))
        bits = bit_or(self._mask()).alias("bits")
        words = kmers.groupBy(self._block, self._word.alias("word")).agg(bits)
        slots = sequence(lit(0), lit(self._BLOCK_WORDS - 1))
        block = arrays.fill_slots(
            col("word"), col("bits"), slots, lit(0).cast("bigint")
        )
        self.blocks = Lookup(
            words.groupBy("_block").agg(block.alias("_words")), ["_block"]
        )

    def with_membership(self, df: DataFrame, name: str) -> DataFrame:
        """Add the column ``name``, true where the filter might contain the row's k-mer."""
        with_block = df.select("*", self._block)
        if self.blocks.is_small:
            joined = self.blocks.attach(with_block, "left")
        else:
            salt = explode(sequence(lit(0), lit(self._COPIES - 1)))
            replicated = hint_shuffle_join(self.blocks.table.withColumn("_copy", salt))
            salted = with_block.withColumn(
                "_copy", pmod(F.hash(*df.columns), lit(self._COPIES))
            )
            joined = salted.join(replicated, ["_block", "_copy"], "left")
        bits = coalesce(col("_words")[self._word], lit(0))
        might_contain = self._mask().bitwiseAND(bitwise_not(bits)) == 0
        return joined.select(*df.columns, might_contain.alias(name))

    def _mask(self) -> Column:
        kmer_hash = xxhash64(lit(1), "kmers")
        bits = (
            low_bits(shiftright(kmer_hash, 6 * index), 6)
            for index in range(self._BITS_SET)
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), map(single_bit, bits))


class SequenceBloomFilter:
    """Like ``BloomFilter``, for canonical k-mers of staged ``segments``, without a row per k-mer.

    The filter is partitioned by minimizer into ``shards``, each sized for its distinct k-mers.
    Adjacent k-mers usually share a shard and are shuffled together as a super-k-mer in one word.
    """

    def __init__(self, segments: DataFrame, k: int):
        check_packable(k)
        spark = segments.sparkSession
        n_kmers = segments.agg(F.sum("starts")).first()[0] or 0
        n_tasks = estimate_tasks_for_rows(spark, n_kmers)
        self._capacity = max(1, batch_bytes(spark) // _KMER_BYTES)
        self._n_shards = max(_MIN_SHARDS_PER_TASK * n_tasks, n_kmers // self._capacity)
        self._form = codec = SuperKmerCodec(
            k, min(k, minimizer_length(self._n_shards)), canonical=True
        )

        def build_shard(group: pa.Table) -> pa.Table:
            (kmers,) = codec.unpack(group["word"].unique().to_numpy()[np.newaxis])
            return pa.table(
                {"shard": group["shard"][:1], "bits": [bloom.build_bloom_shard(kmers)]}
            )

        super_kmers = self._stretches(segments, []).repartitionById(n_tasks, "shard")
        self.shards = stage(
            super_kmers.groupBy("shard").applyInArrow(
                build_shard, "shard int, bits binary"
            )
        )

    def hits(self, segments: DataFrame, key: str) -> DataFrame:
        """Count filter matches as ``hits`` per bigint ``key`` of staged ``segments``.

        Keys with no matches are omitted. A hot shard is probed by several tasks.
        """
        codec = self._form

        def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            hits = np.zeros(len(queries), np.int64)
            if len(queries) and len(shard):
                kmers, rows = codec.unpack(
                    np.stack([queries["word"], np.arange(len(queries))])
                )
                matched_rows = rows[
                    bloom.shard_might_contain(shard["bits"][0].as_py(), kmers)
                ]
                hits = np.bincount(matched_rows, minlength=len(queries))
            return pa.table({key: queries[key], "hits": hits}).filter(hits > 0)

        block_size = math.ceil(_BATCHES_PER_BLOCK * self._capacity / codec.max_kmers)
        queries = self._stretches(segments, [key])
        queries, shards, block_keys = into_blocks(
            queries, self.shards, ["shard"], block_size
        )
        cogrouped = queries.groupBy(*block_keys).cogroup(shards.groupBy(*block_keys))
        partial_hits = cogrouped.applyInArrow(probe_shard, f"{key} bigint, hits bigint")
        return partial_hits.groupBy(key).agg(F.sum("hits").alias("hits"))

    def _stretches(self, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, ``shard`` and ``word`` for each super-k-mer.

        If ``keys`` is empty, super-k-mers are deduplicated within each chunk.
        """
        codec = self._form
        capacity = self._capacity
        n_shards = self._n_shards

        def pack_super_kmers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in windows.chunk_segments(batches, capacity):
                rows, words = codec.pack(windows.KmerWindows(chunk, codec.k))
                if not keys:
                    words = pa.array(words).unique().to_numpy()
                shards = (digest([codec.minimizers(words)]) % n_shards).astype(np.int32)
                columns = {key: chunk[key].take(rows) for key in keys}
                yield pa.record_batch(columns | {"shard": shards, "word": words})

        schema = ", ".join(
            [*(f"{key} bigint" for key in keys), "shard int", "word bigint"]
        )
        return segments.select(*keys, "text", "starts").mapInArrow(
            pack_super_kmers, schema
        )


def bloom_prefilter(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Drop most rows whose k-mer is not in the stored table ``targets``, before exact matching.

    ``df`` is never shuffled: if the filter is too large to broadcast, all rows are kept.
    """
    if 3 * targets.count() > broadcast_bytes(df.sparkSession):
        return df
    return (
        BloomFilter(targets)
        .with_membership(df, "_claimed")
        .filter("_claimed")
        .drop("_claimed")
    )


def find_frequent_kmers(occurrences: DataFrame, min_fraction: float) -> DataFrame:
    """Return ``kmer_count`` and ``total_kmers`` for k-mers with ``min_fraction`` of occurrences.

    The first pass counts into a fixed number of hash buckets. At most ``1 / min_fraction`` of them
    can hold a frequent k-mer, and the second pass computes exact counts for those buckets only.
    """
    n_buckets = math.ceil(32 / min_fraction)
    bucketed = occurrences.withColumn("bucket", pmod(xxhash64("kmers"), lit(n_buckets)))
    bucket_counts = stage(
        bucketed.groupBy("bucket").agg(count("*").alias("kmer_count"))
    )
    total = lit(bucket_counts.agg(F.sum("kmer_count")).first()[0]).cast("bigint")
    is_frequent = col("kmer_count") / total >= min_fraction
    return (
        Lookup(bucket_counts.filter(is_frequent), ["bucket"], load=col("kmer_count"))
        .attach(bucketed, "left_semi")
        .groupBy("kmers")
        .agg(count("*").alias("kmer_count"))
        .filter(is_frequent)
        .withColumn("total_kmers", total)
    )


def build_hll_sketches(occurrences: DataFrame, doc_key: str) -> DataFrame:
    """Return each document's ``kmers_doc`` and a HyperLogLog ``sketch`` of its distinct k-mers."""
    hashes = occurrences.select(doc_key, xxhash64("kmers").alias("hash"))
    sketches = hashes.groupBy(doc_key).agg(
        count("*").alias("kmers_doc"),
        hll_sketch_agg("hash", _REGISTER_BITS).alias("sketch"),
    )
    with default_setting(
        occurrences.sparkSession, OBJECTS_PER_TASK, _SKETCHES_PER_TASK
    ):
        return stage(sketches)


def minhash_signatures(occurrences: DataFrame, doc_key: str, size: int) -> DataFrame:
    """Return a ``signature`` per document: the minimum hash in each of ``size`` bins, or null.

    Each k-mer is hashed only once (one permutation hashing; Li, Owen and Zhang, NIPS 2012).
    """
    kmer_hash = xxhash64("kmers")
    min_hashes = occurrences.groupBy(
        doc_key, pmod(kmer_hash, lit(size)).alias("bin")
    ).agg(F.min(kmer_hash).alias("hash"))
    bins = sequence(lit(0), lit(size - 1))
    signature = arrays.fill_slots(col("bin"), col("hash"), bins, lit(None))
    return min_hashes.groupBy(doc_key).agg(signature.alias("signature"))


def find_similar_signatures(
    signatures: DataFrame, band_size: int, threshold: float
) -> DataFrame:
    """Return the ``doc`` pairs ``a < b`` whose Jaccard ``estimate`` is at least ``threshold``.

    Only documents that match on a whole LSH band of ``band_size`` bins are compared, and identical
    signatures are deduplicated first.
    """
    hashes = (xxhash64(lit(seed), "signature") for seed in (1, 2))
    duplicates = Copies(
        signatures.select("doc", concat_ws(":", *hashes).alias("digest"))
    )
    deduplicated = signatures.join(duplicates.originals(), "doc", "left_semi")
    band_starts = sequence(lit(1), F.size("signature"), lit(band_size))
    bands = stage(
        deduplicated.withColumn("start", explode(band_starts))
        .select("doc", F.slice("signature", "start", band_size).alias("bins"))
        .filter(array_max("bins").isNotNull())
        .select("doc", xxhash64("bins").alias("band"))
    )
    candidates = pairs_sharing(bands, bands, "band").filter(col("a") < col("b"))
    signature_pairs = (
        stage(candidates.union(duplicates.own_pairs()))
        .join(signatures.select("doc", "signature").toDF("a", "of_a"), "a")
        .join(signatures.select("doc", "signature").toDF("b", "of_b"), "b")
    )
    bin_matches = array_compact(zip_with("of_a", "of_b", _bins_agree))
    estimate = F.size(array_remove(bin_matches, False)) / F.size(bin_matches)
    scored_pairs = signature_pairs.select("a", "b", estimate.alias("estimate"))
    return duplicates.expand(scored_pairs.filter(col("estimate") >= threshold))


def _bins_agree(one: Column, other: Column) -> Column:
    """Return whether two signature bins are equal, or null if both are empty."""
    return when(coalesce(one, other).isNotNull(), one.eqNullSafe(other))
