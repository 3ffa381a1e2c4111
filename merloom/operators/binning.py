"""Group k-mers by shuffling them in batches instead of one row at a time.

A sequence has about as many k-mers as characters, and long k-mers are nearly all distinct, so one
row per k-mer is expensive and partial aggregation saves nothing. Instead, each task aggregates a
chunk of k-mers and emits one row (a shuffle block) per hash bin. Spark shuffles and groups the
blocks, and each bin is aggregated independently. The number of bins scales with the input size, so
each bin fits in memory.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from merloom.functions.dna import MAX_PACKED_BASES
from merloom.kernels import windows
from merloom.kernels.bins import SHUFFLE_BLOCK_SCHEMA, Entries, BinPartitioner
from merloom.kernels.stretches import SuperKmerCodec
from merloom.session import batch_bytes, get_task_count

# A bin is skewed above _SKEW_FACTOR times its target size. Skewed bins are detected from a sample
# of about _SAMPLE_PER_BIN entries per bin.
_SKEW_FACTOR = 4
_SAMPLE_PER_BIN = 256

_MIN_SHUFFLE_BLOCK_ENTRIES = 32
_MIN_TASK_ENTRIES = 100_000
# A task sorts the shuffle blocks of all its bins, and would spill with many more bins than this.
_MAX_TASK_BINS = 16
_MIN_PARTS_PER_BIN = 8

# The number of k-mers per minimizer varies widely, so bins need many minimizers to stay balanced.
_MINIMIZERS_PER_BIN = 256
_MINIMIZER_LENGTHS = range(8, 17)

BinAggregator = Callable[[pa.Table], Iterator[pa.RecordBatch]]
"""Maps the entries of one bin, sorted by k-mer and then by ID columns, to output rows."""


def minimizer_length(n_bins: int) -> int:
    """Return the shortest minimizer length that distributes k-mers evenly over ``n_bins``."""
    min_minimizers = n_bins * _MINIMIZERS_PER_BIN
    return next(
        (m for m in _MINIMIZER_LENGTHS if 4**m >= min_minimizers),
        _MINIMIZER_LENGTHS[-1],
    )


class KmerBins:
    """Hash-partitioned k-mers of the given ``lengths`` in ``segments``, ``total`` per length.

    ``segments`` has the bigint columns ``ids``, as described in ``merloom.kernels.bins``.
    At most ``n_impure`` k-mers of each length contain non-DNA characters.
    """

    def __init__(
        self,
        segments: DataFrame,
        ids: Sequence[str],
        lengths: Sequence[int],
        total: int,
        *,
        text: bool,
        canonical: bool,
        n_impure: int,
    ):
        self._segments = segments.select(*ids, "text", "starts")
        self._ids = ids
        self._lengths = lengths
        self._text = text
        self._canonical = canonical

        spark = segments.sparkSession
        unpacked_fraction = (
            1 if max(lengths) > MAX_PACKED_BASES else n_impure / max(total, 1)
        )
        entry_words = (
            1
            + unpacked_fraction * (windows.text_kmer_word_count(max(lengths)) - 1)
            + len(ids)
            + 1
        )
        self._bin_bytes = batch_bytes(spark)
        self._capacity = max(1, int(self._bin_bytes / (8 * entry_words)))
        n_entries = total * len(lengths)
        target_tasks = max(
            get_task_count(spark), n_entries // (self._capacity * _MAX_TASK_BINS)
        )
        self._n_tasks = min(target_tasks, 1 + n_entries // _MIN_TASK_ENTRIES)
        # Every task gets the same number of bins.
        n_bins = self._n_tasks * (1 + total // (self._capacity * self._n_tasks))
        self._fan_out = min(
            n_bins,
            max(self._capacity // _MIN_SHUFFLE_BLOCK_ENTRIES, math.isqrt(n_bins)),
        )
        self._n_bins = self._fan_out * math.ceil(n_bins / self._fan_out)
        m = minimizer_length(self._n_bins)
        self._stretches = {
            k: SuperKmerCodec(k, m, canonical)
            for k in lengths
            if m < k < MAX_PACKED_BASES
        }

    def by_kmer(
        self,
        columns: Sequence[str],
        skewed_bins: np.ndarray,
        *,
        once_per_kmer: bool,
        one_in: int = 1,
    ) -> DataFrame:
        """Group entries by k-mer, excluding ``skewed_bins``.

        Only the k-mers of one bin in every ``one_in`` are returned.
        """
        partitioner = replace(self._kmer_route(skewed_bins), one_in=one_in)
        return self._gather(partitioner, columns, once_per_kmer)

    def summarised(
        self,
        columns: Sequence[str],
        skewed_bins: np.ndarray,
        aggregator: BinAggregator,
        schema: str,
    ) -> DataFrame:
        """Group like ``by_kmer``, but return only the output of ``aggregator`` for each bin."""
        deserialize, text = self._opener(), self._text

        def aggregate_bin(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = deserialize(pa.Table.from_batches(blocks))
            yield from aggregator(
                entries.to_table(columns, text=text, once_per_kmer=False)
            )

        return self._deliver(self._kmer_route(skewed_bins)).applyInArrow(
            aggregate_bin, schema
        )

    def by_holder(
        self, columns: Sequence[str], only: np.ndarray | None = None
    ) -> DataFrame:
        """Partition entries by k-mer and IDs, optionally limited to the skewed bins in ``only``."""
        return self._gather(
            BinPartitioner(self._n_bins, with_ids=True, crowded=only), columns, False
        )

    def by_document(self, columns: Sequence[str]) -> DataFrame:
        """Partition like ``by_holder``, using only as many bins per document as its size needs."""
        part_kmers = math.ceil(self._capacity / _MIN_PARTS_PER_BIN)
        partitioner = BinPartitioner(self._n_bins, with_ids=True, part_kmers=part_kmers)
        return self._gather(partitioner, columns, False)

    def crowded(self, n_segments: int, limit: int) -> np.ndarray | None:
        """Return the bins skewed by frequent k-mers, or None if there are more than ``limit``.

        Skew is estimated from a sample. It affects the grouping strategy, never the result.
        """
        # Each k-mer or super-k-mer produces at most one entry per segment.
        kmers_per_entry = max(
            (codec.max_kmers for codec in self._stretches.values()), default=1
        )
        if n_segments * kmers_per_entry <= _SKEW_FACTOR * self._capacity:
            return np.array([], int)
        fraction = min(1.0, _SAMPLE_PER_BIN / self._capacity)
        sample = self._segments.sample(fraction, seed=0)
        skewed_bins = (
            self._scatter(
                sample, BinPartitioner(self._n_bins, with_ids=False), self._n_bins
            )
            .groupBy("bin", "k", "is_packed")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > _SKEW_FACTOR * self._bin_bytes * fraction)
            .select("bin")
            .limit(limit + 1)
            .toArrow()
        )
        return skewed_bins["bin"].to_numpy() if len(skewed_bins) <= limit else None

    def _scatter(
        self, segments: DataFrame, partitioner: BinPartitioner, fan_out: int
    ) -> DataFrame:
        """Map ``segments`` to shuffle blocks. Each chunk targets one range of ``fan_out`` bins."""
        ids = self._ids
        lengths = self._lengths
        capacity = self._capacity
        options = {"text": self._text, "canonical": self._canonical}
        options_by_k = {
            k: options | {"stretches": self._stretches.get(k)} for k in lengths
        }

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = Random(TaskContext.get().partitionId())
            for chunk in windows.chunk_segments(batches, capacity):
                first_bin = rng.randrange(0, partitioner.n_bins, fan_out)
                for k in lengths:
                    for entries in Entries.from_segments(
                        chunk, ids, k, **options_by_k[k]
                    ):
                        yield entries.to_parcels(partitioner, fan_out, first_bin)

        return segments.mapInArrow(build_blocks, SHUFFLE_BLOCK_SCHEMA)

    def _kmer_route(self, skewed_bins: np.ndarray) -> BinPartitioner:
        return BinPartitioner(
            self._n_bins,
            with_ids=False,
            crowded=skewed_bins if len(skewed_bins) else None,
        )

    def _opener(self) -> Callable[[pa.Table], Entries]:
        """Return an executor-side function that deserializes one bin's blocks into entries."""
        ids, codecs = self._ids, self._stretches

        def deserialize(blocks: pa.Table) -> Entries:
            entries = Entries.from_parcels(blocks, ids)
            return (
                replace(entries, stretches=codecs.get(entries.k))
                if entries.is_packed
                else entries
            )

        return deserialize

    def _gather(
        self, partitioner: BinPartitioner, columns: Sequence[str], once_per_kmer: bool
    ) -> DataFrame:
        """Shuffle the entries and compute the requested ``columns`` for each bin."""
        deserialize, text = self._opener(), self._text

        def aggregate_bin(blocks: pa.Table) -> pa.Table:
            return deserialize(blocks).to_table(
                columns, text=text, once_per_kmer=once_per_kmer
            )

        types = {
            "k": "int",
            "kmers": "string" if text else "bigint",
            "spelling": "string",
        }
        schema = ", ".join(f"{name} {types.get(name, 'bigint')}" for name in columns)
        return self._deliver(partitioner).applyInArrow(aggregate_bin, schema)

    def _deliver(self, partitioner: BinPartitioner) -> GroupedData:
        """Shuffle the blocks of all segments and group them by the bin ``partitioner`` assigns."""
        deserialize = self._opener()

        def repartition_blocks(blocks: pa.Table) -> pa.Table:
            return pa.table(
                deserialize(blocks).to_parcels(partitioner, partitioner.n_bins)
            )

        if self._fan_out == partitioner.n_bins:
            blocks = self._scatter(self._segments, partitioner, self._fan_out)
        else:
            # With millions of bins, a single shuffle would put only one k-mer in each block. The
            # intermediate bin depends on the chunk, so sort to keep task retries deterministic.
            sorted_segments = self._segments.sortWithinPartitions(
                self._segments.columns
            )
            intermediate = self._scatter(sorted_segments, partitioner, self._fan_out)
            blocks = self._by_bin(intermediate).applyInArrow(
                repartition_blocks, SHUFFLE_BLOCK_SCHEMA
            )
        if partitioner.one_in > 1:
            blocks = blocks.filter(
                col("bin") < math.ceil(partitioner.n_bins / partitioner.one_in)
            )
        return self._by_bin(blocks)

    def _by_bin(self, blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(self._n_tasks, "bin").groupBy(
            "bin", "k", "is_packed"
        )
