"""Inverted index from k-mers to documents and counts, used by nearly every job.

A single shuffle groups the entries by k-mer and yields both counts and document frequencies.
Skewed k-mers, which have too many entries for one task, are instead counted per document or member
and then completed with a regular aggregation and join.
"""

from collections.abc import Callable, Sequence
from copy import copy
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    right,
    when,
    xxhash64,
)

from merloom.functions import dna
from merloom.operators.binning import KmerBins, BinAggregator
from merloom.operators.joins import Lookup, with_group_aggregates
from merloom.operators.kmers import (
    KmerLengths,
    check_lengths,
    check_packable,
    count_kmers,
    extract_text_kmers,
)
from merloom.operators.segments import segment_dna_kmer_count, segment_kmer_count
from merloom.scratch import stage

FINGERPRINT = ("fingerprint_a", "fingerprint_b")

_OF_ENTRY = ("kmer_count", "n_members", "member_count")
_OF_DOCUMENT = ("kmers_doc", "doc_members")
_OF_KMER = {
    "count_shared": "count(*)",
    "total_count": "sum(kmer_count)",
    "total_members": "sum(n_members)",
    "first_doc": "min(doc)",
    "last_doc": "max(doc)",
    "first_group": "min(group_no)",
    "last_group": "max(group_no)",
    "fingerprint_a": "bit_xor(xxhash64(doc, kmer_count))",
    "fingerprint_b": "bit_xor(xxhash64(kmer_count, doc))",
}

# Up to this length there are so few distinct k-mers that all are hot keys in a large corpus, and
# Spark's own partial aggregation leaves little to shuffle.
SHORT_K = 8

# Above this many skewed bins, all k-mers are treated as skewed.
_MAX_CROWDED_BINS = 1_000_000


class KmerKind(Enum):
    """Which substrings count as k-mers."""

    TEXT = "text"
    """Substrings of any characters, represented as strings."""

    DNA = "dna"
    """Substrings of only a, c, g and t, packed into bigints. Use ``decode_kmers`` to get text."""

    CANONICAL = "canonical"
    """Like ``DNA``, but a k-mer and its reverse complement both map to the smaller of the two."""


class KmerIndex:
    """An index of the k-mers in ``segments``, for the documents identified by ``keys``.

    ``k`` is one length or several. ``member`` is an optional bigint that identifies the parts of a
    document, such as the files in a set. A segment with a null ``member`` belongs to no member,
    and one with a null key belongs to no document. ``group`` is an optional non-null bigint shared
    by related documents, such as the set a file belongs to.

    ``documents`` has a row for each of the ``n_docs`` documents with a k-mer: the keys,
    ``kmers_doc`` and ``doc_members``. ``n_occurrences`` and ``n_members`` are their sums.
    """

    def __init__(
        self,
        segments: DataFrame,
        keys: Sequence[str],
        k: KmerLengths,
        kind: KmerKind = KmerKind.TEXT,
        *,
        member: Column | None = None,
        group: Column | None = None,
    ):
        self.keys = list(keys)
        self._kind = kind
        self._lengths = check_lengths(k)
        self._length_column = ["k"] if isinstance(k, Sequence) else []
        self._member_column = [] if member is None else ["member"]
        self._group_column = [] if group is None else ["group_no"]
        self._one_in, self._is_clustered = 1, False
        # A single bigint key serves as the document ID, which avoids two joins.
        self._is_numbered = [
            segments.schema[key].dataType.typeName() for key in keys
        ] == ["long"]

        member = lit(member).cast("bigint").alias("member")
        has_non_dna = (
            ~dna.is_valid_dna(col("text")) if kind is KmerKind.TEXT else lit(False)
        )
        stat_cols = self._n_kmers(), has_non_dna.alias("is_impure")
        group_cols = (group.cast("bigint").alias(name) for name in self._group_column)
        self._take(
            stage(
                segments.select(
                    *keys, member, *group_cols, "text", "starts", *stat_cols
                )
            )
        )

    def at_length(self, k: int) -> "KmerIndex":
        """Return an index for a larger ``k``, reusing the staged segments.

        The segments must have been split with enough overlap for that length.
        """
        if k < self._lengths[0]:
            raise ValueError(f"k must be at least {self._lengths[0]}, got {k}")
        index = copy(self)
        index._lengths, index._length_column = [k], []
        if k > self._lengths[0]:
            index._take(self._segments.withColumn("n_kmers", index._n_kmers()))
        return index

    def thinned(self, one_in: int) -> "KmerIndex":
        """Return an index that may sample one in every ``one_in`` k-mers when grouping by k-mer.

        The sampled entries are identical to those in the full index.
        """
        index = copy(self)
        index._one_in = one_in
        return index

    def clustered(self) -> "KmerIndex":
        """Return an index that clusters counts by document when ``kmers_doc`` is requested.

        In that order, the stored size per row stays small regardless of the number of documents.
        """
        index = copy(self)
        index._is_clustered = True
        return index

    def entries(self, *columns: str) -> DataFrame:
        """Return one row per (document, k-mer) pair, with the keys and the requested ``columns``.

        With several lengths, a ``k`` column is added and totals refer to the shortest length.

        ``kmers``, ``spelling``
            the k-mer, and its text even if it is packed;
        ``kmer_count``, ``member_count``, ``total_count``
            its occurrences in the document, in its members only, and in all documents;
        ``n_members``, ``total_members``
            the number of members containing it, in this document and across all documents;
        ``count_shared``
            the number of documents containing it (document frequency);
        ``doc``, ``first_doc``, ``last_doc``
            the document ID, and the minimum and maximum ID of the documents containing the k-mer;
        ``first_group``, ``last_group``
            the minimum and maximum ``group`` of those documents;
        ``FINGERPRINT``
            a 128-bit hash that is equal for k-mers with the same counts in the same documents;
        ``n_alike``
            the number of k-mers the row represents: if requested, k-mers with the same
            fingerprint may be collapsed into the smallest of them;
        ``kmers_doc``, ``doc_members``
            the document's total k-mer occurrences, and its number of members with any k-mer.
        """
        total_cols = [name for name in columns if name in _OF_DOCUMENT]
        # Totals too large to broadcast are shuffled with the k-mers to avoid a second shuffle.
        if self._is_numbered and (
            self._is_clustered or not (total_cols and self._documents.is_small)
        ):
            df = self._rows(columns).withColumn(self.keys[0], col("doc"))
        else:
            other_cols = [name for name in columns if name not in total_cols]
            df = self._documents.attach(self._rows(other_cols))
        return df.select(*self.keys, *self._length_column, *columns)

    def counts(self) -> DataFrame:
        """Return the k-mer counts per document: the keys, ``kmers`` and ``kmer_count``."""
        return self.entries("kmers", "kmer_count")

    def vocabulary(self, *columns: str) -> DataFrame:
        """Return one row per k-mer, with the requested k-mer-level columns of ``entries``."""
        return self._rows(columns, once_per_kmer=True).select(
            *self._length_column, *columns
        )

    def _n_kmers(self) -> Column:
        if self._kind is KmerKind.TEXT:
            return segment_kmer_count(self._lengths[0]).alias("n_kmers")
        check_packable(self._lengths[-1])
        return segment_dna_kmer_count(self._lengths[0]).alias("n_kmers")

    def _take(self, segments: DataFrame) -> None:
        self._segments = segments.filter(col("n_kmers") > 0).dropna(subset=self.keys)
        self._documents = self._number_documents()
        self.documents = self._documents.table.select(*self.keys, *_OF_DOCUMENT)
        self.n_docs = self._documents.n_rows
        self.n_occurrences = self._documents.sums["kmers_doc"]
        self.n_members = self._documents.sums["doc_members"]

    def _rows(
        self, columns: Sequence[str], *, once_per_kmer: bool = False
    ) -> DataFrame:
        """Compute the index rows with ``doc`` and the requested ``columns``."""
        output_cols = list(dict.fromkeys(["doc", *self._length_column, *columns]))
        doc_cols = [name for name in output_cols if name in ("doc", *_OF_DOCUMENT)]
        doc_cols += self._group_column
        bins = self._bins(doc_cols)
        if not (
            self._member_column
            or once_per_kmer
            or {*_OF_KMER, "n_alike"} & {*output_cols}
        ):
            is_clustered = self._is_clustered and "kmers_doc" in output_cols
            return (
                bins.by_document(output_cols)
                if is_clustered
                else bins.by_holder(output_cols)
            )
        # Short k-mers all use the same grouping strategy, so they are generated only once.
        limit = _MAX_CROWDED_BINS if self._lengths[-1] > SHORT_K else 0
        skewed_bins = bins.crowded(self._documents.sums["n_segments"], limit)
        parts = []
        if skewed_bins is not None:
            parts.append(
                bins.by_kmer(
                    output_cols,
                    skewed_bins,
                    once_per_kmer=once_per_kmer,
                    one_in=self._one_in,
                )
            )
        if skewed_bins is None or len(skewed_bins):
            entry_keys = [*doc_cols, *self._length_column, "kmers"]
            count_cols = _OF_ENTRY if self._member_column else ["kmer_count"]
            df = bins.by_holder([*entry_keys, *count_cols], only=skewed_bins)
            if self._one_in > 1:
                df = df.filter(xxhash64("kmers") % self._one_in == 0)
            if self._member_column:
                df = df.groupBy(*entry_keys).agg(
                    *(F.sum(name).alias(name) for name in count_cols)
                )
            parts.append(self._across_holders(df, output_cols, once_per_kmer))
        return reduce(DataFrame.union, parts)

    def _bins(self, doc_cols: Sequence[str]) -> KmerBins:
        """Build the k-mer bins, with the document-level columns ``doc_cols`` on each entry."""
        if self._is_numbered and doc_cols == ["doc", *self._group_column]:
            segments = self._segments.withColumn("doc", col(self.keys[0]))
        else:
            segments = self._documents.attach(self._segments, on=self.keys)
        return KmerBins(
            segments,
            [*doc_cols, *self._member_column],
            self._lengths,
            self.n_occurrences,
            text=self._kind is KmerKind.TEXT,
            canonical=self._kind is KmerKind.CANONICAL,
            n_impure=self._documents.sums["n_impure"],
        )

    def _across_holders(
        self, df: DataFrame, output_cols: list[str], once_per_kmer: bool
    ) -> DataFrame:
        """Add cross-document aggregates to the entries of skewed k-mers."""
        kmer_keys = [*self._length_column, "kmers"]
        aggregates = {
            name: F.expr(_OF_KMER[name]) for name in output_cols if name in _OF_KMER
        }
        if once_per_kmer:
            agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
            df = df.groupBy(*kmer_keys).agg(F.min("doc").alias("doc"), *agg_exprs)
        elif aggregates:
            df = with_group_aggregates(stage(df), kmer_keys, **aggregates)
        if "spelling" in output_cols:
            df = df.withColumn("spelling", self._spelling())
        return df.withColumn("n_alike", lit(1).cast("bigint")).select(*output_cols)

    def _spelling(self) -> Column:
        if self._kind is KmerKind.TEXT:
            return col("kmers")
        padded = dna.unpack(col("kmers"), self._lengths[-1])
        return right(padded, col("k")) if self._length_column else padded

    def _number_documents(self) -> Lookup:
        n_members = count_distinct("member") if self._member_column else count("member")
        totals = self._segments.groupBy(*self.keys).agg(
            F.sum("n_kmers").alias("kmers_doc"),
            n_members.alias("doc_members"),
            count("*").alias("n_segments"),
            F.sum(when(col("is_impure"), col("n_kmers"))).alias("n_impure"),
        )
        # Generated IDs could change on a task retry, but the lookup materializes them before use.
        doc_id = (
            col(self.keys[0]) if self._is_numbered else monotonically_increasing_id()
        )
        sum_cols = [*_OF_DOCUMENT, "n_segments", "n_impure"]
        return Lookup(
            totals.withColumn("doc", doc_id), ["doc"], col("kmers_doc"), sum_cols
        )


def count_text_kmers(segments: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Count text k-mers per document, like ``KmerIndex.counts``. Short k-mers skip staging."""
    if k <= SHORT_K:
        return count_kmers(extract_text_kmers(segments, k), keys)
    return KmerIndex(segments, keys, k).counts()


def compare_docs_by_kmer(
    segments: DataFrame,
    ids: Sequence[str],
    k: int,
    schema: str,
    *,
    in_bin: BinAggregator,
    if_crowded: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Index canonical k-mers and compare the documents sharing each one within the same task.

    This avoids a join on k-mer. ``segments`` must be staged and have the bigint columns ``ids``,
    starting with ``doc``. An entry consists of ``kmers``, the IDs and ``kmer_count``. ``in_bin``
    maps the entries of a bin to rows of ``schema``. ``if_crowded`` does the same for the DataFrame
    of skewed k-mers, which have too many entries for one task.
    """
    check_packable(k)
    total = segments.agg(F.sum("starts")).first()[0] or 0
    valid_segments = segments.dropna(subset=list(ids))
    columns = ["kmers", *ids, "kmer_count"]
    bins = KmerBins(
        valid_segments, ids, [k], total, text=False, canonical=True, n_impure=0
    )
    # There are so few distinct short k-mers that each can account for a large share of the entries.
    skewed_bins = bins.crowded(total, _MAX_CROWDED_BINS) if k > SHORT_K else None
    parts = []
    if skewed_bins is not None:
        parts.append(bins.summarised(columns, skewed_bins, in_bin, schema))
    if skewed_bins is None or len(skewed_bins):
        parts.append(if_crowded(stage(bins.by_holder(columns, only=skewed_bins))))
    return reduce(DataFrame.unionByName, parts)
