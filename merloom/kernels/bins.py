"""Aggregate k-mer counts per chunk before a shuffle (map side) and per bin after it (reduce side).

Each entry is a column of an integer matrix whose rows hold the k-mer's 64-bit words, the ids and
the count. The ids are ``doc``, any other numeric document attributes, and an optional trailing
``member``. A shuffle block is a single shuffled row holding one chunk's entries for one bin,
along with their unpacked ``size`` in bytes.

Including ``POSITION_COLUMN`` in the ids prevents occurrences from being merged. A segment stores
the position of its first k-mer, while a super-k-mer stores the position of its last.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from merloom.kernels import windows
from merloom.kernels.stretches import SuperKmerCodec

SHUFFLE_BLOCK_SCHEMA = "k int, is_packed boolean, bin int, size bigint, entries binary"
POSITION_COLUMN = "start_pos"

_NO_MEMBER_SENTINEL = np.iinfo(np.int64).min
# Multipliers from the SplitMix64 mixing function.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class BinPartitioner:
    """Hash-partitions entries into ``n_bins`` by k-mer, or by k-mer and ids if ``with_ids``.

    ``crowded`` lists skewed bins. If set, their k-mers are emitted only when ``with_ids`` is true,
    and all other k-mers only when it is false. One in every ``one_in`` bins is sampled.
    With ``part_kmers``, partitioning by ids splits a document only into parts of about that many
    k-mers, based on its ``kmers_doc`` id.
    """

    n_bins: int
    with_ids: bool
    crowded: np.ndarray | None = None
    one_in: int = 1
    part_kmers: int | None = None


@dataclass(frozen=True)
class Entries:
    """K-mer counts for a single k and encoding. With ``stretches``, each word is a super-k-mer."""

    k: int
    is_packed: bool
    ids: Sequence[str]
    matrix: np.ndarray
    stretches: SuperKmerCodec | None = None

    @classmethod
    def from_segments(
        cls,
        segments: pa.RecordBatch,
        ids: Sequence[str],
        k: int,
        *,
        text: bool,
        canonical: bool,
        stretches: SuperKmerCodec | None = None,
    ) -> Iterator["Entries"]:
        """Yield entries for packable k-mer occurrences, and for all others if ``text`` is set."""
        kmer_windows = windows.KmerWindows(segments, k)
        id_arrays = [
            segments[name].fill_null(_NO_MEMBER_SENTINEL).to_numpy() for name in ids
        ]
        for is_packed in (True, False) if text else (True,):
            rows = kmer_windows.row[kmer_windows.is_packable == is_packed]
            if not len(rows):
                continue
            if is_packed and stretches:
                rows, *words = stretches.pack(kmer_windows)
            else:
                words = (
                    [kmer_windows.packed(canonical)]
                    if is_packed
                    else kmer_windows.others()
                )
            matrix = np.stack(
                [*words, *(values[rows] for values in id_arrays), np.ones_like(rows)]
            )
            if POSITION_COLUMN in ids:
                offsets = kmer_windows.index[kmer_windows.is_packable == is_packed]
                if is_packed and stretches:
                    offsets = offsets[np.cumsum(stretches.sizes(matrix[0])) - 1]
                matrix[len(words) + ids.index(POSITION_COLUMN)] += offsets
            yield cls(k, is_packed, ids, matrix, stretches if is_packed else None)

    @classmethod
    def from_parcels(cls, blocks: pa.Table, ids: Sequence[str]) -> "Entries":
        """Deserialize and concatenate the shuffle blocks of one bin."""
        k = blocks["k"][0].as_py()
        is_packed = blocks["is_packed"][0].as_py()
        payload = b"".join(blocks["entries"].to_numpy())
        width = _n_words(k, is_packed) + len(ids) + 1
        return cls(
            k,
            is_packed,
            ids,
            np.frombuffer(payload, np.int64).reshape(-1, width).T.copy(),
        )

    def to_parcels(
        self, partitioner: BinPartitioner, fan_out: int, first_bin: int = 0
    ) -> pa.RecordBatch:
        """Pre-aggregate into shuffle blocks for ``fan_out`` bins, numbered from ``first_bin``."""
        matrix, n_words = self.matrix, _n_words(self.k, self.is_packed)
        if partitioner.crowded is not None:
            is_skewed = np.isin(
                digest(self._address(matrix)) % partitioner.n_bins, partitioner.crowded
            )
            matrix = matrix[:, is_skewed == partitioner.with_ids]
        matrix = _sort_and_sum_counts(matrix)
        ids = matrix[n_words:-1] if partitioner.with_ids else []
        keys = self._address(matrix)
        if partitioner.part_kmers:
            keys = [
                digest(keys)
                % (1 + ids[self.ids.index("kmers_doc")] // partitioner.part_kmers)
            ]
        bins = digest([*keys, *ids]) % fan_out
        n_kmers = (
            self.stretches.sizes(matrix[0]) if self.stretches else np.ones_like(bins)
        )
        order = fast_lexsort(bins[np.newaxis])
        starts, sizes = runs(bins[order][np.newaxis])
        payload = np.column_stack([row[order] for row in matrix]).data
        return pa.record_batch(
            {
                "k": np.full(len(starts), self.k, np.int32),
                "is_packed": np.full(len(starts), self.is_packed),
                "bin": (first_bin + bins[order[starts]]).astype(np.int32),
                "size": np.add.reduceat(n_kmers[order], starts) * len(matrix) * 8,
                "entries": windows.split_bytes(
                    payload, sizes * len(matrix) * 8, pa.binary()
                ),
            }
        )

    def to_table(
        self, column_names: Sequence[str], *, text: bool, once_per_kmer: bool
    ) -> pa.Table:
        """Build the requested columns of ``KmerIndex.entries``.

        Emits a row for every document containing a k-mer, or only the first if ``once_per_kmer``.
        """
        matrix = self._single_kmers()
        n_words = _n_words(self.k, self.is_packed)
        stored_names = [*self.ids, "kmer_count"]
        if "member" in self.ids:
            *keys, member, count = matrix
            is_member = member != _NO_MEMBER_SENTINEL
            matrix = _sum_adjacent_by_key(
                np.stack([*keys, count, is_member, is_member * count]), len(keys)
            )
            stored_names = [*self.ids[:-1], "kmer_count", "n_members", "member_count"]
        if "n_alike" in column_names:
            matrix = _collapse_equivalent_kmers(matrix, n_words)
            stored_names = [*stored_names, "n_alike"]
        words = matrix[:n_words]
        stored = dict(zip(stored_names, matrix[n_words:], strict=True))
        doc, count = stored["doc"], stored["kmer_count"]
        starts, sizes = runs(words)
        rows = starts if once_per_kmer else slice(None)

        def aggregate_by_kmer(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            reduced = ufunc.reduceat(values, starts)
            return reduced if once_per_kmer else np.repeat(reduced, sizes)

        derived = {
            "k": lambda: np.full_like(doc[rows], self.k, np.int32),
            "kmers": lambda: self._spell(words[:, rows]) if text else words[0, rows],
            "spelling": lambda: self._spell(words[:, rows]),
            "count_shared": lambda: aggregate_by_kmer(np.add, np.ones_like(doc)),
            "total_count": lambda: aggregate_by_kmer(np.add, count),
            "total_members": lambda: aggregate_by_kmer(np.add, stored["n_members"]),
            "first_doc": lambda: aggregate_by_kmer(np.minimum, doc),
            "last_doc": lambda: aggregate_by_kmer(np.maximum, doc),
            "first_group": lambda: aggregate_by_kmer(np.minimum, stored["group_no"]),
            "last_group": lambda: aggregate_by_kmer(np.maximum, stored["group_no"]),
            "fingerprint_a": lambda: aggregate_by_kmer(
                np.bitwise_xor, digest([doc, count])
            ),
            "fingerprint_b": lambda: aggregate_by_kmer(
                np.bitwise_xor, digest([count, doc])
            ),
        }
        columns = [
            stored[name][rows] if name in stored else derived[name]()
            for name in column_names
        ]
        return pa.table(columns, list(column_names))

    def _single_kmers(self) -> np.ndarray:
        """Expand any super-k-mers and return sorted, aggregated entries of one k-mer each."""
        if not self.stretches:
            return _sort_and_sum_counts(self.matrix)
        # Sorting by id is cheaper before the super-k-mers are expanded.
        packed = self.matrix.take(fast_lexsort(self.matrix[1:-1]), axis=1)
        matrix = self.stretches.unpack(packed)
        if POSITION_COLUMN in self.ids:
            matrix[1 + self.ids.index(POSITION_COLUMN)] -= windows.places(
                self.stretches.sizes(packed[0])
            )
        return _sum_adjacent_by_key(
            matrix.take(fast_lexsort(matrix[:1]), axis=1), len(matrix) - 1
        )

    def _address(self, matrix: np.ndarray) -> Sequence[np.ndarray]:
        """Return partition keys that are equal for all entries containing the same k-mer."""
        if self.stretches:
            return [self.stretches.minimizers(matrix[0])]
        return matrix[: _n_words(self.k, self.is_packed)]

    def _spell(self, words: np.ndarray) -> pa.Array:
        if self.is_packed:
            return windows.decode_packed_kmers(words[0], self.k)
        return windows.decode_text_kmers(words, self.k)


def _n_words(k: int, is_packed: bool) -> int:
    return 1 if is_packed else windows.text_kmer_word_count(k)


def _sort_and_sum_counts(matrix: np.ndarray) -> np.ndarray:
    """Sort entries and sum the counts of those with the same k-mer and ids."""
    return _sum_adjacent_by_key(
        matrix.take(fast_lexsort(matrix[:-1]), axis=1), len(matrix) - 1
    )


def _collapse_equivalent_kmers(matrix: np.ndarray, n_words: int) -> np.ndarray:
    """Deduplicate sorted k-mers that have identical postings (ids and counts).

    Keeps the first k-mer of each group and appends the group sizes as a new matrix row.
    """
    starts, sizes = runs(matrix[:n_words])
    postings = matrix[n_words:]
    fingerprints = np.stack(
        [np.add.reduceat(digest(rows), starts) for rows in (postings, postings[::-1])]
    )
    order = np.argsort(fingerprints[0])
    group_starts, n_kmers = runs(fingerprints.take(order, axis=1))
    n_equivalent = np.zeros_like(starts)
    n_equivalent[np.minimum.reduceat(order, group_starts)] = n_kmers
    n_equivalent = np.repeat(n_equivalent, sizes)
    representative_idx = np.flatnonzero(n_equivalent)
    return np.vstack(
        [matrix.take(representative_idx, axis=1), n_equivalent[representative_idx]]
    )


def _sum_adjacent_by_key(matrix: np.ndarray, n_keys: int) -> np.ndarray:
    """Merge adjacent entries that match on the first ``n_keys`` rows, summing the other rows."""
    starts, _ = runs(matrix[:n_keys])
    merged = matrix.take(starts, axis=1)
    merged[n_keys:] = np.add.reduceat(matrix[n_keys:], starts, axis=1)
    return merged


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal entries."""
    is_run_start = np.ones(keys.shape[1], bool)
    is_run_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=keys.shape[1])


def fast_lexsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``np.lexsort(keys[::-1])`` using direct sorts, which are many times faster.

    Each key is tagged with its index in the low bits. Keys too wide to tag are dense-ranked first.
    """
    order = indices = np.arange(keys.shape[1])
    index_bits = len(indices).bit_length()
    for key in keys[::-1]:
        tagged = key[order]
        if (tagged[:-1] <= tagged[1:]).all():
            continue
        if np.bitwise_or.reduce(tagged) >> (63 - index_bits):
            tagged = np.unique(tagged, return_inverse=True)[1]
        tagged <<= index_bits
        tagged |= indices
        tagged.sort()
        tagged &= 2**index_bits - 1
        order = order[tagged]
    return order


def digest(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each entry."""
    state = np.ones(len(keys[0]), np.uint64)
    for key in keys:
        state += key.view(np.uint64)
        for multiplier in _HASH_MULTIPLIERS:
            state *= np.uint64(multiplier)
            state ^= state >> np.uint64(31)
    return state.view(np.int64)
