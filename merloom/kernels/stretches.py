"""Super-k-mer encoding: pack consecutive DNA k-mers that share a minimizer into one 64-bit word.

A k-mer's minimizer is its m-mer with the smallest hash. Identical k-mers share a minimizer, as do
most adjacent k-mers, since they overlap in all but one base. Partitioning by minimizer therefore
co-locates identical k-mers while shuffling several for the cost of one (Deorowicz et al.,
Bioinformatics 2015). Each word is a sentinel 1 bit followed by two bits per base.
"""

from dataclasses import dataclass

import numpy as np

from merloom.functions.dna import MAX_PACKED_BASES
from merloom.kernels import windows


@dataclass(frozen=True)
class SuperKmerCodec:
    """Packs and unpacks super-k-mers using minimizers of length ``m`` (at most 16)."""

    k: int
    m: int
    canonical: bool

    @property
    def max_kmers(self) -> int:
        """Maximum number of k-mers per word."""
        return min(self.k - self.m, MAX_PACKED_BASES - self.k) + 1

    def pack(self, kmer_windows: windows.KmerWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment row and packed word of each super-k-mer.

        Every packable k-mer belongs to exactly one super-k-mer.
        """
        offsets = kmer_windows.at[kmer_windows.is_packable]
        base_codes = np.pad(
            kmer_windows.digits.view(np.uint8) & 3, (0, MAX_PACKED_BASES)
        )
        min_hashes = self._hash(windows.pack_kmers(base_codes, self.m))
        span = self.m
        while span < self.k:
            step = min(span - self.m + 1, self.k - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        run_starts = np.flatnonzero(
            np.append(
                True, (np.diff(min_hashes[offsets]) != 0) | (np.diff(offsets) != 1)
            )
        )
        n_words = -(-np.diff(run_starts, append=len(offsets)) // self.max_kmers)
        starts = (
            np.repeat(run_starts, n_words) + windows.places(n_words) * self.max_kmers
        )
        bits = 2 * (np.diff(starts, append=len(offsets)) + self.k - 1)
        bases = windows.pack_kmers(base_codes, MAX_PACKED_BASES)[offsets[starts]].view(
            np.int64
        )
        return (
            kmer_windows.row[kmer_windows.is_packable][starts],
            bases >> (2 * MAX_PACKED_BASES - bits) | 1 << bits,
        )

    def sizes(self, words: np.ndarray) -> np.ndarray:
        """Return the number of k-mers in each word."""
        return (np.frexp(words >> (2 * self.k))[1].astype(np.int64) + 1) // 2

    def minimizers(self, words: np.ndarray) -> np.ndarray:
        """Return the minimizer hash shared by the k-mers in each word."""
        min_hashes = self._hash(words & (4**self.m - 1))
        for offset in range(1, self.k - self.m + 1):
            min_hashes = np.minimum(
                min_hashes, self._hash(words >> (2 * offset) & (4**self.m - 1))
            )
        return min_hashes.astype(np.int64)

    def unpack(self, matrix: np.ndarray) -> np.ndarray:
        """Expand each super-k-mer column into one column per k-mer, repeating its other values."""
        sizes = self.sizes(matrix[0])
        matrix = np.repeat(matrix, sizes, axis=1)
        kmers = matrix[0] >> (2 * windows.places(sizes)) & (4**self.k - 1)
        matrix[0] = (
            windows.canonicalize_packed(kmers, self.k) if self.canonical else kmers
        )
        return matrix

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        state = codes.astype(np.uint32)
        if self.canonical:
            state = windows.canonicalize_packed(state, self.m)
        # Add an offset so the very common poly-A m-mer (code 0) does not get the smallest hash.
        state += np.uint32(0x9E3779B9)
        state *= np.uint32(0x85EBCA6B)
        state ^= state >> 15
        return state * np.uint32(0xC2B2AE35)
