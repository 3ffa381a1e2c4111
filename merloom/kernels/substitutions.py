"""Test single-base substitutions in a chunk of reads against their sample's solid k-mers."""

import numpy as np
import pyarrow as pa

from merloom.kernels import windows


def find_solid_substitutions(
    reads: pa.RecordBatch, solid_kmers: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find substitutions that make every k-mer overlapping the changed position solid.

    Returns the row, 1-based position and base code of each substitution. Only positions not covered
    by a solid k-mer are tested. Each ``text`` must be a complete read of length ``starts`` >= ``k``.
    ``solid_kmers`` must be sorted, canonical and non-empty.
    """

    def is_solid(codes: np.ndarray) -> np.ndarray:
        codes = windows.canonicalize_packed(codes, k)
        return solid_kmers.take(solid_kmers.searchsorted(codes), mode="clip") == codes

    kmer_windows = windows.KmerWindows(reads, k)
    lengths = reads["starts"].to_numpy()
    base_codes = kmer_windows.digits
    read_ends = np.cumsum(lengths)
    codes = windows.pack_kmers(base_codes.view(np.uint8) & 3, k).astype(np.int64)
    invalid_cumsum = np.cumsum(np.append(False, base_codes < 0))
    offsets = kmer_windows.at[kmer_windows.is_packable]
    solid_cumsum = np.cumsum(
        np.bincount(
            offsets[is_solid(codes[offsets])] + k, minlength=len(base_codes) + k
        )
    )
    uncovered = np.flatnonzero(solid_cumsum[k:] == solid_cumsum[:-k])

    candidate_idx, base = np.nonzero(base_codes[uncovered, np.newaxis] != np.arange(4))
    position = uncovered[candidate_idx]
    row = read_ends.searchsorted(uncovered, "right")[candidate_idx]
    read_starts = read_ends - lengths
    # Nearly all candidates fail on their first k-mer, so later iterations check only a few.
    for offset_in_kmer in reversed(range(k)):
        start = np.clip(position - offset_in_kmer, read_starts[row], read_ends[row] - k)
        shift = 2 * (start + k - 1 - position)
        is_valid = invalid_cumsum[start + k] - invalid_cumsum[start] == (
            base_codes[position] < 0
        )
        is_valid &= is_solid(codes[start] & ~(3 << shift) | base << shift)
        position = position[is_valid]
        row = row[is_valid]
        base = base[is_valid]
        if not len(position):
            break
    return row, position - read_starts[row] + 1, base
