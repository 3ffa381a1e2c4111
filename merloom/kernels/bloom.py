"""Build and probe a blocked Bloom filter shard. Each k-mer's bits fall in a single 64-bit word."""

import math

import numpy as np

from merloom.kernels.bins import digest, runs

BITS_PER_KMER = 16
NUM_HASHES = 6


def build_bloom_shard(kmers: np.ndarray) -> bytes:
    """Build a shard from packed ``kmers``, sized by their distinct count."""
    sorted_kmers = np.sort(kmers)
    distinct_kmers = sorted_kmers[runs(sorted_kmers[np.newaxis])[0]]
    words = np.zeros(math.ceil(len(distinct_kmers) * BITS_PER_KMER / 64), "<u8")
    np.bitwise_or.at(words, *_word_indices_and_masks(distinct_kmers, len(words)))
    return words.tobytes()


def shard_might_contain(shard: bytes, kmers: np.ndarray) -> np.ndarray:
    """Test each k-mer for membership in the shard. False positives are possible."""
    words = np.frombuffer(shard, "<u8")
    word_idx, masks = _word_indices_and_masks(kmers, len(words))
    return words[word_idx] & masks == masks


def _word_indices_and_masks(
    kmers: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each k-mer's word index and its bitmask within that word."""
    hashes = digest([kmers]).view(np.uint64)
    masks = np.zeros(len(kmers), np.uint64)
    for _ in range(NUM_HASHES):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return hashes.view(np.int64) % n_words, masks
