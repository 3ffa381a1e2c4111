"""Encode the k-mers in a batch of segments as integers, and decode them back to strings.

Valid DNA is packed into one 64-bit word at two bits per base. Other text uses one word per two
code points. In both encodings, two k-mers are equal if and only if their words are equal.
"""

from collections.abc import Buffer, Iterable, Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from merloom.functions.dna import BASES, MAX_PACKED_BASES

_CODE_POINT_BITS = 21
_ASCII_TO_BASE_CODE = np.array(
    [BASES.find(chr(code_point)) for code_point in range(128)], np.int8
)
_BYTE_TO_BASES = np.array(["".join(bases) for bases in product(BASES, repeat=4)], "S4")


def chunk_segments(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of segments into chunks of up to roughly ``chunk_size`` k-mers."""
    for batch in batches:
        cumulative_kmers = np.cumsum(batch["starts"].to_numpy())
        boundaries = np.flatnonzero(np.diff(cumulative_kmers // chunk_size)) + 1
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield batch.slice(start, stop - start)


class KmerWindows:
    """Sliding k-mer windows over a chunk of segments.

    Each window has a segment ``row``, an ``index`` within that segment and an ``is_packable`` flag.
    ``at`` is its start offset in ``digits``, which holds the base codes of the concatenated
    segments, with -1 for characters that are not valid bases.
    """

    def __init__(self, segments: pa.RecordBatch, k: int):
        lengths = pc.utf8_length(segments["text"]).to_numpy()
        counts = np.minimum(segments["starts"].to_numpy(), lengths - k + 1).clip(0)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.index = places(counts)

        text = "".join(segments["text"].to_numpy(zero_copy_only=False)).ljust(k)
        self._k = k
        self.at = self.index + np.repeat(np.cumsum(lengths) - lengths, counts)
        self._points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.digits = _ASCII_TO_BASE_CODE.take(self._points, mode="clip")
        invalid_cumsum = np.cumsum(
            np.concatenate([[False], self.digits < 0]), dtype=np.int32
        )
        self.is_packable = (invalid_cumsum[k:] == invalid_cumsum[:-k])[self.at] & (
            k <= MAX_PACKED_BASES
        )

    def packed(self, canonical: bool) -> np.ndarray:
        """Encode the packable k-mers, taking min(k-mer, reverse complement) if ``canonical``."""
        base_codes = self.digits.view(np.uint8) & 3
        codes = pack_kmers(base_codes, self._k)
        if canonical:
            codes = np.minimum(codes, pack_kmers(3 - base_codes[::-1], self._k)[::-1])
        return codes[self.at[self.is_packable]].astype(np.int64)

    def others(self) -> np.ndarray:
        """Encode the non-packable k-mers as a matrix of shape ``(n_words, n_kmers)``."""
        offsets = self.at[~self.is_packable]
        words = np.zeros((text_kmer_word_count(self._k), len(offsets)), np.int64)
        for position in range(self._k):
            code_points = self._points[offsets + position].astype(np.int64)
            words[position // 2] |= code_points << (position % 2 * _CODE_POINT_BITS)
        return words


def places(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def canonicalize_packed(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the minimum of each packed k-mer and its reverse complement."""
    bits = 8 * codes.itemsize
    revcomp = ~codes.view(f"u{codes.itemsize}")
    for width in (2, 4):
        swap_mask = (2**bits - 1) // (2**width + 1)
        revcomp = (revcomp & swap_mask) << width | revcomp >> width & swap_mask
    return np.minimum(codes, (revcomp.byteswap() >> (bits - 2 * k)).view(codes.dtype))


def text_kmer_word_count(k: int) -> int:
    """Return the number of words needed to encode a non-packable k-mer."""
    return (k + 1) // 2


def decode_packed_kmers(codes: np.ndarray, k: int) -> pa.Array:
    """Decode the output of ``KmerWindows.packed`` to strings."""
    packed_bytes = codes.astype(">i8").view(np.uint8).reshape(-1, 8)[:, (32 - k) // 4 :]
    chars = _BYTE_TO_BASES.take(packed_bytes).view(np.uint8)[:, -k:]
    return split_bytes(chars.tobytes(), np.full(len(codes), k), pa.string())


def decode_text_kmers(words: np.ndarray, k: int) -> pa.Array:
    """Decode the output of ``KmerWindows.others`` to strings."""
    shifts = np.arange(k) % 2 * _CODE_POINT_BITS
    code_points = (np.repeat(words, 2, axis=0)[:k].T >> shifts) % 2**_CODE_POINT_BITS
    utf8_lengths = k + sum(
        (code_points > limit).sum(axis=1) for limit in (0x7F, 0x7FF, 0xFFFF)
    )
    text = code_points.astype("<u4").tobytes().decode("utf-32-le")
    return split_bytes(text.encode(), utf8_lengths, pa.string())


def split_bytes(data: Buffer, lengths: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """Split ``data`` into an Arrow array of values with the given ``lengths`` (zero-copy)."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(value_type, len(lengths), buffers)


def pack_kmers(base_codes: np.ndarray, k: int) -> np.ndarray:
    """Pack each window of ``k`` base codes into an integer by recursively combining its halves."""
    if k == 1:
        return base_codes
    half_k = k // 2
    half_codes = pack_kmers(base_codes, half_k).astype(
        np.min_scalar_type(4**k - 1), copy=False
    )
    codes = half_codes[:-half_k] << (2 * half_k) | half_codes[half_k:]
    return codes[:-1] << 2 | base_codes[k - 1 :] if k % 2 else codes
