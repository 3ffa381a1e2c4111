"""Word and n-gram hashing, and cached word-level encoding, for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from merloom.llm.kernels.batches import to_list_array, sizes_to_offsets

CACHE_BYTES = 48 * 2**20
IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's 64-bit hash and each text's word count."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index(b"").as_py()
    return hashes[codes[is_word]], np.diff(
        sizes_to_offsets(is_word)[words.offsets.to_numpy()]
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive ``hashes``."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * GOLDEN_RATIO
        return ((mixed ^ (mixed >> np.uint64(29))) + right) * GOLDEN_RATIO

    return reduce_windows(hashes, width, combine_hashes)


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every window of ``width`` values by combining smaller windows that may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


class WordCache:
    """Encodes texts word by word, caching up to ``CACHE_BYTES`` of words and their token ids.

    A new word starts at any of the ASCII ``delimiters``: at whitespace that follows non-whitespace,
    and at punctuation that follows an ASCII letter. Tokens must not span these boundaries.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], delimiters: bytes
    ):
        self._encode_words = encode_words
        self._breaks = delimiters
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_offsets = self._split(texts.cast(pa.string()))
        encoded = words.dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[word_offsets])

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._words, unique_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        new_words = unique_words.take(misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._ids.filter(indices.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _split(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        candidates = np.flatnonzero(data[3:] <= max(self._breaks, default=0)) + 3
        current_bytes = data[candidates]
        prev_bytes = data[candidates - 1]
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
        after_space = (prev_bytes <= 0x20) | (data[candidates - 2] == 0xC2)
        after_space |= (data[candidates - 3] >= 0xE1) & (data[candidates - 3] <= 0xE3)
        is_safe = np.where(current_bytes <= 0x20, ~after_space, IS_LETTER[prev_bytes])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[candidates[np.isin(current_bytes, list(self._breaks)) & is_safe]] = (
            True
        )
        is_start[bounds] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = pa.py_buffer(starts), pa.py_buffer(data)
        return pa.StringArray.from_buffers(
            len(starts) - 1, *buffers
        ), starts.searchsorted(bounds)
