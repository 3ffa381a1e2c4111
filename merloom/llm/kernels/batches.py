"""Helpers for splitting Arrow batches by size and working with flattened lists and offsets."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_TEXT_BYTES = 2 * 2**20


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into similarly sized slices that exceed ``limit`` by at most one item."""
    offsets = sizes_to_offsets(np.asarray(sizes, np.int64) + 1)
    target_offsets = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / limit) + 1)
    boundaries = np.unique(np.searchsorted(offsets, target_offsets))
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each has about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in balanced_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each maximal run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries.reshape(-1, 2).tolist()
