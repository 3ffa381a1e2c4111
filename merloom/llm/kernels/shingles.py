"""Word shingle sets: rarest-first ordering and pairwise Jaccard comparison of two blocks."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from merloom.llm.kernels.batches import balanced_slices, sizes_to_offsets, concat_ranges
from merloom.llm.kernels.words import hash_ngrams, hash_words

# A sketch has one row of counters for words and one for shingles.
SKETCH_BITS = 21
SKETCH_SHAPE = (2, 2**SKETCH_BITS)
# Columns shared by more than this fraction of a tile's pairs use dense multiplication.
DENSITY_THRESHOLD = 1 / 256
PANEL_CELLS = 2**21


class Shingles:
    """Word shingles of a batch of texts. A text under ``width`` words forms a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self._words, n_words = hash_words(pc.ascii_lower(texts))
        offsets = sizes_to_offsets(n_words + width)
        self._padded = np.zeros(offsets[-1], np.uint64)
        self._padded[concat_ranges(offsets[:-1], n_words)] = self._words
        sizes = np.maximum(n_words - width + 1, n_words > 0)
        self._starts = concat_ranges(offsets[:-1], sizes)
        self._width = width
        self._hashes = hash_ngrams(self._padded, width)[self._starts]
        self._texts = [
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(sizes).tolist())
        ]

    def count_into(self, sketch: np.ndarray) -> None:
        """Increment the ``sketch`` counter of every word and shingle in place."""
        np.add.at(sketch[0], _sketch_indices(self._words), 1)
        np.add.at(sketch[1], _sketch_indices(self._hashes), 1)

    def sets(self) -> list[np.ndarray]:
        """Return the distinct shingles of each text."""
        return [
            _unique_with_index(self._hashes[text_slice])[0]
            for text_slice in self._texts
        ]

    def rarest_first(self, costs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles, sorted by ``sketch_costs`` and then by hash."""
        prefix_sums = sizes_to_offsets(costs[0][_sketch_indices(self._padded)])
        word_costs = prefix_sums[self._starts + self._width] - prefix_sums[self._starts]
        sort_keys = costs[1][_sketch_indices(self._hashes)].astype(np.uint16) << 10
        sort_keys += (word_costs * 8 // self._width).astype(np.uint16)
        for text_slice in self._texts:
            shingles, indices = _unique_with_index(self._hashes[text_slice])
            yield shingles[sort_keys[text_slice][indices].argsort(kind="stable")]


def sketch_costs(sketch: np.ndarray) -> np.ndarray:
    """Convert a corpus frequency sketch into log-scaled costs for ordering shingles.

    A shingle is common if its count exceeds the noise floor from hash collisions. The rest are
    ordered by word frequency, rarest first, which works even when the sketch is saturated.
    """
    median_count = np.median(sketch[1])
    excess = np.maximum(sketch[1] - median_count - 4 * np.sqrt(median_count) - 1, 0)
    return np.array([2 * np.log2(1 + sketch[0]), np.log2(1 + excess)]).astype(np.uint8)


def jaccard_match_matrix(
    left: pa.ListArray, right: pa.ListArray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the (left, right) set pairs with Jaccard similarity >= ``threshold``."""
    sizes = [
        pc.list_value_length(side).to_numpy().astype(np.int64) for side in (left, right)
    ]
    overlaps = _intersection_sizes(left, right)
    unions = np.add.outer(*sizes) - overlaps
    return overlaps * threshold.denominator >= unions * threshold.numerator


def label_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its connected component.

    ``edges`` has one column per edge.
    """
    roots = np.arange(n_nodes)
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix product L @ R.T, by column."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    columns = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    counts = [np.bincount(side, minlength=len(encoded.dictionary)) for side in columns]
    # CSC layout: the rows that contain column c are row_indices[indptr[c] : indptr[c + 1]].
    indptr = [sizes_to_offsets(side) for side in counts]
    row_indices = [
        pc.list_parent_indices(sets).to_numpy()[side.argsort()]
        for sets, side in zip((left, right), columns, strict=True)
    ]
    shape = (len(left), len(right))
    n_pairs = counts[0] * counts[1]

    def get_nonzeros(
        side: int, column_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = counts[side][column_ids]
        rows = row_indices[side][concat_ranges(indptr[side][column_ids], sizes)]
        return rows, np.repeat(np.arange(len(column_ids)), sizes)

    overlaps = np.zeros(shape, np.int64)
    is_dense = n_pairs > DENSITY_THRESHOLD * overlaps.size
    sparse_cols = np.flatnonzero((n_pairs > 0) & ~is_dense)
    dense_cols = np.flatnonzero(is_dense)
    for batch in balanced_slices(n_pairs[sparse_cols], PANEL_CELLS):
        left_rows, col_idx = get_nonzeros(0, sparse_cols[batch])
        right_rows, left_idx = get_nonzeros(1, sparse_cols[batch][col_idx])
        np.add.at(overlaps.ravel(), left_rows[left_idx] * len(right) + right_rows, 1)
    for batch in balanced_slices(np.full(len(dense_cols), sum(shape)), PANEL_CELLS):
        panels = [
            np.zeros((n_rows, len(dense_cols[batch])), np.float32) for n_rows in shape
        ]
        for side, panel in enumerate(panels):
            panel[get_nonzeros(side, dense_cols[batch])] = 1
        overlaps += (panels[0] @ panels[1].T).astype(np.int64)
    return overlaps


def _unique_with_index(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, viewed as int64, and one input index for each."""
    order = hashes.argsort()
    sorted_hashes = hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first].view(np.int64), order[is_first]


def _sketch_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).view(np.int64)
