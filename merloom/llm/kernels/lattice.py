"""Viterbi decoding, in the max-plus semiring, over the lattice of all pieces that match a text.

For a unigram model, an edge's weight is its piece's score. For a BPE model, the weight is 0 if the
piece may follow the previous one and minus infinity otherwise: a sequence of pieces is the BPE
encoding of its text if and only if the merges leave every adjacent pair unchanged. In both cases
only one path into each position needs to be kept. Texts and pieces are normalised, with spaces in
place of "▁".
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from merloom.llm.kernels.batches import balanced_slices, to_list_array, sizes_to_offsets
from merloom.llm.kernels.words import GOLDEN_RATIO

BATCH_CHARS = 2**17
CODE_POINT_BITS = 21
PAIR_CACHE_BITS = 21
# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class Lattice:
    """Tokenization lattice. ``pieces`` maps ids to text, which is empty for unmatchable ids."""

    def __init__(
        self, pieces: list[str], scores: list[float], unk_id: int, is_bpe: bool
    ):
        self._pieces = pieces
        self.unknown = unk_id
        self._is_bpe = is_bpe
        self._width = max(map(len, pieces))
        self._score_of = {
            text: score for text, score in zip(pieces, scores, strict=True) if text
        }
        self._scores = np.array(scores)
        self._scores[unk_id] = min(self._score_of.values()) - UNKNOWN_PENALTY
        self._checked_pairs = np.full(2**PAIR_CACHE_BITS, -1)

        ids = {text: piece_id for piece_id, text in enumerate(pieces)}
        prefixes = sorted(
            {text[:end] for text in pieces for end in range(1, len(text) + 1)}
        )
        nodes = {"": 0} | {text: node_id for node_id, text in enumerate(prefixes, 1)}
        edges = [
            nodes[text[:-1]] << CODE_POINT_BITS | ord(text[-1]) for text in prefixes
        ]
        self._trie = pd.Index(edges)
        self._piece_at = np.array(
            [-1, *(ids.get(text, -1) for text in prefixes)], np.int32
        )

    def best_paths(self, texts: pa.Array) -> tuple[pa.ListArray, str]:
        """Return the piece ids on each text's best path, and the characters encoded as unknown."""
        sizes = pc.utf8_length(texts).to_numpy()
        paths = [pa.array([], pa.list_(pa.int32()))]
        unknown_chars = []
        for batch in balanced_slices(sizes, BATCH_CHARS):
            text = "".join(texts[batch].to_numpy(zero_copy_only=False))
            path = self._trace_back(self._occurrences(text, sizes[batch]))
            ends = np.flatnonzero(path >= 0)
            paths.append(
                to_list_array(
                    path[ends], ends.searchsorted(sizes_to_offsets(sizes[batch]))
                )
            )
            unknown_chars += [text[pos] for pos in np.flatnonzero(path == self.unknown)]
        return pa.concat_arrays(paths), "".join(unknown_chars)

    def transfer(
        self, text: str, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transfer matrix of ``text[start:stop]``, and each exit state's overhang.

        The rest of ``text`` is context, which is empty at the ends of a document. The state at a
        boundary is the piece that covers the preceding character, and its overhang is how far it
        extends past the boundary. Cell (i, j) holds the best score from entry state i to exit
        state j, minus a constant shared by all paths through the chunk.
        """
        matches = self._occurrences(text, np.array([len(text)]))
        is_last = stop == len(text)
        forced = _find_forced_boundaries(matches)
        if len(inner := forced[(forced >= start) & (forced < stop)]) > 1:
            placeholder = np.array(
                [[self.unknown] + [-1] * (self._width - 1)], np.int32
            )
            matches = np.concatenate(
                [matches[: inner[0]], placeholder, matches[inner[-1] :]]
            )
            stop -= inner[-1] - inner[0] - 1
        entries, entry_ids = (
            _boundary_states(matches, start) if start else (np.zeros(1, int), None)
        )
        exits, exit_ids = (
            (np.array([stop]), None) if is_last else _boundary_states(matches, stop)
        )
        offsets, scores, last_ids, _ = self._forward(
            matches, entries, len(matches) - entries, entry_ids
        )
        cells = (offsets - entries)[:, None] + exits
        matrix = np.where(
            is_last or last_ids[cells] == exit_ids, scores[cells], -np.inf
        )
        return matrix, exits - stop

    def _occurrences(self, text: str, sizes: np.ndarray) -> np.ndarray:
        """Build the match table: cell (i, n) is the piece of length n + 1 ending at i, or -1."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        text_ends = np.repeat(np.cumsum(sizes), sizes)
        matches = np.full((len(code_points), self._width), -1, np.int32)
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for depth in range(self._width):
            nodes = (
                self._trie.get_indexer(
                    nodes << CODE_POINT_BITS | code_points[positions]
                )
                + 1
            )
            matches[positions, depth] = self._piece_at[nodes]
            can_extend = (nodes > 0) & (positions + 1 < text_ends[positions])
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        matches[matches[:, 0] < 0, 0] = self.unknown
        return matches

    def _forward(
        self,
        matches: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        prev_ids: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over many segments at once.

        ``prev_ids`` holds the piece preceding each segment. Return each segment's cell offset and,
        for each cell, the best score, the last piece and that piece's length.
        """
        offsets = sizes_to_offsets(sizes + 1)
        scores = np.zeros(offsets[-1])
        last_ids = np.full(offsets[-1], self.unknown)
        lengths = np.zeros(offsets[-1], int)
        offsets = offsets[:-1]
        if prev_ids is not None:
            last_ids[offsets] = prev_ids
        active = np.arange(len(starts))
        for step in range(int(sizes.max(initial=0))):
            active = active[sizes[active] > step]
            pieces = matches[starts[active] + step, : step + 1]
            cells = offsets[active] + step + 1
            rows, depths = np.nonzero(pieces >= 0)
            prev_cells = cells[rows] - 1 - depths
            totals = np.full(pieces.shape, -np.inf)
            weights = self._weigh(last_ids[prev_cells], pieces[rows, depths])
            totals[rows, depths] = scores[prev_cells] + weights
            longest_best = pieces.shape[1] - 1 - totals[:, ::-1].argmax(axis=1)
            best = np.arange(len(active)), longest_best
            scores[cells], lengths[cells] = totals[best], longest_best + 1
            last_ids[cells] = np.where(
                totals[best] > -np.inf, pieces[best], self.unknown
            )
        return offsets, scores, last_ids, lengths

    def _trace_back(self, matches: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each character, or -1 if none does."""
        forced = _find_forced_boundaries(matches)
        starts, remaining = forced[:-1], np.diff(forced)
        offsets, _, last_ids, lengths = self._forward(matches, starts, remaining, None)
        path = np.full(len(matches), -1, np.int32)
        while len(remaining):
            path[starts + remaining - 1] = last_ids[offsets + remaining]
            remaining = remaining - lengths[offsets + remaining]
            starts = starts[remaining > 0]
            offsets = offsets[remaining > 0]
            remaining = remaining[remaining > 0]
        return path

    def _weigh(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if not self._is_bpe:
            return self._scores[piece_ids]
        pairs = prev_ids * len(self._pieces) + piece_ids
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - PAIR_CACHE_BITS)
        ).view(int)
        cached = self._checked_pairs[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            is_valid = [
                self._stay_apart(*divmod(key, len(self._pieces)))
                for key in keys.tolist()
            ]
            cached[misses] = self._checked_pairs[slots[misses]] = (
                keys << 1 | is_valid
            )[inverse]
        return np.where(cached & 1, 0, -np.inf)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same pieces."""
        pair = [text for text in (self._pieces[left], self._pieces[right]) if text]
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [self._score_of.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols == pair


def viterbi_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state of the best path at every chunk boundary of a document.

    Adjacent matrices are multiplied pairwise in a tree reduction. During backtracking, the states
    on either side of a pair determine the state between them.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = viterbi_boundary_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (first, last) in zip(
        pairs, pairwise(outer_states), strict=False
    ):
        states += [first, int(np.argmax(left[first] + right[:, last]))]
    return states + outer_states[len(pairs) :]


def _find_forced_boundaries(matches: np.ndarray) -> np.ndarray:
    """Return the positions no piece spans, including both ends. Every path goes through them."""
    max_lengths = matches.shape[1] - (matches[:, ::-1] >= 0).argmax(axis=1)
    starts = np.append(np.arange(1, len(matches) + 1) - max_lengths, len(matches))
    min_starts = np.minimum.accumulate(starts[::-1])[::-1]
    return np.flatnonzero(min_starts == np.arange(len(starts)))


def _boundary_states(
    matches: np.ndarray, boundary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and id of every piece covering the character before ``boundary``."""
    window = matches[boundary - 1 :][: matches.shape[1]]
    overhangs, depths = np.nonzero(np.triu(window >= 0))
    return boundary + overhangs, window[overhangs, depths]
