"""Per-shard suffix automata, and the anchors (minimizers) that route word windows to shards."""

import marshal
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from merloom.llm.kernels.batches import sizes_to_offsets, concat_ranges
from merloom.llm.kernels.words import reduce_windows, hash_ngrams, hash_words


def find_anchor_runs(
    texts: pa.Array, window: int, anchor_words: int, section: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, anchor, start and end of each run of windows sharing an anchor.

    A window's anchor is the minimum hash of any ``anchor_words`` consecutive words in it, so equal
    windows have equal anchors. Runs are split at multiples of ``section``.
    """
    hashes, n_words = hash_words(texts)
    n_windows = np.maximum(n_words - window + 1, 0)
    minima = reduce_windows(
        hash_ngrams(hashes, anchor_words), window - anchor_words + 1, np.minimum
    )
    anchors = minima[concat_ranges(sizes_to_offsets(n_words)[:-1], n_windows)].view(
        np.int64
    )
    positions = concat_ranges(np.zeros_like(n_windows), n_windows)
    is_run_start = positions % section == 0
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    run_starts = np.flatnonzero(is_run_start)
    text_indices = sizes_to_offsets(n_windows).searchsorted(run_starts, "right") - 1
    run_lengths = np.diff(run_starts, append=len(anchors))
    return (
        text_indices,
        anchors[run_starts],
        positions[run_starts],
        positions[run_starts] + run_lengths,
    )


def build_suffix_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> bytes:
    """Build and serialize a suffix automaton from (doc_id, words) pairs in ascending id order.

    A state represents the word sequences with the same end positions. It stores its transitions by
    word, its suffix link, the length of its longest sequence, and the first document containing
    those sequences. An empty word separates passages.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [None]
    last, interned_words = 0, {}
    for doc_id, words in passages:
        for raw_word in (*words, b""):
            word = interned_words.setdefault(raw_word, raw_word)
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return zlib.compress(
        marshal.dumps((transitions, suffix_links, lengths, first_doc_ids)), 1
    )


class SuffixAutomaton:
    """A deserialized suffix automaton that matches texts in a single pass."""

    def __init__(self, packed: bytes):
        self._tables = marshal.loads(zlib.decompress(packed))

    def seen_before(
        self, words: Sequence[bytes], doc_id: int, window: int
    ) -> np.ndarray:
        """Return a mask of the windows of ``words`` that occur in a document with a smaller id.

        ``match_length`` is the matching statistic: the length of the longest current suffix that
        occurs in the shard. It is limited to one window so that the state identifies the first
        document containing that window.
        """
        transitions, suffix_links, lengths, first_doc_ids = self._tables
        is_duplicate, state, match_length = [], 0, 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                match_length = lengths[state]
            if target is not None:
                state, match_length = target, match_length + 1
            if match_length > window and lengths[suffix_links[state]] >= window:
                state, match_length = suffix_links[state], window
            is_duplicate.append(
                match_length >= window and first_doc_ids[state] < doc_id
            )
        return np.array(is_duplicate[window - 1 :], bool)
