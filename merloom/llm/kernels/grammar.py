"""Re-Pair compression of token id shards, and the shard file format.

Symbols below ``len(alphabet)`` are terminals that map to the token ids in ``alphabet``. Every other
symbol is a rule that expands to two earlier symbols. The file layout is, in little-endian order:

    header     magic, then the bits per symbol and the table lengths as uint64
    alphabet   uint32 per terminal: its token id
    rules      two symbols per rule, bit-packed
    lengths    uint32 per rule: the number of tokens it expands to
    doc_ids    int64 per document, followed by a null mask of one byte per document (1 = null)
    offsets    int64 per document: the offset of its first token, plus a final end offset
    marks      int64 per block of MARK_SYMBOLS symbols: the offset of the block's first token
    symbols    the compressed sequence, bit-packed

Bit-packed symbols use only as many bits as the grammar needs, least significant bit first. Each
packed table is padded to a byte boundary.
"""

import math
import struct
from collections.abc import Buffer, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from merloom.llm.kernels.batches import sizes_to_offsets

MAGIC = b"REPAIR02"
# Version 1 headers store the symbol width in bytes rather than bits.
WIDTH_UNITS = {b"REPAIR01": 8, MAGIC: 1}
HEADER = "<8s5Q"
MARK_SYMBOLS = 1024

# Storing a rule and its length costs four symbols, so replacing a rarer pair saves no space.
MIN_PAIR_COUNT = 5
RULES_PER_PASS = 4096
SLOT_BITS = 20
RARE, FREQUENT, CHOSEN = range(3)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, rules, per-symbol expansion lengths and compressed sequence.

    Each pass replaces the most frequent pairs of adjacent symbols with rules. When occurrences
    overlap, the more frequent pair takes priority. Passes repeat until no pair occurs at least
    ``MIN_PAIR_COUNT`` times.
    """
    is_used = np.zeros(int(ids.max()) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used) - 1).astype(np.uint32)[ids]
    rules = np.empty(0, "<u4")
    lengths = np.ones(len(alphabet), np.uint32)
    while len(symbols) > MIN_PAIR_COUNT:
        n_before = len(symbols)
        rules, lengths, symbols = _run_merge_passes(rules, lengths, symbols)
        if len(symbols) == n_before:
            break
    return alphabet, rules, lengths, symbols


def _run_merge_passes(
    rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run merge passes over a shrinking set of active pairs and return the updated arrays.

    Rare pairs are pruned, since merging a symbol with its other neighbour cannot make them more
    frequent. The few that become frequent because a rule is applied in several passes are left for
    the next call. ``left`` and ``right`` track the positions of each active pair's symbols.
    """
    n_terminals = len(lengths) - len(rules) // 2
    dtype = np.dtype("<u2" if len(lengths) + RULES_PER_PASS <= 2**16 else "<u4")
    rules = rules.astype(dtype).view(f"<u{2 * dtype.itemsize}")
    pairs = np.ndarray(
        len(symbols) - 1, rules.dtype, symbols.astype(dtype), 0, dtype.itemsize
    ).copy()
    left = np.arange(len(pairs), dtype=np.uint32)
    right = left + 1
    keep_mask = np.ones(len(symbols), bool)
    while len(frequent := _frequent(pairs)):
        if dtype.itemsize == 2 and len(lengths) + RULES_PER_PASS > 2**16:
            dtype = np.dtype("<u4")
            pairs, rules, frequent = (
                arr.view("<u2").astype(dtype).view("<u8")
                for arr in (pairs, rules, frequent)
            )
        chosen = frequent[:RULES_PER_PASS]
        states = _classify_pairs(pairs, frequent, chosen)
        indices, ranks = _occurrences(
            pairs, np.flatnonzero(states == CHOSEN), chosen, left, right
        )

        is_new = np.bincount(ranks, minlength=len(chosen)) > 0
        rule_ranks = pc.index_in(rules, pa.array(chosen))
        existing_ranks = rule_ranks.drop_null().to_numpy()
        rule_ids = np.zeros(len(chosen), dtype)
        is_new[existing_ranks] = False
        new_rules = chosen[is_new]
        rule_ids[existing_ranks] = n_terminals + np.flatnonzero(rule_ranks.is_valid())
        rule_ids[is_new] = len(lengths) + np.arange(len(new_rules))
        rules = np.concatenate([rules, new_rules])
        child_lengths = lengths[new_rules.view(dtype)]
        lengths = np.concatenate([lengths, child_lengths[::2] + child_lengths[1::2]])

        rule_ids = rule_ids.take(ranks)
        starts = left.take(indices)
        ends = right.take(indices)
        symbols[starts], keep_mask[ends] = rule_ids, False
        with_prev = np.flatnonzero(right.take(indices - 1, mode="clip") == starts)
        with_next = np.flatnonzero(left.take(indices + 1, mode="clip") == ends)
        next_idx = indices[with_next] + 1
        pairs.view(dtype)[2 * indices[with_prev] - 1] = rule_ids[with_prev]
        pairs.view(dtype)[2 * next_idx], left[next_idx] = (
            rule_ids[with_next],
            starts[with_next],
        )
        states[indices] = RARE
        active = np.flatnonzero(states != RARE)
        pairs, left, right = pairs.take(active), left.take(active), right.take(active)
    return rules.view(dtype), lengths, symbols.take(np.flatnonzero(keep_mask))


def _frequent(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent first."""
    ordered = np.sort(pairs)
    shifted = ordered[MIN_PAIR_COUNT - 1 :]
    # Each frequent pair produces one run of matches, and no two runs are adjacent.
    edges = np.flatnonzero(
        np.diff(shifted == ordered[: len(shifted)], prepend=False, append=False)
    )
    return shifted[edges[::2]][np.argsort(edges[::2] - edges[1::2], kind="stable")]


def _classify_pairs(
    pairs: np.ndarray, frequent: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Classify each pair as RARE, FREQUENT or CHOSEN. Hash collisions can only promote a pair."""
    table = np.full(2**SLOT_BITS, RARE, np.uint8)
    table[_hash_pairs(frequent)] = FREQUENT
    table[_hash_pairs(chosen)] = CHOSEN
    return table.take(_hash_pairs(pairs))


def _occurrences(
    pairs: np.ndarray,
    candidates: np.ndarray,
    chosen: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of non-overlapping ``chosen`` pairs among ``candidates``."""
    hits = pc.index_in(pairs.take(candidates), pa.array(chosen))
    indices = pc.filter(candidates, hits.is_valid()).to_numpy()
    ranks = hits.drop_null().to_numpy()
    # All pairs in a run of one repeated symbol have the same rank; ties go to the earlier pair.
    overlaps = right.take(indices[:-1]) == left.take(indices[1:])
    rising = np.diff(ranks) >= 0
    keep = (
        _resolve_overlaps(overlaps & rising)
        & _resolve_overlaps((overlaps & ~rising)[::-1])[::-1]
    )
    selected = np.flatnonzero(keep)
    return indices.take(selected), ranks.take(selected)


def _resolve_overlaps(conflicts: np.ndarray) -> np.ndarray:
    """Return a keep mask that drops item ``i + 1`` if ``conflicts[i]`` and item ``i`` is kept."""
    indices = np.arange(len(conflicts) + 1, dtype=np.uint32)
    run_starts = np.maximum.accumulate(indices * np.append(True, ~conflicts))
    return (indices - run_starts) & 1 == 0


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return a ``SLOT_BITS``-bit multiplicative hash of each pair."""
    width = 8 * pairs.itemsize
    slots = pairs * (0x9E3779B97F4A7C15 >> (64 - width))
    slots >>= width - SLOT_BITS
    return slots.view(f"i{pairs.itemsize}")


def _pack_bits(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Pack ``symbols`` into bytes using ``bits`` bits each. ``bits`` must be at least 8."""
    n_bytes = math.ceil(len(symbols) * bits / 8)
    packed = np.zeros(n_bytes + 8, np.uint8)
    for lane, words, shift in _iter_bit_lanes(packed, len(symbols), bits):
        words |= symbols[lane::8].astype(np.uint64) << shift
    return packed[:n_bytes]


def _unpack_bits(content: bytes, bits: int) -> np.ndarray:
    symbols = np.empty(8 * len(content) // bits, np.uint32)
    for lane, words, shift in _iter_bit_lanes(content + bytes(8), len(symbols), bits):
        symbols[lane::8] = (words >> shift) & (2**bits - 1)
    return symbols


def _iter_bit_lanes(
    packed: Buffer, count: int, bits: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield the index, strided uint64 view and bit shift of each lane.

    Eight symbols occupy exactly ``bits`` bytes, so every eighth symbol has the same shift.
    """
    for lane in range(min(count, 8)):
        offset, shift = divmod(lane * bits, 8)
        yield lane, np.ndarray(
            len(range(lane, count, 8)), "<u8", packed, offset, bits
        ), shift


def write_shard(
    file: pa.NativeFile, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray
) -> None:
    """Compress ``ids`` and write them to ``file``. ``sizes`` is the token count per document."""
    alphabet, rules, lengths, symbols = compress(ids)
    block_starts = np.arange(0, len(symbols), MARK_SYMBOLS)
    counts = len(alphabet), len(rules) // 2, len(doc_ids), len(symbols)
    bits = max((len(lengths) - 1).bit_length(), 8)
    file.write(struct.pack(HEADER, MAGIC, bits, *counts))
    for table in (
        alphabet.astype("<u4"),
        _pack_bits(rules, bits),
        lengths[len(alphabet) :].astype("<u4"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        sizes_to_offsets(sizes).astype("<i8"),
        sizes_to_offsets(np.add.reduceat(lengths[symbols], block_starts))[:-1].astype(
            "<i8"
        ),
        _pack_bits(symbols, bits),
    ):
        file.write(table.tobytes())


class ShardReader:
    """Random-access shard reader. The tokens of document ``doc_ids[i]`` start at ``offsets[i]``."""

    def __init__(self, file: pa.NativeFile):
        def read_table(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        header = struct.unpack(HEADER, file.read(struct.calcsize(HEADER)))
        magic, width, n_terminals, n_rules, n_docs, n_symbols = header
        if magic not in WIDTH_UNITS:
            raise ValueError("not a token shard")
        self._bits = bits = width * WIDTH_UNITS[magic]
        self._alphabet = read_table("<u4", n_terminals)
        rules = _unpack_bits(file.read(math.ceil(2 * n_rules * bits / 8)), bits)
        self._left, self._right = rules.reshape(-1, 2).T.copy()
        self._lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), read_table("<u4", n_rules)]
        )
        self.doc_ids = pa.array(read_table("<i8", n_docs), mask=read_table("?", n_docs))
        self.offsets = read_table("<i8", n_docs + 1)
        self._marks = read_table("<i8", math.ceil(n_symbols / MARK_SYMBOLS))
        self._file, self._symbols_at = file, file.tell()
        if file.size() != self._symbols_at + math.ceil(n_symbols * bits / 8):
            raise ValueError("the token shard is incomplete")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        first = self._marks.searchsorted(start, "right") - 1
        end = self._marks.searchsorted(stop)
        block_bytes = MARK_SYMBOLS * self._bits // 8
        self._file.seek(self._symbols_at + first * block_bytes)
        symbols = _unpack_bits(self._file.read((end - first) * block_bytes), self._bits)
        offsets = sizes_to_offsets(self._lengths.take(symbols))
        terminals = np.empty(offsets[-1], symbols.dtype)
        offsets = offsets[:-1]
        while len(symbols):
            terminals[offsets] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self._alphabet))
            rules = symbols[nonterminal_idx] - len(self._alphabet)
            offsets = offsets[nonterminal_idx]
            left = self._left.take(rules)
            symbols = np.concatenate([left, self._right.take(rules)])
            offsets = np.concatenate([offsets, offsets + self._lengths.take(left)])
        return self._alphabet.take(
            terminals[start - self._marks[first] :][: stop - start]
        )
