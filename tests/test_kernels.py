"""Property-based tests for the NumPy kernels, run without Spark."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from merloom.kernels import windows
from merloom.kernels.bins import Entries, BinPartitioner
from merloom.kernels.stretches import SuperKmerCodec
from tests import brute_force

EDGE_CASE_TEXT = st.text(st.sampled_from("acgtn* \0é€🧬"), max_size=4)
TEXT = st.lists(st.text("acgt", max_size=50) | EDGE_CASE_TEXT, max_size=4).map("".join)
SEGMENTS = st.lists(
    st.tuples(st.sampled_from([-(2**62), -1, 0, 2**62]), TEXT), min_size=1
)
KMER_LENGTHS = st.integers(1, 34)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def to_record_batch(segments: list[tuple[int, str]]) -> pa.RecordBatch:
    docs, texts = map(list, zip(*segments, strict=True))
    return pa.record_batch(
        {"doc": docs, "text": texts, "starts": pc.utf8_length(texts)}
    )


@deterministic_settings
@given(SEGMENTS, KMER_LENGTHS, st.booleans())
def test_serialization_round_trip_preserves_counts(segments, k, with_ids):
    actual = Counter()
    batch = to_record_batch(segments)
    columns = ["doc", "kmers", "kmer_count"]
    for entries in Entries.from_segments(batch, ["doc"], k, text=True, canonical=False):
        serialized = pa.table(entries.to_parcels(BinPartitioner(3, with_ids), 3))
        for row in range(len(serialized)):
            deserialized = Entries.from_parcels(serialized.take([row, row]), ["doc"])
            for entry in deserialized.to_table(
                columns, text=True, once_per_kmer=False
            ).to_pylist():
                assert (entry["doc"], entry["kmers"]) not in actual
                actual[entry["doc"], entry["kmers"]] = entry["kmer_count"]
    counts = Counter(
        (doc, kmer)
        for doc, text in segments
        for kmer in brute_force.sliding_windows(text, k)
    )
    assert actual == counts + counts


@deterministic_settings
@given(SEGMENTS, st.integers(1, 31))
def test_packed_kmers_are_canonical_and_sort_lexicographically(segments, k):
    codes = windows.KmerWindows(to_record_batch(segments), k).packed(canonical=True)
    kmers = [
        kmer for _, text in segments for kmer in brute_force.sliding_windows(text, k)
    ]
    decoded = windows.decode_packed_kmers(np.sort(codes), k).to_pylist()
    assert decoded == sorted(brute_force.canonical(kmers))


@deterministic_settings
@given(SEGMENTS, st.integers(1, 100))
def test_chunking_preserves_segments_and_bounds_chunk_size(segments, chunk_size):
    batch = to_record_batch(segments)
    chunks = list(windows.chunk_segments([batch], chunk_size))
    assert pa.Table.from_batches(chunks) == pa.table(batch)
    assert all(sum(chunk["starts"].to_pylist()[1:]) <= chunk_size for chunk in chunks)


@deterministic_settings
@given(SEGMENTS, st.integers(9, 30), st.integers(8, 16), st.booleans())
def test_super_kmers_preserve_all_kmers_with_consistent_minimizers(
    segments, k, m, canonical
):
    reverse_complements = [
        text[::-1].translate(str.maketrans("acgt", "tgca")) for _, text in segments
    ]
    kmer_windows = windows.KmerWindows(
        to_record_batch([*segments, *enumerate(reverse_complements), (0, "a" * 70)]), k
    )
    codec = SuperKmerCodec(k, min(m, k - 1), canonical)
    rows, words = codec.pack(kmer_windows)
    kmers, rows, minimizers = codec.unpack(
        np.stack([words, rows, codec.minimizers(words)])
    )
    expected = zip(
        kmer_windows.row[kmer_windows.is_packable],
        kmer_windows.packed(canonical),
        strict=True,
    )
    assert sorted(zip(rows, kmers, strict=True)) == sorted(expected)
    assert len(set(zip(kmers, minimizers, strict=True))) == len(set(kmers))
