"""Tests that the k-mer index returns the same entries on every size-dependent execution path."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from merloom.kernels.bins import Entries
from merloom.operators import index as index_module
from merloom.operators.index import FINGERPRINT, KmerIndex, KmerKind
from merloom.operators.kmers import decode_kmers
from merloom.operators.segments import sequence_segments
from merloom.session import BATCH_BYTES, BROADCAST_BYTES
from tests import brute_force, made_up
from tests.comparison import rows

SELECT = {
    KmerKind.TEXT: list,
    KmerKind.DNA: brute_force.pure,
    KmerKind.CANONICAL: brute_force.canonical,
}
COLUMNS = (
    "kmer_count member_count total_count n_members total_members count_shared "
    "first_doc last_doc kmers_doc doc_members"
).split()


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate rows that share a sequence suffix, with a third of them in document 0."""
    rng = Random(1)
    return [
        (
            0 if i % 3 == 0 else i - 5,
            None if i % 7 == 0 else i // 2,
            made_up.random_sequence(rng, 12, "acgt" * 8 + "né") + "gattacagg",
        )
        for i in range(n_rows)
    ] + [(10**6, 1, "ac"), (10**6, 1, None)]


def build_index(
    spark, records: list[tuple], k, kind=KmerKind.TEXT, *, members=True
) -> KmerIndex:
    df = spark.createDataFrame(records, "id bigint, part bigint, sequence string")
    segments = sequence_segments(df, ["id", "part"], col("sequence"), 40)
    return KmerIndex(segments, ["id"], k, kind, member=col("part") if members else None)


def expected_entries(records: list[tuple], k: int, kind=KmerKind.TEXT) -> list[tuple]:
    postings = defaultdict(lambda: defaultdict(list))
    doc_parts = defaultdict(list)
    for doc, part, text in records:
        for kmer in SELECT[kind](brute_force.sliding_windows(text or "", k)):
            postings[kmer][doc].append(part)
            doc_parts[doc].append(part)

    def count_distinct(members: list) -> int:
        return len(set(members) - {None})

    return sorted(
        (
            *(
                doc,
                kmer,
                len(parts),
                len(parts) - parts.count(None),
                sum(map(len, docs.values())),
            ),
            *(
                count_distinct(parts),
                sum(map(count_distinct, docs.values())),
                len(docs),
            ),
            *(
                min(docs),
                max(docs),
                len(doc_parts[doc]),
                count_distinct(doc_parts[doc]),
            ),
        )
        for kmer, docs in postings.items()
        for doc, parts in docs.items()
    )


def assert_fingerprints_distinguish_document_sets(index: KmerIndex) -> None:
    postings = defaultdict(set)
    kmers_by_fingerprint = defaultdict(set)
    for doc, kmer, count, *fingerprint in rows(
        index.entries("kmers", "kmer_count", *FINGERPRINT)
    ):
        postings[kmer].add((doc, count))
        kmers_by_fingerprint[tuple(fingerprint)].add(kmer)
    assert (
        sum(map(len, kmers_by_fingerprint.values()))
        == len(postings)
        > len(kmers_by_fingerprint)
    )
    assert all(
        len({frozenset(postings[kmer]) for kmer in kmers}) == 1
        for kmers in kmers_by_fingerprint.values()
    )


@pytest.mark.parametrize("kind", KmerKind)
def test_all_columns_match_brute_force(spark, kind):
    index = build_index(spark, make_skewed_rows(60), 7, kind)
    entries = index.entries("kmers", *COLUMNS)
    expected = expected_entries(make_skewed_rows(60), 7, kind)
    assert (
        rows(entries if kind is KmerKind.TEXT else decode_kmers(entries, 7)) == expected
    )
    assert index.n_docs == len({entry[0] for entry in expected})
    assert_fingerprints_distinguish_document_sets(index)


@pytest.mark.parametrize("listed_bins", [0, 1000])
def test_bin_size_stays_bounded_with_skewed_kmers(
    spark, configure, monkeypatch, listed_bins
):
    batch_bytes = 2048
    configure(BATCH_BYTES, batch_bytes)
    configure(BROADCAST_BYTES, 0)
    monkeypatch.setattr(index_module, "_MAX_CROWDED_BINS", listed_bins)
    original_from_parcels = Entries.from_parcels.__func__

    def from_parcels_with_size_check(cls, parcels, ids):
        entries = original_from_parcels(cls, parcels, ids)
        if entries.matrix.nbytes > 5 * batch_bytes:
            raise MemoryError(f"a bin of {entries.matrix.nbytes} bytes")
        return entries

    monkeypatch.setattr(
        Entries, "from_parcels", classmethod(from_parcels_with_size_check)
    )
    index = build_index(spark, make_skewed_rows(600), 7)
    expected = expected_entries(make_skewed_rows(600), 7)
    assert rows(index.entries("kmers", *COLUMNS)) == expected
    totals = {(kmer, total) for _, kmer, _, _, total, *_ in expected}
    assert rows(index.vocabulary("kmers", "total_count")) == sorted(totals)
    assert_fingerprints_distinguish_document_sets(index)


def test_task_retry_does_not_lose_or_duplicate_counts(spark, configure, monkeypatch):
    configure(BATCH_BYTES, 4096)
    original_to_parcels = Entries.to_parcels

    def flaky_to_parcels(self, *args):
        task = TaskContext.get()
        calls[task.taskAttemptId()] += 1
        if task.attemptNumber() == 0 and calls[task.taskAttemptId()] == 2:
            raise ConnectionError("made-up loss of an executor")
        return original_to_parcels(self, *args)

    calls = Counter()
    monkeypatch.setattr(Entries, "to_parcels", flaky_to_parcels)
    counts = build_index(spark, make_skewed_rows(200), 7, members=False).counts()
    assert rows(counts) == [
        entry[:3] for entry in expected_entries(make_skewed_rows(200), 7)
    ]


def test_multiple_lengths_match_separate_runs_including_k_above_packing_limit(spark):
    records = [
        (doc, part, (text or "") * 2) for doc, part, text in make_skewed_rows(20)
    ]
    lengths = [1, 4, 31, 32, 40]
    expected = [
        (entry[0], k, *entry[1:3])
        for k in lengths
        for entry in expected_entries(records, k)
    ]
    assert rows(build_index(spark, records, lengths, members=False).counts()) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_supports_string_document_keys(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    records = [("007", 1, "a" * 50), ("7", 1, "aac"), ("7", 2, "ac"), ("", 1, "c")]
    df = spark.createDataFrame(records, "name string, version bigint, sequence string")
    keys = ["name", "version"]
    index = KmerIndex(sequence_segments(df, keys, col("sequence"), 2), keys, 2)
    assert rows(index.entries("kmers", "kmer_count", "kmers_doc")) == [
        ("007", 1, "aa", 49, 49),
        ("7", 1, "aa", 1, 2),
        ("7", 1, "ac", 1, 2),
        ("7", 2, "ac", 1, 1),
    ]
    assert rows(index.vocabulary("kmers", "count_shared")) == [("aa", 2), ("ac", 2)]


@pytest.mark.parametrize("k", [0, -1, 2.5, True, [], [3, 0], 32])
def test_rejects_invalid_kmer_lengths(spark, k):
    with pytest.raises(ValueError):
        build_index(spark, make_skewed_rows(1), k, KmerKind.DNA)


@pytest.mark.parametrize("kind", [KmerKind.TEXT, KmerKind.CANONICAL])
def test_long_kmers_are_shuffled_as_super_kmers_even_with_skew(
    spark, configure, monkeypatch, kind
):
    configure(BATCH_BYTES, 8192)
    rng = Random(2)
    original_from_segments = Entries.from_segments.__func__
    shared_suffix = made_up.random_sequence(rng, 40)
    records = [
        (i % 90, i, made_up.random_sequence(rng, 30) + shared_suffix)
        for i in range(200)
    ]

    def from_segments_with_size_check(cls, segments, ids, k, **kwargs):
        for entries in original_from_segments(cls, segments, ids, k, **kwargs):
            if entries.matrix.shape[1] > 25 * len(segments):
                raise MemoryError("over one word for two k-mers")
            yield entries

    monkeypatch.setattr(
        Entries, "from_segments", classmethod(from_segments_with_size_check)
    )
    entries = build_index(spark, records, 21, kind).entries("kmers", *COLUMNS)
    expected = expected_entries(records, 21, kind)
    assert (
        rows(entries if kind is KmerKind.TEXT else decode_kmers(entries, 21))
        == expected
    )


@pytest.mark.parametrize("k", [21, [9, 21]])
def test_packed_kmers_are_decoded_on_both_execution_paths(spark, configure, k):
    configure(BATCH_BYTES, 4096)
    records = [
        (doc, part, f"{text}ccatgcatgacctgactagcatcga")
        for doc, part, text in make_skewed_rows(150)
    ]
    result = build_index(spark, records, k, KmerKind.CANONICAL).vocabulary(
        "spelling", "total_members"
    )
    expected = {
        (entry[1], entry[6])
        for length in ([k] if isinstance(k, int) else k)
        for entry in expected_entries(records, length, KmerKind.CANONICAL)
    }
    assert rows(result.drop("k")) == sorted(expected)
