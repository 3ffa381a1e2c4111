"""Test the error bounds of approximate jobs against brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from merloom.operators.sketches import BloomFilter
from merloom.plans import proteins, relatives, screening, vocabulary
from merloom.session import BROADCAST_BYTES
from tests import brute_force
from tests.comparison import rows


@pytest.fixture(scope="module")
def sets(tables) -> dict[int, str]:
    return {
        file_id: name
        for file_id, _, name, *_ in tables["genome_files"]
        if name is not None
    }


def test_approx_distinct_kmers_within_tolerance(spark, data_dir, tables, sets):
    groups = defaultdict(Counter)
    for file_id, counts in brute_force.genome_counts(
        tables["genome_lines"], 31
    ).items():
        groups["file", str(file_id)] = counts
        groups["corpus", "all"] += counts
        if file_id in sets:
            groups["set", sets[file_id]] += counts
    actual = rows(vocabulary.approx_distinct_kmers(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, groups[key].total()) for key in groups
    )
    for kind, name, _, estimate in actual:
        assert estimate == pytest.approx(len(groups[kind, name]), rel=0.03, abs=1)


def test_approx_related_genomes_within_tolerance(spark, data_dir, tables, tmp_path):
    kmers = brute_force.genome_counts(tables["genome_lines"], 21, brute_force.canonical)
    expected = {
        (a, b): brute_force.jaccard(kmers[a], kmers[b])
        for a, b in combinations(kmers, 2)
    }
    actual = rows(
        relatives.approx_related_genomes(spark, data_dir, output_dir=str(tmp_path))
    )
    estimates = {(a, b): estimate for a, b, estimate in actual}
    assert len(estimates) == len(actual)
    assert (
        estimates.keys()
        >= {pair for pair in expected if expected[pair] >= 0.6}
        != set()
    )
    for pair, estimate in estimates.items():
        assert estimate == pytest.approx(
            expected[pair], abs=0 if expected[pair] == 1 else 0.1
        )
    sizes = rows(
        spark.read.parquet(f"{tmp_path}/signatures").groupBy(size("signature")).count()
    )
    assert [count for _, count in sizes] == [len(kmers)]


def test_read_screen_has_bounded_false_positives_and_no_false_negatives(
    spark, data_dir, tables, sets
):
    genomes = brute_force.genome_counts(
        tables["genome_lines"], 21, brute_force.canonical
    )
    panel = {
        kmer
        for key in genomes
        if sets.get(key) == "reference_panel"
        for kmer in genomes[key]
    }
    reads = {
        read_id: brute_force.canonical(
            brute_force.sliding_windows((bases or "").lower(), 21)
        )
        for read_id, *_, bases in tables["sample_reads"]
    }
    actual = rows(screening.approx_read_screen(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (key, len(kmers)) for key, kmers in reads.items()
    )
    false_positives = negatives = 0
    for read_id, n_kmers, estimate, is_flagged in actual:
        hits = sum(kmer in panel for kmer in reads[read_id])
        assert hits <= estimate <= n_kmers
        assert is_flagged == (0 < n_kmers <= 2 * estimate)
        false_positives = false_positives + estimate - hits
        negatives = negatives + n_kmers - hits
    assert false_positives <= 0.03 * negatives


@pytest.mark.parametrize("n_buckets", [64, 2**20])
def test_hashed_protein_tfidf_matches_reference(spark, data_dir, tables, n_buckets):
    peptides = {
        key: [
            kmer
            for kmer in brute_force.sliding_windows((residues or "").lower(), 5)
            if "*" not in kmer
        ]
        for key, _, residues, _ in tables["protein_records"]
    }
    peptides_df = spark.createDataFrame(
        zip(set().union(*peptides.values())), "kmers string"
    )
    hashes = dict(rows(peptides_df.select("kmers", xxhash64("kmers"))))
    counts = {
        key: Counter(hashes[kmer] % n_buckets for kmer in kmers)
        for key, kmers in peptides.items()
        if kmers
    }
    weights = brute_force.tf_idf(counts)
    actual = rows(proteins.hashed_protein_tfidf(spark, data_dir, n_buckets=n_buckets))
    assert [row[:5] for row in actual] == sorted(
        (key, bucket, count, len(peptides[key]), len(counts))
        for key in counts
        for bucket, count in counts[key].items()
    )
    assert all(
        math.isclose(row[-1], weights[row[0]][row[1]], rel_tol=1e-9) for row in actual
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_bloom_filter_is_sized_by_distinct_kmers(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    n_kmers = 40_000
    bloom_filter = BloomFilter(
        spark.range(10 * n_kmers).select((col("id") % n_kmers).alias("kmers"))
    )
    assert (
        bloom_filter.blocks.table.agg(F.sum(8 * size("_words"))).first()[0]
        < 2.5 * n_kmers
    )
    hits_df = bloom_filter.with_membership(
        spark.range(2 * n_kmers).toDF("kmers"), "hit"
    ).filter("hit")
    hits_by_membership = dict(rows(hits_df.groupBy(col("kmers") < n_kmers).count()))
    assert hits_by_membership[True] == n_kmers
    assert hits_by_membership[False] < 0.01 * n_kmers
