"""Tests that reads are matched against genomes without shuffling one row per k-mer."""

from random import Random

import pytest

from merloom.operators import sketches
from merloom.plans import screening, screening_sql
from merloom.session import BATCH_BYTES, BROADCAST_BYTES
from tests import brute_force, made_up
from tests.comparison import assert_matches_sql, plan, rows


@pytest.fixture(scope="module")
def sequences() -> tuple[list[str], list[str]]:
    """Generate synthetic genomes and reads.

    Every read ends with a subsequence unique to one genome and another shared by two genomes.
    """
    rng = Random(8)
    unique = made_up.random_sequence(rng, 35)
    shared = made_up.random_sequence(rng, 35)
    genomes = [
        made_up.random_sequence(rng, 600) + suffix
        for suffix in (unique + shared, shared, "", "")
    ]
    fragments = (rng.choice(genomes)[start : start + 60] for start in range(0, 600, 2))
    return genomes, [
        f"{fragment}{made_up.random_sequence(rng, 40)}n{unique}n{shared}"
        for fragment in fragments
    ]


@pytest.fixture(scope="module")
def folder(sequences, tmp_path_factory) -> str:
    (genomes, reads), timestamp = sequences, made_up.timestamp_for_day(0)
    return made_up.write(
        tmp_path_factory.mktemp("screening"),
        genome_lines=made_up.to_line_rows(
            dict(enumerate(map(made_up.wrapped, genomes)))
        ),
        genome_files=[
            (i, "file", "reference_panel", i % 3, timestamp, None) for i in range(4)
        ],
        sample_reads=[
            (i, i % 150, timestamp, timestamp, bases) for i, bases in enumerate(reads)
        ],
    )


def test_filter_is_probed_with_super_kmers(
    spark, sequences, folder, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 0)
    configure(BATCH_BYTES, 8192)
    original_into_blocks = sketches.into_blocks
    row_counts = []
    monkeypatch.setattr(
        sketches,
        "into_blocks",
        lambda *args: row_counts.append(args[0].count()) or original_into_blocks(*args),
    )
    actual = rows(screening.approx_read_screen(spark, folder))

    genome_kmers, read_kmers = (
        [brute_force.canonical(brute_force.sliding_windows(text, 21)) for text in texts]
        for texts in sequences
    )
    panel = set().union(*genome_kmers)
    total_kmers = sum(map(len, read_kmers))
    hits = [sum(kmer in panel for kmer in kmers) for kmers in read_kmers]
    assert [row[:2] for row in actual] == list(enumerate(map(len, read_kmers)))
    assert all(
        hits[read_id] <= estimate <= n_kmers for read_id, n_kmers, estimate, _ in actual
    )
    assert sum(row[2] for row in actual) - sum(hits) < 0.01 * (total_kmers - sum(hits))
    assert 3 * row_counts[0] < total_kmers


@pytest.mark.parametrize("name", ["read_taxon_assignment"])
@pytest.mark.parametrize("is_crowded", [False, True])
def test_only_skewed_kmers_use_shuffle_join(spark, folder, configure, name, is_crowded):
    configure(BROADCAST_BYTES, 0)
    configure(BATCH_BYTES, 4096 if is_crowded else 2**24)
    result = getattr(screening, name)(spark, folder)
    assert ("hashpartitioning(kmers" in plan(result)) == is_crowded
    assert_matches_sql(result, getattr(screening_sql, name.upper()), folder)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_samples_match_genomes_within_bins_unless_skewed(
    spark, folder, configure, monkeypatch, is_crowded
):
    configure(BATCH_BYTES, 4096 if is_crowded else 2**24)
    original_attach = screening.Lookup.attach
    joined_columns = set()

    def spy_attach(lookup, table, *args, **kwargs):
        joined_columns.update(table.columns)
        return original_attach(lookup, table, *args, **kwargs)

    monkeypatch.setattr(screening.Lookup, "attach", spy_attach)
    result = screening.sample_genome_screen(spark, folder)
    assert_matches_sql(result, screening_sql.SAMPLE_GENOME_SCREEN, folder)
    assert ("kmers" in joined_columns) == is_crowded
