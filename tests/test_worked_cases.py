"""Check jobs with complex rules against hand-computed results on small synthetic inputs."""

import math
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from merloom.operators.joins import Lookup
from merloom.plans import (
    correction,
    peptides,
    relatives,
    screening,
    taxonomy,
    transfers,
)
from merloom.session import BROADCAST_BYTES
from tests import made_up
from tests.comparison import rows


@pytest.fixture
def genomes(tmp_path):
    """Write single-line genomes from (taxon ID, sequence) pairs, plus any extra tables. File IDs start at 1."""

    def write_tables(
        *labelled_genomes: tuple[int | None, str], **tables: list[tuple]
    ) -> str:
        files = list(enumerate(labelled_genomes, start=1))
        return made_up.write(
            tmp_path,
            genome_lines=[(file_id, 1, sequence) for file_id, (_, sequence) in files],
            genome_files=[
                (
                    file_id,
                    "g.fa",
                    str(taxon_id),
                    taxon_id,
                    made_up.timestamp_for_day(0),
                    None,
                )
                for file_id, (taxon_id, _) in files
            ],
            **tables,
        )

    return write_tables


def make_read_rows(*reads: tuple[int | None, str | None]) -> list[tuple]:
    return [
        (read_id, sample_id, None, made_up.timestamp_for_day(0), bases)
        for read_id, (sample_id, bases) in enumerate(reads)
    ]


def test_kmer_maps_to_lowest_common_ancestor(spark, genomes):
    tree = [(1, None, "root"), (2, 1, "genus"), (3, 2, "species"), (4, 2, "species")]
    taxa = [(*taxon, "name") for taxon in (*tree, (5, 1, "species"))]
    data_dir = genomes(
        (3, "aaanacancc"), (3, "aaa"), (4, "tgtnccc"), (5, "ggg"), taxa=taxa
    )
    assert rows(taxonomy.kmer_common_taxon(spark, data_dir, k=3)) == [
        ("aaa", 2, 3, "species"),
        ("aca", 2, 2, "genus"),
        ("ccc", 2, 1, "root"),
    ]


def test_reads_are_assigned_to_the_highest_scoring_taxon(spark, genomes):
    """aaa occurs in every taxon, so its IDF is 0. TF is 0.5 for ccc in taxon 1, and 0.25 each for aca and aga in taxon 2."""
    read_rows = make_read_rows(
        (1, "GGGG"), (1, "tgt"), (1, "acanaganccc"), (None, "aaa"), (1, None)
    )
    data_dir = genomes(
        (1, "aaanccc"), (2, "aaaanaca"), (2, "aga"), sample_reads=read_rows
    )
    assignments = rows(screening.read_taxon_assignment(spark, data_dir, k=3))
    assert [row[2] for row in assignments] == [1, 2, 1, None, None]
    assert [row[3] / math.log(2) for row in assignments] == pytest.approx(
        [0.5, 0.25, 0.5, 0, 0]
    )


def test_skewed_kmer_join_is_distributed_across_partitions(
    spark, genomes, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_attach, joined_dfs = Lookup.attach, []

    def spy_attach(*args, **kwargs):
        joined_dfs.append(original_attach(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    data_dir = genomes(
        (1, "ccc"),
        (2, "ccc"),
        (3, "aaa"),
        sample_reads=make_read_rows(*[(1, "ggg")] * 400),
    )
    screening.read_taxon_assignment(spark, data_dir, k=3)
    partition_sizes = dict(
        rows(joined_dfs[-1].groupBy(spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 400
    assert max(partition_sizes) < 200


def test_taxon_pairs_are_distributed_across_partitions(spark, genomes):
    rng = Random(2)
    data_dir = genomes(
        *((taxon_id, made_up.random_sequence(rng, 30)) for taxon_id in range(40))
    )
    pairs_df = taxonomy.taxon_distance_matrix(spark, data_dir, k=2)
    partition_sizes = dict(
        rows(pairs_df.groupBy(spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 40 * 39 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_long_single_residue_repeat_yields_one_peptide(spark, tmp_path):
    sequences = ["Q" * 30_000, "M" + "Q" * 29_990 + "K", "Q" * 29_995 + "*ACDEF"]
    proteins = [
        (protein_id, "", residues, "repeat")
        for protein_id, residues in enumerate(sequences)
    ]
    peptides_df = peptides.conserved_peptides(
        spark, made_up.write(tmp_path, protein_records=proteins)
    )
    assert rows(peptides_df) == [("repeat", "q" * 29_990, 3, 3)]


def test_containment_requires_half_overlap_with_a_genome_over_twice_as_large(
    spark, genomes
):
    """File 1 has aaa, aac, acc, ccc and cca. File 2 has four of them and just misses the size threshold."""
    small_genome_lines = [
        (10, 1, "gttt"),
        (11, 1, "aaanaga"),
        (12, 1, "aaag"),
        (13, 1, "aga"),
        (1, 1, "aga"),
    ]
    data_dir = genomes(
        (1, "aaaccca"), (1, "aaaccc"), small_genome_lines=small_genome_lines
    )
    assert rows(
        relatives.genome_containment_pairs(spark, data_dir, k=3, min_shared=1)
    ) == [
        (10, 1, 2, 5, 2, 1.0),
        (11, 1, 2, 5, 1, 0.5),
        (12, 1, 2, 5, 1, 0.5),
    ]


def test_label_is_flagged_only_when_it_differs_from_the_cluster_majority(
    spark, genomes
):
    """File 4 is linked to files 2 and 3 only through the unlabelled file 1."""
    linked_genomes = (None, "aaanccc"), (7, "aaa"), (7, "ttt"), (8, "ccc")
    data_dir = genomes(*linked_genomes, (7, "aca"), (9, "aca"))
    assert rows(relatives.suspect_taxon_labels(spark, data_dir, k=3)) == [
        (4, 1, 8, 7, 2, 3)
    ]


def test_donor_hits_merge_into_segments_across_small_gaps(spark, genomes):
    """ccc occurs in two of the three donor files. In file 4 it starts at 1, 2, 6 and, reverse-complemented, 11 and 12."""
    donors = (7, "ccc"), (7, "ggg"), (7, "aca")
    data_dir = genomes(*donors, (8, "ccccncccnnggggnnnnccc"), (8, "aaa"))
    segments_df = transfers.transferred_segments(
        spark, data_dir, k=3, max_gap=4, min_hits=2
    )
    assert rows(segments_df) == [(4, 7, 1, 8, 3), (4, 7, 11, 14, 2)]


def test_base_is_corrected_only_when_the_substitution_is_unambiguous(spark, genomes):
    """In sample 2, the last base of "aaan" could be c or g."""
    clean_reads = [(1, "aacaggc"), (2, "aaac"), (2, "aaag")] * 3
    error_reads = (
        (1, "AACTGGC"),
        (1, "gcctgtn"),
        (2, "aaan"),
        (2, "aactggc"),
        (None, "AACN"),
        (1, None),
    )
    data_dir = genomes(sample_reads=make_read_rows(*error_reads, *clean_reads))
    actual = [
        row[2:] for row in rows(correction.read_error_correction(spark, data_dir, k=4))
    ]
    expected_corrections = [
        ("aacaggc", 1),
        ("gcctgtt", 1),
        ("aaan", 0),
        ("aactggc", 0),
        ("aacn", 0),
        (None, 0),
    ]
    assert actual == expected_corrections + [(bases, 0) for _, bases in clean_reads]
