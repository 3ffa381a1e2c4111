"""Tests that every k-mer occurrence starts in exactly one segment."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from merloom.operators import ordered, segments
from merloom.operators.kmers import extract_dna_kmers, decode_kmers, extract_text_kmers
from merloom.operators.lines import clean_lines
from merloom.sources.tables import SCHEMAS
from tests import brute_force, made_up
from tests.comparison import rows

MAX_SEGMENT_LENGTH = 7


@pytest.fixture(autouse=True)
def short_segments_and_blocks(monkeypatch):
    monkeypatch.setattr(segments, "SEGMENT_STEP", 4)
    monkeypatch.setattr(ordered, "BLOCK_BITS", (4, 6, 30))


@pytest.fixture(scope="module")
def files() -> dict[int, list[str]]:
    rng = Random(3)
    lines = [
        made_up.random_sequence(rng, length % 23, "ACgt" * 5 + "n🧬")
        for length in range(92)
    ]
    rng.shuffle(lines)
    return {
        1: [*lines, ">header", "İΣ", *lines[:9]],
        2: ["ac", "g", "ta"],
        3: [">only"],
    }


@pytest.fixture
def lines(spark, files):
    return clean_lines(
        spark.createDataFrame(made_up.to_line_rows(files), SCHEMAS["genome_lines"])
    )


@pytest.mark.parametrize("k", [1, 3, MAX_SEGMENT_LENGTH])
def test_line_wise_kmers_span_at_most_two_lines(spark, files, lines, k):
    contents = [
        (file_id, "\ufeff" + "\r\n".join(file_lines))
        for file_id, file_lines in files.items()
    ]
    files_df = spark.createDataFrame(contents, "file_id bigint, content string")
    expected = sorted(
        (file_id, kmer)
        for file_id in files
        for kmer in brute_force.line_kmers(files[file_id], k)
    )
    for segments_df in (
        segments.line_segments(lines, ["file_id"], MAX_SEGMENT_LENGTH),
        segments.file_segments(files_df, ["file_id"], "content", MAX_SEGMENT_LENGTH),
    ):
        assert rows(extract_text_kmers(segments_df, k).drop("start_pos")) == expected


def test_unwrapped_kmer_positions_match_concatenated_sequence(files, lines):
    segments_df = segments.unwrapped_segments(lines, ["file_id"], MAX_SEGMENT_LENGTH)
    sequences = {
        file_id: "".join(brute_force.sequence_lines(file_lines))
        for file_id, file_lines in files.items()
    }
    expected = sorted(
        (file_id, kmer, start)
        for file_id, sequence in sequences.items()
        for start, kmer in enumerate(brute_force.sliding_windows(sequence, 5), start=1)
    )
    assert rows(extract_text_kmers(segments_df, 5)) == expected

    expected_dna = sorted(
        (file_id, canonical, start)
        for file_id, kmer, start in expected
        for canonical in brute_force.canonical([kmer])
    )
    assert (
        rows(decode_kmers(extract_dna_kmers(segments_df, ["file_id"], 5), 5))
        == expected_dna
    )
    totals = segments_df.agg(
        F.sum(segments.segment_kmer_count(5)), F.sum(segments.segment_dna_kmer_count(5))
    )
    assert rows(totals) == [(len(expected), len(expected_dna))]


def test_long_line_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    line_df = spark.createDataFrame([(1, 1, "acgt" * 500)], SCHEMAS["genome_lines"])
    segments_df = segments.line_segments(line_df, ["file_id"], 3)
    partition_sizes = (
        segments_df.groupBy(spark_partition_id()).agg(F.sum("starts")).collect()
    )
    assert max(size for _, size in partition_sizes) < 500
