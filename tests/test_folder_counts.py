"""Test that counting k-mers in a directory needs no hash table that grows with files per task."""

from merloom.plans.folders import count_fasta_kmers
from tests.comparison import plan, rows


def test_counts_short_kmers_without_hash_aggregate(spark, tmp_path):
    (tmp_path / "a.fa").write_text(">one\nAAAAA\nAAAAC\n>two\nGGGGGGG\n")
    counts_df = count_fasta_kmers(spark, str(tmp_path), 8)
    assert rows(counts_df) == [("a", "aaaaaaaa", 2), ("a", "aaaaaaac", 1)]
    assert "HashAggregate" not in plan(counts_df)
