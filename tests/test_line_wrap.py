"""Tests that k-mers are counted twice only for files where line wrapping can affect the counts."""

from random import Random

from merloom.plans import counting, counting_sql
from tests import made_up
from tests.comparison import assert_matches_sql, rows


def test_evenly_wrapped_single_records_are_not_indexed(spark, tmp_path, monkeypatch):
    seq_a, seq_b = (made_up.random_sequence(Random(seed), 40) for seed in (1, 2))
    files = {
        1: [">a", seq_a, "", seq_b[:20], seq_b, "acg"],
        2: [">a", seq_a, seq_b[:19], seq_b],
        3: [seq_a, ">b", seq_b, ">c", seq_a + seq_b],
    }
    data_dir = made_up.write(tmp_path, genome_lines=made_up.to_line_rows(files))
    original_index_cls = counting.KmerIndex
    indexes = []

    def spy_kmer_index(*args, **kwargs):
        indexes.append(original_index_cls(*args, **kwargs))
        return indexes[-1]

    monkeypatch.setattr(counting, "KmerIndex", spy_kmer_index)
    result = counting.line_wrap_differences(spark, data_dir)
    assert_matches_sql(result, counting_sql.LINE_WRAP_DIFFERENCES, data_dir)
    assert rows(indexes[0].documents.select("file_id")) == [(2,), (3,)]
