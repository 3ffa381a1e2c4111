"""Test that read correction gives the same result with local and shuffled variant lookups."""

from random import Random

import pytest

from merloom.plans import correction, correction_sql
from tests import made_up
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("block_size", "shuffled_samples"), [(1000, set()), (100, {2})]
)
def test_shuffles_variants_only_for_samples_over_solid_kmer_limit(
    spark, tmp_path, monkeypatch, block_size, shuffled_samples
):
    rng, reads = Random(6), []
    for sample_id, length in ((1, 80), (2, 300)):
        genome = made_up.random_sequence(rng, length)
        for _ in range(80):
            start = rng.randrange(length - 15)
            bases = made_up.mutate_sequence(
                rng, genome[start : start + 60], 1, "acgtné"
            )
            reads.append(
                (len(reads), sample_id, None, made_up.timestamp_for_day(0), bases)
            )
    data_dir = made_up.write(tmp_path, sample_reads=reads)
    original_variants = correction._variants
    seen_samples = set()

    def variants_spy(remaining_df, *args):
        seen_samples.update(row.sample_id for row in remaining_df.collect())
        return original_variants(remaining_df, *args)

    monkeypatch.setattr(correction, "_variants", variants_spy)
    monkeypatch.setattr(correction, "_BLOCK_SIZE", block_size)
    monkeypatch.setattr(correction, "_CHUNK_BASES", 300)
    result_df = correction.read_error_correction(spark, data_dir)
    assert_matches_sql(result_df, correction_sql.READ_ERROR_CORRECTION, data_dir)
    assert {row.sample_id for row in result_df.collect() if row.n_corrected} == {1, 2}
    assert seen_samples == shuffled_samples
