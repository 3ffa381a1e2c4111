"""Aggregating permutations by tile gives the same scores as aggregating each permutation in full."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from merloom.plans import significance
from tests import brute_force, made_up
from tests.comparison import rows


def test_tiled_aggregation_matches_brute_force_with_bounded_row_count(
    spark, tmp_path, monkeypatch
):
    rng = Random(3)
    members = [(file_id, "abbc"[file_id % 4]) for file_id in range(12)]
    lines = made_up.to_line_rows(
        {file_id: [made_up.random_sequence(rng, 20)] for file_id, _ in members}
    )
    file_rows = [
        (file_id, "g.fa", set_name, None, made_up.timestamp_for_day(0), None)
        for file_id, set_name in members
    ]
    data_dir = made_up.write(tmp_path, genome_lines=lines, genome_files=file_rows)
    original_pool_by_tile = significance._pool_by_tile
    row_counts = []

    def spy_pool_by_tile(*args):
        pooled_df = original_pool_by_tile(*args)
        row_counts.append(pooled_df.count())
        return pooled_df

    monkeypatch.setattr(significance, "_pool_by_tile", spy_pool_by_tile)
    results = significance.set_tfidf_significance(spark, data_dir, k=3).collect()
    assert row_counts[0] < 3 * 200

    genome_counts = brute_force.genome_counts(lines, 3, brute_force.canonical)
    members_df = spark.createDataFrame(members, "file_id bigint, set_name string")
    counts_by_trial = defaultdict(lambda: defaultdict(Counter))
    mean_scores = Counter()
    for trial, file_id, set_name in rows(
        significance.permute_set_assignments(members_df, trials=199, seed=0)
    ):
        counts_by_trial[trial][set_name] += genome_counts[file_id]
    for counts_by_set in counts_by_trial.values():
        doc_freq = Counter(
            kmer for kmer_counts in counts_by_set.values() for kmer in kmer_counts
        )
        for set_name, kmer_counts in counts_by_set.items():
            for kmer, count in kmer_counts.items():
                idf = np.log(4 / (doc_freq[kmer] + 1)) + 1
                mean_scores[set_name, kmer] += (
                    count / kmer_counts.total() * idf / len(counts_by_trial)
                )
    expected = {
        (name, kmer): mean_scores[name, kmer]
        for name in counts_by_trial[0]
        for kmer in counts_by_trial[0][name]
    }
    assert {
        (row.set_name, row.kmers): row.expected_tf_idf for row in results
    } == pytest.approx(expected)
