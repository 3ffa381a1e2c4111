"""Check neighbours, components, bins, the tree and the permutation test against brute force."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest

from merloom.plans import significance
from tests import brute_force, made_up
from tests.comparison import rows


def to_matrix(vectors: dict) -> np.ndarray:
    return pd.DataFrame([vectors[key] for key in sorted(vectors)]).fillna(0).to_numpy()


def test_only_planted_kmer_is_significant(spark, tmp_path):
    rng = Random(9)
    set_by_file = {
        file_id: ("planted", "plain", "plain")[file_id % 3] for file_id in range(36)
    }
    files = {
        file_id: [
            made_up.random_sequence(rng, 2000) + "naacg" * 25 * (name == "planted")
        ]
        for file_id, name in set_by_file.items()
    }
    lines = made_up.to_line_rows(files)
    catalogue = [
        (file_id, "g.fa", name, None, made_up.timestamp_for_day(0), None)
        for file_id, name in set_by_file.items()
    ]
    data_dir = made_up.write(tmp_path, genome_lines=lines, genome_files=catalogue)
    results = significance.set_tfidf_significance(spark, data_dir, k=4).collect()
    assert [
        (row.set_name, row.kmers) for row in results if row.adjusted_p_value <= 0.02
    ] == [("planted", "aacg")]
    assert all(1 / 200 <= row.p_value <= row.adjusted_p_value <= 1 for row in results)

    counts_by_set = defaultdict(Counter)
    for file_id, counts in brute_force.genome_counts(
        lines, 4, brute_force.canonical
    ).items():
        counts_by_set[set_by_file[file_id]] += counts
    tf = brute_force.profiles(counts_by_set)
    assert all(
        row.tf_idf == pytest.approx(tf[row.set_name][row.kmers]) for row in results
    )


def test_noise_in_many_sets_is_not_significant(spark, tmp_path):
    rng = Random(4)
    lines = made_up.to_line_rows(
        {file_id: [made_up.random_sequence(rng, 40)] for file_id in range(600)}
    )
    catalogue = [
        (file_id, "g.fa", str(file_id % 200), None, made_up.timestamp_for_day(0), None)
        for file_id, *_ in lines
    ]
    data_dir = made_up.write(tmp_path, genome_lines=lines, genome_files=catalogue)
    results = significance.set_tfidf_significance(
        spark, data_dir, k=3, trials=99
    ).collect()
    assert min(row.p_value for row in results) == 0.01
    assert min(row.adjusted_p_value for row in results) > 0.05

    counts_by_set = defaultdict(Counter)
    for file_id, counts in brute_force.genome_counts(
        lines, 3, brute_force.canonical
    ).items():
        counts_by_set[str(file_id % 200)] += counts
    tf = brute_force.profiles(counts_by_set)
    doc_freqs = Counter(kmer for counts in counts_by_set.values() for kmer in counts)
    idf = {
        kmer: np.log(201 / (doc_freq + 1)) + 1 for kmer, doc_freq in doc_freqs.items()
    }
    assert max(idf.values()) > 1.01
    expected = [tf[row.set_name][row.kmers] * idf[row.kmers] for row in results]
    np.testing.assert_allclose([row.tf_idf for row in results], expected)


def test_permutations_preserve_set_sizes(spark):
    members = [(file_id, "abb"[file_id % 3]) for file_id in range(30)]
    df = spark.createDataFrame(members, "file_id bigint, set_name string")
    permutations = defaultdict(list)
    for trial, *assignment in rows(
        significance.permute_set_assignments(df, trials=4, seed=0)
    ):
        permutations[trial].append(tuple(assignment))
    assert permutations[0] == members
    assert len({tuple(perm) for perm in permutations.values()}) == 5
    assert all(
        Counter(dict(perm).values()) == {"a": 10, "b": 20}
        for perm in permutations.values()
    )
