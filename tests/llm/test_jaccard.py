"""Test that block matrix multiplication finds the same links as an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from merloom.llm import jaccard, jobs
from merloom.llm.jaccard import drop_near_duplicates, jaccard_components
from merloom.llm.kernels.shingles import jaccard_match_matrix
from merloom.session import BROADCAST_BYTES
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_dataframe,
    prose,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def make_near_duplicate_rows():
    """Build test rows for near-duplicate detection.

    They cover exact and near duplicates, a transitive chain, a shared passage, very short texts
    and a pair exactly at the similarity threshold.
    """
    rng = random.Random(0)
    base = prose(200, "group")
    chain = prose(400, "chain").split(" ")
    texts = [
        base,
        base.upper(),
        *(replace_random_words(base, n % 7, n) for n in range(60)),
    ]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 200, 7)]
    texts += [f"{prose(80, 'passage')} {prose(n, n)}" for n in range(0, 40, 2)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(80)]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (11, 12, 14)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9100, replace_random_words(EDGE_CASE_ROWS[5][1], 200, 0)),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_sets", "broadcast"),
    [(3, 90, 512, 2**20), (5, 80, 8, 0)],
)
def test_components_match_brute_force(
    spark, configure, width, percent, block_sets, broadcast
):
    configure(BROADCAST_BYTES, broadcast)
    rows = make_near_duplicate_rows()
    actual = jaccard_components(
        make_dataframe(spark, rows), width, percent / 100, block_sets
    )
    assert to_multiset(actual, *COLUMNS) == to_multiset(
        brute_force.jaccard_components(rows, width, percent)
    )


def test_prunes_tiles_for_large_near_duplicate_cluster(spark, monkeypatch):
    base = prose(300, "crowd")
    other = prose(300, "other")
    tail = prose(300, "tail").split(" ")
    texts = [f"{base} copy{n}" for n in range(320)]
    texts += [replace_random_words(other, 1 + n % 12, n) for n in range(60)]
    # Add a transitive chain linked to the cluster, and similar texts that fall below the threshold.
    texts += [" ".join([base, *tail[:size]]) for size in range(50, 300, 50)]
    texts += [replace_random_words(base, 10, n) for n in range(3)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    tile_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(docs, members, tiles, *args):
        tile_counts.append(tiles.count())
        return original_multiply(docs, members, tiles, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    actual = jaccard_components(
        make_dataframe(spark, rows), block_sets=4, count_links=False
    )
    expected = [
        (*row, n_links > 0)
        for *row, n_links in brute_force.jaccard_components(rows, 5, 80)
    ]
    assert to_multiset(actual, *COLUMNS[:3], "is_linked") == to_multiset(expected)
    n_cluster_tiles = 80 * 81 // 2
    assert len(tile_counts) == 2 and sum(tile_counts) < n_cluster_tiles / 4


def test_match_matrix_combines_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.2, 60).tolist()) for _ in range(150)]
    left, right = (pa.array(list(map(list, side))) for side in (sets[:70], sets[70:]))
    expected = [[6 * len(a & b) >= len(a | b) for b in sets[70:]] for a in sets[:70]]
    assert jaccard_match_matrix(left, right, Fraction(1, 6)).tolist() == expected


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose(300, "original")
    docs = make_dataframe(
        spark,
        [
            *EDGE_CASE_ROWS,
            (3, text),
            (2, replace_random_words(text, 2, 0)),
            (None, text),
        ],
    )
    dropped_row = (None, prose(70, "repeated row"))
    expected = make_dataframe(
        spark,
        [*(set(EDGE_CASE_ROWS) - {dropped_row}), (2, replace_random_words(text, 2, 0))],
    )
    assert to_multiset(drop_near_duplicates(docs).collect()) == to_multiset(
        expected.collect()
    )


def test_empty_table(spark):
    assert jaccard_components(make_dataframe(spark, [])).collect() == []


def test_near_duplicate_groups_on_sample_corpus(spark, corpus_dir, corpus):
    expected = brute_force.jaccard_components(corpus, 3, 90)
    assert to_multiset(
        jobs.near_copy_groups(spark, corpus_dir).collect()
    ) == to_multiset(expected)
