"""Test indexed phrase search against a brute-force sliding-window scan of every document."""

import random
import re

import pyarrow.parquet as pq
import pytest

from merloom.llm import jobs
from merloom.llm.decontamination import drop_contaminated, find_contamination
from merloom.llm.postings import PositionalIndex, extract_index_words
from merloom.session import BROADCAST_BYTES
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_dataframe,
    prose,
)

BENCHMARK_ITEMS = [
    (9, prose(30, "item")),
    (10, prose(30, "item")),
    (10, "Ünï , CödÉ"),
    (11, "X"),
    (12, "a a a a a a a a a a a b"),
    (13, "a b b a"),
    (14, None),
    (15, "?!"),
    (16, "nowhere to be found"),
    (None, prose(70, "repeated row")[:150]),
]


def benchmark(spark, items):
    return make_dataframe(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast", [2**20, 0])
def test_contamination_matches_brute_force(spark, configure, broadcast):
    configure(BROADCAST_BYTES, broadcast)
    rng = random.Random(0)
    item = BENCHMARK_ITEMS[0][1]
    texts = [f"{prose(20, n)} {replace_random_words(item, n, n)}" for n in range(6)]
    texts += [
        item.replace(" ", "_").replace("a", "A"),
        " ".join(item.split()[:9]),
        "a " * 300,
    ]
    texts += [" ".join(rng.choices("aaab", k=40)) for _ in range(20)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (9008, item)]
    actual = find_contamination(
        make_dataframe(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected = brute_force.contamination(rows, BENCHMARK_ITEMS, 10)
    assert to_multiset(actual, "doc_id", "n_words", "n_hit", "item_ids") == to_multiset(
        expected
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    text = "x".join(map(chr, [*range(0x180), 0x2003, 0x3000, 0x1F600]))
    docs = make_dataframe(spark, [(1, text)])
    expected = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    assert docs.select(extract_index_words(docs["text"])).first()[0] == expected


def test_proximity_search_in_saved_index(spark, tmp_path):
    texts = [
        "the rare red fox",
        "the rare big red fox",
        "the rare very big red fox",
        "the red fox",
    ]
    PositionalIndex.save(
        make_dataframe(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrase = spark.sql(
        "SELECT 1 AS phrase_id, array('the', 'rare', 'red', 'fox') AS words"
    )
    actual = index.search(phrase, slop=1).join(index.documents(), "row_no")
    assert to_multiset(actual, "doc.doc_id", "start", "distance") == to_multiset(
        [(0, 0, 0), (1, 0, 2)]
    )


def test_filters_rows_with_duplicate_ids_independently(spark):
    actual = drop_contaminated(
        make_dataframe(spark, EDGE_CASE_ROWS),
        benchmark(spark, [(1, prose(70, "one id"))]),
    )
    expected = make_dataframe(
        spark, [row for row in EDGE_CASE_ROWS if row[1] != prose(70, "one id")]
    )
    assert to_multiset(actual.collect()) == to_multiset(expected.collect())


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_dataframe(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual = find_contamination(
        make_dataframe(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert to_multiset(actual, "n_words", "contaminated") == to_multiset([(2, False)])


def test_benchmark_overlap_on_sample_corpus(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    rows = brute_force.contamination(
        corpus, [(row["item_id"], row["text"]) for row in items], 10
    )
    expected = [
        (*row, len(ids), brute_force.sha256(",".join(ids)), row[2] > 0)
        for *row, ids in rows
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        jobs.benchmark_overlap(spark, corpus_dir).collect()
    ) == to_multiset(expected)
