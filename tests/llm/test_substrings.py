"""Test substring deduplication with sharded suffix automata against a brute-force reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from merloom.llm import jobs
from merloom.llm.kernels.automaton import SuffixAutomaton, build_suffix_automaton
from merloom.llm.substrings import remove_duplicate_substrings
from merloom.session import BROADCAST_BYTES
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_dataframe,
    prose,
)

COLUMNS = "doc_id", "n_words", "n_removed", "text"
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(WORD_LISTS, max_size=4), WORD_LISTS, st.integers(0, 4), st.integers(1, 5)
)
def test_automaton_finds_windows_from_earlier_documents(passages, words, doc_id, width):
    earlier_windows = {
        window
        for passage in passages[:doc_id]
        for window in brute_force.sliding_windows(passage, width)
    }
    seen = SuffixAutomaton(build_suffix_automaton(enumerate(passages))).seen_before(
        words, doc_id, width
    )
    assert seen.tolist() == [
        window in earlier_windows
        for window in brute_force.sliding_windows(words, width)
    ]


def test_handles_near_duplicates_shared_passages_and_edge_cases(spark):
    base = prose(400, "group")
    passage = prose(50, "passage").split()
    texts = [
        replace_random_words(replace_random_words(base, 3, n % 3), n % 4, n)
        for n in range(24)
    ]
    texts += [f"a{n} {' '.join(passage[n % 2 :])}\tb{n}" for n in range(4)]
    texts += [base.upper(), base.replace(" ", "\n "), f"{prose(80, 'twice')} " * 2]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9100, replace_random_words(EDGE_CASE_ROWS[5][1], 40, 0)),
        (5, texts[5]),
    ]
    result_df = remove_duplicate_substrings(
        make_dataframe(spark, rows), shard_words=2000
    )
    assert to_multiset(result_df, *COLUMNS) == to_multiset(
        brute_force.remove_repeated_spans(rows, 50)
    )


def test_many_small_shards_without_broadcast(spark, configure):
    configure(BROADCAST_BYTES, 0)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(80)]
    rows = [*enumerate(texts), *((100 + n, "a " * (300 + n)) for n in range(5))]
    result_df = remove_duplicate_substrings(
        make_dataframe(spark, rows), window=11, shard_words=40
    )
    assert to_multiset(result_df, *COLUMNS) == to_multiset(
        brute_force.remove_repeated_spans(rows, 11)
    )


def test_spans_are_maximal(spark):
    rows = [(1, "a b c"), (2, "c d e"), (3, "x a b c d e y a b c")]
    last_doc_df = remove_duplicate_substrings(
        make_dataframe(spark, rows), window=3
    ).filter("doc_id = 3")
    assert to_multiset(last_doc_df, "spans", "text") == to_multiset(
        [([(1, 6), (7, 10)], "x y")]
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_dataframe(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_substrings(make_dataframe(spark, []), window=0)


def test_repeated_passages_match_reference_on_corpus(spark, corpus_dir, corpus):
    rows = brute_force.remove_repeated_spans(corpus, 50)
    expected = to_multiset((*row, brute_force.sha256(text)) for *row, text in rows)
    assert to_multiset(jobs.repeated_passages(spark, corpus_dir).collect()) == expected
