"""Test token counts and token shards against reference tokenization of the full text."""

import json
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from merloom.llm import jobs
from merloom.llm.kernels.batches import balanced_slices
from merloom.llm.kernels import grammar
from merloom.llm.kernels.grammar import (
    HEADER,
    MIN_PAIR_COUNT,
    ShardReader,
    compress,
    write_shard,
)
from merloom.llm.kernels.words import WordCache
from merloom.llm.token_counts import count_tokens
from merloom.llm.token_shards import read_token_shards, write_token_shards
from merloom.llm.tokenizer import (
    JsonTokenizer,
    read_tokenizer_file,
    split_at_boundaries,
    resolve_tokenizer_path,
)
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, make_dataframe, prose

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　aA1,.。'é́Σ梦",
    "  ",
    "'s",
    "<|endoftext|>",
    "the",
]


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def cutting(name: str) -> tuple[JsonTokenizer, WordCache]:
    tokenizer = JsonTokenizer(read_tokenizer_file(resolve_tokenizer_path(name)))
    return tokenizer, WordCache(tokenizer.ids, tokenizer.breaks)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_splitting_text_preserves_tokens(name, texts):
    tokenizer, word_cache = cutting(name)
    expected = [library(name)(text) for text in texts]
    assert tokenizer.breaks
    assert word_cache.encode(pa.array(["sliced off", *texts])[1:]).tolist() == expected
    counts = [
        sum(tokenizer.lengths([*split_at_boundaries(text, tokenizer.boundary, 1)]))
        for text in texts
    ]
    assert counts == list(map(len, expected))


def test_text_is_not_split_without_known_safe_boundaries():
    config = json.loads(read_tokenizer_file(resolve_tokenizer_path(BYTES)))
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    tokenizer = JsonTokenizer(json.dumps(config).encode())
    assert [*split_at_boundaries("a b c", tokenizer.boundary, 1)] == ["a b c"]


def test_batches_are_balanced_by_bytes():
    sizes = np.array([9] * 100 + [5000] + [99] * 30)
    batches = balanced_slices(sizes, 1000)
    assert (
        np.concatenate([sizes[batch] for batch in batches]).tolist() == sizes.tolist()
    )
    assert all(sizes[batch][:-1].sum() <= 1000 for batch in batches)


@pytest.mark.parametrize("name", [BYTES, WORDS, jobs.SENTENCEPIECE_MODEL])
def test_count_tokens_handles_edge_cases(spark, name):
    counts_df = count_tokens(
        make_dataframe(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(name),
        7,
        batch_bytes=500,
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    ]
    assert to_multiset(counts_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize(
    "ids",
    [
        np.array([7]),
        np.zeros(5001, int),
        np.tile([3, 1, 4, 1, 5], 3000),
        np.random.default_rng(0).zipf(1.5, 50_000) % 500,
        np.tile(np.arange(70_000), 6),
    ],
    ids=["single", "run", "periodic", "skewed", "wide"],
)
def test_shard_supports_random_access(ids):
    file = pa.BufferOutputStream()
    write_shard(file, pa.array([1]), np.array([len(ids)]), ids)
    shard = ShardReader(pa.BufferReader(file.getvalue()))
    starts = np.random.default_rng(1).integers(len(ids), size=30)
    for start, stop in [
        (0, len(ids)),
        *((offset, min(offset + 1 + offset % 3000, len(ids))) for offset in starts),
    ]:
        assert np.array_equal(shard.tokens(start, stop), ids[start:stop])


@pytest.mark.parametrize(
    "ids",
    [
        np.append(np.arange(20_000), np.tile(np.arange(40), 8)),
        np.tile(np.arange(60_000), 6),
    ],
    ids=["small_gains", "outgrows_16_bits"],
)
def test_compression_replaces_all_frequent_pairs(ids):
    *_, symbols = compress(ids)
    assert len(symbols) <= MIN_PAIR_COUNT or (
        max(Counter(pairwise(symbols.tolist())).values()) < MIN_PAIR_COUNT
    )
    file = pa.BufferOutputStream()
    write_shard(file, pa.array([1]), np.array([len(ids)]), ids)
    assert np.array_equal(
        ShardReader(pa.BufferReader(file.getvalue())).tokens(0, len(ids)), ids
    )


def test_rare_pairs_are_not_counted_in_every_pass(monkeypatch):
    ids = np.append(np.arange(50_000), np.tile(np.arange(500), 8))
    original_frequent = grammar._frequent
    input_sizes = []
    monkeypatch.setattr(
        grammar,
        "_frequent",
        lambda values: input_sizes.append(len(values)) or original_frequent(values),
    )
    *_, symbols = compress(ids)
    assert max(Counter(pairwise(symbols.tolist())).values()) < MIN_PAIR_COUNT
    assert len(input_sizes) > 8
    assert sum(input_sizes) < 4 * len(ids)


def test_reads_legacy_shards_with_byte_aligned_symbols():
    header = struct.pack(HEADER, b"REPAIR01", 2, 2, 1, 1, 2)
    tables = struct.pack("<2I 2H I q? 2q q 2H", 7, 9, 0, 1, 2, 1, False, 0, 3, 0, 2, 0)
    assert ShardReader(pa.BufferReader(header + tables)).tokens(0, 3).tolist() == [
        7,
        9,
        7,
    ]


def test_grammar_rules_compress_repeated_ids():
    ids = np.tile(library(WORDS)(prose(500, "repeated")), 200)
    file = pa.BufferOutputStream()
    write_shard(file, pa.array([1]), np.array([len(ids)]), ids)
    content = file.getvalue()
    assert len(content) < 0.1 * 2 * len(ids)
    with pytest.raises(ValueError, match="incomplete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_shard_round_trip_handles_edge_cases(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = EDGE_CASE_ROWS + [(n, prose(n, n)) for n in range(60)]
    shard_dir = str(tmp_path / "shards")
    index = write_token_shards(
        make_dataframe(spark, rows), shard_dir, resolve_tokenizer_path(WORDS), 2, 300
    ).collect()
    assert {row.file: row.n_bytes for row in index} == {
        file.name: file.stat().st_size for file in Path(shard_dir).glob("*.bin")
    }
    actual = sorted(
        read_token_shards(spark, shard_dir).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*library(WORDS)(text or ""), 2]) for doc_id, text in rows]
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(expected)
    assert [row.doc_id for row in actual[3:]] == sorted(
        n for n, _ in rows if n is not None
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.ids) for row in actual[:-1]]),
    ]
    filtered_rows = read_token_shards(spark, shard_dir, doc_ids=(17, 23)).collect()
    assert sorted(filtered_rows) == [
        row for row in actual[3:] if 17 <= row.doc_id <= 23
    ]


def test_empty_table(spark, tmp_path):
    assert (
        count_tokens(make_dataframe(spark, []), resolve_tokenizer_path(BYTES)).collect()
        == []
    )
    write_token_shards(
        make_dataframe(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 2
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_token_lengths_match_reference_on_corpus(spark, corpus_dir, corpus):
    counts = [
        (doc_id, len(text.encode()), len(library(BYTES)(text)))
        for doc_id, text in corpus
    ]
    expected = to_multiset((*row, row[2] > 1024) for row in counts)
    assert to_multiset(jobs.token_lengths(spark, corpus_dir).collect()) == expected


def test_token_export_matches_reference_on_corpus(spark, corpus_dir, corpus):
    expected, start = [], 0
    for doc_id, text in sorted(corpus):
        ids = np.array([*library(WORDS)(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(jobs.token_export(spark, corpus_dir).collect()) == to_multiset(
        expected
    )
