"""Test that token ids match the SentencePiece library regardless of chunk boundaries."""

import itertools
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from merloom.llm import jobs
from merloom.llm.kernels.lattice import viterbi_boundary_states
from merloom.llm.pieces import SentencePieceCodec
from merloom.llm.tokenizer import read_tokenizer_file, resolve_tokenizer_path
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    make_dataframe,
    prose,
)

# Texts where the token at a chunk boundary depends on long-range context.
LONG_RUN_ROWS = [
    (1, " " * 333 + "a" + " " * 47),
    (2, "a" * 501),
    (3, "-" * 259 + "=" * 130),
    (4, prose(150, "no blanks").replace(" ", "")),
    (5, "".join(random.Random(1).choices("erin ▁", k=900))),
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)


def expected(path, rows):
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return to_multiset((doc_id, processor.encode(text or "")) for doc_id, text in rows)


@pytest.mark.parametrize("chunk_chars", [16, 37, 32768])
def test_ids_match_sentencepiece(spark, model_path, chunk_chars):
    rows = [
        row
        for row in EDGE_CASE_ROWS + LONG_RUN_ROWS
        if len(row[1] or "") < 200 * chunk_chars
    ]
    encoded = SentencePieceCodec(spark, model_path).encode(
        make_dataframe(spark, rows), chunk_chars
    )
    assert to_multiset(encoded, "doc_id", "ids") == expected(model_path, rows)


def test_unigram_segmentation_is_optimal(spark, model_path, tmp_path):
    """Use small synthetic integer scores so that sums are exact and ties are common."""
    model, rng = proto.ModelProto(), random.Random(0)
    model.ParseFromString(read_tokenizer_file(model_path))
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(1, 6)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    rows = [*LONG_RUN_ROWS, (6, prose(300, "unigram")), (7, "𝔘 梦\n𝔫")]
    codec = SentencePieceCodec(spark, str(path))
    expected_ids = expected(str(path), rows)
    assert (
        to_multiset(codec.encode(make_dataframe(spark, rows)), "doc_id", "ids")
        == expected_ids
    )

    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    chunked_ids = to_multiset(
        codec.encode(make_dataframe(spark, rows), chunk_chars=23), "doc_id", "ids"
    )
    actual, optimal = (
        {
            doc_id: (processor.decode(list(ids)), sum(map(processor.get_score, ids)))
            for doc_id, ids in encodings
        }
        for encodings in (chunked_ids, expected_ids)
    )
    assert actual == optimal


def test_chunking_preserves_other_columns(spark, model_path):
    docs = make_dataframe(spark, EDGE_CASE_ROWS)
    encoded = SentencePieceCodec(spark, model_path).encode(
        docs.withColumn("ids", docs.doc_id), 400
    )
    assert encoded.columns == ["doc_id", *CONFLICTING_COLUMN_NAMES, "ids"]
    assert to_multiset(encoded, *encoded.columns[:-1]) == to_multiset(
        docs, *encoded.columns[:-1]
    )


def test_viterbi_finds_optimal_state_sequence():
    rng = np.random.default_rng(0)
    for n_chunks in range(1, 8):
        sizes = [1, *rng.integers(1, 4, n_chunks - 1), 1]
        matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]
        scores = {
            states: sum(map(np.ndarray.item, matrices, itertools.pairwise(states)))
            for states in itertools.product(*map(range, sizes))
        }
        assert tuple(viterbi_boundary_states(matrices)) == max(scores, key=scores.get)


def test_decodes_null_special_and_invalid_ids(spark, model_path):
    rows = [(None,), ([],), ([1, 261, 2],), ([261, 0, None, -1, 10**6],), ([261, 258],)]
    ids = spark.createDataFrame(rows, "ids array<int>")
    decoded = [
        row[0]
        for row in ids.select(
            SentencePieceCodec(spark, model_path).decode("ids")
        ).collect()
    ]
    assert decoded == [None, "", "t", "t" + " ⁇ " * 4, "t�"]


def test_empty_table(spark, model_path):
    assert (
        SentencePieceCodec(spark, model_path)
        .encode(make_dataframe(spark, []))
        .collect()
        == []
    )


def test_corpus_round_trip(spark, model_path, corpus_dir, corpus):
    rows = jobs.piece_round_trip(spark, corpus_dir).collect()
    assert to_multiset((row.doc_id, row.ids) for row in rows) == expected(
        model_path, corpus
    )
    assert all(row.round_trip for row in rows)
