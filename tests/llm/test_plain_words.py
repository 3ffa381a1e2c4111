"""Test that words that bypass tokenizer preprocessing get the same ids as with the full pipeline."""

from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from merloom.llm import tokenizer


@pytest.mark.parametrize(
    ("name", "n_plain"), [("word_bpe_49k.json", 15), ("byte_bpe_50k.json", 0)]
)
def test_plain_words_bypass_preprocessing(monkeypatch, name, n_plain):
    code_points = (
        *range(0xDF, 0xF7),
        *range(0xF8, 0x100),
        *range(0x430, 0x460),
        *range(0x4E00, 0x9FA6),
    )
    all_letters = "".join(map(chr, code_points))
    stems = ["the", "Three", "HTML", "ción", all_letters]
    stems += ["Él", "it's", "a1", "<|endoftext|>", ""]
    words = list(
        map("".join, product(["", " ", "\n", "  "], stems, ["", "\n", "\u0301", "."]))
    )
    content = tokenizer.read_tokenizer_file(tokenizer.resolve_tokenizer_path(name))
    original_encode = tokenizer.JsonTokenizer._encode
    slow_path_words = []

    def encode_spy(self, texts):
        slow_path_words.extend(texts)
        return original_encode(self, texts)

    monkeypatch.setattr(tokenizer.JsonTokenizer, "_encode", encode_spy)
    actual = tokenizer.JsonTokenizer(content).ids(pa.array(words))
    expected = Tokenizer.from_buffer(content).encode_batch(
        words, add_special_tokens=False
    )
    assert actual.to_pylist() == [encoding.ids for encoding in expected]
    assert len(slow_path_words) == len(words) - n_plain
