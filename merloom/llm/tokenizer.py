"""Tokenizer loading, and text splitting at boundaries that preserve tokenization."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from merloom.llm.corpus import WorkerSingleton
from merloom.llm.kernels.batches import balanced_slices, to_list_array, sizes_to_offsets

MAX_FILE_BYTES = 128 * 2**20
ENCODE_BATCH_BYTES = 2**17
WORD_END = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z\u4e00-\u9fa5])(?=[,.，。])")
# Non-ASCII letters are limited to those unchanged by NFC normalization and lowercasing.
PLAIN_WORD = r"\A[ \n]?[A-Za-zß-öø-ÿа-џ\x{4e00}-\x{9fa5}]+\z"
# ByteLevel byte-to-character mapping for the bytes that occur in plain words.
BYTE_CHARACTERS = np.array(
    [*range(128), *range(290, 323), *range(161, 173), 323, *range(174, 256)]
)

# Tokenizer steps that never look past the end of a word into the following space or punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_DROPPING_STEPS = (
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    *SPACE_DROPPING_STEPS,
)
LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON file, without special tokens, truncation or padding.

    ``breaks`` holds the characters that guarantee a token boundary after a word. It is empty if
    the tokenizer has unrecognized steps, in which case texts are never split. Plain words go
    directly to the underlying model if the preceding steps only trim, lowercase and byte-encode.
    """

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self.breaks = b" \n,." if _splits_at_word_boundaries(config) else b""
        self.boundary = WORD_END if self.breaks else None
        self._lowers = "Lowercase" in _get_step_types(config, "normalizer")
        self._n_recodings = _get_step_types(config, "pre_tokenizer").count("ByteLevel")
        use_fast_path = self.breaks and _only_trims_plain_words(config)
        self._model = self._tokenizer.model if use_fast_path else None

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(encoding) for encoding in self._encode(texts)]

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        id_batches = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in balanced_slices(
            pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES
        ):
            is_plain = np.zeros(len(texts[row_slice]), bool)
            if self._model is not None:
                is_plain = np.asarray(
                    pc.match_substring_regex(texts[row_slice], PLAIN_WORD)
                )
            plain_words = texts[row_slice].filter(is_plain)
            other_texts = texts[row_slice].filter(~is_plain)
            combined_ids = pa.concat_arrays(
                [self._word_ids(plain_words), self._text_ids(other_texts)]
            )
            positions = np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            id_batches.append(combined_ids.take(positions - 1))
        return pa.concat_arrays(id_batches)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        words = pc.ascii_lower(words) if self._lowers else words
        joined = " ".join(
            pc.ascii_ltrim_whitespace(words).to_numpy(zero_copy_only=False)
        )
        for _ in range(self._n_recodings):
            code_points = BYTE_CHARACTERS.take(np.frombuffer(joined.encode(), np.uint8))
            joined = code_points.astype("<u2").tobytes().decode("utf-16-le")
        ids, offsets = [], [0]
        for word in joined.split():
            ids += [token.id for token in self._model.tokenize(word)]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _text_ids(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._encode(texts.to_numpy(zero_copy_only=False).tolist())
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(ids, sizes_to_offsets(list(map(len, encodings))))

    def _encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


class SentencePieceTokenizer:
    """SentencePiece wrapper. Each split drops one space, which the model restores as a prefix."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        splits_on_whitespace = not any("▁" in piece.lstrip("▁") for piece in pieces)
        can_split = splits_on_whitespace and self._model.normalize("a") == "▁a"
        self.boundary = re.compile(r"(?<=\w) (?=\w)") if can_split else None

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> WorkerSingleton[JsonTokenizer | SentencePieceTokenizer]:
    """Broadcast the ``.json`` or ``.model`` file at ``path`` to the workers."""
    tokenizer_classes = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if Path(path).suffix not in tokenizer_classes:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return WorkerSingleton(
        spark, tokenizer_classes[Path(path).suffix], read_tokenizer_file(path)
    )


def split_at_boundaries(
    text: str, boundary: re.Pattern | None, chunk_chars: int
) -> Iterator[str]:
    """Split ``text`` at the first ``boundary`` after every ``chunk_chars`` characters."""
    start = 0
    while boundary and (match := boundary.search(text, start + chunk_chars)):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def _get_step_types(config: dict, component: str) -> list[str]:
    return [step.get("type") for step in _get_steps(config, component)]


def _get_steps(config: dict, component: str) -> list[dict]:
    step = config.get(component)
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


def _matches_any_step(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _only_trims_plain_words(config: dict) -> bool:
    """Check that whitespace is dropped first, NFD is not used, and no added token is alphabetic."""
    first_step = _get_steps(config, "pre_tokenizer")[:1]
    added_tokens = (token["content"] for token in config.get("added_tokens", []))
    drops_space = any(
        _matches_any_step(step, SPACE_DROPPING_STEPS) for step in first_step
    )
    uses_nfd = "NFD" in _get_step_types(config, "normalizer")
    return drops_space and not uses_nfd and not any(map(str.isalpha, added_tokens))


def _splits_at_word_boundaries(config: dict) -> bool:
    steps = _get_steps(config, "normalizer") + _get_steps(config, "pre_tokenizer")
    added_tokens = config.get("added_tokens", [])
    return (
        any(_matches_any_step(step, SPLITTING_STEPS) for step in steps)
        and all(
            _matches_any_step(step, SPLITTING_STEPS + LOCAL_STEPS) for step in steps
        )
        and not any(
            token["rstrip"] or re.search(r"[\s,.，。]", token["content"])
            for token in added_tokens
        )
    )
