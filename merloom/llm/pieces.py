"""SentencePiece encoding by a max-plus scan, so that one very large document can use many tasks.

A document is split into chunks at fixed offsets. Each chunk yields a matrix of best scores between
the pieces that may span its two boundaries. The matrices of a document are multiplied pairwise,
which determines the piece at each boundary, and then every chunk is traced back independently. A
single-chunk document has one state at either end, and is traced back in the task that reads it.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    first,
    flatten,
    least,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from sentencepiece import sentencepiece_model_pb2 as proto

from merloom import scratch
from merloom.llm.corpus import WorkerSingleton, limit_arrow_batch_size, text_or_empty
from merloom.llm.kernels.batches import (
    balanced_slices,
    split_by_text_bytes,
    to_list_array,
    sizes_to_offsets,
)
from merloom.llm.kernels.lattice import Lattice, viterbi_boundary_states
from merloom.llm.kernels.words import WordCache
from merloom.llm.tokenizer import read_tokenizer_file
from merloom.operators.joins import hint_shuffle_join
from merloom.session import get_task_count

DECODE_BATCH_IDS = 2**20
WORD_START = r"(?<=[^ ])[ \n]|(?<=[A-Za-z])[,.]"


class SentencePieceCodec:
    """A unigram or BPE codec with byte fallback whose ids match the SentencePiece library's."""

    def __init__(self, spark: SparkSession, model_path: str):
        content = read_tokenizer_file(model_path)
        model = proto.ModelProto.FromString(content)
        piece_types = proto.ModelProto.SentencePiece
        spec = model.trainer_spec
        if spec.model_type not in (spec.UNIGRAM, spec.BPE) or not spec.byte_fallback:
            raise ValueError(
                f"{model_path} is no unigram or BPE model with byte fallback"
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(f"{model_path} has user-defined or unused pieces")
        pieces = [
            piece.piece.replace("▁", " ") if piece.type == piece_types.NORMAL else ""
            for piece in model.pieces
        ]
        limit_arrow_batch_size(spark)
        self._context = max(map(len, pieces))
        self._coder = WorkerSingleton(
            spark, _WorkerCodec, content, pieces, spec.model_type == spec.BPE
        )

    def encode(
        self, docs: DataFrame, chunk_chars: int = 32768, decode: bool = False
    ) -> DataFrame:
        """Return ``docs`` with the ``text`` column replaced by its token ``ids``.

        With ``decode``, a trailing ``text`` column holds the ids decoded on the same worker.

        A null or empty text has no ids. All other columns pass through, nulls included, but one
        named ``ids`` is replaced. Duplicate rows are preserved and empty input returns no rows.
        BPE has no ties. Where unigram scores tie, the longer last piece wins as in the library,
        except at a chunk boundary, where the piece that ends first does.
        """
        if chunk_chars < self._context:
            raise ValueError(
                f"a chunk must hold the longest piece, of {self._context} characters"
            )
        # Alias the passthrough columns by position to avoid collisions with the ones added below.
        original_names = docs.drop("text", "ids").columns
        aliases = [f"_{i}" for i in range(len(original_names))]
        passthrough_cols = (
            col(f"`{name.replace('`', '``')}`") for name in original_names
        )
        df = docs.select(text_or_empty(), *passthrough_cols).toDF("text", *aliases)
        needs_chunking = length("text") > chunk_chars
        unchunked = self._trace_back(
            df.filter(~needs_chunking), normalise=True, decode=decode
        )
        chunked = self._encode_in_chunks(
            df.filter(needs_chunking), aliases, chunk_chars
        )
        chunked = chunked.withColumn("text", self.decode("ids")) if decode else chunked
        return unchunked.unionByName(chunked).toDF(
            *original_names, *unchunked.drop(*aliases).columns
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array returns null.

        Control ids are skipped, a null or invalid id counts as unknown, and invalid UTF-8 bytes
        become U+FFFD. As in the library, a "▁" in the original text decodes to a space.
        """
        coder = self._coder

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
                for row_slice in balanced_slices(sizes, DECODE_BATCH_IDS):
                    yield coder.get().decode(batch[row_slice])

        return decode_ids(ids)

    def _trace_back(
        self, df: DataFrame, normalise: bool, decode: bool = False
    ) -> DataFrame:
        coder = self._coder

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_by_text_bytes(batches):
                texts = (
                    coder.get().normalise(batch["text"]) if normalise else batch["text"]
                )
                ids = coder.get().words.encode(texts)
                result = batch.append_column("ids", ids).drop_columns("text")
                yield (
                    result.append_column("text", coder.get().decode(ids))
                    if decode
                    else result
                )

        result = df.withColumn("ids", lit(None).cast("array<int>")).drop("text")
        result = (
            result.withColumn("text", lit(None).cast("string")) if decode else result
        )
        return df.mapInArrow(encode_batches, result.schema)

    def _encode_in_chunks(
        self, df: DataFrame, passthrough_cols: list[str], chunk_chars: int
    ) -> DataFrame:
        numbered = df.withColumn("row_no", monotonically_increasing_id())
        schema = numbered.schema.toNullable().add("chunk_no", "long")
        split_texts = partial(
            _split_into_chunks, self._coder.get, chunk_chars, self._context
        )
        start = when(col("chunk_no") > 0, self._context).otherwise(0)
        stop = least(start + chunk_chars, length("text"))
        chunk_key = ["row_no", "chunk_no"]
        chunks = scratch.stage(numbered.mapInArrow(split_texts, schema))
        chunks = chunks.withColumns({"start": start, "stop": stop})
        chunks = chunks.repartition(get_task_count(df.sparkSession), *chunk_key)

        matrices = chunks.mapInArrow(
            partial(_transfer_matrices, self._coder.get),
            "row_no bigint, chunk_no bigint, matrix array<double>, overhangs array<bigint>",
        )
        boundaries = matrices.groupBy("row_no").applyInArrow(
            _resolve_chunk_boundaries,
            "row_no bigint, chunk_no bigint, entry bigint, exit bigint",
        )
        text_start = col("start") + col("entry")
        text_stop = col("stop") + col("exit")
        aligned_text = col("text").substr(
            (text_start + 1).cast("int"), (text_stop - text_start).cast("int")
        )
        aligned = chunks.join(hint_shuffle_join(boundaries), chunk_key).withColumn(
            "text", aligned_text
        )
        sorted_chunks = array_sort(collect_list(struct("chunk_no", "ids")))
        return (
            self._trace_back(
                aligned.select(*chunk_key, *passthrough_cols, "text"), normalise=False
            )
            .groupBy("row_no")
            .agg(
                *(
                    first(name, ignorenulls=True).alias(name)
                    for name in passthrough_cols
                ),
                flatten(sorted_chunks["ids"]).alias("ids"),
            )
            .drop("row_no")
        )


class _WorkerCodec:
    """Per-worker model state. After setup, the library is used only for normalisation."""

    def __init__(self, content: bytes, pieces: list[str], is_bpe: bool):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        scores = processor.get_score(list(range(len(pieces))))
        self.lattice = Lattice(pieces, scores, processor.unk_id(), is_bpe)
        inner_separators = {
            sep for piece in pieces for sep in re.findall(WORD_START, piece)
        }
        self.words = WordCache(
            self._encode_words, "".join(set(" \n,.") - inner_separators).encode()
        )
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{n:02X}>" for n in range(256)])
        )
        piece_bytes = [piece.encode() for piece in pieces]
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte_value, token_id in enumerate(self._byte_ids):
            piece_bytes[token_id] = bytes([byte_value])
        self._spelled = pa.array(piece_bytes, pa.binary())
        self._prefix = " " if processor.normalize("a").startswith("▁") else ""

    def normalise(self, texts: pa.Array) -> pa.Array:
        normalised = self._library.normalize(texts.to_pylist())
        return pa.array([text.replace("▁", " ") for text in normalised], pa.string())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spelled)),
            flat_ids,
            self.lattice.unknown,
        )
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(self._spelled.take(valid_ids), sizes_to_offsets(sizes)), b""
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in joined.tolist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        paths, unknown_chars = self.lattice.best_paths(words)
        is_unknown = paths.values.to_numpy() == self.lattice.unknown
        repeats = np.ones(len(is_unknown), int)
        repeats[is_unknown] = [len(character.encode()) for character in unknown_chars]
        ids = np.repeat(paths.values.to_numpy(), repeats)
        ids[np.repeat(is_unknown, repeats)] = self._byte_ids[
            list(unknown_chars.encode())
        ]
        return to_list_array(ids, sizes_to_offsets(repeats)[paths.offsets.to_numpy()])


def _split_into_chunks(
    coder: Callable[[], _WorkerCodec],
    size: int,
    context: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of normalised text, with up to ``context`` characters on each side.

    Only a document's first chunk holds the values of the passthrough columns.
    """
    for batch in split_by_text_bytes(batches):
        chunks = [
            (
                row_index,
                start // size,
                text[max(start - context, 0) : start + size + context],
            )
            for row_index, text in enumerate(
                coder().normalise(batch["text"]).to_pylist()
            )
            for start in range(0, max(len(text), 1), size)
        ]
        row_indices, chunk_numbers, texts = map(pa.array, zip(*chunks, strict=True))
        passthrough = batch.take(
            pc.if_else(pc.equal(chunk_numbers, 0), row_indices, None)
        )
        chunk_cols = {
            "text": texts,
            "row_no": batch["row_no"].take(row_indices),
            "chunk_no": chunk_numbers,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, passthrough.columns, strict=True)) | chunk_cols
        )


def _transfer_matrices(
    coder: Callable[[], _WorkerCodec], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_bytes(batches):
        chunks = batch.select(["text", "start", "stop"]).to_pylist()
        matrices, overhangs = zip(
            *(coder().lattice.transfer(**row) for row in chunks), strict=True
        )
        yield (
            batch.select(["row_no", "chunk_no"])
            .append_column("matrix", pa.array([matrix.ravel() for matrix in matrices]))
            .append_column("overhangs", pa.array(overhangs))
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the best path's ``entry`` and ``exit`` offsets past a document's chunk boundaries."""
    chunks = chunks.sort_by("chunk_no")
    overhangs = chunks["overhangs"].to_pylist()
    transfers = zip(chunks["matrix"].to_numpy(), overhangs, strict=True)
    states = viterbi_boundary_states(
        [matrix.reshape(-1, len(exits)) for matrix, exits in transfers]
    )
    exits = [
        offsets[state] for offsets, state in zip(overhangs, states[1:], strict=True)
    ]
    keys = chunks.select(["row_no", "chunk_no"])
    return keys.append_column("entry", [[0, *exits[:-1]]]).append_column(
        "exit", [exits]
    )
