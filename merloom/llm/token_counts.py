"""Token counting in a single pass, without a shuffle. The tokenizer returns only lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from merloom.llm.corpus import select_texts
from merloom.llm.kernels.batches import (
    BATCH_TEXT_BYTES,
    balanced_slices,
    sizes_to_offsets,
)
from merloom.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    split_at_boundaries,
    broadcast_tokenizer,
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 8192,
    batch_bytes: int = ENCODE_BATCH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` for each row of ``docs``.

    Texts are split at token boundaries into chunks of about ``chunk_chars`` and tokenized in
    batches of about ``batch_bytes``, so tokenizer memory use is independent of text length. A
    segment with no safe boundary is not split. Counts match those of the unsplit texts and
    exclude BOS and EOS tokens.

    Null and empty texts have 0 bytes and tokens. Null ids and duplicate rows are counted
    normally, extra columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, batch_bytes) < 1:
        raise ValueError("part_chars and batch_bytes must be positive")
    shared_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: list[str]) -> pa.Array:
        tokenizer = shared_tokenizer.get()
        chunks_per_text = [
            list(split_at_boundaries(text, tokenizer.boundary, chunk_chars))
            for text in texts
        ]
        chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
        lengths = np.zeros(len(chunks), np.int64)
        for batch_slice in balanced_slices(
            [len(chunk.encode()) for chunk in chunks], batch_bytes
        ):
            lengths[batch_slice] = tokenizer.lengths(chunks[batch_slice])
        return pa.array(
            np.add.reduceat(
                lengths, sizes_to_offsets(list(map(len, chunks_per_text)))[:-1]
            )
        )

    @arrow_udf("bigint")
    def count_tokens_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for row_slice in balanced_slices(
                pc.binary_length(column).to_numpy(), BATCH_TEXT_BYTES
            ):
                yield count_batch_tokens(column[row_slice].to_pylist())

    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    return select_texts(docs).select(
        "doc_id", n_bytes, count_tokens_udf("text").alias("n_tokens")
    )
