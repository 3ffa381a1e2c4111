"""Split any kind of sequence input into short, overlapping, evenly partitioned segments.

Every k-mer occurrence starts in exactly one segment and is fully contained in it. K-mers can
therefore be generated row by row, without skew from large documents or long lines.

A segment table has the caller's key columns and:

``text``
    the characters at which k-mers start, and the k - 1 that follow them;
``starts``
    the number of k-mer start positions, at most about ``SEGMENT_STEP``;
``offset``
    the number of characters before the segment in its line or sequence.

Segments built for one k are also valid for every smaller k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from merloom.functions import dna, text
from merloom.operators.lines import check_k
from merloom.operators.ordered import with_lead, with_running_totals
from merloom.session import get_task_count

SEGMENT_COLUMNS = ("text", "starts", "offset")
SEGMENT_STEP = 2048

# Each region of a document (2**16 characters or 2**10 lines) goes to a single partition, so that
# its counts can be pre-aggregated before the shuffle.
_REGION_CHAR_BITS = 16
_REGION_LINE_BITS = 10


def line_segments(lines: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Build segments for the k-mers within cleaned lines or across exactly one line break.

    A k-mer that spans three lines, because the middle one is very short, is not covered.
    """
    segments = _split_into_segments(
        lines.withColumn("head", text.head(col("line_text"), k - 1)), k
    )
    # Only the last segment of each line uses its lead value; the rest are just repartitioned.
    with_next = with_lead(
        segments, [*keys, "pieces_left"], "line_no", following=col("head")
    )
    return _extend_last_segment(with_next).select(*keys, *SEGMENT_COLUMNS)


def file_segments(
    files: DataFrame, keys: Sequence[str], content: str, k: int
) -> DataFrame:
    """Like ``line_segments`` with headers dropped, for rows that each hold a whole small file."""
    sequence_lines = transform(
        F.filter(text.file_lines(col(content)), text.is_sequence),
        lambda line: lower(line),
    )
    with_next = transform(
        "kept",
        lambda line, index: struct(
            line.alias("line_text"),
            text.head(get("kept", index + 1), k - 1).alias("following"),
        ),
    )
    lines = (
        files.select(*keys, sequence_lines.alias("kept"))
        .select(*keys, posexplode(with_next).alias("line_no", "line"))
        .select(*keys, "line_no", "line.*")
    )
    segments = _repartition_segments(
        _extend_last_segment(_split_into_segments(lines, k)),
        *keys,
        line_partition_key("line_no"),
    )
    return segments.select(*keys, *SEGMENT_COLUMNS)


def sequence_segments(
    df: DataFrame, keys: Sequence[str], sequence: Column, k: int
) -> DataFrame:
    """Build segments for rows that each hold one contiguous ``sequence``, e.g. a read or protein.

    ``keys`` are used for partitioning, so they should identify one row or only a few.
    """
    segments = _split_into_segments(df.select(*keys, sequence.alias("line_text")), k)
    return _repartition_segments(segments.select(*keys, *SEGMENT_COLUMNS), *keys)


def unwrapped_segments(lines: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Build segments from each document's concatenated lines; k-mers may span any number of lines.

    ``offset`` is relative to the start of the document.
    """
    check_k(k)
    segments = tile_documents(lines, keys, SEGMENT_STEP, overlap=k - 1)
    return segments.withColumn("starts", least(length("text"), lit(SEGMENT_STEP)))


def tile_documents(
    lines: DataFrame, keys: Sequence[str], width: int, overlap: int = 0
) -> DataFrame:
    """Rewrap each document's lines into ``text`` tiles whose ``offset`` is a multiple of ``width``.

    Each tile is ``width + overlap`` characters long, unless the document ends sooner.
    """
    line, chunk, start, offset = map(col, ("line_text", "chunk", "start", "offset"))
    with_offsets = with_running_totals(lines, keys, "line_no", end=length(line))
    chunks = with_offsets.withColumn("start", col("end") - length(line)).select(
        *keys, "start", posexplode(text.pieces(line, width)).alias("chunk_no", "chunk")
    )
    first_tile = greatest(floor((start - overlap) / width), lit(0)) * width
    clipped = left(chunk, (offset + width + overlap - start).cast("int"))
    parts = (
        chunks.withColumn("start", start + col("chunk_no") * width)
        .withColumn(
            "offset",
            explode(F.sequence(first_tile, start + length(chunk) - 1, lit(width))),
        )
        .select(
            *keys,
            shiftright(offset, _REGION_CHAR_BITS).alias("region"),
            "offset",
            "start",
            substr(clipped, (greatest(offset - start, lit(0)) + 1).cast("int")).alias(
                "part"
            ),
        )
    )
    return (
        parts.repartition(get_task_count(lines.sparkSession), *keys, "region")
        .groupBy(*keys, "region", "offset")
        .agg(text.concat_ordered("start", "part").alias("text"))
        .drop("region")
    )


def segment_kmer_count(k: Column | int) -> Column:
    """Count the k-mer occurrences that start in a segment."""
    return greatest(least(length("text") - (k - 1), col("starts")), lit(0))


def segment_dna_kmer_count(k: int) -> Column:
    """Count the k-mer occurrences that start in a segment and contain only a, c, g and t."""
    runs = split(left("text", col("starts") + (k - 1)), dna.NON_BASE_PATTERN)
    zero = lit(0)
    return aggregate(
        runs, zero, lambda acc, run: acc + greatest(length(run) - (k - 1), zero)
    )


def line_partition_key(line_no: str) -> Column:
    """Return a partition key that co-locates nearby lines of a document."""
    return shiftright(line_no, _REGION_LINE_BITS)


def _split_into_segments(lines: DataFrame, k: int) -> DataFrame:
    """Explode each ``line_text`` into segments; ``pieces_left`` is 0 for the last one."""
    check_k(k)
    piece_no = col("piece_no")
    last_no = col("last_no")
    pieces = text.pieces(col("line_text"), SEGMENT_STEP, k - 1)
    last_start = length("line_text") - k
    return (
        lines.withColumn("last_no", greatest(floor(last_start / SEGMENT_STEP), lit(0)))
        .select("*", posexplode(pieces).alias("piece_no", "text"))
        .filter(piece_no <= last_no)
        .withColumns(
            {
                "starts": when(piece_no < last_no, SEGMENT_STEP).otherwise(
                    length("text")
                ),
                "offset": piece_no.cast("bigint") * SEGMENT_STEP,
                "pieces_left": last_no - piece_no,
            }
        )
        .drop("line_text", "piece_no", "last_no")
    )


def _extend_last_segment(segments: DataFrame) -> DataFrame:
    """Append the next line's prefix, ``following``, to the last segment of each line."""
    next_prefix = when(col("pieces_left") == 0, col("following"))
    return segments.withColumn("text", concat_ws("", "text", next_prefix))


def _repartition_segments(
    segments: DataFrame, *partition_keys: Column | str
) -> DataFrame:
    region = shiftright("offset", _REGION_CHAR_BITS)
    return segments.repartition(
        get_task_count(segments.sparkSession), *partition_keys, region
    )
