"""Operators on line tables.

A line table has the columns that identify a document (its ``keys``), ``line_no``, which orders the
lines of a document and may have gaps, and ``line_text``.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    when,
)

from merloom.functions import dna, text
from merloom.operators.ordered import with_lead, with_running_totals


class HeaderMode(StrEnum):
    """How header lines are handled."""

    DROP = "drop"
    """Remove headers, so k-mers can span consecutive records."""

    SEPARATE = "sep"
    """Replace each header with a separator line, marking k-mers that cross a record boundary."""


def check_k(k: int) -> None:
    """Raise ``ValueError`` unless the k-mer length is a positive integer."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a whole number of at least 1, got {k!r}")


def clean_lines(
    lines: DataFrame,
    header_mode: HeaderMode = HeaderMode.DROP,
    *,
    bases_only: bool = False,
) -> DataFrame:
    """Handle headers, lowercase the other lines and drop empty ones. Whitespace is not trimmed.

    With ``bases_only``, all characters except a, c, g and t are removed from sequence lines.
    """
    line = col("line_text")
    should_keep = text.is_sequence(line)
    cleaned = text.normalise(line)
    if bases_only:
        should_keep &= line.rlike(f"(?i)[{dna.BASES}]")
        stripped = regexp_replace(lower(line), f"{dna.NON_BASE_PATTERN}+", "")
        cleaned = when(text.is_header(line), cleaned).otherwise(stripped)
    if HeaderMode(header_mode) is HeaderMode.SEPARATE:
        should_keep |= text.is_header(line)
    return lines.filter(should_keep).withColumn("line_text", cleaned)


def renumber_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Renumber ``line_no`` consecutively from 1 within each document."""
    numbered = with_running_totals(lines, keys, "line_no", _number=lit(1))
    return numbered.withColumn("line_no", col("_number")).select(*lines.columns)


def with_record_no(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``record_no`` to raw lines: the running count of headers, 0 before the first one."""
    is_header = text.is_header(col("line_text")).cast("int")
    return with_running_totals(lines, keys, "line_no", record_no=is_header)


def pair_adjacent_lines(lines: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Pair each cleaned line with the next line in its document.

    Returns the keys, ``pair_no`` (the number of the first line), ``pair_text`` (both lines),
    ``second_len`` and ``bridge_text``, the substring containing the k-mers that span the break.
    """
    first = col("line_text")
    second = col("next_text")
    paired = with_lead(renumber_lines(lines, keys), keys, "line_no", next_text=first)
    return paired.filter(second.isNotNull()).select(
        *keys,
        col("line_no").alias("pair_no"),
        concat(first, second).alias("pair_text"),
        F.length(second).alias("second_len"),
        text.line_boundary_text(first, second, k).alias("bridge_text"),
    )


def build_boundary_lines(lines: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Build a line table of the substrings whose k-mers span the break after each cleaned line."""
    line = col("line_text")
    with_tail = lines.withColumn("tail", text.tail(line, k - 1))
    paired = with_lead(with_tail, keys, "line_no", head=text.head(line, k - 1)).dropna(
        subset="head"
    )
    return paired.select(*keys, "line_no", concat("tail", "head").alias("line_text"))


def compute_kmer_totals(lines: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """Count the cleaned lines and k-mer occurrences of ``documents`` using only line lengths.

    ``documents`` holds the distinct keys. Each gets ``num_line``, ``simple_size`` (k-mers within a
    line), ``bridge_size`` (k-mers spanning a line break) and their sum ``kmers_doc``, all 0 if it
    has no lines.
    """
    check_k(k)
    keys = documents.columns
    length = col("length")
    zero = lit(0)
    overlap = least(length, lit(k - 1))
    lengths = lines.select(*keys, "line_no", F.length("line_text").alias("length"))
    paired = with_lead(lengths, keys, "line_no", next_edge=overlap)
    return (
        paired.unionByName(documents, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count(length).alias("num_line"),
            F.sum(greatest(length - k + 1, zero)).alias("simple_size"),
            F.sum(greatest(overlap + col("next_edge") - k + 1, zero)).alias(
                "bridge_size"
            ),
        )
        .withColumn("kmers_doc", col("simple_size") + col("bridge_size"))
    )
