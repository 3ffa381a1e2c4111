"""Jobs that profile genome files at the line and record level."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    translate,
    try_divide,
    when,
)

from merloom.functions import text
from merloom.operators.lines import (
    HeaderMode,
    pair_adjacent_lines,
    clean_lines,
    compute_kmer_totals,
    with_record_no,
)
from merloom.operators.ordered import with_running_totals
from merloom.plans.corpus import FILE_KEYS, genome_lines
from merloom.sources.tables import read_table


def genome_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty lines, normalised for k-mer counting and numbered in both header modes.

    ``sep_no`` numbers a file's lines with headers kept as separators; ``drop_no`` numbers them with
    headers dropped and is null for a header.
    """
    line = col("line_text")
    lines = read_table(spark, data_dir, "genome_lines").filter(line != "")
    cleaned = lines.withColumns(
        {"clean_text": text.normalise(line), "header": text.is_header(line)}
    ).drop("line_text")
    numbered = with_running_totals(
        cleaned,
        FILE_KEYS,
        "line_no",
        sep_no=lit(1),
        drop_no=(~col("header")).cast("int"),
    )
    drop_no = when(~col("header"), col("drop_no")).alias("drop_no")
    return numbered.select(*FILE_KEYS, "line_no", "clean_text", "sep_no", drop_no)


def adjacent_line_pairs(
    spark: SparkSession, data_dir: str, *, k: int = 12
) -> DataFrame:
    """Pair each sequence line with the next and extract the text that spans the line break."""
    return pair_adjacent_lines(genome_lines(spark, data_dir), FILE_KEYS, k)


def document_sizes(spark: SparkSession, data_dir: str, *, k: int = 21) -> DataFrame:
    """Count lines and within-line, line-spanning and total k-mers per file and header mode.

    K-mers containing a separator are included, and files with nothing to count get zeros.
    """
    raw_lines = read_table(spark, data_dir, "genome_lines")
    lines_by_mode = (
        clean_lines(raw_lines, mode).withColumn("header_mode", lit(mode.value))
        for mode in HeaderMode
    )
    modes = explode(lit([mode.value for mode in HeaderMode]))
    documents = raw_lines.select(*FILE_KEYS).distinct().withColumn("header_mode", modes)
    return compute_kmer_totals(
        reduce(DataFrame.unionByName, lines_by_mode), documents, k
    )


def fasta_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record of every genome file with its name, length and base composition.

    Sequence before a file's first header is record 0 and has no name.
    """
    line = col("line_text")
    sequence = when(text.is_header(line), "").otherwise(line)

    def count_bases(bases: str) -> Column:
        return F.sum(length(sequence) - length(translate(sequence, bases, "")))

    lines = with_record_no(
        read_table(spark, data_dir, "genome_lines").filter(line != ""), FILE_KEYS
    )
    return lines.groupBy(*FILE_KEYS, "record_no").agg(
        F.max(when(text.is_header(line), text.record_name(line))).alias("record_name"),
        count_if(~text.is_header(line)).alias("n_lines"),
        F.sum(length(sequence)).alias("seq_length"),
        count_bases("nN").alias("n_unknown"),
        try_divide(count_bases("cgCG"), count_bases("acgtACGT")).alias("gc_fraction"),
    )
