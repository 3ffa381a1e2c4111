"""Column expressions for sequence file text. Lengths and positions are in code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    concat,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sort_array,
    split,
    struct,
    when,
)

# The FASTA header prefix, and the placeholder that replaces a header to preserve record boundaries.
HEADER_PREFIX = ">"
RECORD_SEPARATOR = "*"


def is_header(line: Column) -> Column:
    """Check whether ``line`` starts with the header prefix, with no leading whitespace."""
    return line.startswith(HEADER_PREFIX)


def is_sequence(line: Column) -> Column:
    """Check whether ``line`` is neither empty nor a header. Whitespace counts as sequence."""
    return (line != "") & ~is_header(line)


def normalise(line: Column) -> Column:
    """Replace headers with the record separator and lowercase other lines without trimming."""
    return when(is_header(line), RECORD_SEPARATOR).otherwise(lower(line))


def record_name(header: Column) -> Column:
    """Extract the text between the header prefix and the first space or tab."""
    return regexp_extract(header, f"^{HEADER_PREFIX}([^ \t]*)", 1)


def split_lines(text: Column) -> Column:
    """Split ``text`` into an array of lines on CRLF, LF or CR."""
    for line_end in ("\r\n", "\r"):
        text = replace(text, lit(line_end), lit("\n"))
    return split(text, "\n")


def file_lines(content: Column) -> Column:
    """Split file content into an array of lines, stripping any leading byte order mark."""
    return split_lines(regexp_replace(content, "^\ufeff", ""))


def head(text: Column, length: int) -> Column:
    """Return the first ``length`` characters, or the whole string if it is shorter."""
    return left(text, lit(length))


def tail(text: Column, length: int) -> Column:
    """Return the last ``length`` characters, or the whole string if it is shorter."""
    return right(text, lit(length))


def line_boundary_text(line: Column, next_line: Column, k: int) -> Column:
    """Return the boundary text whose k-mers all start in ``line`` and end in ``next_line``."""
    return concat(tail(line, k - 1), head(next_line, k - 1))


def pieces(text: Column, step: int, overlap: int = 0) -> Column:
    """Split ``text`` into chunks of up to ``step + overlap`` characters with stride ``step``.

    ``substring`` scans from the start of the string, so using it to chunk a long line takes
    quadratic time. The lookahead regex needs only a single pass.
    """
    pattern = f"(?s)(?=(.{{1,{step + overlap}}})).{{1,{step}}}"
    return when(octet_length(text) <= step, array(text)).otherwise(
        regexp_extract_all(text, lit(pattern), 1)
    )


def concat_ordered(order_col: str, text_col: str, separator: str = "") -> Column:
    """Aggregate a group by concatenating ``text_col`` in ``order_col`` order."""
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], separator
    )
