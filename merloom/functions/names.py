"""Column expressions for file names and paths."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, url_decode

FASTA_EXTENSIONS = (".fa", ".fasta")


def document_id(file_name: Column) -> Column:
    """Return the file name up to its first dot, so versions of a file share a document id."""
    return substring_index(file_name, ".", 1)


def ends_with_any(path: Column, suffixes: Sequence[str]) -> Column:
    """Check whether ``path`` ends with any of ``suffixes``."""
    return reduce(or_, (path.endswith(suffix) for suffix in suffixes), lit(False))


def is_sequence_file(
    path: Column, extensions: Sequence[str] = FASTA_EXTENSIONS
) -> Column:
    """Check whether a relative path is a top-level, non-hidden file with one of ``extensions``."""
    has_extension = ends_with_any(path, extensions)
    return (
        has_extension
        & ~path.contains("/")
        & ~path.startswith(".")
        & ~path.startswith("_")
    )


def input_folder_name() -> Column:
    """Return the URL-decoded directory name of a row's source file, preserving plus signs."""
    encoded = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
