"""Identify the versions of each document and select the latest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from merloom.functions import names
from merloom.functions.names import FASTA_EXTENSIONS
from merloom.operators.joins import with_group_aggregates

# Order by file modification time, breaking ties by upload order.
UPLOAD_ORDER = ("modified_at", "upload_id")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``. Each task deduplicates before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("_winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*").select(*df.columns)
    )


def mark_current(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``n_same_id`` (row count per key) and ``is_current`` (latest row by ``order``)."""
    version = struct(*order)
    with_stats = with_group_aggregates(
        df, [key], n_same_id=count("*"), _last=F.max(version)
    )
    return with_stats.withColumn("is_current", version == col("_last")).drop("_last")


def filter_document_uploads(
    uploads: DataFrame, extensions: Sequence[str] = FASTA_EXTENSIONS
) -> DataFrame:
    """Keep sequence file uploads with non-null text, and add their document id as ``id_file``."""
    path = col("file_path")
    is_valid = col("file_text").isNotNull() & names.is_sequence_file(path, extensions)
    return uploads.filter(is_valid).withColumn("id_file", names.document_id(path))
