"""Jobs that validate and diff FASTA files in a drop folder. An upload may be delivered twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    col,
    count_if,
    get,
    length,
    nullifzero,
    posexplode,
    regexp_replace,
    when,
)

from merloom import scratch
from merloom.functions import names, text
from merloom.operators.index import KmerIndex
from merloom.operators.joins import hint_shuffle_join
from merloom.operators.ordered import with_row_number
from merloom.operators.segments import file_segments
from merloom.operators.versions import UPLOAD_ORDER, filter_document_uploads
from merloom.sources.outputs import save_table
from merloom.sources.tables import read_table

_SEQUENCE_PATTERN = "[A-Za-z*-]+"


def upload_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign each upload a validation status before k-mer counting.

    Uploads with status ``ok`` are saved to ``accepted``. The rest are saved to ``quarantine`` with
    their content and the status of the first failed check.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir, "upload_validation")
    lines = array_remove(text.file_lines(col("file_text")), "")
    metrics = {
        "n_records": array_size(F.filter("lines", text.is_header)).cast("bigint"),
        "n_chars": length("sequence").cast("bigint"),
        "n_bad": length(regexp_replace("sequence", _SEQUENCE_PATTERN, "")).cast(
            "bigint"
        ),
    }
    status = (
        when(~names.is_sequence_file(col("file_path")), "skipped_name")
        .when(col("file_text").isNull(), "missing")
        .when(col("n_chars") == 0, "no_sequence")
        .when(~text.is_header(get("lines", 0)), "no_header")
        .when(col("n_bad") > 0, "bad_characters")
        .otherwise("ok")
    )
    with scratch.scope(spark):
        validated = scratch.stage(
            read_table(spark, data_dir, "fasta_uploads")
            .distinct()
            .withColumn("lines", lines)
            .withColumn("sequence", array_join(F.filter("lines", text.is_sequence), ""))
            .withColumns(metrics)
            .withColumn("status", status)
            .drop("lines", "sequence")
        )
        is_valid = col("status") == "ok"
        accepted = save_table(validated.filter(is_valid), f"{output_dir}/accepted")
        quarantined = save_table(
            validated.filter(~is_valid), f"{output_dir}/quarantine"
        )
    return accepted.unionByName(quarantined).select("upload_id", "status", *metrics)


def upload_version_diff(
    spark: SparkSession, data_dir: str, *, k: int = 12
) -> DataFrame:
    """Count the distinct k-mers retained, added and removed in each new version of a document."""
    uploads = filter_document_uploads(read_table(spark, data_dir, "fasta_uploads"))
    sort_cols = ["id_file", *UPLOAD_ORDER]
    versions = with_row_number(
        uploads.select(*sort_cols).distinct(), sort_cols, "place"
    )
    previous_versions = versions.selectExpr(
        "id_file", "place + 1 AS place", "upload_id AS previous_upload_id"
    )
    version_pairs = versions.join(previous_versions, ["id_file", "place"])
    exploded_ids = posexplode(array("previous_upload_id", "upload_id"))
    pair_uploads = version_pairs.select(
        "place", exploded_ids.alias("is_new", "upload_id")
    )
    texts = (
        uploads.select("upload_id", "file_text")
        .distinct()
        .join(pair_uploads, "upload_id")
    )
    segments = file_segments(texts, ["place", "is_new"], "file_text", k)
    in_new = col("member_count") > 0
    in_old = col("member_count") < col("kmer_count")
    changes = (
        KmerIndex(segments, ["place"], k, member=nullifzero("is_new"))
        .entries("kmer_count", "member_count")
        .groupBy("place")
        .agg(
            count_if(in_old & in_new).alias("kept"),
            count_if(~in_old).alias("gained"),
            count_if(~in_new).alias("lost"),
        )
    )
    return (
        version_pairs.join(hint_shuffle_join(changes), "place", "left")
        .select("upload_id", "id_file", "previous_upload_id", "kept", "gained", "lost")
        .fillna(0)
    )
