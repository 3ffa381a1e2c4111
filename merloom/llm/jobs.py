"""Jobs that run each corpus operator with production settings on a directory of input tables.

``documents`` has ``doc_id`` and ``text``, ``pages`` has ``page_id``, ``url`` and ``html``, and
``benchmark`` has ``item_id`` and ``text``. Each job returns one row per document or page, with
digests in place of long values so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    md5,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from merloom import scratch
from merloom.llm.corpus import select_texts
from merloom.llm.decontamination import find_contamination
from merloom.llm.jaccard import jaccard_components
from merloom.llm.licenses import scan_licenses
from merloom.llm.pieces import SentencePieceCodec
from merloom.llm.quality import score_quality
from merloom.llm.secret_scan import BASE_RULES, FINDING_KINDS, find_secrets
from merloom.llm.substrings import remove_duplicate_substrings
from merloom.llm.token_counts import count_tokens
from merloom.llm.token_shards import read_token_shards, write_token_shards
from merloom.llm.tokenizer import resolve_tokenizer_path
from merloom.llm.warc import describe_archived_pages, read_warc, write_warc

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    codec = SentencePieceCodec(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    docs = select_texts(read_corpus_table(spark, data_dir)).withColumn(
        "digest", md5("text")
    )
    return codec.encode(docs, decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (md5("text") == col("digest")).alias("round_trip"),
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read them back and summarize each."""
    archive_dir = scratch.resolve_output_folder(spark, output_dir, "page_archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return describe_archived_pages(read_warc(spark, archive_dir))


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as compressed shards and return each document's offset and checksum."""
    shard_dir = scratch.resolve_output_folder(spark, output_dir, "token_export")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_shards(
        read_corpus_table(spark, data_dir), shard_dir, tokenizer_path, end_id=2
    )
    return read_token_shards(spark, shard_dir, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, quality probability and filter decision."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scores = score_quality(read_corpus_table(spark, data_dir))
    return scores.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    components = jaccard_components(
        read_corpus_table(spark, data_dir), shingle_words, threshold
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licenses whose notice or text appears in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's contaminated words and the benchmark items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by base rule, and list all its spans as kind:start:end.

    A span covers the rule's full match, so an assignment's span includes the variable name.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        end = finding["end"]
        span = concat_ws(":", kind, start, end).alias("span")
        return struct(start, array_position(lit(FINDING_KINDS), kind), end, span)

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        sha2(format_spans(filter_findings(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages duplicated from earlier documents and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


JOBS = (
    piece_round_trip,
    page_archive,
    token_lengths,
    token_export,
    quality_report,
    near_copy_groups,
    license_report,
    benchmark_overlap,
    secret_report,
    repeated_passages,
)
