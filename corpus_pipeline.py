"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names or null values.
Every stage accepts an empty DataFrame, and text is never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from merloom import scratch
from merloom.llm.decontamination import drop_contaminated
from merloom.llm.jaccard import drop_near_duplicates
from merloom.llm.jobs import SENTENCEPIECE_MODEL, read_corpus_table
from merloom.llm.pieces import SentencePieceCodec
from merloom.llm.quality import drop_low_quality
from merloom.llm.secret_scan import redacted
from merloom.llm.tokenizer import resolve_tokenizer_path
from merloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows, including null and empty text. Duplicates get the same outcome."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard >= 0.8, 5-word shingles).

    Null ids sort last, duplicate rows are kept once, and all rows with null or empty text are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Rows with null or empty text are kept. Rows with null or duplicate ids are checked individually.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changes. No rows are dropped."""
    redacted_text = redacted(col("text"))
    updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(redacted_text != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumns(updates)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids`` and ``n_tokens``. Null text yields no tokens.

    No rows are dropped. Existing ``ids`` and ``n_tokens`` columns are overwritten.
    """
    encoded_df = SentencePieceCodec(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).encode(docs)
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch.scope(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
