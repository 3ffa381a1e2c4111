"""Test that each pipeline stage is applied to the output of the previous stage."""

import sentencepiece
from pyspark.sql.functions import col, length, lit, nullif

import corpus_pipeline
from merloom.llm.jobs import SENTENCEPIECE_MODEL
from merloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_dataframe,
    prose,
)


def write_tables(spark, data_dir, rows):
    make_dataframe(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items = make_dataframe(spark, [(1, prose(25, "item"))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, prose(150, n)) for n in range(10, 30)]
    dropped_rows = [
        (1, prose(150, 1).replace(" ", "$$$ ")),
        (40, replace_random_words(clean_rows[0][1], 1, 0)),
        (41, f"{prose(100, 41)} {prose(25, 'item')}"),
    ]
    # The password is a dummy value for this test.
    text_with_secret = f"{prose(100, 42)} password = Tr0ub4dor-and-3 {prose(50, 43)}"
    input_dir = write_tables(
        spark,
        tmp_path,
        [*clean_rows, *dropped_rows, (42, text_with_secret), *EDGE_CASE_ROWS],
    )
    result = corpus_pipeline.run(spark, input_dir)

    valid_edge_cases = [EDGE_CASE_ROWS[i] for i in (5, 6, 8, 9, 10)]
    retained_rows = [
        *clean_rows,
        *valid_edge_cases,
        (42, text_with_secret.replace("Tr0ub4dor-and-3", "[REDACTED]")),
    ]
    encode = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).encode
    expected = [
        (doc_id, len(text), encode(text), len(encode(text)))
        for doc_id, text in retained_rows
    ]
    assert to_multiset(result, "doc_id", "n_chars", "ids", "n_tokens") == to_multiset(
        expected
    )
    assert result.columns == [
        "doc_id",
        *CONFLICTING_COLUMN_NAMES,
        "n_chars",
        "ids",
        "n_tokens",
    ]


def test_redaction_preserves_edge_case_rows(spark):
    docs = make_dataframe(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", nullif(col("doc_id"), lit(9004))
    )
    assert to_multiset(
        corpus_pipeline.redact_secrets(spark, docs, "").collect()
    ) == to_multiset(docs.collect())


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
