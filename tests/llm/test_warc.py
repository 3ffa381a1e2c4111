"""Test WARC round trips across input splits, including payloads with embedded WARC records."""

import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from merloom.llm import jobs
from merloom.llm.warc import describe_archived_pages, read_warc, write_warc
from tests.llm.made_up import to_multiset, prose

COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
PAGE_SCHEMA = "page_id bigint, url string, html string, digest string, payload int"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def expected(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        canonical_id = (
            max(matching_ids, default=None) if len(payload) >= 1000 else page_id
        )
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_handles_edge_cases(spark, tmp_path, compress):
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        prose(30_000, "long"),
    ]
    htmls += [record(b"quoted").decode() * 60, *["é" * 500] * 20]
    pages = [
        *enumerate(htmls),
        (len(htmls) - 1, "é" * 500),
        (None, "é" * 500),
        (None, "y" * 2000),
    ]
    urls = [
        None,
        "http://example.com/a\r\n\r\nWARC-Type: forged",
        "http://example.com/é",
    ]
    rows = [
        (page_id, urls[n % 3], html, "clash", n)
        for n, (page_id, html) in enumerate(pages)
    ]
    archive_dir = str(tmp_path / "an archive 100%")
    write_warc(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2),
        archive_dir,
        compress=compress,
    )
    result_df = describe_archived_pages(read_warc(spark, archive_dir, split_bytes=3000))
    assert to_multiset(result_df, *COLUMNS) == to_multiset(expected(pages))


def test_ignores_records_embedded_in_payloads(spark, tmp_path):
    """Embedded records form false record chains, some of which end on a real record boundary."""
    rng = random.Random(0)
    embedded_records = record(b"false") * 9
    blocks = [
        rng.choice([embedded_records, embedded_records[:-4], b"", rng.randbytes(700)])
        for _ in range(12)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    gzip_file_blocks = [gzip.compress(record(b"false")) * 9, *blocks]
    gzip_members = (
        gzip.compress(record(block), compresslevel=0) for block in gzip_file_blocks
    )
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(b"one") + record(b"two"))
    )
    (tmp_path / "empty.warc").touch()
    payloads = [
        bytes(row.payload) for row in read_warc(spark, str(tmp_path), 200).collect()
    ]
    assert sorted(payloads) == sorted([*blocks, *gzip_file_blocks, b"one", b"two"])


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes((record(b"x" * 100) * 3)[:-9])
    with pytest.raises(
        PythonException, match="cut.warc: no whole WARC record at byte 316"
    ):
        read_warc(spark, str(tmp_path), 300).collect()


def test_empty_table_and_non_empty_output_dir(spark, tmp_path):
    pages_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert write_warc(pages_df, str(tmp_path / "new")).collect() == []
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_page_archive_matches_reference_on_corpus(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    expected_rows = expected([(page["page_id"], page["html"]) for page in pages])
    assert to_multiset(jobs.page_archive(spark, corpus_dir), *COLUMNS) == to_multiset(
        expected_rows
    )
