"""Write WARC archives with revisit records for duplicate payloads, and read them in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only lists candidates, each with the offset of its successor. The real records are those reachable
from byte 0. Pointer jumping finds them, first within each split and then across the splits of a
file, using a number of joins that is logarithmic in the number of splits.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha1,
    substring_index,
    when,
)

from merloom import scratch
from merloom.kernels.files import create_file, open_file
from merloom.llm.kernels.batches import BATCH_TEXT_BYTES
from merloom.llm.kernels.warc import BLANK_LINE, Split
from merloom.operators.joins import Lookup
from merloom.session import get_task_count
from merloom.sources import filesystem

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UUID_GROUPS = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
RECORD_SCHEMA = "path string, offset bigint, fields map<string, string>, payload binary"
RECORD_COLUMNS = {
    "path": pa.string(),
    "offset": pa.int64(),
    "fields": pa.map_(pa.string(), pa.string()),
    "payload": pa.binary(),
}


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html`` into the new ``folder``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response and the others become revisits of it. Each task writes one file, gzipping each record
    separately if ``compress`` is set. Return each ``file`` with its ``n_records``.

    Null html becomes an empty payload and a null url becomes ``about:blank``. A null id sorts
    lowest and has no ``Page-Id`` field. Rows that tie for the largest id, such as duplicates, are
    all responses. Extra columns are ignored, and empty input writes no files.
    """
    spark = pages.sparkSession
    uri = filesystem.create_empty_folder(spark, folder)
    payload = coalesce(col("html"), lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    with scratch.scope(spark) as materialize:
        digest_groups = payloads.filter(length("payload") >= revisit_bytes).groupBy(
            "digest"
        )
        digest_stats = digest_groups.agg(
            F.max("page_id").alias("original"), count("*").alias("n_pages")
        )
        duplicate_lookup = Lookup(
            digest_stats.filter(col("n_pages") > 1), ["digest"], col("n_pages")
        )
        records = duplicate_lookup.attach(payloads, "left").select(
            _serialize_record(date or datetime.now(UTC))
        )
        write_partition = partial(_write_file, uri, compress)
        return materialize(
            records.mapInArrow(write_partition, "file string, n_records bigint")
        )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return the records of the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Each has a ``path``, an ``offset``, header ``fields`` keyed by lowercase name, and a ``payload``
    (the content block without any HTTP headers). Records may exceed ``split_bytes``. A corrupt or
    truncated file raises an error with the byte offset; an empty file yields no records.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(folder).select("path", "length").filter(col("length") > 0)
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))

    def process_splits(
        start_offsets: DataFrame, map_fn: Callable, schema: str
    ) -> DataFrame:
        start = col("offset")
        stop = least(start - start % split_bytes + split_bytes, col("length"))
        splits = start_offsets.withColumn("stop", stop)
        return splits.repartition(get_task_count(spark)).mapInArrow(map_fn, schema)

    with scratch.scope(spark) as materialize:
        candidates = process_splits(
            files.withColumn("offset", split_starts),
            partial(_map_splits, _scan_candidate_offsets),
            "path string, length bigint, offset bigint, successor bigint, exit bigint",
        )
        split_offsets = materialize(
            _find_split_offsets(files, scratch.stage(candidates), split_bytes)
        )
    return process_splits(
        split_offsets, partial(_map_splits, _read_split_records), RECORD_SCHEMA
    )


def describe_archived_pages(records: DataFrame) -> DataFrame:
    """Return page metadata for ``write_warc`` records. Revisits use the header size and digest."""
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    header_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    header_payload_size = fields["payload-length"].cast("bigint")
    return records.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        when(is_revisit, header_payload_size)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
    )


def _serialize_record(date: datetime) -> Column:
    """Serialize a page as a binary WARC record, omitting null header fields."""

    def build_record_id(page_id: Column) -> Column:
        id_hash = md5(concat_ws(":", page_id, "digest"))
        return regexp_replace(id_hash, UUID_GROUPS, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    original_id = col("original")
    payload_size = length("payload")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    http_headers = format_string(HTTP_HEAD, payload_size)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = coalesce(col("url"), lit("about:blank"))
    for line_end in "\r\n":
        url = replace(url, lit(line_end), lit(f"%{ord(line_end):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(col("page_id")),
        "WARC-Date": lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(is_revisit, build_record_id(original_id)),
        "Page-Id": col("page_id"),
        "Refers-To-Page-Id": when(is_revisit, original_id),
        "Payload-Length": payload_size,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body, lit(BLANK_LINE)).alias("record")


def _write_file(
    uri: str, compress: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    filename = (
        f"pages-{TaskContext.get().partitionId():07d}.warc{'.gz' if compress else ''}"
    )
    n_records = 0
    with create_file(f"{uri}/{filename}") as file:
        for record in chain([first], records):
            file.write(
                gzip.compress(record, compresslevel=3, mtime=0) if compress else record
            )
            n_records += 1
    yield pa.record_batch({"file": [filename], "n_records": [n_records]})


def _find_split_offsets(
    files: DataFrame, candidates: DataFrame, split_bytes: int
) -> DataFrame:
    """Return the ``offset`` of the first real record in each split that has one.

    Each iteration follows the jumps from all offsets reached so far, then doubles the jump length.
    """
    node_keys = ["path", "length", "offset"]
    reached = files.withColumn("offset", lit(0).cast("bigint"))
    non_terminal = candidates.filter(col("exit") < col("length"))
    targets = non_terminal.select("path", "length", col("exit").alias("offset")).union(
        reached
    )
    jumps = non_terminal.join(targets.distinct(), node_keys, "left_semi").select(
        *node_keys, "exit"
    )
    while not (jumps := scratch.stage(jumps)).isEmpty():
        newly_reached = jumps.join(reached, node_keys, "left_semi").select(
            "path", "length", "exit"
        )
        reached = scratch.stage(reached.union(newly_reached))
        next_jumps = jumps.toDF("path", "length", "exit", "beyond")
        doubled_jumps = jumps.join(next_jumps, ["path", "length", "exit"])
        jumps = doubled_jumps.select(*node_keys, col("beyond").alias("exit"))
    split_start = col("offset") - col("offset") % split_bytes
    first_offsets = reached.groupBy("path", "length", split_start).agg(
        F.min("offset").alias("offset")
    )
    return first_offsets.select(node_keys)


def _map_splits(
    work: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(quote(row["path"], safe=":/@")) as file:
            split = Split(file, row["path"].endswith(".gz"), row["offset"], row["stop"])
            try:
                yield from work(split, row)
            except ValueError as error:
                raise ValueError(f"{row['path']}: {error}") from error


def _scan_candidate_offsets(split: Split, file: dict) -> Iterator[pa.RecordBatch]:
    offsets, successors, exits = split.candidates()
    columns = {name: pa.repeat(file[name], len(offsets)) for name in ("path", "length")}
    yield pa.record_batch(
        columns | {"offset": offsets, "successor": successors, "exit": exits}
    )


def _read_split_records(split: Split, file: dict) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for offset, fields, block in split.records():
        if batch_bytes > BATCH_TEXT_BYTES:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(RECORD_COLUMNS))
            rows, batch_bytes = [], 0
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(BLANK_LINE)[2] if is_http else block
        rows.append(
            {
                "path": file["path"],
                "offset": offset,
                "fields": fields,
                "payload": payload,
            }
        )
        batch_bytes += len(block) + sum(map(len, fields.values()))
    yield pa.RecordBatch.from_pylist(rows, pa.schema(RECORD_COLUMNS))
