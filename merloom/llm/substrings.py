"""Exact substring deduplication across documents, using suffix automata.

Matching every document against every shard would be quadratic in the corpus size, so windows are
first routed by an anchor, a hash shared by identical windows. The earliest document with an anchor
contributes its passage to a reference shard, and later documents stream only their passages with
that anchor through the shard's automaton. Text with no shared anchors is skipped. The automata are
broadcast if they are small enough; otherwise each is sent only to the tasks that probe it.

Two later documents may share a window that the earliest lacks, so unmatched passages go through
another pass in which each window is its own anchor. Hashes are used only for routing: removal is
decided by comparing the words themselves, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    get,
    inline,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from merloom import scratch
from merloom.llm.corpus import (
    DOC_KEY_TYPE,
    limit_arrow_batch_size,
    select_keyed_texts,
    bind_once,
    split_words,
)
from merloom.llm.kernels.automaton import (
    SuffixAutomaton,
    find_anchor_runs,
    build_suffix_automaton,
)
from merloom.llm.kernels.batches import split_by_text_bytes, runs
from merloom.operators.joins import Lookup, build_group_lookup

# Approximate number of words a task streams through an automaton, as a multiple of the shard size.
STREAM_FACTOR = 8
PASSAGE_KEYS = ["doc", "offset"]
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_words: int = 2**15
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Return each row's ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word
    offsets (end exclusive), and the remaining words joined by spaces as ``text``. Each shard holds
    about ``shard_words`` words; longer documents are split across shards.

    Null or empty text produces empty text. Duplicates within a document, or between rows with the
    same id, are kept, so duplicate rows get the same result. Rows with a null id are excluded from
    matching and keep all their words. Extra columns are ignored, and empty input returns no rows.
    """
    if min(window, shard_words) < 1:
        raise ValueError("window and shard_words must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = select_keyed_texts(docs)
    pending = keyed_docs.filter(col("doc.doc_id").isNotNull())
    pending = pending.select("doc", lit(0).cast("bigint").alias("offset"), "text")
    anchor_words = math.ceil(0.4 * window)
    matched_dfs = []
    while not matched_dfs or not pending.isEmpty():
        with scratch.scope(docs.sparkSession) as materialize:
            candidates = scratch.stage(
                _route_candidate_spans(pending, window, anchor_words, shard_words)
            )
            match_results = materialize(_match_spans(candidates, window, shard_words))
        matched_dfs.append(match_results.filter(col("text").isNull()))
        pending = match_results.filter(col("text").isNotNull()).drop("stop")
        anchor_words = window

    span = struct(col("offset").alias("start"), "stop")
    spans = (
        reduce(DataFrame.union, matched_dfs)
        .groupBy("doc")
        .agg(collect_set(span).alias("spans"))
    )
    docs_with_spans = (
        Lookup(spans, ["doc"])
        .attach(keyed_docs, "left")
        .select("doc.doc_id", "spans", "text")
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return docs_with_spans.mapInArrow(_remove_spans, schema)


def _route_candidate_spans(
    passages: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Extract the spans whose anchors occur in multiple documents, each with its ``source``.

    The source identifies a section of the earliest such document, whose spans are the reference.
    """
    section = math.ceil(shard_words / 4)

    def compute_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches):
            row_indices, *columns = find_anchor_runs(
                batch["text"], window, anchor_words, section
            )
            keys = batch.select(PASSAGE_KEYS).take(row_indices).columns
            yield pa.record_batch(
                [*keys, *columns], [*PASSAGE_KEYS, "anchor", "start", "stop"]
            )

    schema = (
        f"doc {DOC_KEY_TYPE}, offset bigint, anchor bigint, start bigint, stop bigint"
    )
    anchors = scratch.stage(passages.mapInArrow(compute_anchors, schema))
    doc_id = col("doc.doc_id")
    section_hash = xxhash64(doc_id, floor((col("offset") + col("start")) / section))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min(doc_id).alias("owner"),
        min_by(section_hash, doc_id).alias("source"),
        count("*").alias("n_runs"),
        F.max(doc_id).alias("latest"),
    )
    shared_anchors = anchor_stats.filter(col("owner") < col("latest")).drop("latest")
    run = struct(
        "start", "stop", "source", (doc_id == col("owner")).alias("is_reference")
    )
    routes = (
        Lookup(shared_anchors, ["anchor"], col("n_runs"))
        .attach_by_shuffle(anchors)
        .groupBy(PASSAGE_KEYS)
        .agg(
            bind_once(
                sort_array(collect_set(run)),
                partial(_merge_adjacent_runs, section=section),
            ).alias("runs")
        )
    )

    def extract_span(words: Column, run: Column) -> Column:
        n_words = run["stop"] - run["start"] + window - 1
        span_words = F.slice(words, (run["start"] + 1).cast("int"), n_words.cast("int"))
        return struct(
            (col("offset") + run["start"]).alias("offset"),
            n_words.alias("n_words"),
            array_join(span_words, " ").alias("text"),
            run["source"].alias("source"),
            run["is_reference"].alias("is_reference"),
        )

    words = split_words(col("text"))
    spans = bind_once(
        words,
        lambda bound_words: transform(
            "runs", lambda run: extract_span(bound_words, run)
        ),
    )
    return Lookup(routes, PASSAGE_KEYS).attach(passages).select("doc", inline(spans))


def _merge_adjacent_runs(ordered: Column, *, section: int) -> Column:
    """Merge a passage's ``ordered`` runs that are adjacent and share a source and section."""

    def is_boundary(index: Column) -> Column:
        previous = get(ordered, index - 1)
        current = get(ordered, index)
        is_contiguous = (previous["stop"] == current["start"]) & (
            previous["source"] == current["source"]
        )
        return ~coalesce(is_contiguous & (current["start"] % section != 0), lit(False))

    first_runs = F.filter(ordered, lambda _, index: is_boundary(index))
    last_runs = F.filter(ordered, lambda _, index: is_boundary(index + 1))
    return zip_with(
        first_runs, last_runs, lambda first, last: first.withField("stop", last["stop"])
    )


def _match_spans(candidates: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Split non-reference candidates into matched spans (null ``text``) and unmatched spans."""
    n_words = candidates.filter("is_reference").agg(F.sum("n_words")).first()[0] or 1
    candidates = candidates.withColumn(
        "shard", pmod("source", lit(math.ceil(n_words / shard_words)))
    )
    reference = candidates.filter("is_reference").groupBy("shard", "text")
    automata = (
        reference.agg(F.min("doc.doc_id").alias("doc_id"))
        .groupBy("shard")
        .applyInArrow(_build, "shard bigint, automaton binary")
    )
    probes = candidates.filter(~col("is_reference"))
    n_buckets = ceil(F.sum("n_words") / (STREAM_FACTOR * shard_words))
    buckets = (
        build_group_lookup(probes, ["shard"], n_packs=n_buckets)
        .attach(probes)
        .groupBy("shard", pmod(xxhash64(*PASSAGE_KEYS), "n_packs"))
        .agg(collect_set(struct(*PASSAGE_KEYS, "text")).alias("stretches"))
    )
    joined = (
        Lookup(automata, ["shard"]).attach(buckets).select("automaton", "stretches")
    )
    schema = f"doc {DOC_KEY_TYPE}, offset bigint, stop bigint, text string"
    return joined.mapInArrow(partial(_match_batches, window), schema)


def _build(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("doc_id")
    words = (text.split() for text in shard["text"].cast(pa.binary()).to_pylist())
    automaton = build_suffix_automaton(
        zip(shard["doc_id"].to_pylist(), words, strict=True)
    )
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton]})


def _match_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for serialized, bucket in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        automaton = SuffixAutomaton(serialized.as_py())
        spans = []
        for row, probe in enumerate(bucket.as_py()):
            words = probe["text"].encode().split()
            offset = probe["offset"]
            is_duplicate = automaton.seen_before(words, probe["doc"]["doc_id"], window)
            for start, end in runs(is_duplicate) + runs(~is_duplicate):
                stop = end + window - 1
                text = None if is_duplicate[start] else b" ".join(words[start:stop])
                spans.append((row, offset + start, offset + stop, text))
        row_indices, starts, stops, texts = map(list, zip(*spans, strict=True))
        columns = [
            bucket.values.field("doc").take(row_indices),
            starts,
            stops,
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(columns, [*PASSAGE_KEYS, "stop", "text"])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    count_fields = dict.fromkeys(("n_words", "n_removed"), pa.int64())
    result_fields = count_fields | {"spans": spans_type, "text": pa.string()}
    for batch in split_by_text_bytes(batches):
        results = []
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True):
            words = remaining_words = text.split()
            is_removed = np.zeros(len(words), bool)
            if spans:
                for span in spans:
                    is_removed[span["start"] : span["stop"]] = True
                remaining_words = list(compress(words, ~is_removed))
            merged_spans = list(map(tuple, runs(is_removed))) if spans else []
            results.append(
                (
                    len(words),
                    len(words) - len(remaining_words),
                    merged_spans,
                    b" ".join(remaining_words),
                )
            )
        result_batch = pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(result_fields))
        )
        yield result_batch.add_column(0, "doc_id", batch["doc_id"])
