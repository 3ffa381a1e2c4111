"""Streams process each record exactly once, regardless of arrival order or restarts."""

import math
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id, unix_seconds

from merloom import session
from merloom.operators.index import KmerKind
from merloom.plans.corpus import build_genome_index
from merloom.sources.store import IncrementalStore
from merloom.sources.tables import SCHEMAS, stream_table
from merloom.streaming import lines, reads, runner, uploads
from tests import brute_force, made_up
from tests.comparison import rows
from tests.made_up import timestamp_for_day


@pytest.fixture
def deliver(spark, tmp_path: Path, configure) -> Callable:
    """Append each batch to the landing directory and resume from the checkpoint to process it."""
    configure("spark.sql.shuffle.partitions", 2)

    def process_batches(
        table: str,
        start_query: Callable,
        store: IncrementalStore,
        *batches: list[tuple],
    ) -> None:
        landing_dir = f"{tmp_path}/landing"
        for batch in batches:
            batch_df = spark.createDataFrame(batch, SCHEMAS[table])
            batch_df.coalesce(1).write.parquet(landing_dir, "append")
            start_query(
                stream_table(spark, landing_dir, table), store
            ).awaitTermination()

    return process_batches


def test_superseded_uploads_are_subtracted_from_document_frequencies(
    spark, tmp_path, deliver
):
    store = uploads.UploadIdfStore(spark, f"{tmp_path}/store", k=2)
    first_batch = [
        (1, "a.fa", timestamp_for_day(1), "aac"),
        (2, "b.fa", timestamp_for_day(1), "acg"),
        (3, "c.fa", timestamp_for_day(1), "tt"),
    ]
    second_batch = [
        (4, "a.2.fa", timestamp_for_day(2), "cg"),
        (5, "b.fa", timestamp_for_day(0), "late"),
        (6, "c.fa", timestamp_for_day(2), ""),
    ]
    deliver(
        "fasta_uploads", runner.follow, store, first_batch, second_batch + first_batch
    )
    expected = [("ac", 1, 2, pytest.approx(math.log(2))), ("cg", 2, 2, 0.0)]
    assert rows(store.idf()) == expected
    store.compact()
    assert rows(store.idf()) == expected
    assert rows(store.tf().select("upload_id").distinct()) == [(2,), (4,)]


def test_batch_reads_only_the_commits_it_supersedes(spark, tmp_path, deliver):
    store = uploads.UploadIdfStore(spark, f"{tmp_path}/store", k=2)
    batches = (
        [(1, "a.fa", timestamp_for_day(1), "aa")],
        [(2, "b.fa", timestamp_for_day(1), "cc")],
        [(3, "b.fa", timestamp_for_day(2), "gg")],
    )
    deliver("fasta_uploads", runner.follow, store, *batches[:2])
    for file in (tmp_path / "store/tf" / store.live_commits()[0].name).glob(
        "*.parquet"
    ):
        file.write_text("made unreadable for the test")
    deliver("fasta_uploads", runner.follow, store, batches[2])
    assert rows(store.idf().drop("idf")) == [("aa", 1, 2), ("gg", 1, 2)]


def test_writer_removes_its_own_superseded_commits(spark, tmp_path):
    batch_df = spark.createDataFrame(
        [(1, 7, None, timestamp_for_day(1), "AA")], SCHEMAS["sample_reads"]
    )
    reads.SampleProfileStore(spark, str(tmp_path), k=2).update(batch_df)
    store = reads.SampleProfileStore(spark, str(tmp_path), k=2)
    for _ in range(3):
        store.update(batch_df)
        store.compact()
    commit_numbers = sorted(
        int(path.name.split(".")[0]) for path in (tmp_path / "counts").iterdir()
    )
    assert commit_numbers == [0, 4, 5, 6]
    assert rows(store.profiles()) == [(7, "aa", 4, 4, 1.0)]


def test_each_upload_is_scored_once_against_the_saved_idf_model(
    spark, tmp_path, deliver
):
    file_kmers = [("x", "ac"), ("x", "ac"), ("x", "cg"), ("y", "cg"), ("z", "acg")]
    uploads.save_idf_model(
        spark.createDataFrame(file_kmers, ["id_file", "kmers"]), 2, f"{tmp_path}/model"
    )
    store = uploads.UploadScoreStore(spark, f"{tmp_path}/store", 2, f"{tmp_path}/model")
    first_batch = [
        (1, "any/path", timestamp_for_day(1), ">h\nAC\nGTT"),
        (2, "failed.fa", timestamp_for_day(1), None),
    ]
    deliver(
        "fasta_uploads",
        uploads.follow_scores,
        store,
        first_batch,
        [*first_batch, (3, "e", timestamp_for_day(0), "")],
    )
    assert rows(store.scores()) == [
        (1, 4, 2, pytest.approx(math.log(2) / 4)),
        (3, 0, 0, 0.0),
    ]


def test_out_of_order_lines_match_batch_kmer_counts(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER_COMMITS", 1)
    rng = Random(12)
    texts = [
        rng.choice(["", ">h", "g", *[made_up.random_sequence(rng, 6)] * 3])
        for _ in range(60)
    ]
    steps = 1, 300, 2**30
    line_rows = [
        (step, step * line_no, text)
        for step in steps
        for line_no, text in enumerate(texts, -9)
    ]
    rng.shuffle(line_rows)
    store = lines.LineCountStore(spark, f"{tmp_path}/store", k=4)
    deliver(
        "genome_lines",
        runner.follow,
        store,
        *(line_rows[start::3] for start in range(3)),
    )
    expected_counts = Counter(
        (step, kmer) for step in steps for kmer in brute_force.line_kmers(texts, 4)
    )
    assert rows(store.counts()) == sorted(
        (*key, count) for key, count in expected_counts.items()
    )


@pytest.mark.parametrize("after_the_commit", [False, True])
def test_batch_is_counted_exactly_once_after_stream_failure(
    spark, tmp_path, deliver, monkeypatch, after_the_commit
):
    store = reads.SampleProfileStore(spark, f"{tmp_path}/store", k=2)
    first_batch = [
        (1, 7, None, timestamp_for_day(1), "AAC"),
        (2, None, None, timestamp_for_day(1), "GG"),
    ]
    original_update = store.update

    def failing_update(batch_df, label):
        if after_the_commit:
            original_update(batch_df, label)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "update", failing_update)
        deliver("sample_reads", reads.follow_reads, store, first_batch)
    deliver(
        "sample_reads",
        reads.follow_reads,
        store,
        [*first_batch, (3, 7, None, timestamp_for_day(300), "ttNtt")],
    )
    assert rows(store.profiles()) == [(7, "aa", 3, 4, 0.75), (7, "ac", 1, 4, 0.25)]


def test_novel_kmer_is_reported_at_min_read_count(spark, tmp_path, deliver):
    data_dir = made_up.write(tmp_path / "tables", genome_lines=[(1, 1, "AAAC")])
    reads.save_known_kmers(
        build_genome_index(spark, data_dir, 3, KmerKind.CANONICAL), f"{tmp_path}/known"
    )
    store = reads.NovelKmerStore(spark, f"{tmp_path}/store", 3, f"{tmp_path}/known")
    first_batch = [
        (1, 1, None, timestamp_for_day(5), "cccccNtttNacg"),
        (2, None, None, timestamp_for_day(6), "GGGNAAANACG"),
    ]
    second_batch = [*first_batch, (3, 2, None, timestamp_for_day(2), "cccNaaa")]
    deliver("sample_reads", reads.follow_novel_kmers, store, first_batch, second_batch)
    timestamp_cols = map(unix_seconds, ["first_seen", "last_seen"])
    reported_df = store.reported().select("kmers", "n_reads", *timestamp_cols)
    assert rows(reported_df) == [
        ("ccc", 3, timestamp_for_day(2).timestamp(), timestamp_for_day(6).timestamp())
    ]


def test_probe_hits_are_aggregated_by_sequencing_hour(spark, tmp_path, deliver):
    probe_rows = [(1, "", None, "AAC"), (2, "", None, "ggggg"), (3, "", None, "aan")]
    probes_df = spark.createDataFrame(probe_rows, SCHEMAS["probe_panel"])
    store = reads.ProbeWatchStore(spark, f"{tmp_path}/store", probes_df)
    first_batch = [
        (1, 1, timestamp_for_day(1), timestamp_for_day(1), "AACAAC"),
        (2, 1, timestamp_for_day(1.01), timestamp_for_day(1.01), None),
    ]
    second_batch = [
        (3, None, timestamp_for_day(1), timestamp_for_day(2), "gtt"),
        (4, 1, timestamp_for_day(1), timestamp_for_day(2.001), "aac"),
        (5, 1, None, timestamp_for_day(2.1), "aac"),
        (6, 1, timestamp_for_day(3), timestamp_for_day(3), "cccccc"),
    ]
    delayed_batch = [(7, 1, timestamp_for_day(1), timestamp_for_day(1), "aac")]
    deliver(
        "sample_reads",
        reads.follow_reads,
        store,
        first_batch,
        second_batch + first_batch,
        delayed_batch,
    )
    hits_df = store.hourly_hits().withColumn("hour_start", unix_seconds("hour_start"))
    assert rows(hits_df) == [
        (timestamp_for_day(1).timestamp(), 1, 3, 4),
        (timestamp_for_day(3).timestamp(), 2, 1, 1),
    ]
    rejected_df = store.rows("set_aside").select("read_id", "reason")
    assert rows(rejected_df) == [(4, "late"), (5, "no_time")]


def test_novel_kmer_stream_state_contains_only_read_ids(spark, tmp_path, deliver):
    data_dir = made_up.write(tmp_path / "tables", genome_lines=[(1, 1, "AAACGTAGAT")])
    reads.save_known_kmers(
        build_genome_index(spark, data_dir, 3, KmerKind.CANONICAL), f"{tmp_path}/known"
    )
    store = reads.NovelKmerStore(spark, f"{tmp_path}/store", 3, f"{tmp_path}/known")
    queries = []

    def start_query(*args):
        queries.append(reads.follow_novel_kmers(*args))
        return queries[-1]

    read_rows = [
        (read_id, 1, None, timestamp_for_day(read_id), "cccNaaac")
        for read_id in range(4)
    ]
    deliver("sample_reads", start_query, store, read_rows[:2])
    store.compact()
    deliver("sample_reads", start_query, store, read_rows[1:])
    assert rows(store.reported().select("kmers", "n_reads")) == [("ccc", 4)]
    assert [
        state.numRowsTotal for state in queries[-1].lastProgress.stateOperators
    ] == [4]


def test_line_counts_are_aggregated_in_bounded_partitions(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    sequence = made_up.random_sequence(Random(3), 3000)
    store = lines.LineCountStore(spark, f"{tmp_path}/store", k=5)
    deliver("genome_lines", runner.follow, store, [(1, 1, sequence)])
    count_rows = store.counts().withColumn("task", spark_partition_id()).collect()
    assert {row.kmers: row.kmer_count for row in count_rows} == Counter(
        brute_force.sliding_windows(sequence, 5)
    )
    assert max(Counter(row.task for row in count_rows).values()) <= 80
