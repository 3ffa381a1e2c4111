"""Tests that incremental stores recover from interrupted runs and skip unchanged inputs."""

from collections import Counter

import pytest

from merloom.plans.incremental import (
    ResumableTfStore,
    VersionedTfidfStore,
    UploadTfStore,
)
from merloom.sources import filesystem
from merloom.sources.tables import SCHEMAS
from tests import brute_force, made_up
from tests.comparison import rows

FILES = {1: [">x", "AAC", "CA"], 2: ["aaa"], 3: [">no sequence"], 4: ["acgt"]}


def make_lines_df(spark, files: dict[int, list[str]]):
    return spark.createDataFrame(made_up.to_line_rows(files), SCHEMAS["genome_lines"])


def run_with_commit_failure(monkeypatch, run) -> None:
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(filesystem, "create_marker", fail)
        run()


def test_uploads_upsert_whole_documents_regardless_of_arrival_order(spark, tmp_path):
    def make_batch(*uploads: tuple):
        records = [
            (upload_id, path, made_up.timestamp_for_day(day), text)
            for upload_id, path, day, text in uploads
        ]
        return spark.createDataFrame(records, SCHEMAS["fasta_uploads"])

    store = UploadTfStore(spark, str(tmp_path), k=2)
    first_batch = make_batch(
        (1, "a.fa", 5, "aac"), (2, "b.fa", 5, "cc"), (3, "c.fa", 5, "gg")
    )
    store.update(first_batch)
    newer = (4, "a.v2.fa", 5, "ttt")
    store.update(
        make_batch(
            newer, newer, (5, "b.fa", 4, "older"), (6, "c.fa", 6, ">no sequence")
        )
    )
    store.update(first_batch.union(make_batch((7, "b.fa", 9, None))))
    expected = [("a", "tt", 4, 2, 2, 1.0), ("b", "cc", 2, 1, 1, 1.0)]
    assert rows(store.tf()) == expected
    assert len(store.live_commits()) == 2
    assert store.rows("tf").filter("id_file = 'b'").count() == 1

    store.compact()
    store.update(first_batch)
    assert rows(store.rows("tf")) == expected
    with pytest.raises(ValueError, match="k=2"):
        UploadTfStore(spark, str(tmp_path), k=3)


def test_interrupted_run_resumes_from_persisted_state(spark, tmp_path, monkeypatch):
    def run(files: dict[int, list[str]], steps: int = 1) -> int:
        return ResumableTfStore(spark, str(tmp_path), k=2).run(
            make_lines_df(spark, files), steps
        )

    assert run({1: FILES[1], 3: FILES[3]}) == 2
    run_with_commit_failure(monkeypatch, lambda: run(FILES))
    assert len(list((tmp_path / "tf").iterdir())) == 2
    # Change the contents of the committed files so that reprocessing them would alter the counts.
    assert run({**FILES, 1: ["tttt"], 3: ["tttt"]}, steps=2) == 2
    assert run(FILES) == 0

    store = ResumableTfStore(spark, str(tmp_path), k=2)
    assert [row[:3] for row in rows(store.rows("tf"))] == sorted(
        (file_id, *kmer_and_count)
        for file_id, lines in FILES.items()
        for kmer_and_count in Counter(brute_force.line_kmers(lines, 2)).items()
    )
    assert rows(store.summary()) == [
        (1, 1, 4, 4, 0.25),
        (2, 2, 1, 2, 1.0),
        (3, 1, 0, 0, None),
        (4, 2, 3, 3, 1 / 3),
    ]


def test_failed_refresh_preserves_previous_version(spark, tmp_path, monkeypatch):
    def publish(root: str, files: dict[int, list[str]], file_ids: list[int]):
        ids_df = spark.createDataFrame(zip(file_ids), "file_id bigint")
        return VersionedTfidfStore(spark, root, k=2).publish(
            make_lines_df(spark, files), ids_df
        )

    root = f"{tmp_path}/editions"
    first_version = rows(publish(root, FILES, [1, 2]))
    run_with_commit_failure(monkeypatch, lambda: publish(root, FILES, [1, 3, 4]))
    assert rows(VersionedTfidfStore(spark, root, k=2).rows("tf_idf")) == first_version

    refreshed_df = publish(root, {**FILES, 1: ["not counted again"]}, [1, 3, 4])
    rebuilt_df = publish(f"{tmp_path}/fresh", FILES, [1, 3, 4])
    assert rows(refreshed_df.drop("old_idf")) == rows(rebuilt_df.drop("old_idf"))


def test_commit_fails_unless_all_tables_are_written(spark, tmp_path):
    store = VersionedTfidfStore(spark, str(tmp_path), k=2)
    with pytest.raises(RuntimeError, match="did not write"), store.change() as write:
        write("files", spark.range(1).toDF("file_id"))
    assert store.rows("files").isEmpty()
