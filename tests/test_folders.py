"""End-to-end tests from FASTA files to counts, TF and TF-IDF, with hand-computed expected values.

All file contents, including the malformed ones, are synthetic.
"""

import gzip
import math
import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from merloom import cli
from merloom.plans import folders
from merloom.sources.fasta import FastaFolder
from tests import made_up
from tests.comparison import rows

TWO_RECORD_FASTA = ">r1 demo\nACGTA\nCG\n\n>r2\nTac\nGGTNA\n"


def write_files_in_order(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write the files with increasing modification times and return the folder path."""
    for file_no, (name, content) in enumerate(files.items(), start=1):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (1000 * file_no, 1000 * file_no))
    return str(folder)


def test_count_single_file_respects_record_boundaries_and_reports_sizes(
    spark, tmp_path
):
    folder = write_files_in_order(
        tmp_path / "in", {"demo.v1.txt": TWO_RECORD_FASTA, "other.fa": "ACGT"}
    )
    cli.main(["count", f"{folder}/demo.v1.txt", f"{tmp_path}/out", "-k", "3"])
    counts = spark.read.parquet(f"{tmp_path}/out/counts")
    singleton_counts = dict.fromkeys(["cgg", "cgt", "ggt", "gta", "gtn", "tna"], 1)
    assert dict(rows(counts.drop("id_file"))) == {
        "acg": 3,
        "tac": 2,
        **singleton_counts,
    }
    sizes = spark.read.parquet(f"{tmp_path}/out/_reports/document_sizes")
    assert rows(sizes) == [("demo", 6, 7, 7, 14)]


def test_run_command_writes_sorted_tfidf_table(spark, tmp_path):
    folder = write_files_in_order(
        tmp_path / "in", {"a.fa": ">x\nAAC\nCA\n", "b.fa": ">y\nAAA\nAA\n"}
    )
    cli.main(["run", folder, f"{tmp_path}/tf", f"{tmp_path}/new/out", "-k", "2"])
    table = pq.read_table(tmp_path / "new/out/tf_idf")
    assert (
        table.column_names
        == "kmers count id_file kmers_doc TF countShared N IDF TF-IDF".split()
    )
    assert table["TF-IDF"].to_pylist() == pytest.approx([math.log(2) / 4] * 3 + [0, 0])
    assert sorted(tuple(row.values())[:7] for row in table.to_pylist()) == [
        ("aa", 1, "a", 4, 0.25, 2, 2),
        ("aa", 4, "b", 4, 1.0, 2, 2),
        ("ac", 1, "a", 4, 0.25, 1, 2),
        ("ca", 1, "a", 4, 0.25, 1, 2),
        ("cc", 1, "a", 4, 0.25, 1, 2),
    ]


def test_skips_subfolders_and_reads_file_names_with_special_characters(spark, tmp_path):
    folder = write_files_in_order(tmp_path, {"chr1:100-200.fa": "acgt"})
    for name in ("endless", "loop"):
        (tmp_path / name).symlink_to(tmp_path)
    for path in (folder, f"{folder}/chr1:100-200.fa"):
        assert rows(FastaFolder(spark, path).lines()) == [("chr1:100-200", 0, "acgt")]


def test_filters_files_by_extension_and_marks_latest_as_current(spark, tmp_path):
    skipped = [
        "c.FA",
        "c.fa.bak",
        ".c.fa",
        "_c.fa",
        "sub/c.fa",
        "run=1/c.fa",
        "folder.fa/c.fa",
    ]
    files = {
        "x.2.fa": "acgt",
        "x.1.fasta": "",
        "g 1+%41.v2.fa": "é",
        **dict.fromkeys(skipped, "a"),
    }
    assert rows(FastaFolder(spark, write_files_in_order(tmp_path, files)).files) == [
        ("g 1+%41.v2.fa", "g 1+%41", 2, 1, True),
        ("x.1.fasta", "x", 0, 2, True),
        ("x.2.fa", "x", 4, 2, False),
    ]


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 97)
    configure("spark.sql.files.openCostInBytes", 1)
    rng = Random(8)
    lines = [
        made_up.random_sequence(rng, rng.choice([0, 3, 9, 150]), "Acé")
        for _ in range(25)
    ]
    lines = [">first", *lines, "last"]
    files = {
        "lf.fa": "\n".join(lines),
        "crlf.fa": "\ufeff" + "\r\n".join(lines) + "\r\n",
        "cr.fa": "\r".join(lines) + "\r",
        "packed.fa.gz": gzip.compress("\n".join(lines).encode()),
    }
    folder = write_files_in_order(tmp_path / "in", files)
    result = folders.save_fasta_lines(
        spark, folder, str(tmp_path), extensions=[".fa", ".fa.gz"]
    )
    names = ["cr", "crlf", "lf", "packed"]
    assert rows(result) == [
        (name, *line) for name in names for line in enumerate(lines, start=1)
    ]


def test_invalid_utf8_bytes_count_as_replacement_character(spark, tmp_path):
    counts = folders.count_fasta_kmers(
        spark, write_files_in_order(tmp_path, {"x.fa": b"A\xffC"}), 2
    )
    assert rows(counts) == [("x", "a\ufffd", 1), ("x", "\ufffdc", 1)]


def test_folder_without_fasta_files_returns_empty_table(spark, tmp_path):
    folder = write_files_in_order(tmp_path / "in", {"notes.txt": "acgt"})
    assert folders.score_fasta(
        spark, folder, 2, f"{tmp_path}/tf", f"{tmp_path}/out"
    ).isEmpty()


def test_rejects_k_below_one_before_writing_output(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        folders.score_fasta(
            spark, str(tmp_path), 0, f"{tmp_path}/tf", f"{tmp_path}/out"
        )
    with pytest.raises(SystemExit):
        cli.main(["count", str(tmp_path), f"{tmp_path}/out", "-k", "0"])
    assert list(tmp_path.iterdir()) == []
