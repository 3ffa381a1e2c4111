"""Tests for table job outputs and for reading saved term frequencies."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from merloom import cli
from merloom.plans import counting, saved, uploads
from tests.comparison import rows


@pytest.fixture
def tf_dir(tmp_path: Path) -> str:
    """Write TF datasets as an external tool would, with plain folder names and 32-bit counts."""
    datasets = {
        "a_cds": ["ac", "cg"],
        "007": ["ac", "ac"],
        "b_utr": ["ac"],
        "a_cds_bak": ["ac"],
    }
    for folder, kmers in datasets.items():
        n = len(kmers)
        columns = {
            "kmers": kmers,
            "count": pa.array([1] * n, pa.int32()),
            "id_file": [folder.removesuffix("_bak")] * n,
            "kmers_doc": pa.array([n] * n, pa.int32()),
            "TF": pa.array([None if folder == "b_utr" else 1 / n] * n, pa.float64()),
        }
        pq.write_to_dataset(pa.table(columns), tmp_path / "tf" / folder)
    return f"{tmp_path}/tf"


def test_scores_saved_rows_as_is_and_reports_duplicates(spark, tf_dir, tmp_path):
    cli.main(["tfidf", tf_dir, f"{tmp_path}/out"])
    shared_idf = math.log(3 / 5)
    scores = pq.read_table(tmp_path / "out/tf_idf")["TF-IDF"].to_pylist()
    assert scores == pytest.approx(
        [math.log(3) / 2, *[shared_idf / 2] * 3, shared_idf, None]
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/out/_reports/repeated_kmers")
    assert rows(duplicates_df) == [("007", "ac", 2), ("a_cds", "ac", 2)]


def test_each_upload_is_either_accepted_or_quarantined(
    spark, data_dir, tables, tmp_path
):
    statuses_df = uploads.upload_validation(spark, data_dir, output_dir=str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select("upload_id", "file_text")
        for name in ("accepted", "quarantine")
    )
    originals = {upload_id: text for upload_id, *_, text in tables["fasta_uploads"]}
    assert rows(accepted_df.union(quarantined_df)) == sorted(originals.items())
    valid_df = statuses_df.filter("status = 'ok'")
    assert rows(accepted_df.select("upload_id")) == rows(valid_df.select("upload_id"))


def test_invalid_counts_are_quarantined_with_reason(spark, data_dir, tmp_path):
    saved.saved_counts_to_set_tf(spark, data_dir, output_dir=str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "dataset_dir", "reason"
    )
    assert rows(quarantined_df.distinct()) == [
        ("a_cds_bak", "foreign_folder"),
        ("d_utr", "wrong_length"),
        ("f_", "count_below_one"),
    ]


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (counting.genome_record_counts, {"k": 0}),
        (counting.kmer_count_range, {"min_k": 0}),
        (counting.kmer_count_range, {"min_k": 4, "max_k": 3}),
    ],
)
def test_rejects_invalid_kmer_lengths(spark, data_dir, job, settings):
    with pytest.raises(ValueError):
        job(spark, data_dir, **settings)
