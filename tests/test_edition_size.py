"""Test that a TF-IDF store version is written in an order that keeps storage compact."""

from random import Random

from pyspark.sql.functions import input_file_name

from merloom.plans import incremental, incremental_sql
from merloom.session import BATCH_BYTES
from tests import made_up
from tests.comparison import assert_matches_sql, rows


def test_only_large_genomes_span_multiple_files(spark, tmp_path, configure):
    configure(BATCH_BYTES, 2**20)
    rng = Random(4)
    sequences = [made_up.random_sequence(rng, size) for size in [200_000] + [3000] * 40]
    files = dict(enumerate(map(made_up.wrapped, sequences)))
    file_metadata = [
        (file_id, "file", None, None, made_up.timestamp_for_day(300), None)
        for file_id in files
    ]
    data_dir = made_up.write(
        tmp_path, genome_lines=made_up.to_line_rows(files), genome_files=file_metadata
    )
    result_df = incremental.tfidf_refresh(
        spark, data_dir, output_dir=f"{tmp_path}/editions"
    )
    assert_matches_sql(result_df, incremental_sql.TFIDF_REFRESH, data_dir)

    tf_df = incremental.VersionedTfidfStore(spark, f"{tmp_path}/editions", k=6).rows(
        "tf"
    )
    locations_df = tf_df.select("file_id", input_file_name()).distinct()
    large_genome_n_files, *small_genome_n_files = (
        n_files for _, n_files in rows(locations_df.groupBy("file_id").count())
    )
    assert large_genome_n_files > 1
    assert small_genome_n_files == [1] * 40
