"""The input tables: ``<data_dir>/<name>.parquet``, each a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "genome_lines": "file_id bigint, line_no bigint, line_text string",
    "small_genome_lines": "file_id bigint, line_no bigint, line_text string",
    "genome_files": (
        "file_id bigint, file_name string, set_name string, taxon_id bigint, "
        "deposited_at timestamp, withdrawn_at timestamp"
    ),
    "fasta_uploads": "upload_id bigint, file_path string, modified_at timestamp, file_text string",
    "saved_tf": (
        "dataset_dir string, kmers string, kmer_count bigint, id_file string, "
        "kmers_doc bigint, tf double"
    ),
    "sample_reads": (
        "read_id bigint, sample_id bigint, sequenced_at timestamp, received_at timestamp, "
        "bases string"
    ),
    "read_samples": "sample_id bigint, sample_name string, cohort string",
    "protein_records": "protein_id bigint, header_text string, residues string, family_name string",
    "taxa": "taxon_id bigint, parent_id bigint, taxon_rank string, taxon_name string",
    "probe_panel": "probe_id bigint, probe_name string, probe_kind string, bases string",
    "documents": "doc_id bigint, text string, source string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``landing_dir`` and its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
