"""DuckDB reference queries for the jobs in ``weighting``."""

from merloom.plans import corpus_sql as sql

GENOME_TFIDF = f"SELECT * FROM {sql.tf_idf(sql.genome_kmers(7), 'file_id')}"

GENOME_TF_SAVE = f"""
SELECT id_file, kmers, kmer_count, kmers_doc, tf
FROM {sql.tf(sql.genome_kmers(6), "file_id")}
JOIN (SELECT file_id, split_part(file_name, '.', 1) AS id_file FROM genome_files
    QUALIFY row_number() OVER (PARTITION BY id_file ORDER BY deposited_at DESC, file_id DESC) = 1)
    USING (file_id)
WHERE id_file <> ''
"""

SET_TFIDF = f"""
SELECT * FROM {sql.tf_idf(sql.join_labels(sql.genome_kmers(8), "set_name"), "set_name")}
"""

KMER_IDF = f"SELECT * FROM {sql.idf(sql.genome_kmers(11), 'file_id')}"

_SMOOTHED_IDF = "ln((1 + n_docs) / (1 + count_shared)) + 1"

ACGT_SMOOTHED_TFIDF = f"""
WITH stripped AS (
    SELECT file_id, line_no, regexp_replace(lower(line_text), '[^acgt]', '', 'g') AS line
    FROM genome_lines WHERE NOT starts_with(line_text, '>') AND line <> '')
SELECT * FROM {sql.tf_idf(sql.line_kmers("stripped", "file_id", 5), "file_id", _SMOOTHED_IDF)}
"""

RECORD_TFIDF = f"""
WITH found AS {sql.line_kmers(sql.sequence_lines(sql.RECORD_LINES), "file_id, record_no", 5)}
SELECT * FROM {sql.tf_idf("found", "file_id, record_no")}
"""

TEXT_SOURCE_TFIDF = rf"""
WITH physical AS (
    SELECT source AS id_file, doc_id, unnest(parts) AS line_text,
        generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(text, '\r\n|\n|\r') AS parts FROM documents)
    WHERE source IS NOT NULL),
found AS {sql.line_kmers(sql.sequence_lines("physical"), "id_file", 3, "doc_id, line_no")}
SELECT * FROM {sql.tf_idf("found", "id_file")}
"""

TFIDF_VECTOR_EXPORT = f"""
WITH entries AS (
    SELECT *, dense_rank() OVER (ORDER BY kmers) - 1 AS kmer_no,
        sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY file_id)) AS norm
    FROM {sql.tf_idf(sql.genome_kmers(6), "file_id")})
SELECT file_id, (SELECT max(kmer_no) + 1 FROM entries) AS vector_size,
    coalesce(list(kmer_no ORDER BY kmer_no) FILTER (tf_idf > 0), []) AS indices,
    coalesce(list(tf_idf / norm ORDER BY kmer_no) FILTER (tf_idf > 0), []) AS weights
FROM entries GROUP BY file_id
"""
