"""DuckDB reference queries for the table-based jobs in ``saved``."""

from merloom.plans import corpus_sql as sql

SAVED_TF_AUDIT = """
SELECT *, count(*) OVER (PARTITION BY id_file) AS n_folders,
    dataset_dir = id_file
        AND repeated_kmers + bad_total_rows + bad_tf_rows + bad_length_rows = 0 AS is_valid
FROM (SELECT dataset_dir, id_file, count(*) AS n_rows,
        count(*) - count(DISTINCT kmers) AS repeated_kmers, count_sum,
        count(*) FILTER (kmers_doc IS DISTINCT FROM count_sum) AS bad_total_rows,
        count(*) FILTER (tf IS NULL OR isnan(tf) OR kmers_doc IS NULL OR kmers_doc < 1
            OR kmer_count < 1 OR abs(tf - kmer_count / kmers_doc) > 1e-12) AS bad_tf_rows,
        count(*) FILTER (length(kmers) <> 5) AS bad_length_rows
    FROM (SELECT *, (sum(kmer_count) OVER (PARTITION BY dataset_dir, id_file))::BIGINT AS count_sum
        FROM saved_tf)
    GROUP BY dataset_dir, id_file, count_sum)
"""

SAVED_COUNTS_TO_SET_TF = f"""
WITH accepted AS (
    SELECT id_file, kmers, max(kmer_count) AS kmer_count FROM saved_tf
    WHERE dataset_dir = id_file AND length(kmers) = 5 AND kmer_count >= 1 GROUP BY ALL),
pooled AS (
    SELECT if(contains(id_file, '_') AND NOT ends_with(id_file, '_'),
            string_split(id_file, '_')[-1], 'other') AS set_name,
        kmers, sum(kmer_count)::BIGINT AS kmer_count
    FROM accepted GROUP BY ALL)
SELECT * FROM {sql.add_tf("pooled", "set_name")}
"""
