"""DuckDB reference queries for the exact jobs in ``ranking``."""

from merloom.plans import corpus_sql as sql

TOP_KMERS_PER_GENOME = f"""
SELECT file_id, (row_number() OVER (
        PARTITION BY file_id ORDER BY round(kmer_count * idf, 6) DESC, kmers))::INT AS rank_no,
    kmers, kmer_count, count_shared, tf_idf
FROM {sql.tf_idf(sql.genome_kmers(12), "file_id")}
QUALIFY rank_no <= 20
"""

TOP_TFIDF_OVERALL = f"""
SELECT (row_number() OVER (ORDER BY round(tf_idf, 12) DESC, file_id, kmers))::INT AS rank_no,
    file_id, kmers, tf_idf
FROM {sql.tf_idf(sql.genome_kmers(10), "file_id")}
QUALIFY rank_no <= 1000
"""

SET_KMER_DICTIONARY = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY set_name) AS n_kmers,
        rank() OVER (PARTITION BY set_name ORDER BY round(kmer_count * idf, 6) DESC) AS rank_no
    FROM {sql.tf_idf(sql.join_labels(sql.filter_acgt(sql.genome_kmers(9)), "set_name"), "set_name")})
SELECT set_name, kmers, tf_idf, rank_no, count(*) OVER (PARTITION BY kmers) AS n_dictionaries
FROM ranked WHERE tf_idf > 0 AND rank_no <= (n_kmers + 99) // 100
"""
