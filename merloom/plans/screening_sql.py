"""DuckDB reference queries for the exact (non-approximate) jobs in ``screening``."""

from merloom.plans import corpus_sql as sql

_GENOME_KMERS = sql.canonical(sql.genome_kmers(21))

READ_TAXON_ASSIGNMENT = f"""
WITH leaders AS (
    SELECT read_id, taxon_id, sum(tf_idf) AS score
    FROM (SELECT DISTINCT read_id, kmers FROM {sql.read_kmers(21)})
    JOIN {sql.tf_idf(sql.join_labels(_GENOME_KMERS, "taxon_id"), "taxon_id")} USING (kmers)
    GROUP BY read_id, taxon_id HAVING score > 0
    QUALIFY score >= max(score) OVER (PARTITION BY read_id) * (1 - 1e-9))
SELECT read_id, sample_id, min(taxon_id) AS taxon_id, coalesce(arg_min(score, taxon_id), 0) AS score
FROM sample_reads LEFT JOIN leaders USING (read_id) GROUP BY read_id, sample_id
"""

SAMPLE_GENOME_SCREEN = f"""
WITH private AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS private_kmers
    FROM (SELECT kmers, min(file_id) AS file_id FROM {_GENOME_KMERS}
        GROUP BY kmers HAVING count(DISTINCT file_id) = 1))
SELECT sample_id, file_id, count(DISTINCT kmers) AS kmers_found, count(*) AS occurrences,
    private_kmers
FROM {sql.sample_kmers(21)} JOIN private USING (kmers)
GROUP BY ALL HAVING kmers_found >= 10
"""
