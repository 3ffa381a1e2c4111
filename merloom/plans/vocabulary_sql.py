"""DuckDB reference queries for the exact (non-approximate) jobs in ``vocabulary``."""

from merloom.plans import corpus_sql as sql

K_SELECTION_SWEEP = f"""
WITH counted AS MATERIALIZED
    {sql.counts(sql.genome_kmers_by_length([4, 8, 12, 16, 20]), "file_id, k")}
SELECT k, n_docs, sum(occurrences)::BIGINT AS total_kmers, count(*) AS vocabulary,
    sum(holders)::BIGINT AS tf_rows, count(*) FILTER (holders = 1) AS private_kmers,
    favg(ln(n_docs / holders)) AS mean_idf
FROM (SELECT k, kmers, count(*) AS holders, sum(kmer_count) AS occurrences
    FROM counted GROUP BY ALL)
JOIN (SELECT k, count(DISTINCT file_id) AS n_docs FROM counted GROUP BY k) USING (k)
GROUP BY k, n_docs
"""

SET_SHARING_SPECTRUM = f"""
WITH found AS MATERIALIZED {sql.join_labels(sql.canonical(sql.genome_kmers(21)), "set_name")}
SELECT set_name, n_holders, count(*) AS n_kmers, set_files
FROM (SELECT set_name, kmers, count(DISTINCT file_id) AS n_holders FROM found GROUP BY ALL)
JOIN (SELECT set_name, count(DISTINCT file_id) AS set_files FROM found GROUP BY ALL)
    USING (set_name)
GROUP BY ALL
"""

VOCABULARY_GROWTH = f"""
WITH files AS (
    SELECT file_id, date_trunc('month', make_timestamp(epoch_us(deposited_at)))::DATE AS month_start
    FROM genome_files),
found AS (
    SELECT *, min(month_start) OVER (PARTITION BY kmers) AS first_month
    FROM files LEFT JOIN {sql.canonical(sql.genome_kmers(21))} USING (file_id))
SELECT *, (sum(new_kmers) OVER (ORDER BY month_start))::BIGINT AS vocabulary
FROM (SELECT month_start, count(DISTINCT file_id) AS n_files,
        count(DISTINCT kmers) AS distinct_kmers,
        count(DISTINCT kmers) FILTER (first_month = month_start) AS new_kmers
    FROM found GROUP BY ALL)
"""
