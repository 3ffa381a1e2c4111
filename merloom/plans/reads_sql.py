"""DuckDB reference queries for the exact jobs in ``reads``."""

from merloom.plans import corpus_sql as sql

SAMPLE_TFIDF = f"SELECT * FROM {sql.tf_idf(sql.sample_kmers(8), 'sample_id')}"

READ_KMER_COUNTS = f"""
SELECT kmers, count(*) AS kmer_count, count(DISTINCT sample_id) AS n_samples
FROM {sql.read_kmers(31)} GROUP BY kmers HAVING kmer_count >= 2
"""

SAMPLE_KMER_SPECTRUM = f"""
SELECT sample_id, kmer_count AS multiplicity, count(*) AS n_kmers,
    kmer_count * count(*) / kmers_doc AS occurrence_share
FROM {sql.tf(sql.sample_kmers(21), "sample_id")} GROUP BY sample_id, kmer_count, kmers_doc
"""

APPROX_FREQUENT_KMERS = f"""
SELECT kmers, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_kmers
FROM {sql.read_kmers(21)} GROUP BY kmers QUALIFY 10000 * count_estimate >= total_kmers
"""

COHORT_KMER_CONTRAST = f"""
WITH held AS MATERIALIZED (
    SELECT DISTINCT sample_id, cohort, kmers
    FROM {sql.read_kmers(21)} JOIN read_samples USING (sample_id)
    WHERE cohort IN ('case', 'control')),
cells AS (
    SELECT *, (SELECT count(DISTINCT sample_id) FROM held WHERE cohort = 'case') - a AS b,
        (SELECT count(DISTINCT sample_id) FROM held WHERE cohort = 'control') - c AS d
    FROM (SELECT kmers, count(*) FILTER (cohort = 'case') AS a,
            count(*) FILTER (cohort = 'control') AS c
        FROM held GROUP BY kmers HAVING count(*) >= 2))
SELECT kmers, a AS case_with, b AS case_without, c AS control_with, d AS control_without,
    (a + b + c + d) * pow(a * d - b * c, 2)
        / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square,
    ((a + 0.5) * (d + 0.5))::DOUBLE / ((b + 0.5) * (c + 0.5)) AS odds_ratio
FROM cells
"""
