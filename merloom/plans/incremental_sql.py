"""DuckDB reference query for the table job in ``incremental``."""

from merloom.plans import corpus_sql as sql

TFIDF_REFRESH = f"""
WITH found AS MATERIALIZED (SELECT * FROM {sql.genome_kmers(6)} JOIN genome_files USING (file_id)),
earlier AS (
    SELECT * FROM found WHERE deposited_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
        AND (withdrawn_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') IS NOT TRUE),
later AS (SELECT * FROM found WHERE withdrawn_at IS NULL)
SELECT * FROM {sql.tf_idf("later", "file_id")}
LEFT JOIN (SELECT kmers, idf AS old_idf FROM {sql.idf("earlier", "file_id")}) USING (kmers)
"""
