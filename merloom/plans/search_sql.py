"""DuckDB reference query for the job in ``search``."""

from merloom.plans import corpus_sql as sql

UPLOAD_GENOME_SEARCH = f"""
WITH uploads AS (SELECT DISTINCT upload_id, file_text FROM fasta_uploads),
queries AS (
    SELECT *, count(*) OVER (PARTITION BY upload_id) AS size
    FROM {sql.tf(sql.canonical(sql.upload_kmers("uploads", "upload_id", 21)), "upload_id")}),
matches AS (
    SELECT upload_id, file_id, count(*) AS shared_kmers, sum(q.tf * g.idf) AS score
    FROM queries q JOIN {sql.tf_idf(sql.canonical(sql.genome_kmers(21)), "file_id")} g USING (kmers)
    GROUP BY upload_id, file_id, size HAVING 5 * shared_kmers >= size)
SELECT upload_id, (row_number() OVER (
        PARTITION BY upload_id ORDER BY round(score, 6) DESC, file_id))::INT AS rank_no,
    file_id, shared_kmers, score
FROM matches QUALIFY rank_no <= 3
"""
