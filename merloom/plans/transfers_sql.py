"""DuckDB reference query for the job in ``transfers``."""

from merloom.plans import corpus_sql as sql

_KMERS = sql.join_labels(
    sql.canonical(sql.sliding_windows(sql.FILE_SEQUENCES, 21)), "taxon_id"
)

TRANSFERRED_SEGMENTS = f"""
WITH found AS MATERIALIZED {_KMERS},
held AS MATERIALIZED (
    SELECT * FROM (SELECT taxon_id, kmers, count(DISTINCT file_id) AS n FROM found GROUP BY ALL)
    JOIN (SELECT taxon_id, count(DISTINCT file_id) AS size FROM found GROUP BY ALL)
        USING (taxon_id)),
hits AS (
    SELECT file_id, donor.taxon_id AS donor_taxon, start_pos AS pos,
        pos - lag(pos) OVER (PARTITION BY file_id, donor.taxon_id ORDER BY pos) AS gap
    FROM found JOIN held own USING (taxon_id, kmers)
    JOIN held donor ON donor.kmers = found.kmers AND donor.taxon_id <> found.taxon_id
    WHERE donor.size >= 3 AND 2 * donor.n >= donor.size AND 10 * (own.n - 1) <= own.size - 1)
SELECT file_id, donor_taxon, min(pos) AS start_pos, max(pos) + 20 AS end_pos, count(*) AS n_hits
FROM (SELECT *, count(*) FILTER (gap > 42) OVER (PARTITION BY file_id, donor_taxon ORDER BY pos)
    AS chain FROM hits)
GROUP BY file_id, donor_taxon, chain HAVING n_hits >= 30
"""
