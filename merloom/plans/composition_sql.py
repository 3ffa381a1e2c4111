"""DuckDB reference queries for the jobs in ``composition``."""

from merloom.plans import corpus_sql as sql

WINDOW_COMPOSITION_SCAN = f"""
WITH stretches AS (
    SELECT file_id, window_start, substring(seq, window_start, 1000) AS seq
    FROM (SELECT *, unnest(range(1, length(seq) - 998, 1000)) AS window_start
        FROM {sql.FILE_SEQUENCES})),
found AS MATERIALIZED {sql.filter_acgt(sql.sliding_windows("stretches", 4))},
sized AS (
    SELECT file_id, window_start, count(*) AS n_kmers FROM found GROUP BY file_id, window_start
    QUALIFY count(*) OVER (PARTITION BY file_id) >= 2)
SELECT file_id, window_start AS start_pos, n_kmers,
    sum(abs(coalesce(own.tf, 0) - pooled.tf)) / 2 AS distance
FROM sized
JOIN {sql.tf("found", "file_id")} pooled USING (file_id)
LEFT JOIN {sql.tf("found", "file_id, window_start")} own USING (file_id, window_start, kmers)
GROUP BY ALL
"""

KMER_OVERREPRESENTATION = f"""
WITH words AS MATERIALIZED {sql.counts(sql.filter_acgt(sql.genome_kmers_by_length([2, 3, 4])), "file_id")}
SELECT w.file_id, w.kmers, w.kmer_count, p.kmer_count * s.kmer_count / m.kmer_count AS expected,
    w.kmer_count / expected AS ratio
FROM words w
JOIN words p ON p.file_id = w.file_id AND p.kmers = w.kmers[1:3]
JOIN words s ON s.file_id = w.file_id AND s.kmers = w.kmers[2:4]
JOIN words m ON m.file_id = w.file_id AND m.kmers = w.kmers[2:3]
WHERE length(w.kmers) = 4
"""

PROBE_HITS = f"""
WITH probes AS {sql.USABLE_PROBES},
records AS (
    SELECT *, unnest((SELECT list(DISTINCT length(forward)) FROM probes)) AS k
    FROM {sql.RECORD_SEQUENCES})
SELECT file_id, probe_id, count(*) FILTER (NOT is_reverse) AS forward_hits,
    count(*) FILTER (is_reverse) AS reverse_hits
FROM {sql.sliding_windows("records", "k")}
JOIN (SELECT probe_id, unnest([forward, backward]) AS kmers, unnest([false, true]) AS is_reverse
    FROM probes) USING (kmers)
GROUP BY ALL
"""
