"""DuckDB reference queries for the jobs in ``counting``."""

from merloom.plans import corpus_sql as sql

GENOME_RECORD_COUNTS = f"""
SELECT file_id, kmers, count(*) AS kmer_count
FROM {sql.line_kmers(sql.lines_with_separators("genome_lines"), "file_id", 6)}
WHERE NOT contains(kmers, '*') GROUP BY ALL
"""

KMER_COUNTS_BY_ORIGIN = f"""
SELECT file_id, kmers, count(*) FILTER (NOT is_bridge) AS simple_count,
    count(*) FILTER (is_bridge) AS bridge_count, count(*) AS kmer_count
FROM {sql.genome_kmers(5)} GROUP BY ALL
"""

KMER_COUNT_RANGE = f"""
SELECT * FROM {sql.counts(sql.genome_kmers_by_length([1, 2, 3, 4, 5]), "file_id, k")}
"""

LINE_WRAP_DIFFERENCES = f"""
SELECT file_id, kmers, coalesce(l.kmer_count, 0) AS line_count,
    coalesce(r.kmer_count, 0) AS record_count
FROM {sql.counts(sql.genome_kmers(21), "file_id")} l
FULL JOIN {sql.counts(sql.sliding_windows(sql.RECORD_SEQUENCES, 21), "file_id")} r USING (file_id, kmers)
WHERE line_count <> record_count
"""
