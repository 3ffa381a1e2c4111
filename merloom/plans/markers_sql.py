"""DuckDB reference queries for the jobs in ``markers``."""

from merloom.plans import corpus_sql as sql

TAXON_MARKER_KMERS = f"""
WITH found AS MATERIALIZED {sql.join_labels(sql.canonical(sql.genome_kmers(21)), "taxon_id")}
SELECT taxon_id, kmers, n_inside, taxon_files,
    (sum(n_inside) OVER (PARTITION BY kmers) - n_inside)::BIGINT AS n_outside,
    (SELECT count(DISTINCT file_id) FROM found) - taxon_files AS other_files
FROM (SELECT taxon_id, kmers, count(DISTINCT file_id) AS n_inside FROM found GROUP BY ALL)
JOIN (SELECT taxon_id, count(DISTINCT file_id) AS taxon_files FROM found GROUP BY ALL)
    USING (taxon_id)
QUALIFY taxon_files >= 3 AND 2 * n_inside >= taxon_files AND 20 * n_outside <= other_files
"""

PRIVATE_REGIONS = f"""
WITH private AS (
    SELECT file_id, start_pos AS pos FROM {sql.canonical(sql.sliding_windows(sql.FILE_SEQUENCES, 21))}
    QUALIFY count(DISTINCT file_id) OVER (PARTITION BY kmers) = 1)
SELECT file_id, min(pos) AS start_pos, max(pos) + 20 AS end_pos, count(*) AS n_kmers
FROM (SELECT *, pos - row_number() OVER (PARTITION BY file_id ORDER BY pos) AS run FROM private)
GROUP BY file_id, run HAVING n_kmers >= 50
"""

SHORTEST_PRIVATE_KMER = f"""
WITH private AS (
    SELECT k, kmers, min(file_id) AS file_id
    FROM {sql.canonical(sql.genome_kmers_by_length(list(range(1, 25))))}
    GROUP BY k, kmers HAVING min(file_id) = max(file_id))
SELECT * FROM (SELECT DISTINCT file_id FROM genome_lines)
LEFT JOIN (SELECT file_id, k AS min_k, count(*) AS n_private, min(kmers) AS first_kmer
    FROM private GROUP BY file_id, k QUALIFY k = min(k) OVER (PARTITION BY file_id)) USING (file_id)
"""

MARKER_PANEL_COVER = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT min(set_name) AS set_name, kmers, list(DISTINCT file_id) AS holders
    FROM {sql.join_labels(sql.canonical(sql.genome_kmers(21)), "set_name")}
    GROUP BY kmers HAVING count(DISTINCT set_name) = 1),
picks AS (
    SELECT DISTINCT set_name, 0 AS pick_no, '' AS kmers, 0::BIGINT AS newly_covered,
        []::BIGINT[] AS detected
    FROM candidates
    UNION ALL
    SELECT set_name, pick_no + 1, c.kmers,
        len(holders) - len(list_intersect(holders, detected)) AS gain,
        list_distinct(detected || holders)
    FROM picks JOIN candidates c USING (set_name)
    WHERE pick_no < 10 AND gain > 0
    QUALIFY row_number() OVER (PARTITION BY set_name ORDER BY gain DESC, c.kmers) = 1)
SELECT set_name, pick_no, kmers, newly_covered, len(detected) AS covered
FROM picks WHERE pick_no > 0
"""

CORE_KMER_CONTIGS = f"""
WITH RECURSIVE found AS MATERIALIZED {sql.join_labels(sql.filter_acgt(sql.genome_kmers(21)), "taxon_id")},
core AS MATERIALIZED (
    SELECT taxon_id, kmers
    FROM (SELECT taxon_id, kmers, count(DISTINCT file_id) AS holders FROM found GROUP BY ALL)
    JOIN (SELECT taxon_id, count(DISTINCT file_id) AS size FROM found GROUP BY ALL) USING (taxon_id)
    WHERE holders >= 2 AND 2 * holders >= size),
links AS MATERIALIZED (
    SELECT u.taxon_id, u.kmers AS kmers, v.kmers AS follower
    FROM core u JOIN core v ON u.taxon_id = v.taxon_id AND u.kmers[2:] = v.kmers[:20]
    QUALIFY count(*) OVER (PARTITION BY u.taxon_id, u.kmers) = 1
        AND count(*) OVER (PARTITION BY u.taxon_id, v.kmers) = 1),
walks AS (
    SELECT taxon_id, kmers AS first_kmer, kmers, kmers AS contig,
        (taxon_id, kmers) NOT IN (SELECT (taxon_id, follower) FROM links) AS is_start
    FROM core
    UNION ALL
    SELECT taxon_id, first_kmer, follower, contig || follower[21], is_start
    FROM walks JOIN links USING (taxon_id, kmers) WHERE is_start OR follower > first_kmer)
SELECT taxon_id, first_kmer, contig, length(contig) - 20 AS n_kmers
FROM walks LEFT JOIN links USING (taxon_id, kmers)
WHERE if(is_start, follower IS NULL, follower = first_kmer)
"""
