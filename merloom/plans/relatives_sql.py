"""DuckDB reference queries for the exact jobs in ``relatives``."""

from merloom.plans import corpus_sql as sql

_GENOME_KMERS = sql.canonical(sql.genome_kmers(21))

GENOME_OVERLAPS = f"""
WITH held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, kmers FROM {_GENOME_KMERS}))
SELECT a.file_id AS file_a, b.file_id AS file_b, a.size AS kmers_a, b.size AS kmers_b,
    count(*) AS shared_kmers, shared_kmers / (kmers_a + kmers_b - shared_kmers) AS jaccard
FROM held a JOIN held b USING (kmers) WHERE a.file_id < b.file_id
GROUP BY file_a, file_b, kmers_a, kmers_b
"""

GENOME_JACCARD_PAIRS = f"""
SELECT *, ln((1 + jaccard) / (2 * jaccard)) / 21 AS divergence
FROM ({GENOME_OVERLAPS}) WHERE jaccard >= 0.5
"""

GENOME_COSINE_PAIRS = f"""
WITH entries AS MATERIALIZED (
    SELECT file_id, kmers,
        tf_idf / nullif(sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY file_id)), 0) AS weight
    FROM {sql.tf_idf(_GENOME_KMERS, "file_id")})
SELECT a.file_id AS file_a, b.file_id AS file_b, sum(a.weight * b.weight) AS cosine,
    count(*) AS shared_kmers
FROM entries a JOIN entries b USING (kmers) WHERE a.file_id < b.file_id
GROUP BY ALL HAVING cosine >= 0.5
"""

STRAIN_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([file_a, file_b]) AS other, unnest([file_b, file_a]) AS neighbour
    FROM ({GENOME_JACCARD_PAIRS})),
reached AS (
    SELECT DISTINCT file_id, file_id AS other FROM genome_lines
    UNION
    SELECT file_id, neighbour FROM reached JOIN links USING (other))
SELECT file_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    first(file_id) OVER (PARTITION BY cluster_id ORDER BY size DESC NULLS LAST, file_id)
        AS representative_id
FROM (SELECT file_id, min(other) AS cluster_id FROM reached GROUP BY file_id)
LEFT JOIN (SELECT file_id, count(DISTINCT kmers) AS size FROM {_GENOME_KMERS} GROUP BY file_id)
    USING (file_id)
"""

SUSPECT_TAXON_LABELS = f"""
WITH labelled AS MATERIALIZED {sql.join_labels(f"({STRAIN_CLUSTERS})", "taxon_id")}
SELECT file_id, cluster_id, taxon_id AS submitted_taxon, majority_taxon, n_majority, n_labelled
FROM labelled
JOIN (SELECT cluster_id, taxon_id AS majority_taxon, count(*) AS n_majority
    FROM labelled GROUP BY ALL) USING (cluster_id)
JOIN (SELECT cluster_id, count(*) AS n_labelled FROM labelled GROUP BY ALL) USING (cluster_id)
WHERE 2 * n_majority > n_labelled AND taxon_id <> majority_taxon
"""

_ALL_LINES = sql.sequence_lines("""(FROM genome_lines
    UNION ALL FROM small_genome_lines ANTI JOIN genome_lines USING (file_id))""")

GENOME_CONTAINMENT_PAIRS = f"""
WITH held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, kmers
        FROM {sql.canonical(sql.line_kmers(_ALL_LINES, "file_id", 21))}))
SELECT a.file_id AS inner_id, b.file_id AS outer_id, a.size AS kmers_inner, b.size AS kmers_outer,
    count(*) AS shared_kmers, shared_kmers / kmers_inner AS containment
FROM held a JOIN held b USING (kmers) WHERE b.size > 2 * a.size
GROUP BY inner_id, outer_id, kmers_inner, kmers_outer
HAVING containment >= 0.5 AND shared_kmers >= 100
"""
