"""DuckDB reference queries for the jobs in ``taxonomy``."""

from merloom.plans import corpus_sql as sql

_LINEAGES_CTE = """lineages AS (
    SELECT taxon_id, taxon_id AS ancestor, parent_id FROM taxa
    UNION
    SELECT l.taxon_id, t.taxon_id, t.parent_id
    FROM lineages l JOIN taxa t ON t.taxon_id = l.parent_id)"""

TAXON_TREE_TFIDF = f"""
WITH RECURSIVE {_LINEAGES_CTE},
pooled AS (
    SELECT ancestor, parent_id, kmers, sum(kmer_count)::BIGINT AS kmer_count
    FROM {sql.counts(sql.join_labels(sql.canonical(sql.genome_kmers(7)), "taxon_id"), "taxon_id")}
    JOIN lineages USING (taxon_id) GROUP BY ALL)
SELECT ancestor AS taxon_id, kmers, kmer_count, tf,
    count(*) OVER (PARTITION BY parent_id, kmers) AS count_shared,
    count(DISTINCT ancestor) OVER (PARTITION BY parent_id) AS n_docs,
    tf * ln(n_docs / count_shared) AS tf_idf
FROM {sql.add_tf("pooled", "ancestor")}
"""

KMER_COMMON_TAXON = f"""
WITH RECURSIVE {_LINEAGES_CTE},
held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY kmers) AS n_files
    FROM (SELECT DISTINCT file_id, taxon_id, kmers
        FROM {sql.join_labels(sql.canonical(sql.genome_kmers(21)), "taxon_id")}
        SEMI JOIN taxa USING (taxon_id))),
lowest AS (
    SELECT kmers, ancestor AS taxon_id
    FROM held JOIN lineages USING (taxon_id)
    JOIN (SELECT taxon_id AS ancestor, count(*) AS depth FROM lineages GROUP BY taxon_id)
        USING (ancestor)
    GROUP BY kmers, n_files, ancestor, depth HAVING count(*) = n_files
    QUALIFY row_number() OVER (PARTITION BY kmers ORDER BY depth DESC, ancestor) = 1)
SELECT kmers, n_files, taxon_id, taxon_rank
FROM (SELECT DISTINCT kmers, n_files FROM held)
LEFT JOIN lowest USING (kmers) LEFT JOIN taxa USING (taxon_id)
"""

TAXON_DISTANCE_MATRIX = f"""
WITH profiles AS MATERIALIZED
    {sql.tf(sql.join_labels(sql.canonical(sql.genome_kmers(6)), "taxon_id"), "taxon_id")},
filled AS (
    SELECT taxon_id, kmers, coalesce(tf, 0) AS tf
    FROM (SELECT taxon_id, unnest((SELECT list(DISTINCT kmers) FROM profiles)) AS kmers
        FROM (SELECT DISTINCT taxon_id FROM profiles))
    LEFT JOIN profiles USING (taxon_id, kmers))
SELECT taxon_a, taxon_b, sum(p * q) / sqrt(sum(p * p) * sum(q * q)) AS cosine,
    sqrt(sum((p - q) * (p - q))) AS euclidean,
    sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2
        AS js_divergence
FROM (SELECT taxon_id AS taxon_a, kmers, tf AS p FROM filled)
JOIN (SELECT taxon_id AS taxon_b, kmers, tf AS q FROM filled) USING (kmers)
WHERE taxon_a < taxon_b GROUP BY ALL
"""
