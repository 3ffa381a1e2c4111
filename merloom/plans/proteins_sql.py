"""DuckDB reference queries for the jobs in ``proteins`` that do not depend on a hash function."""

from merloom.plans import corpus_sql as sql

PROTEIN_KMER_POSITIONS = (
    f"SELECT protein_id, start_pos, kmers FROM {sql.protein_kmers(5)}"
)

PROTEIN_FAMILY_TOP_KMERS = f"""
WITH found AS (SELECT * FROM {sql.protein_kmers(4)} WHERE family_name IS NOT NULL)
SELECT family_name, (row_number() OVER (
        PARTITION BY family_name ORDER BY round(kmer_count * idf, 6) DESC, kmers))::INT AS rank_no,
    kmers, kmer_count, n_proteins, tf_idf
FROM {sql.tf_idf("found", "family_name")}
JOIN (SELECT family_name, kmers, count(DISTINCT protein_id) AS n_proteins FROM found GROUP BY ALL)
    USING (family_name, kmers)
QUALIFY rank_no <= 50
"""
