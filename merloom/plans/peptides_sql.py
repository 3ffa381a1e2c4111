"""DuckDB reference query for the job in ``peptides``."""

CONSERVED_PEPTIDES = """
WITH RECURSIVE members AS (
    SELECT family_name, protein_id, lower(residues) AS seq,
        count(*) OVER (PARTITION BY family_name) AS family_size
    FROM protein_records WHERE family_name IS NOT NULL AND residues <> ''),
places AS (
    SELECT protein_id, unnest(range(1, length(seq) + 1)) AS start_pos, 4 AS size, '' AS peptide,
        0::BIGINT AS n_proteins
    FROM members
    UNION ALL
    SELECT protein_id, start_pos, size + 1, longer,
        count(DISTINCT protein_id) OVER (PARTITION BY family_name, longer) AS holders
    FROM (SELECT *, substring(seq, start_pos, size + 1) AS longer
        FROM places JOIN members USING (protein_id))
    WHERE length(longer) = size + 1 AND NOT contains(longer, '*')
    QUALIFY holders >= 3 AND 10 * holders >= family_size),
conserved AS (
    SELECT DISTINCT family_name, peptide, n_proteins, family_size
    FROM places JOIN members USING (protein_id) WHERE size >= 5)
SELECT * FROM conserved
ANTI JOIN (SELECT family_name, unnest([peptide[2:], peptide[:-2]]) AS peptide FROM conserved)
    USING (family_name, peptide)
"""
