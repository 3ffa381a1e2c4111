"""DuckDB reference query for the job in ``correction``."""

from merloom.plans import corpus_sql as sql

READ_ERROR_CORRECTION = f"""
WITH reads AS (SELECT DISTINCT read_id, sample_id, lower(bases) AS bases FROM sample_reads),
found AS MATERIALIZED {sql.sample_kmers(21)},
solid AS MATERIALIZED (SELECT sample_id, kmers FROM found GROUP BY ALL HAVING count(*) >= 3),
places AS (SELECT *, unnest(range(1, length(bases) + 1)) AS pos FROM reads),
variants AS (
    SELECT read_id, sample_id, pos, base,
        bases[greatest(pos - 20, 1):pos - 1] || base || bases[pos + 1:pos + 20] AS seq,
        length(seq) - 20 AS n_windows
    FROM (SELECT *, unnest(['a', 'c', 'g', 't']) AS base FROM places ANTI JOIN (
        SELECT read_id, unnest(range(start_pos, start_pos + 21)) AS pos
        FROM found JOIN solid USING (sample_id, kmers)) USING (read_id, pos))),
fixes AS (
    SELECT read_id, pos, base
    FROM {sql.canonical(sql.sliding_windows("variants", 21))} JOIN solid USING (sample_id, kmers)
    GROUP BY read_id, pos, base, n_windows HAVING count(*) = n_windows
    QUALIFY count(*) OVER (PARTITION BY read_id, pos) = 1)
SELECT read_id, sample_id, coalesce(mended, bases) AS corrected_bases,
    coalesce(n_fixes, 0) AS n_corrected
FROM reads LEFT JOIN (
    SELECT read_id, string_agg(coalesce(base, bases[pos]), '' ORDER BY pos) AS mended,
        count(base) AS n_fixes
    FROM places LEFT JOIN fixes USING (read_id, pos) GROUP BY read_id) USING (read_id)
"""
