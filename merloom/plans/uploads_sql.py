"""DuckDB reference queries for the jobs in ``uploads``."""

from merloom.plans import corpus_sql as sql

UPLOAD_VALIDATION = f"""
WITH uploads AS (SELECT DISTINCT * FROM fasta_uploads),
measures AS (
    SELECT upload_id, count(*) FILTER (is_header) AS n_records,
        sum(if(is_header, 0, length(line_text)))::BIGINT AS n_chars,
        sum(if(is_header, 0, len(regexp_extract_all(line_text, '[^A-Za-z*-]'))))::BIGINT AS n_bad,
        arg_min(is_header, line_no) FILTER (line_text <> '') AS opens_with_header
    FROM (SELECT *, starts_with(line_text, '>') AS is_header FROM {sql.file_lines("uploads")})
    GROUP BY upload_id)
SELECT upload_id,
    CASE WHEN NOT {sql.IS_SEQUENCE_FILE} THEN 'skipped_name'
        WHEN file_text IS NULL THEN 'missing'
        WHEN n_chars = 0 THEN 'no_sequence'
        WHEN NOT opens_with_header THEN 'no_header'
        WHEN n_bad > 0 THEN 'bad_characters'
        ELSE 'ok' END AS status,
    n_records, n_chars, n_bad
FROM uploads LEFT JOIN measures USING (upload_id)
"""

UPLOAD_VERSION_DIFF = f"""
WITH versions AS (
    SELECT upload_id, id_file, modified_at, coalesce(held, []) AS held
    FROM {sql.UPLOAD_VERSIONS}
    LEFT JOIN (SELECT upload_id, list(DISTINCT kmers) AS held
        FROM {sql.upload_kmers(sql.UPLOAD_VERSIONS, "upload_id", 12)} GROUP BY ALL)
        USING (upload_id))
SELECT upload_id, id_file, previous_upload_id, len(list_intersect(held, held_before)) AS kept,
    len(held) - kept AS gained, len(held_before) - kept AS lost
FROM (SELECT *, lag(upload_id) OVER history AS previous_upload_id,
        lag(held) OVER history AS held_before
    FROM versions WINDOW history AS (PARTITION BY id_file ORDER BY modified_at, upload_id))
WHERE previous_upload_id IS NOT NULL
"""
