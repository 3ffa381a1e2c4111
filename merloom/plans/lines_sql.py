"""DuckDB reference queries for the jobs in ``lines``."""

from merloom.plans import corpus_sql as sql

GENOME_CLEAN_LINES = f"""
SELECT file_id, line_no, line AS clean_text, row_number() OVER in_file AS sep_no,
    CASE WHEN NOT starts_with(line_text, '>')
        THEN count(*) FILTER (NOT starts_with(line_text, '>')) OVER in_file END AS drop_no
FROM {sql.lines_with_separators("genome_lines")}
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
"""

ADJACENT_LINE_PAIRS = f"""
SELECT file_id, pair_no, line || next_line AS pair_text, length(next_line)::INT AS second_len,
    right(line, 11) || left(next_line, 11) AS bridge_text
FROM (SELECT *, row_number() OVER in_file AS pair_no, lead(line) OVER in_file AS next_line
    FROM {sql.sequence_lines("genome_lines")}
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no))
WHERE next_line IS NOT NULL
"""

DOCUMENT_SIZES = f"""
WITH kept AS (
    SELECT *, 'drop' AS header_mode FROM {sql.sequence_lines("genome_lines")}
    UNION ALL SELECT *, 'sep' FROM {sql.lines_with_separators("genome_lines")}),
items AS (
    SELECT file_id, unnest(['drop', 'sep']) AS header_mode, 'file' AS item FROM genome_lines
    UNION ALL SELECT file_id, header_mode, 'line' FROM kept
    UNION ALL SELECT file_id, header_mode, if(is_bridge, 'bridge', 'simple')
    FROM {sql.line_kmers("kept", "file_id, header_mode", 21)})
SELECT file_id, header_mode, count(*) FILTER (item = 'line') AS num_line,
    count(*) FILTER (item = 'simple') AS simple_size,
    count(*) FILTER (item = 'bridge') AS bridge_size, simple_size + bridge_size AS kmers_doc
FROM items GROUP BY file_id, header_mode
"""

FASTA_RECORD_TABLE = rf"""
SELECT file_id, record_no, regexp_extract(header, '^>([^ \t]*)', 1) AS record_name, n_lines,
    length(seq) AS seq_length, len(regexp_extract_all(seq, '[nN]')) AS n_unknown,
    len(regexp_extract_all(seq, '[cgCG]'))
        / nullif(len(regexp_extract_all(seq, '[acgtACGT]')), 0) AS gc_fraction
FROM (SELECT file_id, record_no, max(line_text) FILTER (is_header) AS header,
        count(*) FILTER (NOT is_header) AS n_lines,
        string_agg(if(is_header, '', line_text), '') AS seq
    FROM (SELECT *, starts_with(line_text, '>') AS is_header FROM {sql.RECORD_LINES})
    WHERE line_text <> '' GROUP BY ALL)
"""
