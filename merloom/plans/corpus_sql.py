"""DuckDB subqueries shared by the ``*_sql`` modules. They favour readability over performance."""


def sequence_lines(source: str) -> str:
    """Select the non-empty, non-header rows, adding the lowercased text as ``line``."""
    return f"""(SELECT *, lower(line_text) AS line FROM {source}
        WHERE line_text <> '' AND NOT starts_with(line_text, '>'))"""


def lines_with_separators(source: str) -> str:
    """Select lines like ``sequence_lines``, but keep each header as a ``*`` separator line."""
    return f"""(SELECT *, if(starts_with(line_text, '>'), '*', lower(line_text)) AS line
        FROM {source} WHERE line_text <> '')"""


def file_lines(source: str) -> str:
    """Split each ``file_text`` in ``source`` into one row per physical line."""
    return rf"""(SELECT * EXCLUDE (parts), unnest(parts) AS line_text,
            generate_subscripts(parts, 1) AS line_no, len(parts) AS n_parts
        FROM (SELECT * EXCLUDE (file_text), regexp_split_to_array(
                regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r\n|\n|\r') AS parts
            FROM {source}))"""


def sliding_windows(source: str, k: int | str) -> str:
    """Extract every length-``k`` substring of ``seq`` as ``kmers``, with its ``start_pos``."""
    return f"""(SELECT * EXCLUDE (seq), substring(seq, start_pos, {k}) AS kmers
        FROM (SELECT *, unnest(range(1, length(seq) - {k} + 2)) AS start_pos FROM {source}))"""


def line_kmers(lines: str, keys: str, k: int | str, order_by: str = "line_no") -> str:
    """Extract the k-mer occurrences within each line and across each line break."""
    segments = f"""(SELECT {keys}, unnest([false, true]) AS is_bridge,
            unnest([line, right(line, {k} - 1) || left(next_line, {k} - 1)]) AS seq
        FROM (SELECT *, lead(line) OVER (PARTITION BY {keys} ORDER BY {order_by}) AS next_line
            FROM {lines}))"""
    return sliding_windows(segments, k)


def filter_acgt(source: str) -> str:
    """Keep the rows whose k-mer contains only a, c, g and t."""
    return f"(SELECT * FROM {source} WHERE regexp_full_match(kmers, '[acgt]+'))"


def reverse_complement(expr: str) -> str:
    """Return a SQL expression for the reverse complement of ``expr``."""
    return f"reverse(translate({expr}, 'acgt', 'tgca'))"


def canonical(source: str) -> str:
    """Keep ACGT-only k-mers, replacing each with the lesser of it and its reverse complement."""
    return f"""(SELECT * REPLACE (least(kmers, {reverse_complement("kmers")}) AS kmers)
        FROM {filter_acgt(source)})"""


def counts(source: str, keys: str) -> str:
    """Count the occurrences of each k-mer per document."""
    return f"(SELECT {keys}, kmers, count(*) AS kmer_count FROM {source} GROUP BY ALL)"


def add_tf(source: str, keys: str) -> str:
    """Add the document total ``kmers_doc`` and the term frequency ``tf`` to k-mer counts."""
    return f"""(SELECT *, kmer_count / kmers_doc AS tf
        FROM (SELECT *, (sum(kmer_count) OVER (PARTITION BY {keys}))::BIGINT AS kmers_doc
            FROM {source}))"""


def tf(source: str, keys: str) -> str:
    """Compute term frequencies from k-mer occurrences."""
    return add_tf(counts(source, keys), keys)


def tf_idf(source: str, keys: str, idf_expr: str = "ln(n_docs / count_shared)") -> str:
    """Compute the TF-IDF table from k-mer occurrences."""
    return f"""(WITH frequencies AS MATERIALIZED {tf(source, keys)}
        SELECT *, {idf_expr} AS idf, tf * ({idf_expr}) AS tf_idf
        FROM (SELECT *, count(*) OVER (PARTITION BY kmers) AS count_shared,
                (SELECT count(DISTINCT ({keys})) FROM frequencies) AS n_docs
            FROM frequencies))"""


def idf(source: str, keys: str) -> str:
    """Compute the IDF table from k-mer occurrences."""
    return f"(SELECT DISTINCT kmers, count_shared, n_docs, idf FROM {tf_idf(source, keys)})"


def join_labels(source: str, label_col: str) -> str:
    """Join the catalogue column ``label_col`` onto ``source``, dropping unlabelled files."""
    return f"""(SELECT s.*, f.{label_col} FROM {source} s JOIN genome_files f USING (file_id)
        WHERE f.{label_col} IS NOT NULL)"""


def genome_kmers(k: int) -> str:
    """Extract the line-wise k-mer occurrences of every genome file."""
    return line_kmers(sequence_lines("genome_lines"), "file_id", k)


def genome_kmers_by_length(lengths: list[int]) -> str:
    """Extract k-mers like ``genome_kmers`` for each of ``lengths``, adding a ``k`` column."""
    lines = sequence_lines(f"(SELECT *, unnest({lengths}) AS k FROM genome_lines)")
    return line_kmers(lines, "file_id, k", "k")


def upload_kmers(uploads: str, keys: str, k: int) -> str:
    """Extract the line-wise k-mer occurrences of uploaded files."""
    return line_kmers(sequence_lines(file_lines(uploads)), keys, k)


def read_kmers(k: int) -> str:
    """Extract the canonical k-mer occurrences of every distinct read."""
    reads = """(SELECT DISTINCT read_id, sample_id, received_at, lower(bases) AS seq
        FROM sample_reads)"""
    return canonical(sliding_windows(reads, k))


def sample_kmers(k: int) -> str:
    """Filter ``read_kmers`` to the reads that have a non-null ``sample_id``."""
    return f"(SELECT * FROM {read_kmers(k)} WHERE sample_id IS NOT NULL)"


def protein_kmers(k: int) -> str:
    """Extract the k-mer occurrences of every protein, excluding those with a stop symbol."""
    proteins = (
        "(SELECT protein_id, family_name, lower(residues) AS seq FROM protein_records)"
    )
    return (
        f"(SELECT * FROM {sliding_windows(proteins, k)} WHERE NOT contains(kmers, '*'))"
    )


RECORD_LINES = """(SELECT *, count(*) FILTER (starts_with(line_text, '>'))
        OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
    FROM genome_lines)"""

RECORD_SEQUENCES = f"""(SELECT file_id, record_no, string_agg(line, '' ORDER BY line_no) AS seq
    FROM {sequence_lines(RECORD_LINES)} GROUP BY ALL)"""

FILE_SEQUENCES = f"""(SELECT file_id, string_agg(line, '' ORDER BY line_no) AS seq
    FROM {sequence_lines("genome_lines")} GROUP BY ALL)"""

IS_SEQUENCE_FILE = r"regexp_full_match(file_path, '[^._/][^/]*\.(fa|fasta)')"

UPLOAD_VERSIONS = f"""(SELECT DISTINCT *, split_part(file_path, '.', 1) AS id_file
    FROM fasta_uploads WHERE file_text IS NOT NULL AND {IS_SEQUENCE_FILE})"""

CURRENT_UPLOADS = f"""(SELECT * FROM {UPLOAD_VERSIONS}
    QUALIFY 1 = row_number()
        OVER (PARTITION BY id_file ORDER BY modified_at DESC, upload_id DESC))"""

USABLE_PROBES = f"""(SELECT probe_id, lower(bases) AS forward,
        {reverse_complement("lower(bases)")} AS backward
    FROM probe_panel WHERE regexp_full_match(lower(bases), '[acgt]+'))"""
