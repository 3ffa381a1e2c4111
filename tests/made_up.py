"""Small input tables for tests. All sequences, names and data quality issues are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from merloom.operators.segments import SEGMENT_STEP
from merloom.sources.tables import SCHEMAS
from tests.brute_force import reverse_complement, sliding_windows

Tables = dict[str, list[tuple]]

AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"
ADAPTER = "agatcggaagagcacacgtctgaac"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def random_sequence(rng: Random, length: int, alphabet: str = "acgt") -> str:
    return "".join(rng.choices(alphabet, k=length))


def mutate_sequence(
    rng: Random, sequence: str, n_substitutions: int, alphabet: str = "acgt"
) -> str:
    result = list(sequence)
    for position in rng.sample(range(len(result)), n_substitutions):
        result[position] = rng.choice(alphabet.replace(result[position], ""))
    return "".join(result)


def wrapped(sequence: str, width: int = 60) -> list[str]:
    return [sequence[start : start + width] for start in range(0, len(sequence), width)]


def to_line_rows(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_tables() -> Tables:
    """Build all input tables with their rows in random order."""
    rng = Random(7)
    conserved = random_sequence(rng, 90)
    species = [
        random_sequence(rng, 1100, alphabet)
        + conserved
        + random_sequence(rng, 1100, alphabet)
        for alphabet in ("acgt", "aacgtt", "accggt")
    ]
    tables = {
        "genome_lines": _make_genome_lines(rng, species),
        "genome_files": _make_genome_files(rng),
        "fasta_uploads": _make_uploads(rng, species, conserved),
        "saved_tf": _make_saved_tf(rng),
        "sample_reads": _make_reads(rng, species),
        "read_samples": [
            *(
                (sample_id, "tube", ("case", "control")[sample_id % 2])
                for sample_id in range(1, 11)
            ),
            (11, None, None),
            (12, "tube", "Case"),
            (99, "no reads", "case"),
        ],
        "protein_records": _make_proteins(rng),
        "taxa": [
            (1, None, "root", "Omnia"),
            (2, 1, "phylum", "Fictophyta"),
            (3, 2, "genus", "Exemplum"),
            (10, 3, "species", "Exemplum primum"),
            (11, 3, "species", "Exemplum alterum"),
            (12, 1, "species", "Solum remotum"),
            (20, None, "root", "Alia"),
            (21, 404, "species", "Orbum"),
        ],
        "probe_panel": [
            (1, "shared", "marker", conserved[:32].upper()),
            (2, "site", "site", "GAATTC"),
            (3, "site", None, "gaattc"),
            (4, "adapter", "adapter", ADAPTER),
            (5, "run", "repeat", "AAAAAAA"),
            (6, "unknown base", "marker", "ACGNAC"),
            (7, "blank", "marker", "ACGTAC "),
            (8, "empty", "control", ""),
            (9, "missing", "control", None),
        ],
        "documents": [
            (1, "Über allen\r\nGipfeln\n\n> quoted\nist Ruh", "poems"),
            (9000, "a\rb\nRuh 🧬 ", "poems"),
            (3, None, "poems"),
            (4, "", "poems"),
            (5, "same text", "notes"),
            (6, "same text", "notes"),
            (7, "no source", None),
            (8, "ab", "short"),
        ],
    }
    _add_shared_sequence_genomes(tables, rng, species)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_shared_sequence_genomes(
    tables: Tables, rng: Random, species: list[str]
) -> None:
    """Add a mislabelled genome, a chimeric genome and short fragments of other genomes."""
    chimera = species[1][100:200] + random_sequence(rng, 300) + species[2][1500:1600]
    tables["genome_lines"] += to_line_rows(
        {31: wrapped(species[0]), 32: wrapped(chimera)}
    )
    tables["genome_files"] += [(31, "G31.fa", None, 12, timestamp_for_day(9), None)]
    tables["genome_files"] += [(32, "G32.fa", None, 20, timestamp_for_day(9), None)]
    fragments = [
        species[0][:300],
        reverse_complement(species[1][500:700]),
        species[2][:110],
    ]
    small_genomes = {
        2**33 + i: wrapped(fragment)
        for i, fragment in enumerate(fragments + fragments[:1])
    }
    tables["small_genome_lines"] = to_line_rows(
        {**small_genomes, 25: wrapped(species[0][:400])}
    )


def _make_genome_lines(rng: Random, species: list[str]) -> list[tuple]:
    files = {}
    for i in range(12):
        strain = mutate_sequence(rng, species[i % 3], 3 * (i // 3))
        files[i + 1] = [
            ">one x",
            *wrapped(strain[:1500].upper()),
            ">two",
            strain[1500:],
        ]
    contig = random_sequence(rng, 900)
    repeat_unit = random_sequence(rng, 30)
    files |= {
        13: files[1],
        14: [">other strand", *wrapped(reverse_complement(species[1]), 75)],
        15: wrapped(contig[:600]),
        16: wrapped(contig[150:750]),
        17: wrapped(contig[300:]),
        18: [
            random_sequence(rng, SEGMENT_STEP + extra)
            for extra in (0, 1, 20, 21, SEGMENT_STEP + 5)
        ],
        19: [">only", ">headers\tand a tab", ">"],
        20: ["", ""],
        21: [
            "ac",
            "g",
            "",
            "ta",
            ">r",
            ">r",
            "ACGTNNNNNNNNAC*GT-U ",
            " >indented",
            "   ",
        ],
        22: [
            ";Über 🧬 ΑΩ",
            *wrapped(species[0][:70], 7),
            ">r",
            species[0][70:120],
            "a" * 200,
        ],
        23: [repeat_unit * 3],
        24: [repeat_unit * 4],
        25: ["acg"],
        -26: wrapped(random_sequence(rng, 150)),
    }
    rows = []
    for file_id, lines in files.items():
        steps = rng.choices([1, 2, 5000, 2**30], [30, 2, 2, 1], k=len(lines))
        line_numbers = (offset - 3 for offset in accumulate(steps))
        rows += [(file_id, *line) for line in zip(line_numbers, lines, strict=True)]
    return rows


def _make_genome_files(rng: Random) -> list[tuple]:
    set_names = ("reference_panel", "soil/2024", "Soil")
    labels = {i + 1: (set_names[i % 3], 10 + i % 3) for i in range(14)}
    labels |= {15: ("Soil", 3), 16: ("0010", 20), 17: (None, None), 18: ("Soil", 999)}
    labels |= {
        19: ("empty", 10),
        21: ("0010", None),
        23: ("0010", 21),
        24: ("0010", 21),
    }
    labels |= {25: (None, 12), -26: ("Soil", 1), 77: ("no lines", 10)}
    file_names = {
        2: "G1.2.fa",
        3: "G1.3.fa",
        19: "G4.2.fa",
        5: ".fa",
        6: "0010.fa",
        7: "a b+%41.fa",
    }
    deposit_days = {
        1: 20,
        2: 200,
        3: 200,
        4: 30,
        19: 300,
        8: 182,
        9: 10,
        10: 10,
        11: 10,
    }
    withdrawal_times = {
        9: timestamp_for_day(100),
        10: timestamp_for_day(182),
        11: timestamp_for_day(250),
    }
    return [
        (
            file_id,
            file_names.get(file_id, f"G{file_id}.1.fa"),
            *label,
            timestamp_for_day(deposit_days.get(file_id, rng.uniform(0, 365))),
            withdrawal_times.get(file_id),
        )
        for file_id, label in labels.items()
    ]


def _make_uploads(rng: Random, species: list[str], conserved: str) -> list[tuple]:
    def to_fasta(sequence: str, line_end: str = "\n") -> str:
        return line_end.join([">gene", *wrapped(sequence, 50), ""])

    gene = species[0][200:500]
    files = [
        ("a.fa", 5, to_fasta(gene)),
        ("b.fasta", 1, "\ufeff" + to_fasta(species[1][:200].upper(), "\r\n")),
        ("emptied.fa", 1, to_fasta(species[2][:100])),
        ("0010.fa", 1, to_fasta(conserved, "\r")),
        ("37e3.fa", 1, species[2][1000:1300]),
        ("a b+%41.fa", 1, ">one\nAC\nG\n\nTAC*GTACGTAC\n>two\nACGTNACGT 🧬\n\n"),
        ("a.v2.fa", 9, to_fasta(mutate_sequence(rng, gene, 4))),
        ("failed.fa", 1, None),
        ("b.fasta", 7, None),
        ("headers.fa", 1, ">one\n>two"),
        ("page.fa", 1, "<html>made-up error page</html>"),
        ("a.fa", 2, to_fasta(gene[:100])),
        ("emptied.2.fa", 3, ""),
        ("chr1:100-200.fa", 1, to_fasta(gene[100:200])),
        ("tie.fa", 4, to_fasta(gene[:80])),
        ("tie.fa", 4, to_fasta(random_sequence(rng, 80))),
        (
            "long.fa",
            1,
            to_fasta(species[1][:60])
            + random_sequence(rng, SEGMENT_STEP + 3)
            + "\nacgtacgt",
        ),
        *(
            (path, 1, to_fasta(gene))
            for path in ("c.FA", "c.txt", "sub/c.fa", ".c.fa", "_c.fa", "fa")
        ),
    ]
    rows = [
        (upload_id, path, timestamp_for_day(day), text)
        for upload_id, (path, day, text) in enumerate(files)
    ]
    return rows + rows[::4]


def _make_saved_tf(rng: Random) -> list[tuple]:
    def make_dataset(
        folder: str, document: str, k: int = 5, sign: int = 1
    ) -> list[tuple]:
        kmers = sorted(set(sliding_windows(random_sequence(rng, 40, "ac"), k)))
        counts = [rng.randint(1, 9) for _ in kmers]
        total = sign * sum(counts)
        return [
            (folder, kmer, count, document, total, count / total)
            for kmer, count in zip(kmers, counts, strict=True)
        ]

    retried_rows = make_dataset("b_cds", "b_cds")
    return [
        *make_dataset("a_cds", "a_cds"),
        *make_dataset("a_cds_bak", "a_cds"),
        *retried_rows,
        *retried_rows[:5],
        *make_dataset("c_utr", "c_utr")[3:],
        *make_dataset("d_utr", "d_utr", k=4),
        *make_dataset("e_wgs", "e_wgs", sign=-1),
        *make_dataset("007", "007"),
        ("f_", "aaaaa", 0, "f_", None, None),
        ("f_", "ccccc", 2**31 - 1, "f_", 0, float("nan")),
        ("fXcds", "ccccc", 2**31 - 1, "fXcds", 2**31 - 1, 1.0),
    ]


def _make_reads(rng: Random, species: list[str]) -> list[tuple]:
    def simulate_read(sample_id: int | None) -> str:
        start = rng.randrange(1040, 1160)
        bases = mutate_sequence(
            rng, species[(sample_id or 0) % 3][start:][:70], rng.randint(0, 1)
        )
        bases += rng.choice(["", "", ADAPTER, "n" + "g" * 30])
        return (reverse_complement(bases) if rng.random() < 0.5 else bases).upper()

    sample_ids = rng.choices([None, *range(1, 14)], k=200)
    reads = [(sample_id, simulate_read(sample_id)) for sample_id in sample_ids]
    reads += [
        (1, None),
        (2, ""),
        (14, "ACG"),
        (3, species[0] * 2),
        (4, species[2][:600]),
    ]
    reads += [(5, "a" * 60 + species[0][100:120] + "a" * 25), (6, reads[0][1])]
    rows = []
    for read_id, (sample_id, bases) in enumerate(reads):
        sequenced_at = timestamp_for_day(61 + rng.random() / 4)
        delay = timedelta(hours=rng.choice([0, 0.1, 0.2, 3, 24, 24.001, 70]))
        event_time = None if read_id % 50 == 7 else sequenced_at
        rows.append((read_id, sample_id, event_time, sequenced_at + delay, bases))
    return rows + rows[::9]


def _make_proteins(rng: Random) -> list[tuple]:
    proteins = []
    for family, size in (("kinase", 31), ("Kinase", 12), ("porin", 12)):
        motif = random_sequence(rng, 9, AMINO_ACIDS)
        domain = random_sequence(rng, 90, AMINO_ACIDS)
        for i in range(size):
            mutated_domain = mutate_sequence(rng, domain, i % 4 * 3, AMINO_ACIDS + "*X")
            flanks = [random_sequence(rng, 12, AMINO_ACIDS) for _ in range(2)]
            proteins.append(
                (flanks[0] + mutated_domain + flanks[1] + motif + "*" * (i % 2), family)
            )
    proteins += [("Q" * length, "porin") for length in (30, 45, 50, 51)]
    proteins += [
        (None, "porin"),
        ("", "porin"),
        ("MK", "tiny"),
        (proteins[0][0].lower(), None),
    ]
    proteins += [(random_sequence(rng, SEGMENT_STEP + 9, AMINO_ACIDS), "porin")]
    return [
        (protein_id, ">protein", *protein)
        for protein_id, protein in enumerate(proteins)
    ]
