"""Pure-Python reference implementations of the k-mer operations, for small inputs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise


def sliding_windows(text: str, k: int) -> list[str]:
    return [text[start : start + k] for start in range(len(text) - k + 1)]


def reverse_complement(sequence: str) -> str:
    return sequence[::-1].translate(str.maketrans("acgt", "tgca"))


def pure(kmers: Iterable[str]) -> list[str]:
    return [kmer for kmer in kmers if not kmer.strip("acgt")]


def canonical(kmers: Iterable[str]) -> list[str]:
    return [min(kmer, reverse_complement(kmer)) for kmer in pure(kmers)]


def sequence_lines(lines: Iterable[str]) -> list[str]:
    return [line.lower() for line in lines if line and not line.startswith(">")]


def line_kmers(lines: Iterable[str], k: int) -> list[str]:
    """Return the k-mers within each sequence line and those spanning two consecutive lines."""
    sequences = sequence_lines(lines)
    kmers = [kmer for line in sequences for kmer in sliding_windows(line, k)]
    for first, second in pairwise(sequences):
        windows = enumerate(sliding_windows(first + second, k))
        kmers += [kmer for start, kmer in windows if start < len(first) < start + k]
    return kmers


def genome_files(genome_lines: list[tuple]) -> dict[int, list[str]]:
    files = defaultdict(list)
    for file_id, _, line in sorted(genome_lines):
        files[file_id].append(line)
    return dict(files)


def genome_counts(genome_lines: list[tuple], k: int, select=list) -> dict[int, Counter]:
    """Count the k-mers returned by ``select`` for each file, omitting files with none."""
    files = genome_files(genome_lines)
    counts = {
        file_id: Counter(select(line_kmers(lines, k)))
        for file_id, lines in files.items()
    }
    return {
        file_id: kmer_counts for file_id, kmer_counts in counts.items() if kmer_counts
    }


def tf_idf(counts: dict[int, Counter]) -> dict[int, dict[str, float]]:
    doc_freq = Counter(kmer for kmer_counts in counts.values() for kmer in kmer_counts)
    return {
        key: {
            kmer: freq * math.log(len(counts) / doc_freq[kmer])
            for kmer, freq in tf.items()
        }
        for key, tf in profiles(counts).items()
    }


def profiles(counts: dict) -> dict:
    totals = {key: kmer_counts.total() for key, kmer_counts in counts.items()}
    return {
        key: {kmer: n / totals[key] for kmer, n in counts[key].items()}
        for key in counts
    }


def distance(left: dict[str, float], right: dict[str, float]) -> float:
    return math.hypot(
        *(left.get(kmer, 0) - right.get(kmer, 0) for kmer in left | right)
    )


def jaccard(left: Iterable[str], right: Iterable[str]) -> float:
    return len(set(left) & set(right)) / len(set(left) | set(right))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([labels[a], labels[b]])
        labels = {
            node: smaller if label == larger else label
            for node, label in labels.items()
        }
    return labels
