"""Compare the documents containing each k-mer in a bin. Input must be sorted by k-mer, then id."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from merloom.kernels.bins import POSITION_COLUMN, runs, fast_lexsort
from merloom.kernels.windows import places

_MATCH_BATCH_SIZE = 2**19


def find_unique_runs(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """Find runs of consecutive positions whose k-mers are unique to one document."""
    starts, sizes = _kmer_group_ranges(entries)
    doc = entries["doc"].to_numpy()
    unique_idx = np.flatnonzero(
        np.repeat(doc[starts] == doc[starts + sizes - 1], sizes)
    )
    occurrences = np.stack(
        [doc[unique_idx], entries[POSITION_COLUMN].to_numpy()[unique_idx]]
    )
    doc, position = occurrences.take(fast_lexsort(occurrences), axis=1)
    starts, sizes = runs(np.stack([doc, position - np.arange(len(doc))]))
    yield pa.record_batch(
        {"doc": doc[starts], POSITION_COLUMN: position[starts], "length": sizes}
    )


def read_scores(n_taxa: int, entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """Score each (read, taxon) pair by summing the taxon's TF-IDF weights over the read's k-mers.

    A ``doc`` is a taxon if its total k-mer count ``kmers_doc`` is positive, and a read if it is 0.
    """
    starts, sizes = _kmer_group_ranges(entries)
    doc, total, count = (
        entries[name].to_numpy() for name in ("doc", "kmers_doc", "kmer_count")
    )
    is_taxon = total > 0
    doc_freq = np.add.reduceat(is_taxon, starts, dtype=np.int64)
    taxon_offsets = np.cumsum(doc_freq) - doc_freq
    taxa, reads = doc[is_taxon], doc[~is_taxon]
    weights = (
        count[is_taxon]
        / total[is_taxon]
        * np.log(n_taxa / np.repeat(doc_freq, doc_freq))
    )

    order = fast_lexsort(reads[np.newaxis])
    reads = reads[order]
    kmer_idx = np.repeat(np.arange(len(starts)), sizes - doc_freq)[order]
    n_matches = np.where(doc_freq < n_taxa, doc_freq, 0)[kmer_idx]
    boundaries = np.flatnonzero(np.diff(np.cumsum(n_matches) // _MATCH_BATCH_SIZE)) + 1
    for start, stop in pairwise([0, *boundaries, len(reads)]):
        repeats = n_matches[start:stop]
        match_idx = np.repeat(taxon_offsets[kmer_idx[start:stop]], repeats) + places(
            repeats
        )
        keys = {
            "read_id": np.repeat(reads[start:stop], repeats),
            "taxon_id": taxa[match_idx],
        }
        yield _sum_by_key(keys, {"score": weights[match_idx]})


def private_hits(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """Count distinct genome-specific k-mers and their occurrences per (document, genome) pair.

    A ``doc`` is a genome if ``is_genome`` is 1, and a sample if it is 0.
    """
    starts, sizes = _kmer_group_ranges(entries)
    doc = entries["doc"].to_numpy()
    is_genome = entries["is_genome"].to_numpy()
    count = entries["kmer_count"].to_numpy()
    is_unique = np.add.reduceat(is_genome, starts) == 1
    genome_ids = np.repeat(
        np.add.reduceat(doc * is_genome, starts)[is_unique], sizes[is_unique]
    )
    hit_idx = np.flatnonzero(np.repeat(is_unique, sizes))
    keys = {"doc": doc[hit_idx], "is_genome": is_genome[hit_idx], "file_id": genome_ids}
    yield _sum_by_key(
        keys, {"kmers_found": np.ones_like(hit_idx), "occurrences": count[hit_idx]}
    )


def _sum_by_key(
    keys: dict[str, np.ndarray], measures: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Group by ``keys`` and sum each column in ``measures``."""
    matrix = np.stack(list(keys.values()))
    order = fast_lexsort(matrix)
    starts, _ = runs(matrix.take(order, axis=1))
    distinct_keys = {name: values[order[starts]] for name, values in keys.items()}
    sums = {
        name: np.add.reduceat(values[order], starts)
        for name, values in measures.items()
    }
    return pa.record_batch(distinct_keys | sums)


def _kmer_group_ranges(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and entry count of each k-mer group."""
    return runs(entries["kmers"].to_numpy()[np.newaxis])
