"""Find the maximal conserved peptides of each protein family by extending shared k-mer seeds."""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    create_map,
    explode,
    greatest,
    lit,
    lower,
    struct,
    substr,
    when,
)

from merloom.operators.joins import Lookup, build_group_lookup, hint_shuffle_join
from merloom.operators.kmers import extract_text_kmers, drop_separator_kmers
from merloom.operators.segments import sequence_segments
from merloom.plans.corpus import PROTEIN_KEYS, STOP_SYMBOL, load_family_proteins
from merloom.scratch import stage
from merloom.session import get_task_count

_FAMILY_KEYS = ("family_name",)

# Identical sequences in a family are deduplicated and searched once; ``copies`` holds their count.
_SEQUENCE_KEYS = (*_FAMILY_KEYS, *PROTEIN_KEYS, "copies")

# Peptides are compared by a polynomial rolling hash modulo this prime, which is O(1) per peptide.
_HASH_MODULUS = 2**127 - 1
_HASH_BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835 % _HASH_MODULUS


def conserved_peptides(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 5,
    min_proteins: int = 3,
    min_percent: int = 10,
) -> DataFrame:
    """Find each family's maximal conserved peptides: those not contained in a longer conserved one.

    A peptide is conserved if it occurs in at least ``min_proteins`` proteins and ``min_percent``
    percent of the family. Conserved k-mer seeds are extended to the right with no length limit.
    The length range doubles on each iteration, and only peptides that are still conserved at the
    end of the previous range are extended further.
    """
    sequences = stage(
        load_family_proteins(spark, data_dir)
        .groupBy(*_FAMILY_KEYS, lower("residues").alias("residues"))
        .agg(F.min("protein_id").alias("protein_id"), count("*").alias("copies"))
    )
    family_size = F.sum("copies")
    min_support = greatest(lit(min_proteins), ceil(family_size * min_percent / 100))
    family_lookup = build_group_lookup(
        sequences, _FAMILY_KEYS, family_size=family_size, needed=min_support
    )
    segments = sequence_segments(sequences, _SEQUENCE_KEYS, col("residues"), min_length)
    kmers = drop_separator_kmers(extract_text_kmers(segments, min_length))
    seed_keys = [*_FAMILY_KEYS, "kmers"]
    seeds = family_lookup.attach(_count_support(kmers, seed_keys)).filter(
        _is_conserved("proteins")
    )
    start_positions = Lookup(seeds, seed_keys, load=col("places")).attach(
        kmers, "left_semi"
    )

    maximal_dfs, start_length = [], min_length
    while not maximal_dfs or not start_positions.isEmpty():
        candidates = stage(
            _generate_candidate_peptides(sequences, start_positions, start_length)
        )
        conserved_stats = (
            family_lookup.attach(_count_extension_support(candidates))
            .filter(_is_conserved("n_proteins"))
            .withColumn("is_maximal", ~_is_conserved("best_extension"))
            .withColumn(
                "grows", (col("length") == 2 * start_length - 1) & ~col("is_inner")
            )
            .filter(col("is_maximal") | col("grows"))
        )
        conserved = stage(
            Lookup(conserved_stats, [*_FAMILY_KEYS, "length", "key"]).attach(candidates)
        )
        maximal_dfs.append(conserved.filter("is_maximal"))
        start_positions = conserved.filter(col("grows") & ~col("is_maximal"))
        start_length = 2 * start_length
    first_occurrences = (
        reduce(DataFrame.unionByName, maximal_dfs)
        .groupBy(*_FAMILY_KEYS, "length", "key", "n_proteins", "family_size")
        .agg(F.min(struct(*PROTEIN_KEYS, "start_pos")).alias("place"))
        .select("*", "place.*")
    )
    peptide = substr(
        "residues", col("start_pos").cast("int"), col("length").cast("int")
    )
    return first_occurrences.join(
        hint_shuffle_join(sequences), [*_FAMILY_KEYS, *PROTEIN_KEYS]
    ).select(*_FAMILY_KEYS, peptide.alias("peptide"), "n_proteins", "family_size")


def _is_conserved(support_col: str) -> Column:
    return col(support_col) >= col("needed")


def _count_support(occurrences: DataFrame, group_keys: list[str]) -> DataFrame:
    """Count each group's supporting ``proteins`` and occurrences (``places``).

    ``proteins`` includes duplicate sequences, while ``places`` covers only the deduplicated ones.
    """
    per_sequence = occurrences.groupBy(*group_keys, *PROTEIN_KEYS, "copies").count()
    return per_sequence.groupBy(*group_keys).agg(
        F.sum("copies").alias("proteins"), F.sum("count").alias("places")
    )


def _generate_candidate_peptides(
    sequences: DataFrame, start_positions: DataFrame, min_length: int
) -> DataFrame:
    """Generate peptides of length ``min_length`` to ``2 * min_length - 1`` at ``start_positions``.

    Each row has the peptide's hash ``key`` and its flanking residues, ``before`` and ``after``.
    These triples are deduplicated per protein, so a repeat's row count is linear in its length.
    Peptides of the maximum length are not deduplicated, because they may be extended further.
    """
    max_length = 2 * min_length - 1
    powers = [
        pow(_HASH_BASE, length, _HASH_MODULUS) for length in range(max_length + 1)
    ]

    def iter_peptides(residues: str, positions: list[int]) -> Iterator[tuple]:
        padded = STOP_SYMBOL + residues + STOP_SYMBOL
        seen = set()
        hashes = [
            *accumulate(
                map(ord, padded),
                lambda acc, code: (acc * _HASH_BASE + code) % _HASH_MODULUS,
            )
        ]
        for start in positions:
            for length in range(
                min(padded.index(STOP_SYMBOL, start) - start, max_length),
                min_length - 1,
                -1,
            ):
                key = (
                    hashes[start + length - 1] - hashes[start - 1] * powers[length]
                ) % _HASH_MODULUS
                candidate = key.to_bytes(16), padded[start - 1], padded[start + length]
                if candidate in seen and length < max_length:
                    break
                seen.add(candidate)
                yield start, length, *candidate

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proteins = zip(
                batch["residues"].to_pylist(), batch["starts"].to_pylist(), strict=True
            )
            rows = (
                (i, *peptide)
                for i, protein in enumerate(proteins)
                for peptide in iter_peptides(*protein)
            )
            for chunk in batched(rows, 2**16):
                row_indices, *peptide_columns = map(pa.array, zip(*chunk, strict=True))
                key_columns = batch.select(_SEQUENCE_KEYS).take(row_indices).columns
                column_names = [
                    *_SEQUENCE_KEYS,
                    "start_pos",
                    "length",
                    "key",
                    "before",
                    "after",
                ]
                yield pa.record_batch([*key_columns, *peptide_columns], column_names)

    starts_by_protein = start_positions.groupBy(*PROTEIN_KEYS).agg(
        collect_list("start_pos").alias("starts")
    )
    repartitioned = sequences.repartition(
        get_task_count(sequences.sparkSession), *PROTEIN_KEYS
    )
    return repartitioned.join(
        hint_shuffle_join(starts_by_protein), "protein_id"
    ).mapInArrow(
        generate_batches,
        "family_name string, protein_id bigint, copies bigint, start_pos bigint, length bigint, "
        "key binary, before string, after string",
    )


def _count_extension_support(peptides: DataFrame) -> DataFrame:
    """Count the proteins containing each peptide and its best-supported one-residue extension.

    ``is_inner`` flags a peptide that is always preceded by the same residue. Any right extension
    of it can also be extended to the left, so it is never maximal.
    """
    contexts = create_map(
        lit("alone"), lit("."), lit("left"), col("before"), lit("right"), col("after")
    )
    group_keys = [*_FAMILY_KEYS, "length", "key"]
    side = col("side")
    n_occurrences = col("places")
    exploded = peptides.select("*", explode(contexts).alias("side", "residue"))
    return (
        _count_support(
            exploded.filter(col("residue") != STOP_SYMBOL),
            [*group_keys, "side", "residue"],
        )
        .groupBy(*group_keys)
        .agg(
            F.max("proteins").alias("n_proteins"),
            F.max(when(side != "alone", col("proteins")).otherwise(0)).alias(
                "best_extension"
            ),
            F.max(when(side == "left", n_occurrences))
            .eqNullSafe(F.max(n_occurrences))
            .alias("is_inner"),
        )
    )
