"""A permutation test of the k-mer scores of genome sets."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    try_mod,
    when,
    xxhash64,
)

from merloom.functions import dna
from merloom.operators.joins import hint_shuffle_join
from merloom.operators.kmers import decode_kmers
from merloom.operators.ordered import with_row_number
from merloom.operators.vectors import count_vectors, idf_vector
from merloom.plans.corpus import FILE_KEYS, load_file_labels, load_genome_segments
from merloom.scratch import scope, stage
from merloom.session import eager_shuffle_cleanup, get_task_count

_SLOTS_PER_TASK = 2**23

# Relative tolerance within which scores are treated as equal.
_NOISE = 1e-9

_RESULT = (
    "set_name string, kmers bigint, tf_idf double, expected_tf_idf double, z_score double, "
    "p_value double, adjusted_p_value double"
)


def set_tfidf_significance(
    spark: SparkSession, data_dir: str, *, k: int = 5, trials: int = 199, seed: int = 0
) -> DataFrame:
    """Test which canonical k-mers score higher in a genome set than expected by chance.

    Each set is one document, scored by smoothed TF-IDF. Each trial randomly reassigns genomes to
    sets, preserving set sizes, and recomputes the scores. All trials run at once.

    Returns one row per set and k-mer in that set. ``expected_tf_idf`` and ``z_score`` compare the
    observed score with all permutations, and ``p_value`` is the fraction of permutations that score
    at least as high. ``adjusted_p_value`` corrects for multiple testing: it is the fraction of
    permutations in which any k-mer of any set reaches that z-score (the Westfall-Young single-step
    method). No p-value is below 1 / (trials + 1).
    """
    with scope(spark) as retain, eager_shuffle_cleanup(spark):
        genomes = stage(
            count_vectors(
                load_genome_segments(spark, data_dir, k, "set_name"), FILE_KEYS, k
            )
        )
        codes = dna.canonical_codes(k)
        shape = trials + 1, len(codes)
        members = load_file_labels(spark, data_dir, "set_name").join(
            genomes, "file_id", "left_semi"
        )
        sets = retain(
            with_row_number(
                members.select("set_name").distinct(), ["set_name"], "set_no"
            )
        )
        n_sets = sets.count()
        tile_area = min(
            _SLOTS_PER_TASK // max(n_sets, 1), math.prod(shape) // get_task_count(spark)
        )
        side = max(1, math.isqrt(tile_area))
        assignments = permute_set_assignments(
            members.join(sets, "set_name").drop("set_name"), trials, seed
        )
        pooled = retain(_pool_by_tile(genomes, assignments, n_sets, shape, side))

    def assemble_matrix(tiles: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros(shape)
        for trial, slot, counts in zip(
            tiles["trial"], tiles["slot"], tiles["counts"], strict=True
        ):
            tile = matrix[trial : trial + side, slot : slot + side]
            tile[:] = np.frombuffer(counts, f"u{len(counts) // tile.size}").reshape(
                tile.shape
            )
        return matrix

    doc_freq = assemble_matrix(
        pooled.where(col("set_no").isNull()).toArrow().to_pandas()
    )
    idf = idf_vector(n_sets, doc_freq, smooth=True)

    def compute_scores(tiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        counts = assemble_matrix(tiles)
        scores = counts / counts.sum(axis=1, keepdims=True) * idf
        mean = scores.mean(axis=0)
        return scores, (scores - mean) / np.maximum(
            scores.std(axis=0), _NOISE * mean.max()
        )

    def compute_max_z(tiles: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"trial": range(trials + 1), "z": compute_scores(tiles)[1].max(axis=1)}
        )

    # Each set has one row per tile, regardless of how many genomes it contains.
    by_set = pooled.join(sets, "set_no").groupBy("set_no")
    max_z_by_trial = (
        by_set.applyInPandas(compute_max_z, "trial int, z double")
        .groupBy("trial")
        .max("z")
    )
    max_z = np.array([[z] for _, z in max_z_by_trial.take(trials + 1)])

    def compute_significance(tiles: pd.DataFrame) -> pd.DataFrame:
        scores, z = compute_scores(tiles)
        results = {
            "set_name": tiles["set_name"][0],
            "kmers": codes,
            "tf_idf": scores[0],
            "expected_tf_idf": scores.mean(axis=0),
            "z_score": z[0],
            "p_value": (z >= z[0] - _NOISE).mean(axis=0),
            "adjusted_p_value": (max_z >= z[0] - _NOISE).mean(axis=0),
        }
        return pd.DataFrame(results)[scores[0] > 0]

    return decode_kmers(by_set.applyInPandas(compute_significance, _RESULT), k)


def permute_set_assignments(members: DataFrame, trials: int, seed: int) -> DataFrame:
    """Return the set of each ``file_id`` in each ``trial``. Trial 0 is the observed assignment."""
    numbered = with_row_number(members, FILE_KEYS, "seat")
    trial = col("trial")
    sort_key = when(trial == 0, col("seat")).otherwise(
        xxhash64(lit(seed), trial, *FILE_KEYS)
    )
    replicated = numbered.withColumn("trial", explode(sequence(lit(0), lit(trials))))
    keyed = replicated.select(trial, sort_key.alias("lot"), *FILE_KEYS)
    position = try_mod("place", lit(numbered.count())).alias("seat")
    permuted = with_row_number(keyed, keyed.columns, "place").select(
        trial, *FILE_KEYS, position
    )
    return permuted.join(numbered.drop(*FILE_KEYS), "seat").drop("seat")


def _pool_by_tile(
    genomes: DataFrame, deals: DataFrame, n_sets: int, shape: tuple[int, int], side: int
) -> DataFrame:
    """Aggregate each set's trial-by-k-mer count matrix in ``side`` x ``side`` tiles.

    Each task sums one tile for all sets, so a genome's counts are sent once per ``side`` trials and
    no partial sums are shuffled. Each row has ``set_no``, the first ``trial`` and ``slot`` of its
    tile, and the ``counts`` packed in the smallest dtype that fits. Rows with a null ``set_no``
    give the document frequency: the number of sets containing each k-mer.
    """
    n_trials, n_slots = shape
    tiles_per_row = math.ceil(n_slots / side)
    n_tiles = math.ceil(n_trials / side) * tiles_per_row

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in filter(len, batches):
            set_indices, counts = (
                batch[name]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .T.astype(np.int64, "C")
                for name in ("hand", "counts")
            )
            if sums is None:
                sums = np.zeros((len(set_indices), len(counts), n_sets), np.int64)
                offsets = {
                    name: pa.repeat(batch[name][0], n_sets + 1)
                    for name in ("trial", "slot")
                }
            for trial, slot in np.ndindex(sums.shape[:2]):
                np.add.at(sums[trial, slot], set_indices[trial], counts[slot])
        if sums is not None:
            tiles = [*np.moveaxis(sums, 2, 0), np.count_nonzero(sums, axis=2)]
            packed = [
                tile.astype(np.min_scalar_type(tile.max())).tobytes() for tile in tiles
            ]
            yield pa.record_batch(
                {"set_no": [*range(n_sets), None], **offsets, "counts": packed}
            )

    # A file that is listed several times gets one assignment per listing in each trial.
    file_sets = sort_array(collect_list(struct("trial", "set_no")))["set_no"]
    listing_sets = F.filter("seats", lambda _, i: i % col("listings") == col("listing"))
    assignment_vectors = (
        deals.repartition(get_task_count(deals.sparkSession), *FILE_KEYS)
        .groupBy(*FILE_KEYS)
        .agg(file_sets.alias("seats"), count_if(col("trial") == 0).alias("listings"))
        .withColumn("listing", explode(sequence(lit(0), col("listings") - 1)))
        .select(*FILE_KEYS, listing_sets.cast("array<int>").alias("hand"))
    )
    tile = col("tile")
    trial = floor(tile / tiles_per_row).cast("int") * side
    slot = tile % tiles_per_row * side
    return (
        genomes.select(*FILE_KEYS, col("vector").cast("array<bigint>"))
        .join(hint_shuffle_join(assignment_vectors), "file_id")
        .withColumn("tile", explode(sequence(lit(0), lit(n_tiles - 1))))
        .select(
            tile,
            trial.alias("trial"),
            slot.alias("slot"),
            F.slice("hand", trial + 1, side).alias("hand"),
            F.slice("vector", slot + 1, side).alias("counts"),
        )
        .repartitionById(n_tiles, "tile")
        .mapInArrow(aggregate_tile, "set_no bigint, trial int, slot int, counts binary")
    )
