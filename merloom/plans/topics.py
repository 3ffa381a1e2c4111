"""Model sequencing samples as mixtures of latent k-mer topics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, xxhash64

from merloom import scratch
from merloom.functions import dna, text
from merloom.operators.joins import build_group_lookup
from merloom.operators.kmers import decode_kmers
from merloom.operators.mixtures import fit_sources, mixture_weights
from merloom.operators.vectors import count_vectors
from merloom.plans.corpus import SAMPLE_KEYS, load_sample_segments
from merloom.session import get_task_count
from merloom.sources.outputs import create_empty_table, save_table

_KMERS_PER_LABEL = 10


def sample_kmer_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 7,
    n_topics: int = 8,
    n_passes: int = 12,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Model each sample as a mixture of latent topics, fitted on all samples in every pass.

    Returns one row per sample and ``topic_no``, with the topic's mixture weight as ``share`` and
    its most probable k-mers as ``top_kmers``. Samples without k-mers are omitted. Saves the model
    as ``topics``: each topic's probability for every canonical k-mer.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir, "sample_kmer_topics")
    counts = count_vectors(load_sample_segments(spark, data_dir, k), SAMPLE_KEYS, k)
    samples = scratch.stage(
        counts.repartition(get_task_count(spark), xxhash64(*SAMPLE_KEYS))
    )
    if samples.isEmpty():
        return create_empty_table(
            spark, "sample_id bigint, topic_no int, share double, top_kmers string"
        )
    topic_matrix = fit_sources(samples, n_topics, n_passes, seed)

    sorted_indices = np.argsort(-topic_matrix, axis=1, kind="stable")
    topic_no, rank = np.indices(topic_matrix.shape, np.int32).reshape(2, -1)
    terms = {
        "topic_no": topic_no,
        "place": rank,
        "kmers": np.take(dna.canonical_codes(k), sorted_indices.ravel()),
        "probability": topic_matrix[topic_no, sorted_indices.ravel()],
    }
    topics = save_table(
        decode_kmers(spark.createDataFrame(pa.table(terms)), k), f"{output_dir}/topics"
    )
    labels = build_group_lookup(
        topics.filter(col("place") < _KMERS_PER_LABEL),
        ["topic_no"],
        top_kmers=text.concat_ordered("place", "kmers", " "),
    )
    topic_weights = samples.select(
        *SAMPLE_KEYS, mixture_weights(topic_matrix).alias("shares")
    )
    mixtures = topic_weights.select(
        *SAMPLE_KEYS, posexplode_outer("shares").alias("topic_no", "share")
    )
    return labels.attach(mixtures).select(*mixtures.columns, "top_kmers")
