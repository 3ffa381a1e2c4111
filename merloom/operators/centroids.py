"""Classify sparse documents by cosine similarity to each label's centroid (Rocchio's method).

The model is a plain table, so it needs no vocabulary index and training is not iterative. Classes
are weighted equally regardless of size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, sqrt, struct

from merloom.functions.weights import quantize_score
from merloom.operators.joins import Lookup, with_group_aggregates
from merloom.scratch import stage
from merloom.session import get_task_count


def fit_centroids(training_df: DataFrame, key: str) -> DataFrame:
    """Fit one L2-normalised centroid per label: ``label``, ``kmers``, ``idf`` and ``weight``.

    ``training_df`` has ``label``, ``kmer_count`` and a positive ``idf`` for each ``key`` and k-mer.
    """
    tfidf = training_df.withColumn("weight", col("kmer_count") * col("idf"))
    label_sums = (
        _l2_normalise(tfidf, key).groupBy("label", "kmers", "idf").sum("weight")
    )
    return _l2_normalise(
        stage(label_sums.toDF("label", "kmers", "idf", "weight")), "label"
    )


def predict_nearest_centroid(
    counts: DataFrame, key: str, model: DataFrame
) -> DataFrame:
    """Return the label of the nearest centroid for each ``key`` as ``predicted``.

    Ties resolve to the smallest label. An empty model predicts null.
    """
    centroids = Lookup(model, ["kmers"])
    default_label = lit(model.agg(F.min("label")).first()[0])
    score = quantize_score(F.sum(col("kmer_count") * col("idf") * col("weight")), 9)
    # Repartition by document before the join fans each k-mer out to one row per label.
    partitioned = counts.repartition(get_task_count(counts.sparkSession), key)
    scores = (
        centroids.attach(partitioned, "left")
        .groupBy(key, "label")
        .agg(score.alias("score"))
    )
    best_label = min_by("label", struct(-coalesce("score", lit(-1)), "label"))
    return scores.groupBy(key).agg(
        coalesce(best_label, default_label).alias("predicted")
    )


def _l2_normalise(df: DataFrame, key: str) -> DataFrame:
    weight = col("weight")
    with_norm = with_group_aggregates(df, [key], length=sqrt(F.sum(weight * weight)))
    return with_norm.withColumn("weight", weight / col("length")).drop("length")
