"""Model count vectors as mixtures of a few latent sources, fitted by expectation-maximisation.

Each pass scans all vectors. Tasks estimate the mixture weights of their own documents and sum the
expected counts per source; only these sums, which are the size of the model, reach the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf, xxhash64

from merloom.operators.vectors import ml_vector

_VECTORS_PER_BLOCK = 128
_WEIGHT_ITERATIONS = 20
# Dirichlet pseudocount, added to each k-mer of a source and each mixture weight of a document.
_PRIOR_COUNT = 0.01


def fit_sources(
    vectors: DataFrame, n_sources: int, n_passes: int, seed: int
) -> np.ndarray:
    """Return each source's probability for every index of ``vector``. Stage ``vectors`` first.

    Sources are initialised as noisy copies of documents sampled by hash.
    """
    sample = (
        vectors.select("vector").orderBy(xxhash64(lit(seed), "vector")).take(n_sources)
    )
    initial = _normalise_rows(np.array([row.vector for row in sample]))
    noise = np.random.default_rng(seed).uniform(size=(n_sources, initial.shape[1]))
    sources = _normalise_rows(np.resize(initial, noise.shape) + _normalise_rows(noise))
    for _ in range(n_passes):
        sources = _normalise_rows(_expected_counts(vectors, sources) + _PRIOR_COUNT)
    return sources


def mixture_weights(sources: np.ndarray) -> Column:
    """Return an array column with the mixture weight of each source in ``vector``."""
    fit = _make_weight_fitter(sources)

    @pandas_udf("array<double>")
    def estimate_weights(vectors: pd.Series) -> pd.Series:
        return pd.Series([row for block, _ in fit(vectors) for row in block])

    return estimate_weights("vector")


def _expected_counts(vectors: DataFrame, sources: np.ndarray) -> np.ndarray:
    fit = _make_weight_fitter(sources)

    def sum_partition_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(
            weights.T @ ratios
            for pdf in batches
            for weights, ratios in fit(pdf["vector"])
        )
        yield pd.DataFrame(
            {"source": range(len(sources)), "vector": list(total * sources)}
        )

    partial_sums = vectors.select("vector").mapInPandas(
        sum_partition_counts, "source int, vector array<double>"
    )
    totals = partial_sums.groupBy("source").agg(
        vector_to_array(Summarizer.sum(ml_vector()))
    )
    return np.stack(totals.toArrow().sort_by("source")[1].to_numpy())


def _make_weight_fitter(sources: np.ndarray) -> Callable:
    """Build a task function that yields mixture weights and count/probability ratios per block."""

    def fit(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(vectors), _VECTORS_PER_BLOCK):
            counts = np.stack(vectors.to_numpy()[start : start + _VECTORS_PER_BLOCK])
            weights = np.ones((len(counts), len(sources)))
            for _ in range(_WEIGHT_ITERATIONS):
                weights = (
                    weights * (counts / (weights @ sources) @ sources.T) + _PRIOR_COUNT
                )
                weights /= weights.sum(axis=1, keepdims=True)
            yield weights, counts / (weights @ sources)

    return fit


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
