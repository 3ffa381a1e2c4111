"""The secret detection classifier, with its probability calibration and decision threshold."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from merloom.llm.corpus import text_or_empty
from merloom.llm.kernels import convnet
from merloom.llm.kernels.batches import sizes_to_offsets
from merloom.llm.secret_examples import Finding, generate_example_findings


@dataclass(frozen=True)
class SecretModel:
    """A classifier made up of network weights, Platt scaling parameters and a decision threshold.

    ``recall`` and ``precision`` are measured on a test set held out from fitting all three.
    """

    weights: convnet.Weights
    slope: float
    intercept: float
    threshold: float
    recall: float
    precision: float

    @classmethod
    def fit(
        cls, findings: Sequence[Finding], min_recall: float = 0.98, n_steps: int = 800
    ) -> "SecretModel":
        """Fit the model on a stratified split: 70% training, 15% calibration and 15% test.

        The threshold is 0.5, or lower if that is needed to reach ``min_recall`` on unseen secrets.
        """
        labels = np.array([finding.is_secret for finding in findings], bool)
        if min(labels.sum(), (~labels).sum()) < 20:
            raise ValueError("at least 20 secrets and 20 harmless findings are needed")
        bucket = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 20
        is_train = bucket < 14
        is_calibration = (bucket >= 14) & (bucket < 17)
        is_test = bucket >= 17
        inputs, window_counts = _encode_windows([finding[:3] for finding in findings])
        train_mask = np.repeat(is_train, window_counts)
        weights = convnet.train(
            inputs[train_mask],
            np.repeat(labels, window_counts)[train_mask],
            n_steps,
            seed=0,
        )

        scores = _scores(weights, inputs, window_counts)
        slope, intercept = _fit_platt_scaling(
            scores[is_calibration], labels[is_calibration]
        )
        probs = convnet.sigmoid(slope * scores + intercept)
        # Keep false negatives on the calibration set two standard deviations below the limit.
        secret_probs = np.sort(probs[is_calibration & labels])
        max_misses = (1 - min_recall) * len(secret_probs)
        threshold = min(
            0.5,
            float(secret_probs[max(int(max_misses - 2 * math.sqrt(max_misses)), 0)]),
        )
        predicted = probs[is_test] >= threshold
        actual = labels[is_test]
        true_positives = (predicted & actual).sum()
        metrics = float(true_positives / actual.sum()), float(
            true_positives / max(predicted.sum(), 1)
        )
        return cls(weights, slope, intercept, threshold, *metrics)

    def chances(self, candidates: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability of a secret value for each (before, value, after)."""
        scores = _scores(self.weights, *_encode_windows(candidates))
        return convnet.sigmoid(self.slope * scores + self.intercept)


@cache
def starter_model() -> SecretModel:
    """Return the model trained on the output of ``generate_example_findings``."""
    return SecretModel.fit(generate_example_findings())


def fit_secret_model(
    findings: DataFrame, max_findings: int = 50_000, min_recall: float = 0.98
) -> SecretModel:
    """Fit a model to labelled findings: ``before``, ``value``, ``after`` and ``is_secret``.

    At most ``max_findings`` distinct rows, sampled by hash, are collected to the driver. Unlabelled
    rows are skipped, and null texts are treated as empty.
    """
    text_cols = (text_or_empty(name).alias(name) for name in Finding._fields[:3])
    labelled = (
        findings.select(*text_cols, col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(*Finding._fields)).limit(max_findings).collect()
    return SecretModel.fit([Finding(*row) for row in sample], min_recall)


def _encode_windows(
    candidates: Sequence[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded input windows and their count per candidate. Long values need several."""
    width = convnet.VALUE_CHARS
    windows = []
    window_counts = []
    for before, value, after in candidates:
        starts = [*range(0, len(value) - width, width), max(len(value) - width, 0)]
        windows += [(before, value[start : start + width], after) for start in starts]
        window_counts.append(len(starts))
    return convnet.encode(windows), np.array(window_counts, int)


def _scores(
    weights: convnet.Weights, inputs: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    logits = convnet.compute_logits(weights, inputs).astype(float)
    return np.add.reduceat(logits, sizes_to_offsets(window_counts)[:-1]) / window_counts


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to the scores by Newton's method, using soft targets."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = convnet.sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
