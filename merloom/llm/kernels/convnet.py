"""A character-level convolutional network that classifies a value with its surrounding context.

Characters are embedded and convolved, each feature map is max-pooled separately before, inside and
after the value, and a hidden layer maps the pooled features to one logit.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BEFORE_CHARS = 32
VALUE_CHARS = 64
AFTER_CHARS = 12
# Characters just before a value are more informative than earlier ones, so pool them separately.
REGIONS = tuple(pairwise((0, 16, 32, 96, 108)))
N_CODES = 128
EMBEDDING = 16
KERNEL = 5
FILTERS = 64
HIDDEN = 32
BATCH_ROWS = 64
LEARNING_RATE = 0.004
# A nonzero slope for negative inputs lets inactive hidden units recover (avoids dying ReLUs).
LEAKY_RELU_SLOPE = np.float32(0.1)

Weights = dict[str, np.ndarray]


def encode(windows: Sequence[tuple[str, str, str]]) -> np.ndarray:
    """Encode each (before, value, after) as a row of ASCII codes, replacing non-ASCII with "?"."""
    rows = (
        before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        + value.ljust(VALUE_CHARS, "\0")
        + after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        for before, value, after in windows
    )
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(len(windows), BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS)


def compute_logits(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Return the logit for each row of ``codes``."""
    batches = np.array_split(codes, len(codes) // (4 * BATCH_ROWS) + 1)
    return np.concatenate([_forward(weights, batch)[-1] for batch in batches])


def train(codes: np.ndarray, labels: np.ndarray, n_steps: int, seed: int) -> Weights:
    """Minimize the logistic loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments, second_moments = (
        {name: np.zeros_like(weight) for name, weight in weights.items()} for _ in "ab"
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(codes), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, codes[batch_indices], labels[batch_indices]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights.

    Embeddings start out case-insensitive, apart from indicator dimensions for digits, lowercase
    letters and uppercase letters.
    """
    shapes = {
        "filters": (EMBEDDING * KERNEL, FILTERS),
        "hidden": (len(REGIONS) * FILTERS, HIDDEN),
        "output": (HIDDEN, 1),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    lowercase_codes = list(bytes(range(N_CODES)).lower())
    weights["embedding"] = rng.normal(size=(N_CODES, EMBEDDING))[lowercase_codes]
    for column, predicate in enumerate((str.isdigit, str.islower, str.isupper)):
        weights["embedding"][:, column] = [
            predicate(chr(code)) for code in range(N_CODES)
        ]
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


def compute_gradients(
    weights: Weights, codes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss by backpropagation."""
    patches, feature_maps, pooled, hidden, logits = _forward(weights, codes)
    grad_logits = ((sigmoid(logits) - labels) / len(codes)).astype(logits.dtype)[
        :, None
    ]
    grad_hidden = (
        grad_logits @ weights["output"].T * np.where(hidden > 0, 1, LEAKY_RELU_SLOPE)
    )
    grad_pooled = grad_hidden @ weights["hidden"].T * (pooled > 0)
    grad_feature_maps = np.zeros_like(feature_maps)
    for (start, stop), grad_region in zip(
        REGIONS, np.hsplit(grad_pooled, len(REGIONS)), strict=True
    ):
        max_indices = start + feature_maps[:, start:stop].argmax(axis=1, keepdims=True)
        np.put_along_axis(grad_feature_maps, max_indices, grad_region[:, None], axis=1)
    grad_feature_maps = grad_feature_maps.reshape(-1, FILTERS)
    grad_patches = (grad_feature_maps @ weights["filters"].T).reshape(
        *codes.shape, EMBEDDING, KERNEL
    )
    padded = _padded(codes)
    grad_embedded = np.zeros((*padded.shape, EMBEDDING), logits.dtype)
    for offset in range(KERNEL):
        grad_embedded[:, offset : offset + codes.shape[1]] += grad_patches[..., offset]
    one_hot = np.eye(N_CODES, dtype=logits.dtype)[padded.ravel()]
    gradients = {"embedding": one_hot.T @ grad_embedded.reshape(-1, EMBEDDING)}
    for name, inputs, grad_outputs in (
        ("filters", patches, grad_feature_maps),
        ("hidden", pooled, grad_hidden),
        ("output", hidden, grad_logits),
    ):
        gradients |= {
            name: inputs.T @ grad_outputs,
            f"{name}_bias": grad_outputs.sum(axis=0),
        }
    return gradients


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _forward(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    def apply_linear(name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ weights[name] + weights[f"{name}_bias"]

    embedded = weights["embedding"][_padded(codes)]
    patches = sliding_window_view(embedded, KERNEL, axis=1).reshape(
        -1, EMBEDDING * KERNEL
    )
    feature_maps = apply_linear("filters", patches).reshape(*codes.shape, FILTERS)
    pooled = np.hstack(
        [feature_maps[:, start:stop].max(axis=1) for start, stop in REGIONS]
    ).clip(0)
    pre_activation = apply_linear("hidden", pooled)
    hidden = np.maximum(pre_activation, LEAKY_RELU_SLOPE * pre_activation)
    return patches, feature_maps, pooled, hidden, apply_linear("output", hidden)[:, 0]


def _padded(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (KERNEL // 2, KERNEL // 2)))
