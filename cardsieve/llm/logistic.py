"""Logistic regression on sparse binary features with per-feature scaling.

A long text has thousands of active features. Spark ML would store twelve bytes for each, an index and a value. Here
the value is implied by the index, and indices are delta-encoded, so most fit in one byte.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

BLOCK_FIELDS = ("labels", "sizes", "steps", "jumps")
BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in BLOCK_FIELDS)
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def pack_block(
    labels: np.ndarray, example_indices: np.ndarray, feature_indices: np.ndarray
) -> tuple[bytes, ...]:
    """Encode labels and sorted (example, feature) index pairs as one ``BLOCK_SCHEMA`` row."""
    sizes = np.bincount(example_indices, minlength=len(labels)).astype(np.int32)
    deltas = np.diff(feature_indices, prepend=0).astype(np.int32)
    byte_deltas = np.where((deltas > 0) & (deltas < 256), deltas, 0).astype(np.uint8)
    return tuple(
        array.tobytes()
        for array in (
            labels.astype(np.uint8),
            sizes,
            byte_deltas,
            deltas[byte_deltas == 0],
        )
    )


def fit_logistic(
    blocks: DataFrame,
    scales: np.ndarray,
    penalty: float,
    first_bias: float,
    max_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the model and return each feature's log-odds weight (coefficient times scale) and the bias.

    Minimises the total log loss plus ``penalty`` times half the squared L2 norm of the coefficients. The bias is not
    regularised.
    """
    blocks_rdd = blocks.rdd

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients, bias = params[:-1], params[-1]
        weights = blocks_rdd.context.broadcast(coefficients * scales)
        try:
            sums = blocks_rdd.mapPartitions(
                lambda rows: _sum_gradient_and_loss(rows, weights.value, bias)
            ).treeReduce(np.add)
        finally:
            weights.destroy()
        gradient = np.append(sums[:-2] * scales + penalty * coefficients, sums[-2])
        return sums[-1] + penalty * (coefficients @ coefficients) / 2, gradient

    solution = _minimise_lbfgs(
        objective, np.append(np.zeros(len(scales)), first_bias), max_steps
    )
    return solution[:-1] * scales, float(solution[-1])


def _sum_gradient_and_loss(
    blocks: Iterable[Sequence[bytes]], weights: np.ndarray, bias: float
) -> Iterator[np.ndarray]:
    """Yield one array holding the weight gradients, the bias gradient and the loss, summed over the blocks."""
    sums = np.zeros(len(weights) + 2)
    for block in blocks:
        labels, sizes, byte_deltas, overflow_deltas = map(
            np.frombuffer, block, (np.uint8, np.int32, np.uint8, np.int32)
        )
        deltas = byte_deltas.astype(np.intp)
        deltas[byte_deltas == 0] = overflow_deltas
        feature_indices = deltas.cumsum()
        has_features = sizes > 0
        margins = np.full(len(labels), bias)
        margins[has_features] += np.add.reduceat(
            weights.take(feature_indices), (sizes.cumsum() - sizes)[has_features]
        )
        errors = np.exp(-np.logaddexp(0, -margins)) - labels
        np.add.at(sums, feature_indices, errors.repeat(sizes))
        sums[-2:] += (
            errors.sum(),
            np.logaddexp(0, np.where(labels, -margins, margins)).sum(),
        )
    yield sums


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a convex objective that returns (loss, gradient) using L-BFGS (Liu and Nocedal, 1989)."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.linalg.norm(gradient) <= _TOLERANCE * max(loss, 1):
            break
        step = _compute_search_direction(gradient, history)
        while True:
            new_loss, new_gradient = objective(params + step)
            slope = gradient @ step
            if not math.isfinite(new_loss):
                raise ValueError("The loss is not finite")
            if new_loss <= loss + 1e-4 * slope:
                break
            # An improvement this small would be lost to floating-point rounding in the sums.
            if -slope <= _TOLERANCE**2 * max(loss, 1):
                return params
            step *= np.clip(slope / (2 * (loss + slope - new_loss)), 0.1, 0.5)
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from recent steps and gradient changes, using the two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
    return direction
