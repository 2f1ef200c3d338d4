"""Logistic regression on the sparse features of a bounded training sample."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from cellarscope.llm.arrays import lengths_to_offsets, row_sums


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return row_sums(weights.take(self.columns) * self.values, self.offsets)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per feature and a bias term."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: SparseRows) -> np.ndarray:
        return features.dot(self.weights) + self.bias

    def probability(self, features: SparseRows) -> np.ndarray:
        return sigmoid(self.log_odds(features))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    blocks: Sequence[SparseRows], targets: np.ndarray, width: int, penalty: float
) -> LinearModel:
    """Fit a model by minimising total log loss plus the L2 term ``penalty / 2 * ||weights||^2``.

    ``targets`` holds one probability per row across all blocks.
    """
    block_offsets = lengths_to_offsets([len(block) for block in blocks])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearModel(params[:-1], params[-1])
        loss = penalty / 2 * np.square(model.weights).sum()
        gradient = np.append(penalty * model.weights, 0.0)
        for block, start in zip(blocks, block_offsets):
            log_odds = model.log_odds(block)
            block_targets = targets[start : start + len(block)]
            loss += (np.logaddexp(0, log_odds) - block_targets * log_odds).sum()
            errors = sigmoid(log_odds) - block_targets
            np.add.at(gradient, block.columns, block.per_entry(errors) * block.values)
            gradient[-1] += errors.sum()
        return loss, gradient

    fitted_params = _minimise_lbfgs(loss_and_gradient, np.zeros(width + 1))
    return LinearModel(fitted_params[:-1].astype(np.float32), float(fitted_params[-1]))


def calibrate(
    model: LinearModel, log_odds: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Calibrate a model's probabilities on held-out data using Platt scaling.

    Smoothed targets keep the slope finite when the classes are separable.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = SparseRows(
        np.arange(len(labels) + 1), np.zeros(len(labels), int), log_odds
    )
    calibrator = fit_logistic([features], targets, width=1, penalty=1e-6)
    slope = float(calibrator.weights[0])
    return LinearModel(model.weights * slope, model.bias * slope + calibrator.bias)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS until the relative improvement is within ``tolerance``."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    while gradient.any():
        step = -_newton_step(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while next_loss > loss + 1e-4 * _dot(gradient, step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        if _dot(step, grad_delta := next_gradient - gradient) > 0:
            history.append((step, grad_delta))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(loss, 1) and (
            len(history) == history.maxlen or improvement <= 0
        ):
            break
    return params


def _newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop() - _dot(grad_delta, result) / _dot(step, grad_delta)
        ) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike matmul, einsum starts no BLAS threads that would compete with Spark's.
    return float(np.einsum("i,i", left, right))
