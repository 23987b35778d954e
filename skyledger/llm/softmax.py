"""Softmax regression with an elastic-net penalty, for high-dimensional sparse features.

Nearly all optimal weights are 0, so the solver uses an active-set method. Each pass computes the
full gradient, then takes quasi-Newton steps on only the nonzero weights and the zero weights with
the largest gradients. The fit converges when every weight meets the optimality conditions.
"""

from collections import deque
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skyledger.errors import ConvergenceError

_STEPS_PER_PASS = 40
_LBFGS_HISTORY_SIZE = 10
_COLUMN_BATCH_SIZE = 1000
# Each pass may double a class's active set and add this many more features.
_MAX_NEW_FEATURES = 50
# Convergence threshold for the pseudo-gradient, as a fraction of the L1 penalty.
_TOLERANCE = 0.02


class SparseColumns(NamedTuple):
    """A sparse matrix stored as column-major ``rows`` and ``values``. No column may be empty."""

    sizes: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    def sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return each column's sum of ``values ** power``, weighted by ``row_weights``."""
        offsets = np.append(0, np.cumsum(self.sizes))
        sums = np.zeros(len(self.sizes))
        for start, end in pairwise(
            [*range(0, len(sums), _COLUMN_BATCH_SIZE), len(sums)]
        ):
            span = slice(offsets[start], offsets[end])
            products = (
                row_weights.take(self.rows[span])
                * self.values[span].astype(float) ** power
            )
            sums[start:end] = np.add.reduceat(
                products, offsets[start:end] - offsets[start]
            )
        return sums


def fit_softmax(
    features: SparseColumns,
    labels: np.ndarray,
    l1: float,
    l2: float,
    max_passes: int = 200,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit the model and return the column indices and nonzero weights of each class, from class 0.

    The penalties apply to features scaled to unit variance. The intercept is not penalised, and is
    returned as an extra column after the last feature.
    """
    n_samples = len(labels)
    sizes = np.append(features.sizes, n_samples)
    offsets = np.cumsum(sizes) - sizes
    means, mean_squares = (
        features.sums(np.ones(n_samples), power) / n_samples for power in (1, 2)
    )
    scales = np.append(
        np.where(mean_squares > means**2, mean_squares - means**2, np.inf) ** -0.5, 1
    )
    penalised = np.arange(len(sizes)) < len(sizes) - 1
    one_hot = labels == np.arange(labels.max() + 1)[:, None]
    probs = np.full(one_hot.shape, 1 / len(one_hot))
    class_fits = [(np.zeros(0, int), np.zeros(0))] * len(one_hot)

    def get_column_entries(column: int) -> tuple[np.ndarray, np.ndarray]:
        if not penalised[column]:
            return np.arange(n_samples), np.ones(n_samples)
        span = slice(offsets[column], offsets[column + 1])
        return features.rows[span], features.values[span]

    for _ in range(max_passes):
        max_violation = 0.0
        for label, residuals in enumerate((probs - one_hot) / n_samples):
            weights = np.zeros(len(sizes))
            weights.put(*class_fits[label])
            grad = np.append(features.sums(residuals), residuals.sum()) * scales
            grad += l2 * penalised * weights
            violations = np.abs(_l1_pseudo_gradient(grad, weights, l1 * penalised))
            max_violation = max(max_violation, violations.max())
            active = np.flatnonzero((weights != 0) | ~penalised)
            candidates = np.flatnonzero((weights == 0) & (violations > 0))
            candidates = candidates[np.argsort(-violations[candidates], kind="stable")]
            columns = np.union1d(active, candidates[: len(active) + _MAX_NEW_FEATURES])
            class_fits[label] = columns, weights[columns]
        if max_violation <= _TOLERANCE * l1:
            return [
                (cols[coefs != 0], (coefs * scales[cols])[coefs != 0])
                for cols, coefs in class_fits
            ]
        columns, weights = map(np.concatenate, zip(*class_fits))
        classes = np.repeat(
            np.arange(len(class_fits)), [len(cols) for cols, _ in class_fits]
        )
        lengths = sizes[columns]
        penalty_mask = penalised[columns]
        rows, values = map(np.concatenate, zip(*map(get_column_entries, columns)))
        flat_indices = np.repeat(classes * n_samples, lengths) + rows
        active_features = SparseColumns(
            lengths, flat_indices, values * np.repeat(scales[columns], lengths)
        )
        weights, probs = _run_owlqn(
            active_features, one_hot, weights, l1 * penalty_mask, l2 * penalty_mask
        )
        class_fits = [
            (columns[classes == k], weights[classes == k])
            for k in range(len(class_fits))
        ]
    raise ConvergenceError(
        f"The softmax regression is still moving after {max_passes} passes"
    )


def _run_owlqn(
    features: SparseColumns,
    one_hot: np.ndarray,
    initial_weights: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a bounded number of OWL-QN steps and return the weights and class probabilities.

    ``features.rows`` holds flat indices into ``one_hot``.
    """
    sizes, flat_indices, values = features
    offsets = np.cumsum(sizes) - sizes
    n_samples = one_hot.shape[1]

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_probs = np.bincount(
            flat_indices, values * np.repeat(weights, sizes), one_hot.size
        ).reshape(-1, n_samples)
        log_probs -= np.logaddexp.reduce(log_probs)
        loss = l1 @ np.abs(weights) + l2 @ weights**2 / 2 - log_probs[one_hot].mean()
        grad = (
            np.add.reduceat(
                (np.exp(log_probs) - one_hot).take(flat_indices) * values, offsets
            )
            / n_samples
        )
        return loss, grad + l2 * weights, np.exp(log_probs)

    weights, (loss, grad, probs) = initial_weights, evaluate_objective(initial_weights)
    hessian_diag = (
        np.add.reduceat((probs * (1 - probs)).take(flat_indices) * values**2, offsets)
        / n_samples
    )
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_STEPS_PER_PASS):
        pseudo_grad = _l1_pseudo_gradient(grad, weights, l1)
        if np.abs(pseudo_grad).max() <= _TOLERANCE * l1.max() / 2:
            break
        step = _quasi_newton_step(pseudo_grad, hessian_diag + l2 + 1e-9, history)
        step[(weights == 0) & (step * pseudo_grad >= 0)] = 0
        while True:
            trial_weights = np.where(
                (l1 > 0) & (weights * (weights + step) < 0), 0, weights + step
            )
            trial_result = evaluate_objective(trial_weights)
            if trial_result[0] <= loss + 1e-4 * pseudo_grad @ (trial_weights - weights):
                break
            step /= 2
        weight_delta = trial_weights - weights
        grad_delta = (trial_result[1] - grad) * (trial_weights != weights)
        if weight_delta @ grad_delta > 0:
            history.append((weight_delta, grad_delta))
        weights, (loss, grad, probs) = trial_weights, trial_result
    return weights, probs


def _quasi_newton_step(
    pseudo_grad: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over past weight and gradient deltas."""
    step, alphas = -pseudo_grad, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    step /= hessian_diag
    if history:
        weight_delta, grad_delta = history[-1]
        step *= weight_delta @ grad_delta / (grad_delta @ (grad_delta / hessian_diag))
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += weight_delta * (alpha - grad_delta @ step / (weight_delta @ grad_delta))
    return step


def _l1_pseudo_gradient(
    grad: np.ndarray, weights: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Add the L1 term to the gradient, using the minimum-norm subgradient where a weight is 0."""
    return grad + np.where(weights == 0, -grad.clip(-l1, l1), l1 * np.sign(weights))
