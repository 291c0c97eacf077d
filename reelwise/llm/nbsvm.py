"""A support vector machine on naive Bayes features (Wang and Manning, 2012).

Examples are arrays of distinct feature indices, and labels are booleans.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_FOLDS = 4
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


class LinearModel(NamedTuple):
    """A linear model whose margin is the bias plus the weights of the active features."""

    weights: np.ndarray
    bias: float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative examples.

    Each class is smoothed in proportion to its size, so that an unseen feature gets 0.
    """
    counts = np.zeros((2, n_features))
    for features, label in zip(examples, labels):
        counts[int(label)][features] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    negative, positive = np.log(counts / class_sizes[:, None] + 1 / class_sizes.min())
    return positive - negative


def dual_coordinate_descent(
    examples: Sequence[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float
) -> LinearModel:
    """Fit a linear SVM on scaled binary features (Hsieh et al., 2008).

    Minimises ``|w|^2 / 2 + cost * sum(hinge losses)``, treating the bias as a constant feature. The
    returned weights are multiplied by the scales, so they apply to unscaled binary features.
    """
    squared_scales = scales**2
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [squared_scales.take(features).sum() + 1 for features in examples]
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            features = examples[row]
            gradient = signs[row] * (weights.take(features).sum() + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[features] += step * squared_scales.take(features)
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return LinearModel(weights, bias)


def fit_calibrated(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_weights: np.ndarray,
    cost: float,
) -> LinearModel:
    """Fit a calibrated model whose margins are log-odds.

    Averages one SVM per cross-validation fold, then applies Platt scaling fitted to the out-of-fold
    margins. ``feature_weights`` multiplies each feature's log-count ratio.
    """
    folds = np.arange(len(examples)) % _NUM_FOLDS
    margins = np.zeros(len(examples))
    weights = np.zeros(len(feature_weights))
    bias = 0.0
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        train_data = [examples[row] for row in train_indices], labels[train_indices]
        scales = feature_weights * log_count_ratios(*train_data, len(feature_weights))
        svm = dual_coordinate_descent(*train_data, scales, cost)
        for row in np.flatnonzero(folds == fold):
            margins[row] = svm.weights.take(examples[row]).sum() + svm.bias
        weights += svm.weights / _NUM_FOLDS
        bias += svm.bias / _NUM_FOLDS
    slope, intercept = _platt_scaling(margins, labels)
    return LinearModel(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds, using a damped Newton's method."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(100):
        fitted = sigmoid(design @ coefs)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 0.1 * np.eye(2)
        coefs += 0.5 * np.linalg.solve(hessian, design.T @ (targets - fitted))
    return coefs
