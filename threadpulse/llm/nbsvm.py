"""NBSVM: a linear support vector machine on naive Bayes features (Wang and Manning, 2012).

Each example is a set of feature indices. Its vector holds the log-count ratio of each feature
(positive over negative class) and is L2-normalised so that long and short texts are comparable.
"""

from typing import NamedTuple

import numpy as np

from threadpulse.llm.arrays import sizes_to_parent_indices

_FOLDS = 3
_MAX_EPOCHS = 200
_TOLERANCE = 0.1


class Model(NamedTuple):
    """A fitted model: per-feature log-count ``ratios`` and ``weights``, and a ``bias`` term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each example's decision value from concatenated features and per-example sizes."""
        example_indices = sizes_to_parent_indices(sizes)
        ratios = self.ratios.take(features)
        dot_products = np.bincount(
            example_indices, ratios * self.weights.take(features), len(sizes)
        )
        norms = np.sqrt(np.bincount(example_indices, ratios * ratios, len(sizes)))
        return self.bias + dot_products / np.where(norms > 0, norms, 1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_calibrated(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int, penalty: float
) -> Model:
    """Fit a model and calibrate its margins to log-odds by Platt scaling on out-of-fold margins."""
    margins = np.zeros(len(examples))
    folds = np.arange(len(examples)) % _FOLDS
    for fold in range(_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit(
            [examples[i] for i in train_indices],
            labels[train_indices],
            num_features,
            penalty,
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(examples[i], [len(examples[i])])[0]
    slope, intercept = _platt_scaling(margins, labels)
    ratios, weights, bias = fit(examples, labels, num_features, penalty)
    return Model(ratios, slope * weights, slope * bias + intercept)


def fit(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int, penalty: float
) -> Model:
    """Fit the SVM by minimising half the squared weight norm plus ``penalty`` times the hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves exactly for one example's
    Lagrange multiplier. Examples fixed at a bound are skipped until the rest converge (shrinking).
    """
    ratios = log_count_ratios(examples, labels, num_features)
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(examples)
    signs = np.where(labels, 1.0, -1.0).tolist()
    rng = np.random.default_rng(0)
    active = range(len(examples))
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features = examples[i].astype(np.intp)
            multiplier = multipliers[i]
            vector = ratios.take(features)
            feature_weights = weights.take(features)
            norm = float(vector @ vector) ** 0.5
            gradient = (
                signs[i] * (float(feature_weights @ vector) / (norm or 1) + bias) - 1
            )
            # The bias is treated as an extra feature with constant value 1.
            multipliers[i] = min(
                max(multiplier - gradient / (1 + bool(norm)), 0.0), penalty
            )
            if step := (multipliers[i] - multiplier) * signs[i]:
                weights[features] = feature_weights + step / (norm or 1) * vector
                bias += step
                max_violation = max(max_violation, abs(gradient))
            if step or abs(gradient) < _TOLERANCE:
                next_active.append(i)
        if max_violation < _TOLERANCE and len(active) == len(examples):
            break
        active = next_active if max_violation >= _TOLERANCE else range(len(examples))
    return Model(ratios, weights, bias)


def log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive vs. negative examples.

    Features absent from all examples get 0, so out-of-vocabulary words do not affect the score.
    """
    counts = np.ones((2, num_features))
    for features, label in zip(examples, labels.tolist()):
        counts[int(label)][features] += 1
    is_observed = counts.sum(axis=0) > 2
    negative, positive = counts / np.maximum(
        counts[:, is_observed].sum(axis=1, keepdims=True), 1
    )
    return np.where(is_observed, np.log(positive / negative), 0).astype(np.float32)


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept from margins to log-odds by logistic regression on smoothed labels."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])
